"""Revenue breakdowns and analysis of revenue change drivers."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    grouping,
    grouping_id,
    isnull,
    lag,
    lit,
    months_between,
    row_number,
    struct,
    when,
)

from reckonry.functions.dates import explode_date_range, month_start
from reckonry.functions.measures import (
    is_revenue_order,
    to_money,
    money_or_zero,
    net_amount,
    rounded_ratio,
    total,
    sum_money_or_zero,
)
from reckonry.operators.calendar import broadcast_calendar
from reckonry.operators.joins import lookup_join
from reckonry.operators.kpis import compute_daily_revenue, compute_order_values
from reckonry.runtime.scratch import materialize

DIMENSIONS = ("region", "segment", "product_category")

_CUBE_ROWS_PER_TASK = 250_000


def join_sales_to_customers(
    orders: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``compute_order_values`` to customer attributes. The default inner join drops unmatched orders."""
    return lookup_join(compute_order_values(orders), customers, "customer_id", how)


def regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute distinct order count and revenue per day and region.

    An order's revenue is counted once per matching customer row. Duplicate customer rows are pre-aggregated
    into a count to avoid join fan-out.
    """
    customer_regions = customers.groupBy("customer_id", "region").agg(
        count("*").alias("copies")
    )
    return (
        join_sales_to_customers(orders, customer_regions)
        .groupBy("order_date", "region")
        .agg(
            count_distinct("order_id").alias("orders"),
            total(expr("net_revenue * copies")).alias("revenue"),
        )
    )


def product_revenue(orders: DataFrame) -> DataFrame:
    """Compute distinct order count and revenue per day and product category. Revenue includes duplicate orders."""
    return (
        orders.filter(is_revenue_order())
        .groupBy("order_date", "product_category")
        .agg(
            count_distinct("order_id").alias("orders"),
            total(net_amount()).alias("revenue"),
        )
    )


def _aggregate_revenue_by_dimension(
    orders: DataFrame, customers: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Sum daily revenue by ``dimension`` and ``member``. Customer dimensions have a null member for orphan orders."""
    grouped_revenue = (
        join_sales_to_customers(orders, customers, "left")
        .groupBy("order_date", *dimensions)
        .agg(total("net_revenue").alias("revenue"))
    )
    return materialize(
        grouped_revenue.unpivot(
            ["order_date", "revenue"], list(dimensions), "dimension", "member"
        )
        .groupBy("order_date", "dimension", "member")
        .agg(total("revenue").alias("revenue"))
    )


def _build_dense_daily_revenue(
    orders: DataFrame, customers: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Return daily revenue per ``dimension`` and ``member``, zero-filled from the first order date to the last."""
    daily_revenue = _aggregate_revenue_by_dimension(
        orders, customers, dimensions
    ).filter("member IS NOT NULL")
    first_day, last_day = (
        daily_revenue.select(agg_fn("order_date")).scalar() for agg_fn in (F.min, F.max)
    )
    date_spine = (
        daily_revenue.select("dimension", "member")
        .distinct()
        .withColumns({"first_day": first_day, "last_day": last_day})
        .select(
            explode_date_range("first_day", "last_day").alias("order_date"),
            "dimension",
            "member",
        )
    )
    dense_revenue = date_spine.join(
        daily_revenue, ["order_date", "dimension", "member"], "left"
    )
    return dense_revenue.withColumn("revenue", money_or_zero("revenue"))


def revenue_change_drivers(
    orders: DataFrame, customers: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute the day-over-day revenue change of each dimension member, ranked by absolute change."""
    member_window = Window.partitionBy("dimension", "member").orderBy("order_date")
    rank_window = Window.partitionBy("dimension", "order_date").orderBy(
        F.abs("revenue_change").desc(), "member"
    )
    return (
        _build_dense_daily_revenue(orders, customers, dimensions)
        .withColumn(
            "revenue_change",
            to_money(col("revenue") - lag("revenue").over(member_window)),
        )
        .withColumn(
            "driver_rank",
            when(col("revenue_change").isNotNull(), row_number().over(rank_window)),
        )
    )


def shortfall_breakdown(
    orders: DataFrame, customers: DataFrame, targets: DataFrame, days: int = 28
) -> DataFrame:
    """Attribute each day's revenue shortfall to regions, segments and categories.

    The target is allocated in proportion to revenue over the preceding ``days``. Each member's ``shortfall`` is its
    allocation minus its actual revenue. Within a dimension these sum to the day's shortfall, up to rounding. The null
    member holds unattributed amounts: orders of unknown customers, and the full target if the lookback has no revenue.
    """
    missed_targets = targets.join(
        compute_daily_revenue(orders), expr("metric_date = order_date"), "left"
    ).filter("coalesce(net_revenue, 0) < target_revenue")
    dimension_targets = missed_targets.select(
        "metric_date",
        "target_revenue",
        explode(lit(list(DIMENSIONS))).alias("dimension"),
    )
    is_metric_date = col("order_date") == col("metric_date")
    member_revenue = (
        dimension_targets.withColumn(
            "order_date",
            explode_date_range(date_sub("metric_date", days), "metric_date"),
        )
        .join(
            _aggregate_revenue_by_dimension(orders, customers, DIMENSIONS),
            ["order_date", "dimension"],
        )
        .unionByName(dimension_targets, allowMissingColumns=True)
        .groupBy("metric_date", "target_revenue", "dimension", "member")
        .agg(
            sum_money_or_zero(when(is_metric_date, col("revenue"))).alias("revenue"),
            (100 * sum_money_or_zero(when(~is_metric_date, col("revenue"))))
            .cast("long")
            .alias("recent_cents"),
        )
        .withColumn(
            "all_cents",
            F.sum("recent_cents").over(Window.partitionBy("metric_date", "dimension")),
        )
    )
    allocated_target = rounded_ratio(
        expr("target_revenue * recent_cents"), col("all_cents")
    )
    expected_revenue = when(col("all_cents") > 0, allocated_target).when(
        isnull("member"), col("target_revenue")
    )
    return (
        member_revenue.withColumn("expected_revenue", money_or_zero(expected_revenue))
        .select("metric_date", "dimension", "member", "revenue", "expected_revenue")
        .filter("revenue != 0 OR expected_revenue != 0")
        .withColumn("shortfall", to_money(expr("expected_revenue - revenue")))
    )


def revenue_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of orders, distinct buyers, discount and revenue over month, region, segment and category.

    ``rolled_up`` is the grouping ID, with bit values 8, 4, 2 and 1 set when the respective column is rolled up.

    A customer has one region and one segment, so buyer counts are additive across those dimensions. For each grouping
    set of month and category, distinct buyers are counted by flagging each customer's first row. The partition count
    scales with the row count to bound task memory, and rows per customer are bounded by dates times categories.
    """
    required_partitions = ceil(
        (orders.count() + customers.count()) / _CUBE_ROWS_PER_TASK
    )
    num_partitions = max(
        required_partitions, orders.sparkSession.sparkContext.defaultParallelism
    )
    daily_keys = "customer_id", "order_date", "product_category"
    daily_sales = (
        compute_order_values(orders)
        .repartition(num_partitions, *daily_keys)
        .groupBy(*daily_keys)
    )
    daily_sales = daily_sales.agg(
        count("*").alias("orders"),
        total("discount_amount").alias("discount"),
        total("net_revenue").alias("revenue"),
    )
    sales = daily_sales.repartition(num_partitions, "customer_id").join(
        customers.repartition(num_partitions, "customer_id").hint("shuffle_hash"),
        "customer_id",
    )

    def is_first_in_group(group_columns: list[str], sort_columns: list[str]) -> Column:
        group_key = struct("customer_id", *group_columns)
        customer_window = Window.partitionBy("customer_id", "region", "segment")
        return ~group_key.eqNullSafe(
            lag(group_key).over(customer_window.orderBy(*sort_columns))
        )

    month_category = ["month_start", "product_category"]
    category = ["product_category"]
    grouping_levels = {
        0: (month_category, month_category),
        1: (["month_start"], month_category),
        9: ([], month_category),
        8: (category, category),
    }
    first_row_flags = {
        level: is_first_in_group(group_columns, sort_columns)
        for level, (group_columns, sort_columns) in grouping_levels.items()
    }
    sum_exprs = (
        F.sum("orders").alias("orders"),
        total("discount").alias("discount"),
        total("revenue").alias("revenue"),
    )
    base_aggregates = (
        sales.withColumn("month_start", month_start("order_date"))
        .withColumns(
            {f"first_{level}": flag for level, flag in first_row_flags.items()}
        )
        .groupBy("month_start", *DIMENSIONS)
        .agg(
            *sum_exprs,
            *(
                count_if(f"first_{level}").alias(f"buyers_{level}")
                for level in first_row_flags
            ),
        )
    )
    grouping_level = grouping("month_start") * 8 + grouping("product_category")
    buyer_count = coalesce(
        *(
            when(grouping_level == level, F.sum(f"buyers_{level}"))
            for level in first_row_flags
        )
    )
    cube = base_aggregates.cube("month_start", *DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        buyer_count.alias("customers"),
        *sum_exprs,
    )
    return cube.select(
        "rolled_up",
        "month_start",
        *DIMENSIONS,
        "orders",
        "customers",
        "discount",
        "revenue",
    )


def _compute_month_over_month(
    orders: DataFrame, key: str, **measures: Column
) -> DataFrame:
    """Sum each measure per ``key`` and month, with the prior month's sum in a ``previous_`` column.

    Covers the second through the last month of the dataset, for keys with orders in the current or prior month.
    A month without orders sums to 0.
    """
    revenue_orders = orders.filter(is_revenue_order()).withColumn(
        "month_start", month_start("order_date")
    )
    monthly_totals = revenue_orders.groupBy(key, "month_start").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    month_offset = col("months_ago")
    sum_exprs = [
        F.sum(when(month_offset == months_ago, col(name)).otherwise(0)).alias(
            prefix + name
        )
        for months_ago, prefix in enumerate(("", "previous_"))
        for name in measures
    ]
    month_over_month = (
        monthly_totals.withColumn("months_ago", explode(array(lit(0), lit(1))))
        .groupBy(key, add_months("month_start", month_offset).alias("month_start"))
        .agg(*sum_exprs)
    )
    month_range = revenue_orders.select(
        struct(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    ).scalar()
    return month_over_month.filter(
        (col("month_start") > month_range["first"])
        & (col("month_start") <= month_range["last"])
    )


def compute_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Decompose each category's monthly revenue change into volume, price and discount effects that sum to it exactly.

    The volume effect values the change in units at the previous month's price. If a category sold no units in the
    previous month, its entire gross change is attributed to volume.
    """
    month_over_month = _compute_month_over_month(
        orders,
        "product_category",
        units=col("quantity"),
        gross=col("order_amount"),
        discount=col("discount_amount"),
    )
    gross_change = expr("gross - previous_gross")
    discount_effect = expr("previous_discount - discount")
    volume_effect = rounded_ratio(
        expr("units - previous_units") * to_money(col("previous_gross")),
        col("previous_units"),
    )
    return month_over_month.withColumn(
        "volume_effect", to_money(coalesce(volume_effect, gross_change))
    ).select(
        "month_start",
        "product_category",
        to_money(gross_change + discount_effect).alias("revenue_change"),
        "volume_effect",
        to_money(gross_change - col("volume_effect")).alias("price_effect"),
        to_money(discount_effect).alias("discount_effect"),
    )


def top_customer_movers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the customers with each month's largest revenue gains and losses, including churned customers.

    Spark applies the rank limit in each task before the shuffle, so no task receives all of a month's customers.
    """
    changes = (
        _compute_month_over_month(orders, "customer_id", revenue=net_amount())
        .withColumn("revenue_change", to_money(expr("revenue - previous_revenue")))
        .filter("revenue_change != 0")
        .withColumn(
            "direction", when(col("revenue_change") > 0, "gain").otherwise("loss")
        )
    )
    rank_window = Window.partitionBy("month_start", "direction").orderBy(
        F.abs("revenue_change").desc(), "customer_id"
    )
    return changes.select(
        "month_start",
        "direction",
        row_number().over(rank_window).alias("mover_rank"),
        "customer_id",
        to_money(col("revenue")).alias("revenue"),
        to_money(col("previous_revenue")).alias("previous_revenue"),
        "revenue_change",
    ).filter(col("mover_rank") <= top_n)


def compute_signup_cohort_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute active customers, orders and revenue per signup cohort and order month, along with the cohort size."""
    cohorts = customers.select(
        "customer_id", month_start("signup_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    cohort_activity = (
        orders.filter(is_revenue_order())
        .groupBy("customer_id", month_start("order_date").alias("month_start"))
        .agg(count("*").alias("orders"), total(net_amount()).alias("revenue"))
        .join(cohorts, "customer_id")
        .groupBy("cohort_month", "month_start")
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
    )
    return cohort_activity.join(
        broadcast_calendar(cohort_sizes), "cohort_month"
    ).select(
        "cohort_month",
        "month_start",
        months_between("month_start", "cohort_month")
        .cast("int")
        .alias("months_since_signup"),
        "cohort_size",
        "active_customers",
        "orders",
        "revenue",
    )
