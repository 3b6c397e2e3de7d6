"""Compare actuals against daily targets."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_sub,
    expr,
    lit,
    min_by,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from reckonry.functions.dates import month_start
from reckonry.functions.measures import (
    is_revenue_order,
    to_money,
    money_or_zero,
    net_amount,
    target_status,
    total,
    sum_money_or_zero,
)
from reckonry.model import FRACTION
from reckonry.operators.calendar import broadcast_calendar, fill_days
from reckonry.operators.kpis import (
    compute_daily_revenue,
    compute_order_payment_outcome,
    aggregate_payments_by_order,
)

# Defaults for derived targets: the multiplier on actual revenue and the payment success rate.
TARGET_FACTOR = Decimal("1.05")
TARGET_RATE = Decimal("0.80")

MIN_CORRELATION_DAYS = 3


def kpi_target_comparison(kpis: DataFrame, targets: DataFrame) -> DataFrame:
    """Join daily KPIs to their targets and add the revenue variance and status.

    A day without a target is ``on_target`` with a null variance, and duplicate targets produce duplicate rows. The
    target rate stays a fraction, while the actual rate is a percentage.
    """
    daily_targets = targets.selectExpr(
        "metric_date AS order_date",
        "target_revenue",
        "target_payment_success_rate",
        "target_order_count",
    )
    variance = to_money(expr("net_revenue - target_revenue"))
    return kpis.join(daily_targets, "order_date", "left").withColumns(
        {"revenue_variance": variance, "revenue_status": target_status(variance)}
    )


def _compute_daily_actuals(orders: DataFrame) -> DataFrame:
    """Like ``compute_daily_revenue``, but keyed by ``metric_date`` and including days with only cancelled orders."""
    is_revenue = is_revenue_order()
    return orders.groupBy(col("order_date").alias("metric_date")).agg(
        count_if(is_revenue).alias("order_count"),
        total(when(is_revenue, net_amount())).alias("net_revenue"),
    )


def derive_targets(
    orders: DataFrame,
    factor: Decimal | Column = TARGET_FACTOR,
    rate: Decimal = TARGET_RATE,
) -> DataFrame:
    """Derive daily targets over the order date range: actual revenue times ``factor``, and the actual order count.

    ``factor`` may be an expression over ``metric_date`` to model seasonality.
    """
    return fill_days(_compute_daily_actuals(orders), "metric_date").select(
        "metric_date",
        money_or_zero(col("net_revenue") * lit(factor)).alias("target_revenue"),
        lit(rate).cast(FRACTION).alias("target_payment_success_rate"),
        coalesce("order_count", lit(0)).alias("target_order_count"),
    )


def find_suspect_targets(
    orders: DataFrame, targets: DataFrame, tolerance: int = 5
) -> DataFrame:
    """Find days with revenue whose target is unreliable, which makes their variance meaningless.

    A target is flagged as ``missing``, ``zero`` or ``implausible``. It is implausible if its implied average order value
    differs from the month's actual average by more than a factor of ``tolerance``, e.g. when entered in the wrong unit.
    """
    month_window = Window.partitionBy(month_start("metric_date"))
    daily_metrics = (
        compute_daily_revenue(orders)
        .withColumnRenamed("order_date", "metric_date")
        .join(broadcast_calendar(targets), "metric_date", "left")
    )
    scaled_target = col("target_revenue") * F.sum("order_count").over(month_window)
    scaled_actual = to_money(F.sum("net_revenue").over(month_window)) * col(
        "target_order_count"
    )
    problem = (
        when(col("target_revenue").isNull(), "missing")
        .when(col("target_revenue") == 0, "zero")
        .when(
            (scaled_target > scaled_actual * tolerance)
            | (scaled_target * tolerance < scaled_actual),
            "implausible",
        )
    )
    classified = daily_metrics.select(
        "metric_date",
        problem.alias("problem"),
        "target_revenue",
        "target_order_count",
        "net_revenue",
    )
    return classified.filter("problem IS NOT NULL AND net_revenue > 0")


def build_daily_evidence(
    orders: DataFrame, payments: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build root-cause analysis metrics for every day with orders or a target.

    Low order counts, cancellations and discounts suggest a business problem. Orders with no successful attempt
    suggest a payment provider problem. Orders with no payment record suggest a data quality problem.
    """
    is_revenue = is_revenue_order()
    measures = {
        "net_revenue": when(is_revenue, net_amount()),
        "cancelled_value": when(~is_revenue, net_amount()),
        "discount_value": when(is_revenue, col("discount_amount")),
        "unsuccessful_value": when(is_revenue & (col("successes") == 0), net_amount()),
        "no_payment_value": when(is_revenue & col("successes").isNull(), net_amount()),
    }
    daily_metrics = (
        orders.join(aggregate_payments_by_order(payments), "order_id", "left")
        .groupBy(col("order_date").alias("metric_date"))
        .agg(
            count_if(is_revenue).alias("order_count"),
            count_if(col("attempts").isNull()).alias("unpaid_orders"),
            F.sum("attempts").alias("attempts"),
            F.max("attempts").alias("most_attempts"),
            *(total(measure).alias(name) for name, measure in measures.items()),
        )
    )
    zero_filled = daily_metrics.join(targets, "metric_date", "full").withColumns(
        {"order_count": coalesce("order_count", lit(0))}
        | {name: money_or_zero(name) for name in measures}
    )
    return zero_filled.withColumns(
        {
            "shortfall": to_money(expr("target_revenue - net_revenue")),
            "order_gap": expr("target_order_count - order_count"),
        }
    )


def shortfall_evidence(
    orders: DataFrame, payments: DataFrame, targets: DataFrame
) -> DataFrame:
    """Filter ``build_daily_evidence`` to days that missed their revenue target, including days without orders."""
    return (
        build_daily_evidence(orders, payments, targets)
        .filter("shortfall > 0")
        .select(
            "metric_date",
            "net_revenue",
            "shortfall",
            "order_gap",
            "cancelled_value",
            "discount_value",
            "unsuccessful_value",
            "no_payment_value",
        )
    )


def find_shortfall_streaks(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Find streaks of consecutive calendar days below the revenue target. A day without a target ends a streak."""
    shortfall_days = (
        targets.join(
            compute_daily_revenue(orders), expr("metric_date = order_date"), "left"
        )
        .selectExpr(
            "metric_date", "target_revenue - coalesce(net_revenue, 0) AS shortfall"
        )
        .filter("shortfall > 0")
    )
    # Gaps and islands: the date minus the row number is constant within a streak, so it serves as the group key.
    streak_key = date_sub(
        "metric_date", row_number().over(Window.orderBy("metric_date"))
    )
    return (
        shortfall_days.withColumn("streak", streak_key)
        .groupBy("streak")
        .agg(
            F.min("metric_date").alias("start_date"),
            F.max("metric_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            sum_money_or_zero("shortfall").alias("total_shortfall"),
            min_by("metric_date", struct(-col("shortfall"), "metric_date")).alias(
                "worst_date"
            ),
        )
        .drop("streak")
    )


def compute_shortfall_payment_correlation(
    orders: DataFrame, payments: DataFrame, targets: DataFrame
) -> DataFrame:
    """Per month, count missed revenue and payment targets and correlate revenue attainment with payment success."""
    daily_metrics = (
        compute_order_payment_outcome(orders, payments)
        .groupBy(col("order_date").alias("metric_date"))
        .agg(
            total("net_revenue").alias("revenue"),
            count("*").alias("orders"),
            count_if("paid_success").alias("paid"),
        )
        .join(targets.filter("target_revenue > 0"), "metric_date")
    )
    # Whole cents are exact as doubles, so days with the same ratio get identical attainment values.
    attainment = expr("double(revenue * 100) / double(target_revenue * 100)")
    paid_rate = expr("paid / orders")
    is_revenue_miss = expr("revenue < target_revenue")
    is_payment_miss = expr("paid < target_payment_success_rate * orders")
    has_variance = (F.min(attainment) < F.max(attainment)) & (
        F.min(paid_rate) < F.max(paid_rate)
    )
    pearson = try_divide(
        covar_pop(attainment, paid_rate), stddev_pop(attainment) * stddev_pop(paid_rate)
    )
    return daily_metrics.groupBy(month_start("metric_date").alias("month_start")).agg(
        count("*").alias("day_count"),
        count_if(is_revenue_miss).alias("revenue_miss_days"),
        count_if(is_payment_miss).alias("payment_miss_days"),
        count_if(is_revenue_miss & is_payment_miss).alias("both_miss_days"),
        when((count("*") >= MIN_CORRELATION_DAYS) & has_variance, pearson).alias(
            "correlation"
        ),
    )


def compute_mtd_target_attainment(orders: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare month-to-date revenue and orders with month-to-date targets for each day in their combined range."""
    daily_metrics = (
        _compute_daily_actuals(orders)
        .join(targets, "metric_date", "full")
        .withColumnRenamed("metric_date", "calendar_date")
    )
    mtd_window = Window.partitionBy(month_start("calendar_date")).orderBy(
        "calendar_date"
    )

    def sum_mtd(column: str) -> Column:
        return coalesce(F.sum(column).over(mtd_window), lit(0))

    mtd_totals = fill_days(daily_metrics, "calendar_date").select(
        "calendar_date",
        to_money(sum_mtd("net_revenue")).alias("revenue_to_date"),
        sum_mtd("order_count").alias("orders_to_date"),
        to_money(sum_mtd("target_revenue")).alias("target_revenue_to_date"),
        sum_mtd("target_order_count").alias("target_orders_to_date"),
    )
    variance = to_money(expr("revenue_to_date - target_revenue_to_date"))
    return mtd_totals.withColumns(
        {
            "variance_to_date": variance,
            "revenue_status": target_status(variance),
            "order_status": target_status(
                expr("orders_to_date - target_orders_to_date")
            ),
        }
    )
