"""Track how corrections change order fields, daily revenue, issues and customer attributes over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from reckonry.functions.dates import date_literal, month_start
from reckonry.functions.measures import (
    is_revenue_order,
    to_money,
    money_or_zero,
    net_amount,
    total,
)
from reckonry.model import ORDERS
from reckonry.operators.calendar import broadcast_calendar
from reckonry.operators.constraints import sound_rows
from reckonry.operators.issues import MISMATCH, UNPAID
from reckonry.operators.joins import lookup_join, sift
from reckonry.operators.keys import find_duplicate_keys
from reckonry.operators.merging import latest
from reckonry.operators.ordering import with_previous_values
from reckonry.runtime.scratch import materialize


def order_change_log(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Return one row per field changed by a correction, with the old and new values as strings.

    An order's versions are its stored row, if any, followed by its valid raw rows in arrival order. Most orders
    have only one version, so those with several are found from the ids alone, and only their rows are parsed
    and sorted.
    """
    tracked_cols = ORDERS.columns[1:]
    order_ids = raw.select("order_id").union(stored.select("order_id"))
    corrected_ids = materialize(
        find_duplicate_keys(order_ids, "order_id").select("order_id")
    )
    corrections = sound_rows(
        lookup_join(raw, corrected_ids, "order_id", "left_semi"), ORDERS
    )
    originals = stored.join(corrected_ids, "order_id", "left_semi")
    versions = materialize(corrections.unionByName(originals, allowMissingColumns=True))
    versions_with_previous = with_previous_values(
        versions, ["order_id"], ["line_id"], tracked_cols, "previous"
    )
    change_structs = [
        struct(
            lit(name).alias("column_name"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in tracked_cols
    ]
    return (
        versions_with_previous.filter(col("previous") != struct(*tracked_cols))
        .select("line_id", "order_id", "delivery_date", inline(array(*change_structs)))
        .filter("old_value != new_value")
        .select(
            "line_id",
            "column_name",
            "order_id",
            "delivery_date",
            "old_value",
            "new_value",
        )
    )


def revenue_restatements(
    stored: DataFrame, daily_revenue: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return order count and revenue before and after each delivery of ``corrections``, for the days it changes.

    ``daily_revenue`` is the output of ``compute_daily_revenue`` for the ``stored`` orders. Each new order version
    retracts the previous one and adds its own values, so all deliveries are processed incrementally in one pass
    without re-aggregating any day.
    """
    contribution = when(
        is_revenue_order(), struct("order_date", net_amount().alias("net"))
    ).alias("effect")
    latest_per_delivery = latest(
        corrections.select("order_id", "delivery_date", "line_id", contribution),
        ["order_id", "delivery_date"],
    )
    order_window = Window.partitionBy("order_id").orderBy("delivery_date")
    previous_contribution = when(
        row_number().over(order_window) == 1, col("stored_effect")
    ).otherwise(lag("effect").over(order_window))
    deltas = (
        latest_per_delivery.join(
            stored.select("order_id", contribution).toDF("order_id", "stored_effect"),
            "order_id",
            "left",
        )
        .withColumn("replaced", previous_contribution)
        .selectExpr(
            "delivery_date", "stack(2, 1, effect, -1, replaced) AS (sign, version)"
        )
        .filter("version IS NOT NULL")
        .groupBy("delivery_date", "version.order_date")
        .agg(
            F.sum("sign").alias("order_change"),
            total(expr("sign * version.net")).alias("revenue_change"),
        )
        .filter("order_change != 0 OR revenue_change != 0")
    )
    cumulative_window = Window.partitionBy("order_date").orderBy("delivery_date")
    orders_after = coalesce("order_count", lit(0)) + F.sum("order_change").over(
        cumulative_window
    )
    revenue_after = money_or_zero("net_revenue") + F.sum("revenue_change").over(
        cumulative_window
    )
    return deltas.join(broadcast_calendar(daily_revenue), "order_date", "left").select(
        "delivery_date",
        "order_date",
        (orders_after - col("order_change")).alias("orders_before"),
        orders_after.alias("orders_after"),
        to_money(revenue_after - col("revenue_change")).alias("revenue_before"),
        to_money(revenue_after).alias("revenue_after"),
    )


def _build_validity_intervals(
    stored: DataFrame, corrections: DataFrame, key: str
) -> DataFrame:
    """Return one version per key and delivery, valid from that delivery (``since``) to the next version (``until``).

    Most keys have one version. Those with several are found from the keys alone, and only their rows are shuffled.
    """

    def with_valid_from(df: DataFrame) -> DataFrame:
        return df.select(
            *stored.columns,
            coalesce("delivery_date", date_literal(date.min)).alias("since"),
        )

    versions = stored.withColumn("is_stored", lit(True)).unionByName(
        corrections, allowMissingColumns=True
    )
    versions = materialize(versions, compression="zstd")
    multi_version_df, single_version_df = sift(
        versions, materialize(find_duplicate_keys(versions, key).select(key))
    )
    latest_per_delivery = latest(
        multi_version_df.filter("is_stored IS NULL"), [key, "delivery_date"]
    )
    valid_to = lead("since").over(Window.partitionBy(key).orderBy("since"))
    intervals = materialize(
        with_valid_from(
            latest_per_delivery.union(multi_version_df.filter("is_stored"))
        ).withColumn("until", valid_to)
    )
    return intervals.unionByName(
        with_valid_from(single_version_df), allowMissingColumns=True
    )


def issue_lifecycle(
    orders: DataFrame,
    payments: DataFrame,
    order_corrections: DataFrame,
    payment_corrections: DataFrame,
) -> DataFrame:
    """Return one row per interval in which an issue was open, with the deliveries that opened and cleared it.

    ``opened_by`` is null for issues already in the stored ledger, and ``cleared_by`` is null for those still open.

    To avoid rebuilding the ledger per delivery, each version contributes a weight over its validity interval, and
    an issue is open while its weights sum to more than zero. For unpaid orders, the order contributes 1 and each of
    its payments -1. For mismatches, a payment contributes 1 while it differs from its order's net amount.
    """

    def build_intervals(
        stored: DataFrame, corrections: DataFrame, key: str, *cols: Column | str
    ) -> DataFrame:
        return _build_validity_intervals(
            stored.select(key, *cols),
            corrections.select(key, *cols, "line_id", "delivery_date"),
            key,
        )

    order_versions = build_intervals(
        orders, order_corrections, "order_id", net_amount().alias("net")
    )
    payment_versions = build_intervals(
        payments, payment_corrections, "payment_id", "order_id", "payment_amount"
    )
    overlap_start = greatest("since", "due_since")
    overlap_end = least("until", "due_until")
    mismatches = lookup_join(
        payment_versions,
        order_versions.withColumnsRenamed({"since": "due_since", "until": "due_until"}),
        "order_id",
        where=expr("payment_amount != net")
        & (overlap_end.isNull() | (overlap_start < overlap_end)),
    )
    weights = (
        order_versions.selectExpr(
            f"'{UNPAID}' AS issue_type",
            "order_id AS issue_key",
            "since",
            "until",
            "1 AS weight",
        )
        .union(
            payment_versions.selectExpr(
                f"'{UNPAID}'", "order_id", "since", "until", "-1"
            )
        )
        .union(
            mismatches.select(
                lit(MISMATCH), "payment_id", overlap_start, overlap_end, lit(1)
            )
        )
    )
    issue_window = Window.partitionBy("issue_type", "issue_key").orderBy("delivery")
    transitions = (
        weights.selectExpr(
            "issue_type",
            "issue_key",
            "stack(2, since, weight, until, -weight) AS (delivery, change)",
        )
        .filter("delivery IS NOT NULL")
        .groupBy("issue_type", "issue_key", "delivery")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .withColumn("weight", F.sum("change").over(issue_window))
        .filter("(weight > 0) != (weight - change > 0)")
        .withColumn("cleared_by", lead("delivery").over(issue_window))
    )
    opened_by = nullif("delivery", date_literal(date.min)).alias("opened_by")
    return transitions.filter("weight > 0").select(
        "issue_type", "issue_key", opened_by, "cleared_by"
    )


def customer_history(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each staged customer's region and segment, with one row per version.

    Only a customer's last row in each delivery is used, which also bounds the window by the number of deliveries.
    """
    tracked_cols = ["region", "segment"]
    complete_df = customers.dropna(subset=["customer_id", *tracked_cols])
    latest_per_delivery = latest(
        complete_df.select("customer_id", "delivery_date", "line_id", *tracked_cols),
        ["customer_id", "delivery_date"],
    )
    customer_window = Window.partitionBy("customer_id").orderBy("delivery_date")
    attributes = struct(*tracked_cols)
    flagged_df = latest_per_delivery.withColumn(
        "is_repeat", attributes.eqNullSafe(lag(attributes).over(customer_window))
    )
    return flagged_df.filter("NOT is_repeat").select(
        "customer_id",
        row_number().over(customer_window).alias("version_no"),
        *tracked_cols,
        col("delivery_date").alias("valid_from"),
        lead("delivery_date").over(customer_window).alias("valid_to"),
    )


def regional_revenue_as_delivered(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly revenue from each staged order's latest version, by customer region as of its delivery."""
    customer_window = Window.partitionBy("customer_id").orderBy("known_from")
    region_history = (
        customers.groupBy("customer_id", col("delivery_date").alias("known_from"))
        .agg(F.max(struct("line_id", "region")).alias("last_row"))
        .select(
            "customer_id",
            "known_from",
            lead("known_from").over(customer_window).alias("known_until"),
            F.max("last_row").over(customer_window)["region"].alias("region"),
        )
    )
    order_versions = orders.dropna(subset="order_id").select(
        "line_id",
        "order_id",
        "customer_id",
        "delivery_date",
        when(is_revenue_order(), month_start("order_date")).alias("month_start"),
        net_amount().alias("net"),
    )
    revenue_orders = materialize(
        latest(order_versions, ["order_id"])
        .dropna(subset="month_start")
        .drop("order_id")
    )
    as_of_condition = expr(
        "known_from <= delivery_date AND (known_until IS NULL OR delivery_date < known_until)"
    )
    return (
        lookup_join(
            revenue_orders, region_history, "customer_id", "left", where=as_of_condition
        )
        .groupBy("month_start", "region")
        .agg(count("*").alias("orders"), total("net").alias("revenue"))
    )
