"""Data quality checks for staged rows. Each reports issues as ``issue_type`` and ``issue_key``; none drops rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    spark_partition_id,
    when,
)

from reckonry.functions.measures import to_money, sum_money_or_zero
from reckonry.model import ORDER_STATUSES, PAYMENT_STATUSES
from reckonry.operators.calendar import fill_days
from reckonry.operators.joins import lookup_join
from reckonry.operators.keys import find_duplicate_keys, count_key_references
from reckonry.operators.kpis import compute_order_values
from reckonry.runtime.scratch import materialize
from reckonry.runtime.session import get_hot_key_threshold, get_shuffle_partitions


def _as_issues(df: DataFrame, issue_type: str, key: str = "order_id") -> DataFrame:
    return df.select(lit(issue_type).alias("issue_type"), col(key).alias("issue_key"))


def _order_row_rules() -> dict[str, Column]:
    """Return the row-level rules for orders. A null status or amount is not a violation."""
    return {
        "invalid_order_status": ~col("status").isin(*ORDER_STATUSES),
        "negative_order_value": least("order_amount", "discount_amount") < 0,
    }


def _apply_rules(
    orders: DataFrame, rules: dict[str, Column], *extra_cols: str
) -> DataFrame:
    """Evaluate all rules in a single pass and return one row per order row and violated rule."""
    flags = orders.select(
        *extra_cols,
        col("order_id").alias("issue_key"),
        *(rule.alias(name) for name, rule in rules.items()),
    )
    results = flags.unpivot(
        [*extra_cols, "issue_key"], list(rules), "issue_type", "is_broken"
    )
    return results.filter("is_broken").select("issue_type", "issue_key", *extra_cols)


def duplicate_order(orders: DataFrame) -> DataFrame:
    """Return one issue per duplicated order id."""
    return _as_issues(find_duplicate_keys(orders, "order_id"), "duplicate_order")


def check_orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one issue per order row whose customer is null or unknown."""
    customer_ids = customers.select("customer_id").distinct()
    return _as_issues(
        lookup_join(orders, customer_ids, "customer_id", "left_anti"),
        "order_without_customer",
    )


def order_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one issue per order row with no payment of any status, including cancelled orders."""
    payment_order_ids = payments.select("order_id").distinct()
    return _as_issues(
        lookup_join(orders, payment_order_ids, "order_id", "left_anti"),
        "order_without_payment",
    )


def invalid_order_status(orders: DataFrame) -> DataFrame:
    """Return one issue per order row with an unknown status."""
    return _as_issues(
        orders.filter(_order_row_rules()["invalid_order_status"]),
        "invalid_order_status",
    )


def negative_order_value(orders: DataFrame) -> DataFrame:
    """Return one issue per order row with a negative amount or discount."""
    return _as_issues(
        orders.filter(_order_row_rules()["negative_order_value"]),
        "negative_order_value",
    )


def check_payment_status(payments: DataFrame) -> DataFrame:
    """Return one issue per payment row with an unknown status, keyed by payment id."""
    invalid_payments = payments.filter(~col("payment_status").isin(*PAYMENT_STATUSES))
    return _as_issues(invalid_payments, "invalid_payment_status", "payment_id")


def _explode_issues(issues: DataFrame) -> DataFrame:
    """Explode each issue into ``times`` rows. Large counts are chunked and repartitioned first to avoid skew."""
    spark = issues.sparkSession
    chunk_size = get_hot_key_threshold(spark)
    return (
        issues.filter("times > 0")
        .withColumn("skipped", explode(expr(f"sequence(0, times - 1, {chunk_size})")))
        .withColumn("source", spark_partition_id())
        .repartition(get_shuffle_partitions(spark), "source", "skipped")
        .selectExpr(
            "issue_type",
            f"explode(array_repeat(issue_key, int(least(times - skipped, {chunk_size})))) AS issue_key",
        )
    )


def _check_order_ids(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Check ``duplicate_order`` and ``order_without_payment`` in one shuffle, since both depend only on the id."""
    counts = count_key_references(orders, "order_id", payments).selectExpr(
        "order_id AS issue_key",
        "bigint(count > 1) AS duplicate_order",
        "if(order_id IS NULL OR NOT is_known, count, 0) AS order_without_payment",
    )
    return _explode_issues(counts.unpivot("issue_key", None, "issue_type", "times"))


def quality_issues(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the issues from all six rules. Duplicates are kept because each represents one failing input row."""
    issue_dfs = [
        _apply_rules(orders, _order_row_rules()),
        check_payment_status(payments),
        _check_order_ids(orders, payments),
        check_orders_without_customer(orders, customers),
    ]
    return reduce(DataFrame.unionByName, issue_dfs)


def build_order_alerts(orders: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Return the issues detectable as soon as an order row arrives. ``customer_ids`` must be distinct."""
    customer_lookup = customer_ids.select(
        "customer_id", lit(True).alias("has_customer")
    )
    rules = _order_row_rules() | {
        "order_without_customer": col("has_customer").isNull()
    }
    alerts = _apply_rules(
        lookup_join(orders, customer_lookup, "customer_id", "left"),
        rules,
        "line_id",
        "delivery_date",
    )
    return alerts.select("line_id", "issue_type", "issue_key", "delivery_date")


def compute_duplicate_impact(orders: DataFrame) -> DataFrame:
    """Compute how much of each day's order count and revenue comes from superseded duplicate order rows."""
    duplicate_orders = materialize(
        orders.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.max("line_id").alias("last_line"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_superseded = expr("line_id < last_line")
    daily_totals = (
        lookup_join(compute_order_values(orders), duplicate_orders, "order_id", "left")
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            sum_money_or_zero("net_revenue").alias("net_revenue"),
            count_if(is_superseded).alias("surplus_orders"),
            sum_money_or_zero(when(is_superseded, col("net_revenue"))).alias(
                "surplus_revenue"
            ),
        )
    )
    return daily_totals.withColumn(
        "corrected_revenue", to_money(expr("net_revenue - surplus_revenue"))
    )


def missing_dates(orders: DataFrame) -> DataFrame:
    """Return the dates between the first and last order that have no orders of any status."""
    daily_counts = fill_days(orders.groupBy("order_date").count(), "order_date")
    return daily_counts.filter("count IS NULL").select("order_date")
