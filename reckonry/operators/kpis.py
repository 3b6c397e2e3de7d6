"""Daily order count, net revenue and payment success rate.

There are two definitions. ``daily_kpis`` counts each order once and is the one to use for revenue.
``compute_daily_kpis_by_attempt`` counts an order once per payment attempt; the ledger's exports and the investigation
use it. ``compare_kpi_definitions`` shows the two side by side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from reckonry.functions.measures import (
    is_revenue_order,
    is_success,
    to_money,
    net_amount,
    percent,
    sum_or_zero,
    total,
    sum_money_or_zero,
)
from reckonry.operators.joins import lookup_join


def compute_order_values(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue, with their ``net_revenue``."""
    return orders.filter(is_revenue_order()).withColumn(
        "net_revenue", to_money(net_amount())
    )


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order id, so that joining them to orders causes no fan-out."""
    success = is_success()
    paid_date = when(success, col("payment_date"))
    return payments.groupBy("order_id").agg(
        bool_or(success).alias("paid_success"),
        count("*").alias("attempts"),
        count_if(success).alias("successes"),
        sum_money_or_zero(when(success, col("payment_amount"))).alias("amount_paid"),
        F.min(paid_date).alias("first_paid_date"),
        F.max(paid_date).alias("last_paid_date"),
    )


def compute_order_payment_outcome(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Extend ``compute_order_values`` with ``paid_success``: whether any payment for the order succeeded."""
    outcomes = aggregate_payments_by_order(payments).select("order_id", "paid_success")
    joined = lookup_join(compute_order_values(orders), outcomes, "order_id", "left")
    return joined.fillna(False, ["paid_success"])


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Compute ``order_count`` and ``net_revenue`` for each day with non-cancelled orders."""
    return (
        orders.filter(is_revenue_order())
        .groupBy("order_date")
        .agg(count("*").alias("order_count"), total(net_amount()).alias("net_revenue"))
    )


def daily_kpis(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the ``compute_daily_revenue`` metrics plus the percentage of each day's orders paid on any date."""
    return (
        compute_order_payment_outcome(orders, payments)
        .groupBy("order_date")
        .agg(
            count("*").alias("order_count"),
            total("net_revenue").alias("net_revenue"),
            percent(count_if("paid_success"), count("*")).alias("payment_success_rate"),
        )
    )


def summarize_kpis(kpis: DataFrame) -> DataFrame:
    """Return a single row with the number of ``days`` and their total ``revenue``."""
    return kpis.agg(count("*").alias("days"), total("net_revenue").alias("revenue"))


def compare_kpi_definitions(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute both KPI definitions, and the revenue added by retries, for every day with orders of any status.

    The per-attempt definition weights each order by its payment count, with a minimum of one. Payments are
    pre-aggregated, so an order with a million retries is still a single row in the join.
    """
    payment_counts = aggregate_payments_by_order(payments).select(
        "order_id", "attempts", "successes"
    )
    enriched_orders = orders.withColumns(
        {"is_live": is_revenue_order(), "net": net_amount()}
    )
    is_revenue = col("is_live")
    net = col("net")
    weight = coalesce("attempts", lit(1))
    daily_kpis = (
        lookup_join(enriched_orders, payment_counts, "order_id", "left")
        .groupBy("order_date")
        .agg(
            count_if(is_revenue).alias("order_count"),
            sum_money_or_zero(when(is_revenue, net)).alias("order_revenue"),
            percent(
                count_if(is_revenue & (col("successes") > 0)), count_if(is_revenue)
            ).alias("order_rate"),
            sum_or_zero(when(is_revenue, weight)).alias("attempt_count"),
            sum_money_or_zero(when(is_revenue, net * weight)).alias("attempt_revenue"),
            percent(sum_or_zero("successes"), F.sum(weight)).alias("attempt_rate"),
        )
    )
    return daily_kpis.withColumn(
        "revenue_gap", to_money(expr("attempt_revenue - order_revenue"))
    )


def compute_daily_kpis_by_attempt(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute daily KPIs that count an order once per payment attempt, in both the order count and the revenue.

    The rate is the share of attempts that succeeded, including those of cancelled orders. An order with no
    payments counts as one failed attempt.
    """
    return compare_kpi_definitions(orders, payments).selectExpr(
        "order_date",
        "attempt_count AS order_count",
        "attempt_revenue AS net_revenue",
        "attempt_rate AS payment_success_rate",
    )
