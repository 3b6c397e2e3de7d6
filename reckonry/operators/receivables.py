"""Accounts receivable: billed versus collected amounts per order, per customer and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    expr,
    last_day,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from reckonry.functions.dates import month_start
from reckonry.functions.measures import (
    is_revenue_order,
    is_success,
    to_money,
    money_or_zero,
    net_amount,
    sum_or_zero,
    total,
)
from reckonry.operators.joins import lookup_join
from reckonry.operators.kpis import compute_order_values, aggregate_payments_by_order
from reckonry.operators.ordering import with_previous_values, with_running_total
from reckonry.operators.revenue import join_sales_to_customers
from reckonry.runtime.scratch import materialize

# Maximum age in days for each aging bucket of open orders; older orders fall into ``over_90``.
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}


def compute_order_settlement(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order against the sum of its successful payments. Cancelled orders have no amount due."""
    due = to_money(when(is_revenue_order(), net_amount()).otherwise(0))
    paid = money_or_zero("amount_paid")
    settlement = (
        when(due == paid, "settled")
        .when(due < paid, "overpaid")
        .when(paid == 0, "unpaid")
        .otherwise("underpaid")
    )
    return orders.join(
        aggregate_payments_by_order(payments), "order_id", "left"
    ).select(
        "order_id",
        due.alias("amount_due"),
        paid.alias("amount_paid"),
        to_money(due - paid).alias("balance"),
        coalesce("attempts", lit(0)).alias("attempts"),
        settlement.alias("settlement"),
        "last_paid_date",
    )


def receivables_aging(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute open orders and balances by aging bucket at each month end. Overpayments do not offset other orders.

    An order's balance changes only in months with a payment. Each interval of constant balance is one row, and
    identical intervals are aggregated before being exploded into month ends, which avoids a row per order per
    month.
    """
    billed = compute_order_values(orders).select(
        "order_id",
        month_start("order_date").alias("month"),
        col("net_revenue").alias("change"),
        "order_date",
    )
    collected = (
        payments.filter(is_success())
        .groupBy("order_id", month_start("payment_date").alias("month"))
        .agg((-total("payment_amount")).alias("change"))
    )
    order_window = Window.partitionBy("order_id").orderBy("month")
    balance_intervals = (
        billed.unionByName(collected, allowMissingColumns=True)
        .select(
            F.max("order_date").over(order_window).alias("order_date"),
            col("month").alias("first_month"),
            add_months(lead("month").over(order_window), -1).alias("last_month"),
            F.sum("change").over(order_window).alias("owed"),
        )
        .filter("order_date IS NOT NULL AND owed > 0")
        .groupBy("order_date", "first_month", "last_month")
        .agg(count("*").alias("orders"), total("owed").alias("owed"))
    )
    final_month = orders.select(month_start(F.max("order_date"))).scalar()
    month_ends = (
        balance_intervals.withColumn("last_month", least("last_month", final_month))
        .filter("first_month <= last_month")
        .withColumn(
            "month",
            explode(expr("sequence(first_month, last_month, INTERVAL 1 MONTH)")),
        )
        .withColumn("as_of_date", last_day("month"))
    )
    age = datediff("as_of_date", "order_date")
    bucket = coalesce(
        *(when(age <= max_age, name) for name, max_age in AGE_BUCKETS.items()),
        lit("over_90")
    )
    return month_ends.groupBy("as_of_date", bucket.alias("age_bucket")).agg(
        F.sum("orders").alias("open_orders"), total("owed").alias("open_amount")
    )


def build_customer_statements(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """List each customer's orders and successful payments with a running balance. Orders sort first within a day."""
    debits = compute_order_values(orders).selectExpr(
        "'order' AS entry_type",
        "order_id AS entry_id",
        "customer_id",
        "order_date AS entry_date",
        "net_revenue AS amount",
    )
    credits = lookup_join(
        payments.filter(is_success()),
        orders.select("order_id", "customer_id"),
        "order_id",
    ).selectExpr(
        "'payment' AS entry_type",
        "payment_id AS entry_id",
        "customer_id",
        "payment_date AS entry_date",
        "-payment_amount AS amount",
    )
    entries = debits.unionByName(materialize(credits))
    sort_cols = ["entry_date", "entry_type", "entry_id"]
    statements = with_running_total(
        entries, ["customer_id"], sort_cols, "amount", "balance"
    )
    return statements.withColumn("balance", to_money(col("balance")))


def find_duplicate_charges(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Find successful payments that repeat an earlier amount on the same order and leave it overpaid.

    Equal instalments within the order's net amount are not duplicates. Only charges on overpaid orders are sorted.
    """
    charges = payments.filter(is_success() & (col("payment_amount") > 0)).select(
        "payment_id", "order_id", "payment_date", "payment_amount"
    )
    overpaid = (
        charges.groupBy("order_id")
        .agg(count("*").alias("charges"), total("payment_amount").alias("charged"))
        .filter("charges > 1")
        .join(orders.select("order_id", net_amount().alias("net")), "order_id")
        .filter("charged > net")
        .select("order_id", "net")
    )
    sort_cols = ["payment_date", "payment_id"]
    candidates = materialize(lookup_join(charges, materialize(overpaid), "order_id"))
    with_totals = materialize(
        with_running_total(
            candidates, ["order_id"], sort_cols, "payment_amount", "charged"
        )
    )
    with_previous = with_previous_values(
        with_totals, ["order_id", "payment_amount"], sort_cols, sort_cols, "previous"
    )
    return with_previous.filter("previous IS NOT NULL AND charged > net").selectExpr(
        "payment_id",
        "order_id",
        "payment_amount",
        "previous.payment_id AS previous_payment_id",
        "datediff(payment_date, previous.payment_date) AS days_apart",
    )


def compute_collection_times(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize the days from order to first successful payment, per month and segment.

    Percentiles are exact. They are computed from a histogram of whole days, so no task holds all of a group's orders.
    """
    histogram = (
        join_sales_to_customers(orders, customers)
        .join(aggregate_payments_by_order(payments), "order_id", "left")
        .groupBy(
            month_start("order_date").alias("month_start"),
            "segment",
            datediff("first_paid_date", "order_date").alias("wait"),
        )
        .agg(count("*").alias("orders"), count("first_paid_date").alias("paid"))
    )
    window = Window.partitionBy("month_start", "segment")
    cumulative = histogram.withColumns(
        {
            "paid_by_then": F.sum("paid").over(window.orderBy("wait")),
            "paid_ever": F.sum("paid").over(window),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(
            when(col("paid_by_then") * 100 >= col("paid_ever") * pct, col("wait"))
        )

    return cumulative.groupBy("month_start", "segment").agg(
        F.sum("orders").alias("orders"),
        sum_or_zero("paid").alias("paid_orders"),
        try_divide(F.sum(expr("wait * paid")), F.sum("paid")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
