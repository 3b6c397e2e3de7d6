"""Detect issues in the stored ledger: orders without a payment, payment amount mismatches and inconsistent orders."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from reckonry.functions.dates import in_date_range
from reckonry.functions.measures import (
    is_revenue_order,
    is_success,
    to_money,
    money_or_zero,
    net_amount,
    percent,
    total,
    sum_money_or_zero,
)
from reckonry.operators.joins import lookup_join
from reckonry.operators.kpis import aggregate_payments_by_order
from reckonry.runtime.scratch import materialize

UNPAID = "order_without_payment"
MISMATCH = "payment_amount_mismatch"

ISSUE_COLUMNS = ("issue_type", "issue_date", "entity_type", "issue_key")
# Sort order for displaying issues.
ISSUE_SORT_COLUMNS = ("issue_date", "issue_key", "issue_type")

# Predicates that flag an order as inconsistent with its own fields, its payments or its customer.
INCONSISTENCIES = {
    "completed_but_unpaid": "status = 'completed' AND net_value > 0 AND amount_paid = 0",
    "pending_but_paid": "status = 'pending' AND net_value > 0 AND amount_paid >= net_value",
    "cancelled_but_paid": "status = 'cancelled' AND amount_paid > 0",
    "discount_above_amount": "net_value < 0",
    "paid_before_ordered": "first_paid_date < order_date",
    "ordered_before_signup": "order_date < signup_date",
}

# Takes orders, payments and a scratch folder and returns KPIs and issues, like ``kpis_and_issues``.
type Reconcile = Callable[[DataFrame, DataFrame, str], tuple[DataFrame, DataFrame]]


def _join_orders_to_payments(
    orders: DataFrame, payments: DataFrame, how: str = "right"
) -> DataFrame:
    """Join orders to payments and add a nullable ``issue`` struct. By default, orders without a payment appear once.

    Statuses are ignored and each payment is compared exactly with the order's net amount, so every instalment is a
    mismatch. The issue date is the order date for unpaid orders and the payment date for mismatches.
    """

    def build_issue_struct(issue_type: str, entity: str) -> Column:
        return struct(
            lit(issue_type).alias("issue_type"),
            col(f"{entity}_date").alias("issue_date"),
            lit(entity).alias("entity_type"),
            col(f"{entity}_id").alias("issue_key"),
        )

    # Boolean flags are cheaper to shuffle than the status columns, which Spark prunes when callers don't use them.
    order_facts = orders.select(
        "order_id",
        "order_date",
        "status",
        net_amount().alias("net"),
        is_revenue_order().alias("is_live"),
    )
    payment_attempts = payments.select(
        "payment_id",
        "order_id",
        "payment_date",
        "payment_status",
        "payment_amount",
        is_success().alias("is_success"),
    )
    return lookup_join(payment_attempts, order_facts, "order_id", how).withColumn(
        "issue",
        when(col("payment_id").isNull(), build_issue_struct(UNPAID, "order")).when(
            expr("payment_amount != net"), build_issue_struct(MISMATCH, "payment")
        ),
    )


def build_issue_facts(
    orders: DataFrame,
    payments: DataFrame,
    start: date | None = None,
    end: date | None = None,
    types: Collection[str] | None = None,
) -> DataFrame:
    """Return one row per issue with its order and payment details, optionally filtered by date range or type.

    Without filters, one outer join finds all issues. With filters, each type uses a separate join, so the date
    predicate is pushed down to the table that supplies the issue date and excluded types are optimized away.
    """
    if start is None and end is None and types is None:
        joined_df = _join_orders_to_payments(orders, payments)
    else:
        type_filters = {
            name: lit(types is None or name in types) for name in (UNPAID, MISMATCH)
        }
        filtered_orders = orders.filter(
            in_date_range("order_date", start, end) & type_filters[UNPAID]
        )
        unpaid_orders = filtered_orders.join(
            payments.select("order_id").distinct(), "order_id", "left_anti"
        )
        filtered_payments = payments.filter(
            in_date_range("payment_date", start, end) & type_filters[MISMATCH]
        )
        joined_df = _join_orders_to_payments(
            unpaid_orders, payments.limit(0)
        ).unionByName(_join_orders_to_payments(orders, filtered_payments, "inner"))
    return joined_df.filter("issue IS NOT NULL").select(
        "issue.*",
        to_money(expr("abs(coalesce(payment_amount, 0) - net)")).alias(
            "amount_at_stake"
        ),
        expr("coalesce(payment_amount > net, false) AS is_overpayment"),
        col("status").alias("order_status"),
        "payment_status",
    )


def kpis_and_issues(
    orders: DataFrame, payments: DataFrame, folder: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the results of both ``compute_daily_kpis_by_attempt`` and ``find_dated_issues`` using a single join.

    The join is aggregated to one row per day plus one per issue, and that small table is materialized under ``folder``.
    """
    is_revenue = col("is_live")
    aggregated_df = materialize(
        _join_orders_to_payments(orders, payments)
        .groupBy("order_date", "issue")
        .agg(
            count("*").alias("pairs"),
            count_if(is_revenue).alias("live_pairs"),
            count_if("is_success").alias("successes"),
            total(when(is_revenue, col("net"))).alias("revenue"),
        ),
        folder,
    )
    kpis = aggregated_df.groupBy("order_date").agg(
        F.sum("live_pairs").alias("order_count"),
        sum_money_or_zero("revenue").alias("net_revenue"),
        percent(F.sum("successes"), F.sum("pairs")).alias("payment_success_rate"),
    )
    return kpis, aggregated_df.filter("issue IS NOT NULL").select("issue.*")


def make_cached_reconciler(folder: str) -> Reconcile:
    """Return a memoized ``kpis_and_issues`` so that consecutive job steps with the same inputs reuse one join.

    Results are materialized under ``folder`` so they outlive their step. The input files must not change.
    """
    cached_inputs, cached_result = (), None

    def reconcile(
        orders: DataFrame, payments: DataFrame, _scratch_folder: str
    ) -> tuple[DataFrame, DataFrame]:
        nonlocal cached_inputs, cached_result
        inputs = orders, payments
        if not cached_inputs or not all(
            df.sameSemantics(cached_df)
            for df, cached_df in zip(inputs, cached_inputs, strict=True)
        ):
            cached_inputs, cached_result = inputs, kpis_and_issues(
                orders, payments, folder
            )
        return cached_result

    return reconcile


def find_dated_issues(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each issue's type, date, entity type and key."""
    return build_issue_facts(orders, payments).select(*ISSUE_COLUMNS)


def select_issue_keys(issues: DataFrame) -> DataFrame:
    """Select the issue type and key from the output of ``find_dated_issues``."""
    return issues.select("issue_type", "issue_key")


def find_payment_amount_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payments that differ from their order's net amount, with the signed ``difference``."""
    amounts_due = orders.select("order_id", to_money(net_amount()).alias("amount_due"))
    mismatches = lookup_join(
        payments, amounts_due, "order_id", where=expr("payment_amount != amount_due")
    )
    difference = to_money(expr("payment_amount - amount_due")).alias("difference")
    return mismatches.select(
        "payment_id",
        "order_id",
        "payment_date",
        "payment_amount",
        "amount_due",
        difference,
    )


def issue_counts(issue_facts: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_issue_facts`` into an issue count and amount at stake per day and type."""
    return issue_facts.groupBy("issue_date", "issue_type").agg(
        count("*").alias("issue_count"),
        total("amount_at_stake").alias("amount_at_stake"),
    )


def find_inconsistent_orders(
    orders: DataFrame, payments: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per order and ``inconsistency``. Field rules miss these because each value is valid on its own."""
    id_cols = ["order_id", "order_date", "net_value", "amount_paid"]
    return (
        lookup_join(orders, customers, "customer_id", "left")
        .join(aggregate_payments_by_order(payments), "order_id", "left")
        .withColumns(
            {
                "net_value": to_money(net_amount()),
                "amount_paid": money_or_zero("amount_paid"),
            }
        )
        .select(
            *id_cols,
            *(
                expr(condition).alias(name)
                for name, condition in INCONSISTENCIES.items()
            ),
        )
        .unpivot(id_cols, None, "inconsistency", "applies")
        .filter("applies")
        .drop("applies")
    )
