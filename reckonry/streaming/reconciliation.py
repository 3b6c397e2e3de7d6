"""Reconcile order and payment streams: report amount mismatches immediately, unpaid orders when their window expires.

Both feeds contain typed rows in date order, but either may run ahead of the other. Each has its own watermark, and
pending rows are stored in tables. Unlike stream-stream join state, these tables distribute a skewed order's payments
across many tasks and can be flushed when the feeds end.

A mistyped date must not expire matching windows. A watermark therefore advances to a date only once two recent rows
have reached it, and a payment counts toward it only if it is at most one window ahead of the latest order.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, desc, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from reckonry.functions.measures import net_amount
from reckonry.model import ORDERS, PAYMENTS
from reckonry.operators.issues import MISMATCH, UNPAID
from reckonry.operators.joins import lookup_join
from reckonry.runtime.scratch import materialize
from reckonry.runtime.session import run_concurrently
from reckonry.sources.store import Draft, Store, Version
from reckonry.streaming.runner import (
    StreamOptions,
    start_store_stream,
    with_materialized_batch,
    read_file_stream,
)

ISSUES = "reconciliation_issues"
OPEN_ORDERS = "open_orders"
EARLY_PAYMENTS = "early_payments"
UNMATCHED_PAYMENTS = "unmatched_payments"

_PAYMENT_COLUMNS = ["payment_id", "order_id", "payment_date", "payment_amount"]


def _union_with_pending(
    draft: Draft, table_name: str, new_rows: DataFrame
) -> DataFrame:
    draft.ensure(table_name, new_rows.schema)
    return draft.read(table_name).unionByName(new_rows)


def _build_unpaid_issues(orders: DataFrame) -> DataFrame:
    return orders.filter("NOT is_matched").selectExpr(
        f"'{UNPAID}' AS issue_type", "order_id AS issue_key", "order_date AS issue_date"
    )


def _append_unmatched_payments(draft: Draft, payments: DataFrame, reason: str) -> None:
    draft.append(
        UNMATCHED_PAYMENTS,
        payments.select(*_PAYMENT_COLUMNS, lit(reason).alias("reason")),
    )


def _advance_watermark(draft: Draft, df: DataFrame, date_col: str) -> Column:
    """Advance the watermark to the second-latest date among this batch's dates and the previous batch's maximum."""
    latest_dates = [
        value
        for (value,) in df.select(date_col)
        .dropna()
        .orderBy(desc(date_col))
        .selectExpr(f"string({date_col})")
        .take(2)
    ]
    min_date = date.min.isoformat()
    confirmed_date = sorted(
        [min_date, draft.notes.get(f"highest {date_col}", min_date), *latest_dates]
    )[-2]
    draft.notes[date_col] = max(draft.notes.get(date_col, min_date), confirmed_date)
    if latest_dates:
        draft.notes[f"highest {date_col}"] = latest_dates[0]
    return lit(draft.notes[date_col]).cast("date")


def _reconcile(draft: Draft, batch: DataFrame, scratch: str, wait_days: int) -> None:
    order_watermark = _advance_watermark(draft, batch, "order_date")
    latest_order_date = greatest(
        order_watermark, lit(draft.notes.get("highest order_date")).cast("date")
    )
    plausible_payments = batch.filter(
        datediff("payment_date", latest_order_date) <= wait_days
    )
    payment_watermark = _advance_watermark(draft, plausible_payments, "payment_date")

    new_orders = batch.filter("payment_id IS NULL").selectExpr(
        "order_id", "order_date", "net", "false AS is_matched"
    )
    orders = _union_with_pending(draft, OPEN_ORDERS, new_orders)
    payments = _union_with_pending(
        draft,
        EARLY_PAYMENTS,
        batch.filter("payment_id IS NOT NULL").select(_PAYMENT_COLUMNS),
    )
    in_window = datediff("payment_date", "order_date").between(0, wait_days)
    joined = materialize(
        lookup_join(
            payments, orders.drop("is_matched"), "order_id", "left", where=in_window
        ),
        scratch,
    )

    matched = (
        joined.filter("order_date IS NOT NULL")
        .selectExpr("order_id", "true AS matched_now")
        .distinct()
    )
    orders = materialize(
        orders.join(matched, "order_id", "left")
        .withColumn("is_matched", coalesce("matched_now", "is_matched"))
        .drop("matched_now"),
        scratch,
    )
    is_expired = datediff(payment_watermark, "order_date") > wait_days
    mismatches = joined.filter("payment_amount != net").selectExpr(
        f"'{MISMATCH}' AS issue_type",
        "payment_id AS issue_key",
        "payment_date AS issue_date",
    )
    unmatched = joined.filter("order_date IS NULL")
    may_still_match = col("payment_date") >= order_watermark
    run_concurrently(
        draft.store.spark,
        lambda: draft.append(
            ISSUES,
            mismatches.unionByName(_build_unpaid_issues(orders.filter(is_expired))),
        ),
        lambda: draft.replace(OPEN_ORDERS, orders.filter(~is_expired)),
        lambda: draft.replace(
            EARLY_PAYMENTS, unmatched.filter(may_still_match).select(_PAYMENT_COLUMNS)
        ),
        lambda: _append_unmatched_payments(
            draft,
            unmatched.filter(~may_still_match.eqNullSafe(True)),
            "no order was waiting for it",
        ),
    )


def start_reconciliation(
    order_feed: str,
    payment_feed: str,
    store: Store,
    pace: StreamOptions = StreamOptions(),
    wait_days: int = 30,
) -> StreamingQuery:
    """Start a query that appends each reconciliation issue to ``ISSUES`` exactly once.

    A payment matches its order if it is dated 0 to ``wait_days`` days after it. Payments that match no order, or
    arrive after their order has expired, are written to ``UNMATCHED_PAYMENTS``.
    """
    order_stream = read_file_stream(store.spark, order_feed, ORDERS.schema, pace)
    orders = order_stream.select("order_id", "order_date", net_amount().alias("net"))
    payments = read_file_stream(
        store.spark, payment_feed, PAYMENTS.schema, pace
    ).select(_PAYMENT_COLUMNS)
    combined_stream = orders.unionByName(payments, allowMissingColumns=True)
    return start_store_stream(
        combined_stream,
        store,
        with_materialized_batch(partial(_reconcile, wait_days=wait_days)),
        pace,
    )


def close_reconciliation(store: Store) -> Version:
    """Finalize pending orders and payments once the feeds have ended. Call only after the query has stopped."""
    draft = store.begin()
    if OPEN_ORDERS in draft.tables:
        draft.append(ISSUES, _build_unpaid_issues(draft.read(OPEN_ORDERS)))
        _append_unmatched_payments(
            draft,
            draft.read(EARLY_PAYMENTS),
            "no order came for it before the feeds ended",
        )
        draft.withdraw(OPEN_ORDERS, EARLY_PAYMENTS)
    return draft.publish()
