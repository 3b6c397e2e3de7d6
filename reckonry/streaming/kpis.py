"""Compute daily KPIs from order and payment streams in which corrections supersede earlier rows.

Streaming aggregations do not support retractions, so the store keeps append-only order and payment journals. A
correction appends the new version with sign 1 and the superseded version with sign -1. Each micro-batch updates the
daily counters by the difference between the affected orders' current and previous contributions. The journals are
scanned to compute these deltas but never rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from reckonry.functions.measures import (
    is_revenue_order,
    is_success,
    net_amount,
    percent,
    sum_or_zero,
    sum_money_or_zero,
)
from reckonry.model import ORDERS, PAYMENTS
from reckonry.operators.merging import latest
from reckonry.operators.staging import stage
from reckonry.runtime.session import run_concurrently
from reckonry.sources.store import Draft, Store
from reckonry.streaming.runner import (
    StreamOptions,
    start_store_stream,
    with_materialized_batch,
    read_file_stream,
)

DAILY_KPIS = "daily_kpis"
_ORDER_JOURNAL = "order_journal"
_PAYMENT_JOURNAL = "payment_journal"


def _compute_counter_deltas(
    orders_df: DataFrame, payments_df: DataFrame, multiplier: int = 1
) -> DataFrame:
    """Compute daily counter deltas from order and payment journal entries, scaled by ``multiplier``."""
    success_counts_df = (
        payments_df.filter("succeeded")
        .groupBy("order_id")
        .agg(F.sum("sign").alias("successes"))
    )
    sign = multiplier * col("sign")
    return (
        orders_df.filter("order_date IS NOT NULL")
        .join(success_counts_df, "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.sum(sign).alias("order_count"),
            F.sum(sign * col("net")).alias("net_revenue"),
            sum_or_zero(when(isnotnull("net"), sign)).alias("priced_orders"),
            sum_or_zero(when(col("successes") > 0, sign)).alias("paid_orders"),
        )
    )


def _sum_daily_counters(counters_df: DataFrame) -> DataFrame:
    """Aggregate counters by day, dropping days with no orders. Revenue is null if no order has a parseable amount."""
    daily_df = counters_df.groupBy("order_date").agg(
        F.sum("order_count").alias("order_count"),
        when(F.sum("priced_orders") > 0, sum_money_or_zero("net_revenue")).alias(
            "net_revenue"
        ),
        percent(F.sum("paid_orders"), F.sum("order_count")).alias(
            "payment_success_rate"
        ),
        F.sum("priced_orders").alias("priced_orders"),
        F.sum("paid_orders").alias("paid_orders"),
    )
    return daily_df.filter("order_count > 0")


def _append_to_journal(
    draft: Draft, journal_name: str, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Append the latest row for each new or updated key, plus retractions of superseded rows, and return both."""
    entries_df = latest(incoming_df, [key]).withColumn("sign", lit(1))
    if journal_name in draft.tables:
        existing_df = (
            draft.read(journal_name)
            .filter("sign = 1")
            .join(incoming_df.select(key).distinct(), key, "left_semi")
        )
        new_df, old_df = (
            df.select(key, struct(*incoming_df.columns).alias(name))
            for name, df in (("new", entries_df), ("old", latest(existing_df, [key])))
        )
        changes_df = new_df.join(old_df, key, "left").filter(
            "old IS NULL OR new.line_id > old.line_id"
        )
        entries_df = (
            changes_df.selectExpr("stack(2, new, 1, old, -1) AS (entry, sign)")
            .dropna()
            .select("entry.*", "sign")
        )
    return draft.append(journal_name, entries_df)


def _apply_batch(draft: Draft, batch: DataFrame, _scratch: str) -> None:
    new_orders_df = batch.filter("payment_id IS NULL").select(
        "order_id", "line_id", "order_date", "net"
    )
    new_payments_df = batch.filter("payment_id IS NOT NULL").select(
        "payment_id", "line_id", "order_id", "succeeded"
    )
    existing_journals = [
        draft.read(name)
        for name in (_ORDER_JOURNAL, _PAYMENT_JOURNAL)
        if name in draft.tables
    ]
    orders_df, payments_df = run_concurrently(
        draft.store.spark,
        lambda: _append_to_journal(draft, _ORDER_JOURNAL, new_orders_df, "order_id"),
        lambda: _append_to_journal(
            draft, _PAYMENT_JOURNAL, new_payments_df, "payment_id"
        ),
    )
    if existing_journals:
        # When a payment is reassigned, its retraction carries the previous order ID, so that order is included too.
        affected_ids_df = (
            orders_df.select("order_id")
            .union(payments_df.select("order_id"))
            .distinct()
        )
        old_orders_df, old_payments_df = (
            df.join(affected_ids_df, "order_id", "left_semi")
            for df in existing_journals
        )
        additions_df = _compute_counter_deltas(
            old_orders_df.unionByName(orders_df),
            old_payments_df.unionByName(payments_df),
        )
        retractions_df = _compute_counter_deltas(old_orders_df, old_payments_df, -1)
        counters_df = (
            draft.read(DAILY_KPIS)
            .select(additions_df.columns)
            .union(retractions_df)
            .union(additions_df)
        )
    else:
        counters_df = _compute_counter_deltas(orders_df, payments_df)
    draft.replace(DAILY_KPIS, _sum_daily_counters(counters_df))


def start_daily_kpis(
    order_feed: str,
    payment_feed: str,
    store: Store,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that maintains ``DAILY_KPIS`` from the latest version of each order and payment.

    Rows may arrive out of order, including payments before their orders. Rows with a null primary key are ignored.
    """
    orders_df, payments_df = (
        stage(
            read_file_stream(store.spark, feed, table.raw_schema, pace), table
        ).dropna(subset=table.key)
        for feed, table in ((order_feed, ORDERS), (payment_feed, PAYMENTS))
    )
    revenue_date = when(is_revenue_order(), col("order_date"))
    events_df = orders_df.select(
        "order_id",
        "line_id",
        revenue_date.alias("order_date"),
        net_amount().alias("net"),
    ).unionByName(
        payments_df.select(
            "payment_id", "line_id", "order_id", is_success().alias("succeeded")
        ),
        allowMissingColumns=True,
    )
    return start_store_stream(
        events_df, store, with_materialized_batch(_apply_batch), pace
    )
