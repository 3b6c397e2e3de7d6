"""Queries that run the streaming jobs on a replay of the dataset.

Rows are replayed in batches. The job stops after each batch and restarts from its checkpoint. Each query
returns the job's output table once all batches have been processed.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reckonry.model import CUSTOMERS, ORDERS, PAYMENTS
from reckonry.queries.rehearsal import create_empty_store
from reckonry.runtime.scratch import temporary_folder
from reckonry.sources.dataset import Dataset
from reckonry.sources.replay import replay_in_batches
from reckonry.sources.store import Version
from reckonry.streaming import kpis, orders, payments, reconciliation
from reckonry.streaming.runner import read_current


def _replay_stream(
    spark: SparkSession,
    start: Callable[..., StreamingQuery],
    *inputs: tuple[DataFrame, str],
) -> Version:
    """Replay ``(DataFrame, arrival date column)`` inputs through ``start(*source_dirs, store=...)``."""
    store = create_empty_store(spark)
    with temporary_folder(spark, "feeds") as temp_dir:
        inputs_by_dir = {
            f"{temp_dir}/{index}": stream_input
            for index, stream_input in enumerate(inputs)
        }
        for _ in replay_in_batches(spark, inputs_by_dir):
            start(*inputs_by_dir, store=store).awaitTermination()
    return store.current()


def stream_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts and amounts per day and status, updated incrementally as deliveries arrive."""
    payments_input = Dataset(spark, data_dir).raw(PAYMENTS), "delivery_date"
    return read_current(
        _replay_stream(spark, payments.start_payment_summary, payments_input),
        payments.SUMMARY,
    )


def stream_payment_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment method's success rate over a seven-day sliding window with the daily target."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(payments.start_payment_health, targets=dataset.targets)
    return read_current(
        _replay_stream(spark, start_query, (dataset.payments, "payment_date")),
        payments.HEALTH,
    )


def stream_payment_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw payment stream into the payments table and return the updated table."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(
        payments.start_payment_upserts, opening=dataset.ledger_path(PAYMENTS)
    )
    return read_current(
        _replay_stream(spark, start_query, (dataset.raw(PAYMENTS), "delivery_date")),
        PAYMENTS.name,
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality alerts raised for invalid orders as they arrive."""
    dataset = Dataset(spark, data_dir)
    start_query = partial(
        orders.start_quality_alerts, customers=dataset.staged(CUSTOMERS)
    )
    return _replay_stream(
        spark, start_query, (dataset.raw(ORDERS), "delivery_date")
    ).read(orders.ALERTS)


def stream_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs in the stream, regardless of the time between occurrences."""
    orders_input = Dataset(spark, data_dir).raw(ORDERS), "delivery_date"
    return read_current(
        _replay_stream(spark, orders.start_duplicate_orders, orders_input),
        orders.DUPLICATES,
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs incrementally from order and payment streams in which corrections replace earlier rows."""
    dataset = Dataset(spark, data_dir)
    inputs = [(dataset.raw(table), "delivery_date") for table in (ORDERS, PAYMENTS)]
    daily_kpis_df = _replay_stream(spark, kpis.start_daily_kpis, *inputs).read(
        kpis.DAILY_KPIS
    )
    return daily_kpis_df.select(
        "order_date", "order_count", "net_revenue", "payment_success_rate"
    )


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the order and payment streams to find amount mismatches and orders with no payment within 30 days."""
    dataset = Dataset(spark, data_dir)
    inputs = (dataset.orders, "order_date"), (dataset.payments, "payment_date")
    store = _replay_stream(spark, reconciliation.start_reconciliation, *inputs).store
    return reconciliation.close_reconciliation(store).read(reconciliation.ISSUES)
