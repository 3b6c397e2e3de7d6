"""Streaming data quality checks for incoming orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from reckonry.model import ORDERS
from reckonry.operators.quality import build_order_alerts
from reckonry.operators.staging import stage
from reckonry.runtime.scratch import materialize
from reckonry.runtime.session import configured
from reckonry.sources.store import Store
from reckonry.streaming.runner import (
    StreamOptions,
    start_store_stream,
    start_aggregate_stream,
    read_file_stream,
)

ALERTS = "order_alerts"
DUPLICATES = "duplicate_orders"

# Per-order state grows too large for the heap. RocksDB keeps it on disk and checkpoints only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_quality_alerts(
    feed: str, customers: DataFrame, store: Store, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that appends an alert for each order with an unknown status, negative value or unknown customer."""
    customer_ids_df = materialize(customers.select("customer_id").distinct())
    orders_df = stage(
        read_file_stream(store.spark, feed, ORDERS.raw_schema, pace), ORDERS
    ).select(
        "line_id",
        "delivery_date",
        "order_id",
        "customer_id",
        "order_amount",
        "discount_amount",
        "status",
    )
    return start_store_stream(
        orders_df,
        store,
        lambda draft, df: draft.append(ALERTS, build_order_alerts(df, customer_ids_df)),
        pace,
    )


def start_duplicate_orders(
    feed: str, store: Store, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that tracks duplicate order IDs, regardless of the time between deliveries."""
    order_counts_df = (
        read_file_stream(store.spark, feed, ORDERS.raw_schema, pace)
        .filter("order_id != ''")
        .groupBy("order_id")
        .agg(
            count("*").alias("copies"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
    )
    with configured(store.spark, _ROCKSDB_STATE_SETTINGS):
        return start_aggregate_stream(
            order_counts_df.filter("copies > 1"),
            store,
            DUPLICATES,
            ["order_id"],
            "copies",
            pace,
        )
