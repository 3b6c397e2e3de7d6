"""Shared streaming utilities: a file source and a sink that applies each micro-batch exactly once.

A micro-batch never rewrites a table that grows with the stream. It appends its changes, and ``read_current`` returns
the latest row for each key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reckonry.operators.merging import latest
from reckonry.runtime.scratch import materialize, temporary_folder
from reckonry.sources.store import Draft, Store, Version

# Applies one micro-batch to a draft. It must evaluate the batch exactly once, which advances the stream's state.
BatchStep = Callable[[Draft, DataFrame], object]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger options. Without an ``interval`` (e.g. ``"1 minute"``), the query processes available data and stops."""

    interval: str | None = None
    max_files: int | None = None


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, oldest first."""
    rate_limit = {"maxFilesPerTrigger": options.max_files} if options.max_files else {}
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def start_store_stream(
    stream: DataFrame,
    store: Store,
    step: BatchStep,
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``store``, which must be dedicated to this stream.

    The batch ID is committed together with the batch's changes, so a batch that Spark replays after a restart is
    not applied twice.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.begin()
        if batch_id > draft.notes.get("last_batch_id", -1):
            step(draft, batch)
            draft.publish(last_batch_id=batch_id)
        else:
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.root}/checkpoint"
    )
    return writer.foreachBatch(commit_batch).trigger(**trigger).start()


def with_materialized_batch(
    step: Callable[[Draft, DataFrame, str], object],
) -> BatchStep:
    """Wrap a step that reads its batch several times, passing it the materialized batch and a scratch directory."""

    def wrapper(draft: Draft, batch: DataFrame) -> None:
        spark = draft.store.spark
        with temporary_folder(spark, "batch") as scratch:
            step(draft, materialize(batch, scratch, spark), scratch)

    return wrapper


def append_changes(
    draft: Draft,
    table_name: str,
    changes: DataFrame,
    keys: list[str],
    sequence_col: str,
) -> None:
    """Upsert by appending. For each key, the row with the highest ``sequence_col`` is current; nulls sort lowest."""
    draft.notes[f"current {table_name}"] = [keys, sequence_col]
    draft.append(table_name, changes)


def read_current(version: Version, table_name: str) -> DataFrame:
    """Read a table, excluding rows superseded by ``append_changes``."""
    if dedup_spec := version.notes.get(f"current {table_name}"):
        keys, sequence_col = dedup_spec
        return latest(version.read(table_name), keys, struct(sequence_col))
    return version.read(table_name)


def compact_store(store: Store) -> Version:
    """Compact each table into one directory of current rows to speed up reads. The stream must be stopped."""
    draft = store.begin()
    for table_name in [
        name for name, table in draft.tables.items() if len(table.paths) > 1
    ]:
        draft.replace(table_name, read_current(draft, table_name).hint("rebalance"))
    return draft.publish()


def start_aggregate_stream(
    aggregate: DataFrame,
    store: Store,
    table_name: str,
    keys: list[str],
    count_col: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that appends a streaming aggregate's updated rows. ``count_col`` must increase on each update."""

    def append_batch(draft: Draft, changes: DataFrame) -> None:
        append_changes(draft, table_name, changes, keys, count_col)

    return start_store_stream(aggregate, store, append_batch, options, "update")
