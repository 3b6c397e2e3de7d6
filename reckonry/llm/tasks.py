"""Shared Spark helpers for the corpus operators: input normalization, Arrow tasks, checkpoints and hot keys."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reckonry.llm.arrays import lengths_to_offsets
from reckonry.operators.joins import sift, build_salt_bucket_counts
from reckonry.runtime.scratch import materialize, materialize_measured
from reckonry.runtime.session import configured, get_shuffle_partitions
from reckonry.runtime.shipping import ship_library

type Columns = Sequence[pa.Array | np.ndarray | Sequence]

# Target batch size. Kept small because intermediate arrays use tens of bytes per byte of text.
_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 1000
_ITEM_BYTES = 24
# Hot key detection samples just enough documents to see each hot key about this many times.
_PROBE_HITS = 50
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def clean_text() -> Column:
    """Return the ``text`` column with nulls coalesced to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def select_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` cast to long, the full cleaned ``text``, and ``extra_cols``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        clean_text().alias("text"),
        *extra_cols,
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(clean_text()).alias("text_hash")


def select_matching_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, per distinct ``(doc_id, text_hash)`` in ``keys_df``."""
    keyed_docs = docs.select(
        struct("*").alias("row"),
        array(col("doc_id").cast("long"), text_hash()).alias("key"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    distinct_keys_df = keys_df.select(
        array("doc_id", "text_hash").alias("key")
    ).distinct()
    return (
        keyed_docs.withColumn("copy", row_number)
        .where("copy = 1")
        .join(distinct_keys_df, "key")
        .select("row.*")
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match ``keys_df`` on all its columns, plus some false positives, without shuffling ``df``.

    This drops most texts ahead of a downstream join. The broadcast bitmap has a fixed size, so the false positive
    rate rises as it fills up.
    """
    return sift(df, keys_df)[0]


def _estimate_row_bytes(column: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes, counting strings, binary values and lists of structs."""
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type) and pa.types.is_struct(column.type.value_type):
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return np.diff(
            lengths_to_offsets(_estimate_row_bytes(column.flatten()) + _ITEM_BYTES)[
                offsets
            ]
        )
    fields = column.flatten() if pa.types.is_struct(column.type) else []
    return sum(map(_estimate_row_bytes, fields), np.zeros(len(column), np.int64))


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input on row boundaries into non-empty batches of about ``_BATCH_BYTES``.

    The batches are copies, not slices, because some of Arrow's string functions misread a slice that has been cast.
    """
    for batch in filter(len, batches):
        row_bytes = sum(map(_estimate_row_bytes, batch.columns))
        boundaries = np.flatnonzero(np.diff(np.cumsum(row_bytes) // _BATCH_BYTES)) + 1
        yield from (
            batch.take(np.arange(start, end))
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )
        pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python for the rest of the session, unless a limit is already set.

    Spark allocates each batch off-heap, and the process retains much of that memory after the task finishes.
    """
    if not spark.conf.get(_ARROW_BATCH_BYTES_KEY, None):
        # Spark includes the row that exceeds the limit, so leave headroom to keep ``rebatch_by_size`` from splitting it off.
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES * 7 // 8)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield each output batch as columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(rebatch_by_size(batches))
        )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch, producing one output batch with the given ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def as_list(column: pa.Array) -> list:
    """Convert to a list several times faster than ``to_pylist``, which wraps every value in an Arrow scalar."""
    dtype = column.type
    has_no_nulls = not column.null_count
    if (
        pa.types.is_string(dtype)
        or pa.types.is_boolean(dtype)
        or (has_no_nulls and pa.types.is_integer(dtype))
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    if has_no_nulls and pa.types.is_list(dtype):
        values = as_list(column.flatten())
        offsets = lengths_to_offsets(column.value_lengths().to_numpy())
        return [values[start:end] for start, end in pairwise(offsets.tolist())]
    if (
        has_no_nulls
        and pa.types.is_struct(dtype)
        and (names := [field.name for field in dtype])
    ):
        return [
            dict(zip(names, row, strict=True))
            for row in zip(*map(as_list, column.flatten()), strict=True)
        ]
    return column.to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*map(as_list, batch.columns), strict=True)


def iter_batches(rows: Iterable[tuple]) -> Iterator[Columns]:
    return (list(zip(*batch, strict=True)) for batch in batched(rows, _BATCH_ROWS))


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values and flatten the results. Use when the work outweighs Python call overhead."""
    return map_partitions(
        df,
        lambda batches: iter_batches(
            output_row for row in iter_rows(batches) for output_row in func(*row)
        ),
        schema,
    )


def checkpoint(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` and clean up its upstream shuffle files, which often hold a copy of the corpus."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, folder)


def checkpoint_with_metrics(
    df: DataFrame, folder: str | None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``checkpoint``, but also return aggregate metrics collected during the write."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_measured(df, folder, **metrics)


def find_hot_keys(
    docs: DataFrame,
    extract_keys: Callable[[DataFrame], DataFrame],
    key: str,
    max_keys: int,
) -> dict[object, int]:
    """Return up to ``max_keys`` hot values of ``key`` in ``extract_keys(docs)``, with counts from a document sample."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_docs = docs.count()
    sample_df = extract_keys(
        docs.sample(min(1.0, _PROBE_HITS * num_partitions / max(num_docs, 1)), seed=0)
    )
    return dict(
        sample_df.groupBy(key)
        .count()
        .where(col("count") >= _PROBE_HITS)
        .orderBy(desc("count"))
        .take(max_keys)
    )


def hot_key_salt(
    docs: DataFrame,
    extract_keys: Callable[[DataFrame], DataFrame],
    key: str,
    salt_by: str,
) -> Column:
    """Return a salt column for ``extract_keys(docs)``: a bucket number where ``key`` is hot, otherwise null.

    A key is hot if it occurs in more documents than an average shuffle partition holds. Sampling detects at most two
    hot keys per partition. The sample affects only how work is distributed, never the result.
    """
    hot_keys = find_hot_keys(
        docs, extract_keys, key, 2 * get_shuffle_partitions(docs.sparkSession)
    )
    num_buckets = build_salt_bucket_counts(
        key, {value: 4 * count / _PROBE_HITS for value, count in hot_keys.items()}
    )
    return (
        lit(None).cast("int")
        if num_buckets is None
        else when(num_buckets > 1, pmod(F.hash(salt_by), num_buckets))
    )
