"""Group the many small records derived from texts by key, packing them into binary values for the shuffle.

A record is a few 64-bit integers: the first is its key and the second its document id. Spark's per-row overhead far
exceeds this payload, so all records from one batch that hash to the same bucket are shuffled as a single value.
"""

from collections.abc import Callable, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from reckonry.llm.arrays import RaggedArray, lengths_to_offsets, mix64
from reckonry.llm.tasks import find_hot_keys, map_batches
from reckonry.runtime.session import get_shuffle_partitions

_BUCKET_RECORDS = 250_000
_MAX_HOT_KEYS = 100_000
_WORD_BYTES = 6


def _pack_buckets(
    records: np.ndarray, hot: np.ndarray, count: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the ids and packed records of the non-empty buckets. Hot keys are salted with the document id."""
    salted_keys = records[0] + records[1] * np.isin(records[0], hot)
    buckets = (mix64(salted_keys.view(np.uint64)) % count).astype(np.int64)
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    packed = RaggedArray(
        records.T.take(buckets.argsort(), axis=0).ravel(),
        lengths_to_offsets(sizes * len(records)),
    )
    return bucket_ids, packed.to_arrow().cast(pa.binary())


def find_shared_key_records(
    docs: DataFrame,
    extract_records: Callable[[pa.RecordBatch], np.ndarray],
    aggregate_by_key: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    column_names: tuple[list[str], list[str]],
    per_word: float,
) -> DataFrame:
    """Return the records whose key is duplicated or hot (``is_hot``), each with the aggregates for its key.

    ``column_names`` holds the record columns and the aggregate columns. ``extract_records`` returns one array row per
    record column, with about ``per_word`` records per word of ``text``. ``aggregate_by_key`` takes those rows sorted by
    key, plus each key's start offset, and returns one row per aggregate column. The bucket count scales with the total
    text size. Up to ``_MAX_HOT_KEYS`` hot keys are salted across buckets, so their aggregates are partial.
    """
    record_cols, agg_cols = column_names
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = max(
        ceil(total_bytes / _WORD_BYTES * per_word / _BUCKET_RECORDS), num_partitions
    )

    def extract_keys(df: DataFrame) -> DataFrame:
        return map_batches(df, lambda batch: extract_records(batch)[:1], "key long")

    hot_keys = np.fromiter(
        find_hot_keys(docs, extract_keys, "key", _MAX_HOT_KEYS), np.int64
    )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        records = np.concatenate(
            [
                RaggedArray.from_arrow(chunk, np.int64).values
                for chunk in bucket["pack"].chunks
            ]
        )
        order = (records := records.reshape(-1, len(record_cols)))[:, 0].argsort()
        sorted_keys = records[order, 0]
        starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
        sizes, is_hot = np.diff(starts, append=len(order)), np.isin(
            sorted_keys[starts], hot_keys, assume_unique=True
        )
        is_selected = is_hot | (sizes > 1)
        selected, sizes = (
            np.ascontiguousarray(records[order[is_selected.repeat(sizes)]].T),
            sizes[is_selected],
        )
        aggregates = (
            *aggregate_by_key(selected, lengths_to_offsets(sizes)[:-1]),
            is_hot[is_selected],
        )
        return pa.table(
            [*selected, *(values.repeat(sizes) for values in aggregates)],
            [*record_cols, *agg_cols, "is_hot"],
        )

    packed_df = map_batches(
        docs,
        lambda batch: _pack_buckets(extract_records(batch), hot_keys, num_buckets),
        "bucket long, pack binary",
    )
    schema = ", ".join(
        [*(f"{name} long" for name in record_cols + agg_cols), "is_hot boolean"]
    )
    return packed_df.groupBy("bucket").applyInArrow(aggregate_bucket, schema)
