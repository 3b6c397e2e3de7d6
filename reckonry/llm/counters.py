"""Distributed aggregation of a fixed-size counter array over all rows of a DataFrame."""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reckonry.llm.tasks import Columns, iter_rows, map_partitions

# Counters are sharded into fixed-size stripes, and each stripe is reduced by a single task.
_STRIPE_SIZE = 1 << 13
_STRIPE_SCHEMA = "stripe int, counts binary"
_MAX_COUNT = np.iinfo(np.uint32).max


def _compress_stripes(stripes: dict[int, np.ndarray]) -> Columns:
    counts = (
        np.minimum(counts, _MAX_COUNT).astype(np.uint32) for counts in stripes.values()
    )
    return list(stripes), [zstandard.compress(stripe.tobytes(), 1) for stripe in counts]


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.uint32)


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(_STRIPE_SIZE, np.int64))
    for stripe, counts in iter_rows(batches):
        totals[stripe] += _decompress_counts(counts)
    yield _compress_stripes(totals)


def sum_counters(
    df: DataFrame,
    get_increments: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | int]],
    num_counters: int,
) -> np.ndarray:
    """Sum the ``(indices, amounts)`` that ``get_increments`` returns for each batch into ``num_counters`` counters.

    Each task shuffles its partial sums once, and the driver collects only the totals, regardless of the input size.
    """
    num_stripes = -(-num_counters // _STRIPE_SIZE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros((num_stripes, _STRIPE_SIZE), np.uint32)
        for indices, amounts in map(get_increments, batches):
            np.add.at(counters.ravel(), indices, np.uint32(amounts))
        yield _compress_stripes(
            {stripe: counts for stripe, counts in enumerate(counters) if counts.any()}
        )

    totals = np.zeros((num_stripes, _STRIPE_SIZE), np.uint32)
    stripes_df = map_partitions(df, count_partition, _STRIPE_SCHEMA).repartition(
        "stripe"
    )
    for stripe, counts in map_partitions(
        stripes_df, _sum_stripes, _STRIPE_SCHEMA
    ).collect():
        totals[stripe] = _decompress_counts(counts)
    return totals.ravel()[:num_counters]
