"""A many-to-few join that handles data skew by salting hot keys.

Hot keys are common in finance data: a shared customer account, an order stuck in retries, a placeholder id,
null. Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which
is not the case when the lookup side is aggregated first. Hot keys are therefore salted explicitly.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from reckonry.runtime.session import (
    estimated_bytes,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

# Expected number of sampled rows for a key at the hot key threshold. Determines the sampling fraction.
_PROBE_HITS = 50
# Salt buckets are hash partitioned, so many are needed to fill all partitions evenly.
_SALT_BUCKETS_PER_PARTITION = 32
_BITMAP_WORDS = 1 << 19


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's own size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


@dataclass(frozen=True)
class _HotKeyQuery:
    """A cacheable hot key query, compared by threshold, query plan and input files."""

    rows: DataFrame = field(compare=False)
    threshold: int
    plan: str
    files: int


@lru_cache(maxsize=16)
def _collect_hot_keys(search: _HotKeyQuery) -> dict[object, float]:
    return dict(search.rows.collect())


def find_hot_keys(
    df: DataFrame, key: str, *, afresh: bool = False
) -> dict[object, float]:
    """Return the values of ``key``, including null, that are frequent enough to cause skew, with their row counts.

    The result is estimated from a sample. It affects only how work is distributed, never which rows are joined.
    At most two keys per shuffle partition are returned, since any further key fills less than half a partition.
    Results are cached by query plan and input files; set ``afresh`` to bypass the cache.
    """
    spark = df.sparkSession
    threshold = get_hot_key_threshold(spark)
    fraction = min(1.0, _PROBE_HITS / threshold)
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((F.count("*") / fraction).alias("rows"))
    )
    hot_keys = (
        counts.filter(col("rows") >= threshold)
        .orderBy(desc("rows"))
        .limit(2 * get_shuffle_partitions(spark))
    )
    if afresh or not (paths := hot_keys.inputFiles()):
        return dict(hot_keys.collect())
    plan = re.sub(
        r"#\d+", "", str(df.select(key)._jdf.queryExecution().optimizedPlan())
    )
    return _collect_hot_keys(
        _HotKeyQuery(hot_keys, threshold, plan, hash(frozenset(paths)))
    )


def build_salt_bucket_counts(
    key: str, target_counts: Mapping[object, float]
) -> Column | None:
    """Build the salt bucket count for each value of ``key``: its target rounded up to a power of two, or 1 by default.

    Return ``None`` if no value needs salting.
    """
    values_by_count = defaultdict(list)
    for value, count in target_counts.items():
        values_by_count[2 ** math.ceil(math.log2(count))].append(value)
    count_exprs = [
        when(col(key).isin(values) | (col(key).isNull() & lit(None in values)), count)
        for count, values in values_by_count.items()
    ]
    return coalesce(*count_exprs, lit(1)) if count_exprs else None


def _estimate_salt_bucket_counts(
    df: DataFrame, key: str, afresh: bool
) -> Column | None:
    spark = df.sparkSession
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    bucket_size = get_hot_key_threshold(spark) / 4
    hot_keys = find_hot_keys(df, key, afresh=afresh)
    return build_salt_bucket_counts(
        key,
        {
            value: min(count / bucket_size, max_buckets)
            for value, count in hot_keys.items()
        },
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    where: Column | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed on any key, to a ``lookup`` that has few rows per key.

    Equivalent to ``df.join(lookup, key, how)`` with ``where`` as an additional join condition. A lookup
    within the broadcast threshold is broadcast. If both sides are larger, a short job finds the hot keys, their
    rows are salted with a hash of ``spread_by``, and their lookup rows are replicated to each salt bucket.

    ``spread_by`` must distinguish rows that share a key. It defaults to ``line_id`` if present, otherwise to the
    first column, which is the primary key of a ledger table.
    """
    is_right_join = how == "right"
    if how not in ("inner", "left", "left_semi", "left_anti", "right") or (
        is_right_join and where is not None
    ):
        raise ValueError(f"unsupported lookup join: {how}")
    spread_by = spread_by or ("line_id" if "line_id" in df.columns else df.columns[0])
    num_buckets = None
    if not is_right_join and fits_broadcast(lookup):
        lookup = broadcast(lookup)
    elif spread_by != key and not fits_broadcast(df):
        # A right join requires every hot key to have rows, so bypass the cache: it is stale if a file was replaced.
        num_buckets = _estimate_salt_bucket_counts(df, key, afresh=is_right_join)

    conditions = [col(key) == col("_lookup_key"), *([] if where is None else [where])]
    if num_buckets is not None:
        is_replicated = col(key).isNotNull() & (num_buckets > 1)
        salts = when(is_replicated, sequence(lit(0), num_buckets - 1)).otherwise(
            lit([0])
        )
        df = df.withColumn("_slice", pmod(F.hash(spread_by), num_buckets))
        lookup = lookup.select(
            "*", is_replicated.alias("_is_copy"), explode(salts).alias("_lookup_slice")
        )
        conditions.append(col("_slice") == col("_lookup_slice"))
    joined = df.join(lookup.withColumnRenamed(key, "_lookup_key"), conditions, how)
    if is_right_join:
        if num_buckets is not None:
            # A hot key always matches in some salt bucket, so drop the replicas that found no match in theirs.
            joined = joined.filter(col(key).isNotNull() | ~col("_is_copy"))
        joined = joined.withColumn(key, col("_lookup_key"))
    return joined.drop("_lookup_key", "_slice", "_lookup_slice", "_is_copy")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` to ``keys`` with a broadcast semi join, or return it unchanged if they are too large to broadcast.

    This is only an optimization: a later step must still discard the unmatched rows.
    """
    return (
        df.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else df
    )


def sift(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` on all key columns and rows that do not.

    Rows with equal keys, including null, stay together. Broadcasts a fixed-size bitmap (a single-hash Bloom filter);
    the fuller it is, the more false positives the first DataFrame contains.
    """
    key_hash = xxhash64(*keys.columns)
    word = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = broadcast(
        keys.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word == col("_word")) & (getbit("_bits", bit) == 1)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def anti_join_aggregate(aggregate: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of an aggregate by ``key`` that have no match in ``lookup``, which has few rows per key.

    The anti join is written as an outer join because Spark may push an anti join below the aggregate, where the
    rows of a hot key have not been reduced yet.
    """
    lookup_keys = lookup.select(key).withColumn("_is_known", lit(True))
    return (
        aggregate.join(lookup_keys, key, "left")
        .filter("_is_known IS NULL")
        .select(aggregate.columns)
    )
