"""Row numbers, running totals and lagged values over groups of any size.

A window function sends each group to a single task. These operators instead split a large group into consecutive
blocks, apply the window within each block, and carry forward an aggregate of the preceding blocks.

``order_by`` must be unique within a group, and the ``group_by`` columns must not be null. Running totals and
lagged values scan their input several times, so an input that is expensive to compute should be materialized first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reckonry.runtime.scratch import materialize, materialize_measured
from reckonry.runtime.session import get_hot_key_threshold, get_shuffle_partitions

# Blocks are hash partitioned, so many are needed to fill all partitions evenly.
_BLOCKS_PER_PARTITION = 32
# Using every Nth sampled row as a boundary, instead of every one, keeps the blocks roughly equal in size.
_SAMPLES_PER_BLOCK = 8


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based row number over the whole DataFrame sorted by ``order_by``.

    There is one offset per range partition, which bounds the broadcast size.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.withColumns(id_columns))
    cumulative_count = F.sum("_rows").over(Window.orderBy("_block"))
    offsets = (
        indexed_df.groupBy("_block")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select("_block", (cumulative_count - col("_last")).alias("_offset"))
    )
    return indexed_df.join(broadcast(offsets), "_block").select(
        *df.columns, (col("_serial") + col("_offset")).alias(output_col)
    )


def _sample_block_boundaries(
    keyed_df: DataFrame, row_count: int, group_by: Sequence[str]
) -> DataFrame:
    """Return one row per hot group, with the ordered sort keys at which its blocks start as ``_cuts``.

    Boundaries come from a sample of a few hundred rows per shuffle partition, regardless of table size. The sample
    affects block sizes but never the result.
    """
    spark = keyed_df.sparkSession
    threshold = get_hot_key_threshold(spark)
    max_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_BLOCK / max(threshold / 4, row_count / max_blocks))
    boundaries = F.filter(
        "_places", lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0
    )
    return (
        keyed_df.sample(fraction, seed=0)
        .groupBy(*group_by)
        .agg(sort_array(collect_list("_place")).alias("_places"))
        .filter(size("_places") >= threshold * fraction)
        .select(*group_by, boundaries.alias("_cuts"))
    )


def _with_block_id(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Add ``_block``, the number of ``_cuts`` up to the row's sort key, by binary search (one projection per step)."""
    df = df.withColumn("_block", lit(0))
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        df = df.withColumn(
            "_block",
            expr(f"_block + if(get(_cuts, _block + {step - 1}) <= _place, {step}, 0)"),
        )
    return df.drop("_cuts")


def _split_into_blocks(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    block_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add ``_block``, its aggregate ``_summary``, and ``_carry``, the combined summaries of the preceding blocks.

    A group that is not hot is a single block with a null summary and carry, so the sample bounds the broadcast size.
    """
    keyed_df = df.withColumn("_place", struct(*order_by))
    single_block_df = keyed_df.withColumns(
        {"_block": lit(0), "_summary": lit(None), "_carry": lit(None)}
    )
    if (row_count := df.count()) <= get_hot_key_threshold(df.sparkSession):
        return single_block_df
    boundaries, metrics = materialize_measured(
        _sample_block_boundaries(keyed_df, row_count, group_by),
        None,
        cuts=F.max(size("_cuts")),
    )
    if not metrics["cuts"]:
        return single_block_df

    def assign_blocks(how: str) -> DataFrame:
        return _with_block_id(
            keyed_df.join(broadcast(boundaries), list(group_by), how), metrics["cuts"]
        )

    preceding_blocks = (
        Window.partitionBy(*group_by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = (
        assign_blocks("inner")
        .groupBy(*group_by, "_block")
        .agg(block_agg.alias("_summary"))
    )
    prefix_aggregates = summaries.withColumn(
        "_carry", combine("_summary").over(preceding_blocks)
    )
    return assign_blocks("left").join(
        broadcast(prefix_aggregates), [*group_by, "_block"], "left"
    )


def _running_total(
    group_by: Sequence[str], order_by: Sequence[str], value_col: str
) -> Column:
    window = (
        Window.partitionBy(*group_by, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) + zeroifnull("_carry")


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``value_col`` per group, including the current row. Values must not be null."""
    blocks = _split_into_blocks(df, group_by, order_by, F.sum(value_col), F.sum)
    return blocks.select(
        *df.columns, _running_total(group_by, order_by, value_col).alias(output_col)
    )


def find_threshold_crossings(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    count_thresholds: Callable[[Column], Column],
) -> DataFrame:
    """Return the rows where the running total of a positive ``value_col`` crosses thresholds, counted in ``marks``.

    ``count_thresholds`` counts the thresholds up to a total. Only blocks that contain one are shuffled and sorted.
    """
    opening_total = zeroifnull("_carry")
    running_total = col("_reached")
    has_crossing = count_thresholds(opening_total + col("_summary")) > count_thresholds(
        opening_total
    )
    return (
        _split_into_blocks(df, group_by, order_by, F.sum(value_col), F.sum)
        .filter(coalesce(has_crossing, lit(True)))
        .withColumn("_reached", _running_total(group_by, order_by, value_col))
        .select(
            *df.columns,
            (
                count_thresholds(running_total)
                - count_thresholds(running_total - col(value_col))
            ).alias("marks"),
        )
        .filter("marks > 0")
    )


def with_previous_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of ``value_cols`` from the previous row in the group, or null for the first row."""
    values = struct(*value_cols)
    window = Window.partitionBy(*group_by, "_block").orderBy(*order_by)
    blocks = _split_into_blocks(df, group_by, order_by, max_by(values, "_place"), last)
    return blocks.select(
        *df.columns, coalesce(lag(values).over(window), "_carry").alias(output_col)
    )
