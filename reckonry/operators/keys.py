"""Duplicate and orphan key detection that aggregates only the key columns.

The results are usually small. Materializing them and joining them back avoids shuffling the full rows.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their ``count``. Nulls count as one value."""
    return df.groupBy(key).count().filter("count > 1")


def count_key_references(
    children: DataFrame, key: str, *parents: DataFrame
) -> DataFrame:
    """Return each ``key`` value with its child row ``count`` and whether any of ``parents`` has it (``is_known``).

    Uses a single aggregation over the union of all keys instead of a join, so it tolerates skew in any table.
    """
    key_dfs = [
        df.select(key, lit(index > 0).alias("is_known"))
        for index, df in enumerate((children, *parents))
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy(key)
        .agg(
            count_if(~col("is_known")).alias("count"),
            bool_or("is_known").alias("is_known"),
        )
    )


def find_orphan_keys(children: DataFrame, key: str, *parents: DataFrame) -> DataFrame:
    """Return the non-null values of ``key`` missing from all ``parents``, with their ``count`` of child rows."""
    return (
        count_key_references(children, key, *parents)
        .filter(col(key).isNotNull() & ~col("is_known"))
        .drop("is_known")
    )
