"""Merge a batch into a table by key. A batch may contain duplicate keys; table keys are unique."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, min_by, struct, when

from reckonry.operators.joins import anti_join_aggregate


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep one row per key. Uses an aggregate instead of a window so that hot keys are reduced before the shuffle."""
    values = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(values).alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def latest(
    df: DataFrame, keys: Sequence[str], sequence: Column | str = "line_id"
) -> DataFrame:
    """Return the row with the highest ``sequence`` for each key."""
    return _deduplicate_by_key(df, keys, lambda row: max_by(row, sequence))


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], sequence: Column | str = "line_id"
) -> DataFrame:
    """Return the row with the lowest ``sequence`` for each key."""
    return _deduplicate_by_key(df, keys, lambda row: min_by(row, sequence))


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    conditions = [col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns]
    return df.join(
        keys.toDF(*(f"_{name}" for name in keys.columns)), reduce(and_, conditions), how
    )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on all of its columns, using null-safe equality."""
    return _filter_by_keys(df, keys, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys``: the complement of ``semi_join_keys``."""
    return _filter_by_keys(df, keys, "left_anti")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    sequence: str | None = None,
    matched_keys: DataFrame | None = None,
) -> DataFrame:
    """Insert the batch's new keys and update its existing ones. Nothing is deleted.

    With a ``sequence``, the batch may contain duplicate keys and the highest value wins. If the target also has that
    column, existing rows are compared too, so a late-arriving older row is ignored; a stored null sorts lowest.

    Pass ``matched_keys`` if the keys present on both sides are already known. They are often small enough to
    broadcast, which avoids shuffling the target.
    """
    if matched_keys is None:
        matched_keys = (
            batch.select(*keys).distinct() if sequence else batch.select(*keys)
        )
    if sequence in target.columns:
        candidates = semi_join_keys(target, matched_keys).unionByName(
            batch.select(target.columns)
        )
        batch = latest(candidates, keys, struct(sequence))
    elif sequence:
        batch = latest(batch.select(*target.columns, sequence), keys, sequence)
    return anti_join_keys(target, matched_keys).unionByName(
        batch.select(target.columns)
    )


def upsert_with_changes(
    target: DataFrame, batch: DataFrame, key: str, sequence: str = "line_id"
) -> DataFrame:
    """Upsert the batch and add a ``change_type`` to every row: ``inserted``, ``updated`` or ``unchanged``."""
    values = struct(*(name for name in target.columns if name != key))
    before = target.select(key, values.alias("before"))
    after = batch.groupBy(key).agg(max_by(values, sequence).alias("after"))
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") != col("after"), "updated")
        .otherwise("unchanged")
    )
    merged = before.join(after, key, "full").withColumn(
        "merged", coalesce("after", "before")
    )
    return merged.select(key, "merged.*", change_type.alias("change_type"))


def find_rows_to_insert(
    target: DataFrame, batch: DataFrame, key: str, sequence: str = "line_id"
) -> DataFrame:
    """Return the rows for an insert-only merge: the earliest batch row for each key not yet in ``target``."""
    return anti_join_aggregate(
        get_earliest_records(batch, [key], sequence), target, key
    ).select(target.columns)


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    missing_columns = {
        name: lit(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df
