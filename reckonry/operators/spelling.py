"""Detect values that differ only in case or surrounding whitespace and are likely variants of the same value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from reckonry.functions.parsing import label
from reckonry.model import Table
from reckonry.operators.joins import prefilter_by_keys
from reckonry.operators.keys import find_orphan_keys
from reckonry.runtime.scratch import materialize


def find_label_variants(df: DataFrame, table: Table) -> DataFrame:
    """Find labels that differ from the most frequent spelling of their value and would be grouped separately."""
    label_columns = [field.name for field in table.fields if field.is_label]
    label_counts = (
        df.unpivot([], label_columns, "column_name", "label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", label(col("label")))
    )
    canonical_labels = label_counts.groupBy("column_name", "folded").agg(
        min_by("label", struct(-col("row_count"), "label")).alias("usual_label"),
        F.max("row_count").alias("usual_count"),
    )
    return (
        label_counts.join(canonical_labels, ["column_name", "folded"])
        .filter("label != usual_label")
        .select(lit(table.name).alias("table_name"), "*")
        .drop("folded")
    )


def find_mistyped_keys(df: DataFrame, key: str, reference_df: DataFrame) -> DataFrame:
    """Suggest corrections for orphan keys that match exactly one ``reference_df`` key once trimmed and lowercased.

    Orphan keys are found first and used to prefilter the reference keys to a few candidates. No data is modified.
    """
    normalized_key = label(col(key)).alias("folded")
    orphan_keys = materialize(
        find_orphan_keys(df, key, reference_df).select("*", normalized_key)
    )
    unique_matches = (
        prefilter_by_keys(
            reference_df.select(key, normalized_key), orphan_keys.select("folded")
        )
        .groupBy("folded")
        .agg(F.min(key).alias("suggested_key"), F.max(key).alias("last_key"))
        .filter("suggested_key = last_key")
    )
    return orphan_keys.join(unique_matches, "folded").selectExpr(
        f"{key} AS stated_key", "count AS row_count", "suggested_key"
    )
