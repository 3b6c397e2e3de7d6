"""Helpers for tables with one row per day.

Their size is bounded by the number of days, regardless of input volume, so they are safe to broadcast and to sort
in an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, date_sub, lead, when

from reckonry.functions.dates import explode_date_range


def broadcast_calendar(daily_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with at most one fixed-size row per date (36,525 rows per century)."""
    return broadcast(daily_df)


def date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest value of ``date_col``."""
    date_bounds = df.agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    return date_bounds.select(
        explode_date_range("first_day", "last_day").alias(date_col)
    )


def fill_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Fill date gaps with null rows in a table with one row per day, scanning it only once."""
    gap_end = coalesce(
        date_sub(lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    exploded_df = daily_df.withColumn("_gap_end", gap_end).withColumn(
        "_day", explode_date_range(date_col, "_gap_end")
    )
    is_original = col("_day") == col(date_col)
    value_cols = [
        when(is_original, col(name)).alias(name)
        for name in daily_df.columns
        if name != date_col
    ]
    return exploded_df.select(col("_day").alias(date_col), *value_cols)
