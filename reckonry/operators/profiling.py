"""Profile delivered data to detect broken or late extracts before they are loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lag,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from reckonry.functions.measures import money_or_zero, sum_or_zero, total
from reckonry.functions.parsing import null_if_empty
from reckonry.model import Table
from reckonry.operators.calendar import broadcast_calendar
from reckonry.operators.joins import prefilter_by_keys
from reckonry.operators.keys import find_duplicate_keys
from reckonry.runtime.scratch import materialize


def profile_duplicate_keys(raw: DataFrame, table: Table) -> DataFrame:
    """Profile keys delivered more than once. A ``version_count`` above 1 means that their raw values differ.

    Duplicate keys are found first, so that only their rows are compared in full.
    """
    duplicate_keys = materialize(
        find_duplicate_keys(raw.filter(col(table.key) != ""), table.key).select(
            table.key
        )
    )
    values = [null_if_empty(col(name)).alias(name) for name in table.columns[1:]]
    versions = (
        prefilter_by_keys(raw, duplicate_keys)
        .filter(col(table.key) != "")
        .groupBy(col(table.key).alias("row_key"), *values)
        .agg(
            count("*").alias("copies"),
            F.min("line_id").alias("first"),
            F.max("line_id").alias("last"),
        )
    )
    key_stats = versions.groupBy("row_key").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("version_count"),
        F.min("first").alias("first_line_id"),
        F.max("last").alias("last_line_id"),
    )
    return key_stats.filter("row_count > 1").select(
        lit(table.name).alias("table_name"), "*"
    )


def profile_deliveries(raw: DataFrame, table: Table) -> DataFrame:
    """Compute row, missing and distinct counts, maximum length and most frequent value per delivery and column."""
    frequencies = (
        raw.unpivot("delivery_date", table.columns, "column_name", "text")
        .groupBy(
            "delivery_date", "column_name", null_if_empty(col("text")).alias("value")
        )
        .agg(count("*").alias("rows"))
    )
    is_present = col("value").isNotNull()
    profile = frequencies.groupBy("delivery_date", "column_name").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(when(~is_present, col("rows"))).alias("missing_count"),
        count("value").alias("distinct_count"),
        F.max(length("value")).alias("max_length"),
        min_by("value", when(is_present, struct(-col("rows"), "value"))).alias(
            "top_value"
        ),
        F.max(when(is_present, col("rows")).otherwise(0)).alias("top_count"),
    )
    return profile.select(lit(table.name).alias("table_name"), "*")


def count_late_arrivals(staged: DataFrame, table: Table) -> DataFrame:
    """Count the rows in each delivery dated before the previous delivery, and how many of them have new keys."""
    deliveries = (
        staged.groupBy("delivery_date")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "closed_before", lag("delivery_date").over(Window.orderBy("delivery_date"))
        )
    )
    late_arrivals = materialize(
        staged.join(broadcast_calendar(deliveries), "delivery_date")
        .filter(col(table.date_column) < col("closed_before"))
        .groupBy(table.key, "delivery_date")
        .agg(
            count("*").alias("rows"),
            total(table.amount_column).alias("amount"),
            F.min(table.date_column).alias("oldest"),
        )
    )
    arrivals = prefilter_by_keys(staged, late_arrivals.select(table.key))
    first_seen = arrivals.groupBy(table.key).agg(
        F.min("delivery_date").alias("first_delivery")
    )
    totals = (
        late_arrivals.join(first_seen, table.key, "left")
        .groupBy("delivery_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(when(expr("delivery_date = first_delivery"), col("rows"))).alias(
                "new_rows"
            ),
            total("amount").alias("amount"),
            F.min("oldest").alias("oldest"),
        )
    )
    return deliveries.join(broadcast_calendar(totals), "delivery_date", "left").select(
        lit(table.name).alias("table_name"),
        "delivery_date",
        "row_count",
        zeroifnull("rows").alias("late_rows"),
        zeroifnull("new_rows").alias("late_new_rows"),
        money_or_zero("amount").alias("late_amount"),
        datediff("delivery_date", "oldest").alias("max_days_late"),
    )
