"""Cast and normalize raw rows for analysis. Staging retains all rows, including invalid ones."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from reckonry.functions.parsing import label, null_if_empty, parse
from reckonry.model import MALFORMED, TEXT, Table


@cache
def _build_staging_columns(table: Table) -> dict[str, Column]:
    return {
        field.name: (
            label(col(field.name))
            if field.is_label
            else parse(col(field.name), field.dtype)
        )
        for field in table.fields
    }


def stage(raw: DataFrame, table: Table) -> DataFrame:
    """Cast string columns to the table's types, trimming and lowercasing labels and leaving IDs unchanged.

    Empty and unparseable values become null. Other columns, such as ``line_id``, pass through.
    """
    return raw.withColumns(_build_staging_columns(table))


def stage_keeping_unreadable(raw: DataFrame, table: Table) -> DataFrame:
    """Like ``stage``, but keep the raw text of unparseable dates, numbers and records in an ``unreadable`` struct."""
    staging_columns = _build_staging_columns(table)
    unparsed_values = [
        when(
            staging_columns[field.name].isNull(), null_if_empty(col(field.name))
        ).alias(field.name)
        for field in table.fields
        if field.dtype != TEXT
    ]
    if MALFORMED in raw.columns:
        unparsed_values.append(col(MALFORMED).alias("record"))
    return raw.withColumns(
        {**staging_columns, "unreadable": struct(*unparsed_values)}
    ).drop(MALFORMED)


def extract_parse_errors(staged: DataFrame, table: Table) -> DataFrame:
    """Return one row per unparseable value in the output of ``stage_keeping_unreadable``, with its line and column."""
    unpivoted = staged.select("line_id", "unreadable.*").unpivot(
        "line_id", None, "column_name", "value"
    )
    return unpivoted.filter("value IS NOT NULL").select(
        lit(table.name).alias("table_name"), "*"
    )
