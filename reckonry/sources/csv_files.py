"""Read deliveries and write exports as UTF-8 CSV files with a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from reckonry.errors import InvalidInput
from reckonry.model import MALFORMED, Table
from reckonry.operators.merging import apply_defaults
from reckonry.operators.ordering import with_global_row_number
from reckonry.runtime import files
from reckonry.sources.csv_records import read_records

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delivered(
    spark: SparkSession, delivery: str, table: Table, *, scratch: str | None = None
) -> DataFrame:
    """Read a table's CSV file or directory from a delivery, returning ``line_id`` and its columns as strings.

    Columns are matched by header name. Extra columns are ignored, and missing ones use their default, if defined.
    Files of the same table with mismatched headers are rejected to avoid misaligned values. If there is no
    ``line_id`` column, the line number is used instead. Multiline records are materialized under ``scratch``.

    A record whose field count differs from the header's (e.g. due to an unquoted ``1,204.50``) cannot be mapped to
    columns, so its values are null and its raw text is kept in ``malformed``. The same applies to a record with a
    missing or unparseable ``line_id`` in a file that has that column.
    """
    path = f"{delivery}/{table.file_name}"
    if not files.exists(spark, path):
        raise InvalidInput(f"{table.file_name} is missing from {delivery}")
    records = read_records(spark, path, scratch)
    header = records.header
    if missing_columns := [
        name for name in table.columns if name not in (*header, *table.defaults)
    ]:
        raise InvalidInput(
            f"{table.file_name} lacks the columns {', '.join(missing_columns)}"
        )
    line_id_expr = (
        f"try_cast(get(fields, {header.index('line_id')}) AS long)"
        if "line_id" in header
        else "line"
    )
    parsed_df = records.rows.selectExpr(
        f"{line_id_expr} AS line_id",
        *(
            f"nullif(get(fields, {header.index(name)}), '') AS {name}"
            for name in table.columns
            if name in header
        ),
        f"IF(size(fields) != {len(header)} OR {line_id_expr} IS NULL, text, NULL) AS {MALFORMED}",
    )
    value_exprs = (
        f"IF({MALFORMED} IS NULL, {name}, NULL) AS {name}" for name in table.columns
    )
    return apply_defaults(parsed_df, table.defaults).selectExpr(
        "line_id", *value_exprs, MALFORMED
    )


def write_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> int:
    """Write sorted rows to a new directory and return the row count. The header is written even if ``df`` is empty.

    Large results are split into multiple part files whose name order matches the sort order.
    """
    observation = Observation()
    # Observe after the sort; otherwise rows read by its sampling pass would be counted too.
    df.orderBy(*order_by).observe(observation, count("*").alias("rows")).write.options(
        **DIALECT
    ).csv(path)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    row_number_col: str | None = None,
) -> DataFrame:
    """Read the output of ``write_csv``, optionally adding a 1-based row number as ``row_number_col``."""
    records = read_records(spark, path)
    if records.header != schema.names:
        raise InvalidInput(
            f"{path} does not have the columns {', '.join(schema.names)}"
        )
    columns = [
        col("fields")[index].cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    if row_number_col and records.spans_lines:
        return with_global_row_number(
            records.rows.select(*columns, "line"), ["line"], row_number_col
        ).drop("line")
    return records.rows.select(
        *columns, *([col("line").alias(row_number_col)] if row_number_col else [])
    )
