"""Parse many small CSV files with different headers, stored as rows of ``file_name`` and ``content``.

Spark's CSV reader applies one header to all files and hides field count mismatches, so this module parses the text
with regular expressions. Possessive quantifiers keep matching linear and avoid deep recursion.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from reckonry.functions.parsing import null_if_empty
from reckonry.model import Table

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_RECORD = rf"(?:{_BYTE_ORDER_MARK})?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` as rows of ``file_name`` and ``content``."""
    files_df = spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
    return files_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("content")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}\z"), unquoted
    ).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _with_header_check(uploads_df: DataFrame, table: Table) -> DataFrame:
    """Add each file's parsed ``header`` and an array of its ``missing`` required columns."""
    required_columns = [name for name in table.columns if name not in table.defaults]
    header = _split_fields(regexp_extract("content", rf"\A{_RECORD}", 1))
    return uploads_df.withColumn("header", header).withColumn(
        "missing", array_except(lit(required_columns), "header")
    )


def find_rejected_files(uploads_df: DataFrame, table: Table) -> DataFrame:
    """Return the files rejected because their header is missing a required column."""
    rejected_df = _with_header_check(uploads_df, table).filter(size("missing") > 0)
    return rejected_df.select("file_name", col("missing").alias("missing_columns"))


def parse_records(uploads_df: DataFrame, table: Table) -> DataFrame:
    """Parse files with valid headers, mapping columns by name and numbering records from 1 after the header.

    Values remain untrimmed strings, and empty values become null. If a record's field count differs from the
    header's, ``malformed`` holds its text and both counts; otherwise it is null. Records are repartitioned before
    their fields are split, so one large file does not cause skew.
    """
    positions = [
        array_position("header", name).cast("int").alias(f"{name}_at")
        for name in table.columns
    ]
    valid_files_df = (
        _with_header_check(uploads_df, table)
        .filter(size("missing") == 0)
        .select(
            "file_name", "content", size("header").alias("expected_fields"), *positions
        )
    )
    all_records = regexp_extract_all("content", lit(rf"\G{_RECORD}"))
    records_df = (
        valid_files_df.select("*", posexplode(all_records).alias("record_no", "record"))
        .filter("record_no > 0")
        .drop("content")
        .repartition("file_name", "record_no")
        .withColumn("fields", _split_fields(col("record")))
        .withColumn("found_fields", size("fields"))
    )

    def extract_field(name: str) -> Column:
        position = col(f"{name}_at")
        return when(position > 0, null_if_empty(get("fields", position - 1))).otherwise(
            table.defaults.get(name)
        )

    malformed = when(
        expr("found_fields != expected_fields"),
        struct("record", "expected_fields", "found_fields"),
    )
    return records_df.select(
        "file_name",
        col("record_no").cast("long"),
        *(extract_field(name).alias(name) for name in table.columns),
        malformed.alias("malformed"),
    )
