"""Helpers for comparing actual and expected results, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reckonry.queries.catalog import build_reference_sql


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for a query or shared relation against the dataset."""
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(build_reference_sql(query_name)))


def to_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sort_key(row: tuple) -> str:
    normalized = [
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    ]
    return str(
        [
            round(value, 3) if isinstance(value, float) else str(value)
            for value in normalized
        ]
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order. Doubles are compared with a small tolerance, other values exactly."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        to_tuples(expected) if isinstance(expected, pa.Table | DataFrame) else expected,
        key=_sort_key,
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = row == expected_row or (
            len(row) == len(expected_row) and all(map(_values_match, row, expected_row))
        )
        assert (
            rows_match
        ), f"found {row}, expected {expected_row} ({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_matches_reference_sql(
    actual: pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the column names, types and rows match the reference SQL result for ``query_name``."""
    expected = run_reference_sql(query_name, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def read_output_lines(output_dir: str) -> list[str]:
    """Read the lines of Spark's part files in a local directory, in file name order."""
    part_files = sorted(Path(output_dir.removeprefix("file:")).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]
