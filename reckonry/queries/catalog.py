"""Look up queries by name and build the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from reckonry.queries import (
    deliveries,
    findings,
    kpis,
    loads,
    payments,
    predictions,
    revenue,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            deliveries,
            kpis,
            revenue,
            payments,
            loads,
            findings,
            streams,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _resolve_sql_definitions(name: str) -> dict[str, str]:
    """Return the SQL for ``name`` and its transitive ``-- uses:`` dependencies, in dependency order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    definitions = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        definitions |= _resolve_sql_definitions(dependency)
    return definitions | {name: sql}


def build_reference_sql(name: str) -> str | None:
    """Return a query's self-contained DuckDB SQL over the dataset's tables, or ``None`` if it has no SQL equivalent.

    The SQL favours readability over performance. Tests compare each query against its reference SQL.
    """
    if not (_SQL_DIR / f"{name}.sql").is_file():
        return None
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})"
        for relation, sql in _resolve_sql_definitions(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
