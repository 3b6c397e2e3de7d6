"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def date_literal(value: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports years before 1000, which occur in mistyped dates."""
    return lit(value.isoformat()).cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per day from ``start`` to ``end``, inclusive, or no rows if either is null."""
    return explode(sequence(start, end))


def in_date_range(date_col: str, start: date | None, end: date | None) -> Column:
    """Check whether a date is in the inclusive range. A bound of ``None`` leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(date_col) >= date_literal(start)
    if end is not None:
        condition &= col(date_col) <= date_literal(end)
    return condition


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at 00:00 UTC."""
    return timestamp_seconds(unix_date(date_col).cast("long") * _SECONDS_PER_DAY)
