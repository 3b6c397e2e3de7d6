"""Strict parsers for raw string columns. Malformed values become null instead of failing the job.

Spark's built-in casts are too lenient for a ledger: they accept ``2025-03`` as a date and allow non-ASCII
digits. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# Spaces and no-break spaces are trimmed from both ends of a label; tabs are preserved.
LABEL_PADDING = " \N{NO-BREAK SPACE}"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = r"[+-]?[0-9]++"
_PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *{pattern} *\z")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def label(text: Column) -> Column:
    """Trim and lowercase a label. Return null if it was empty before trimming."""
    return lower(btrim(null_if_empty(text), lit(LABEL_PADDING)))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(_matches_pattern(text, _DATE), text.try_cast("date"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return when(_matches_pattern(text, _INTEGER), text.try_cast("int"))


def parse_decimal(text: Column, dtype: DecimalType) -> Column:
    """Parse a number as ``dtype``, rounding half away from zero. Return null on overflow.

    The string is cast directly to decimal, which rounds off float artifacts such as ``21.529999999999998``. The
    double cast only detects near-zero values like ``1e-99999999``, which would stall the decimal cast.
    """
    value = text.try_cast(dtype.simpleString())
    is_negligible = F.abs(text.try_cast("double")) < 10.0 ** -(dtype.scale + 1)
    return when(_matches_pattern(text, _PLAIN_NUMBER), value).when(
        _matches_pattern(text, _PLAIN_NUMBER + _EXPONENT),
        when(is_negligible, lit(0).cast(dtype.simpleString())).otherwise(value),
    )


def parse(text: Column, dtype: DataType) -> Column:
    """Parse a string column as one of the ledger's supported data types."""
    match dtype:
        case StringType():
            return null_if_empty(text)
        case DateType():
            return parse_date(text)
        case IntegerType():
            return parse_integer(text)
        case DecimalType():
            return parse_decimal(text, dtype)
    raise TypeError(f"no reader for {dtype.simpleString()}")
