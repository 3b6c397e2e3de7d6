"""Money and rate expressions. Both use exact arithmetic and are rounded only once, for output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, lit, nullifzero, when

from reckonry.model import MONEY, PERCENT


def net_amount() -> Column:
    """Return the order amount minus the discount, or null if either is null."""
    return expr("order_amount - discount_amount")


def is_revenue_order() -> Column:
    """Check whether an order counts as revenue. Pending and unknown statuses do; a null status does not."""
    return expr("status != 'cancelled'")


def is_success() -> Column:
    """Check whether a payment attempt succeeded."""
    return expr("payment_status = 'success'")


def to_money(amount: Column) -> Column:
    return amount.cast(MONEY.simpleString())


def money_or_zero(amount: Column | str) -> Column:
    return to_money(coalesce(amount, lit(0)))


def total(amount: Column | str) -> Column:
    """Sum amounts as money, returning null if there are no non-null values."""
    return to_money(F.sum(amount))


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum amounts as money, returning zero if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def sum_or_zero(count: Column | str) -> Column:
    """Sum partial counts, returning zero if there are no non-null values."""
    return coalesce(F.sum(count), lit(0))


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an amount or count by an integer, rounding half away from zero to two decimal places.

    Returns null if the denominator is zero. Uses integer division because decimal division adds its own rounding
    step and doubles can round exact ties such as 14.375 the wrong way.
    """
    hundredths = (numerator.cast("decimal(32,2)") * 100).cast("decimal(32,0)")
    divisor = F.abs(nullifzero(denominator))
    magnitude = call_function("div", F.abs(hundredths) * 2 + divisor, divisor * 2)
    signed = when((hundredths < 0) == (denominator < 0), magnitude).otherwise(
        -magnitude
    )
    return signed * expr("0.01")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts as a percentage, rounded like ``rounded_ratio``; null if ``denominator`` is zero."""
    hundredths = call_function(
        "div", numerator * 20_000 + denominator, nullifzero(denominator * 2)
    )
    return (hundredths * expr("0.01")).cast(PERCENT.simpleString())


def target_status(variance: Column) -> Column:
    """Return ``below_target`` for a negative variance and ``on_target`` otherwise, including for null."""
    return when(variance < 0, "below_target").otherwise("on_target")
