"""Exact arithmetic for monetary amounts and rounded values.

Amounts are represented as millionths of a dollar ("micros") in 64-bit integers, so sums and
comparisons are exact and independent of partitioning. They are cast to double only for output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_USD = 1_000_000


def exact_ratio(numerator: Column, denominator: Column | int, decimals: int) -> Column:
    """Divide integers as decimals, rounding half away from zero; null on division by zero."""
    dtype = "decimal(20,0)"
    return F.round(
        F.try_divide(numerator.cast(dtype), F.lit(denominator).cast(dtype)), decimals
    )


def ratio(numerator: Column, denominator: Column | int, decimals: int) -> Column:
    """Return ``exact_ratio`` cast to double for output."""
    return exact_ratio(numerator, denominator, decimals).cast("double")


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change between integers to one decimal place; null if ``before`` is 0."""
    return ratio(100 * (after.cast("bigint") - before), before, 1)


def micros_to_usd(micros: Column, decimals: int | None = None) -> Column:
    """Convert micros to dollars, rounding only if ``decimals`` is given."""
    if decimals is None:
        return micros / MICROS_PER_USD
    return ratio(micros, MICROS_PER_USD, decimals)


def nearest_integer(value: Column) -> Column:
    """Round ``value`` to an integer using half-even rounding."""
    return F.bround(value).cast("int")


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
