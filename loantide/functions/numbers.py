"""Numeric expressions for rounding and for exact monetary sums that are independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_DECIMAL_TYPE = "decimal(28,0)"


def round_half_even(value: Column, places: int) -> Column:
    """Round half to even, scaling in double precision: 0.125 becomes 0.12 at two decimal places."""
    scale = float(10**places)
    return F.rint(value * scale) / scale


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is zero."""
    return round_half_even(F.try_divide(part, total) * 100, 2)


def to_hundredths(value: Column) -> Column:
    """Convert a double with two decimal places to integer hundredths for exact sums without overflow.

    Casting via long is several times faster than casting directly to decimal, which is only a fallback
    for values that overflow a long. A value of 10^26 or more fails the job instead of being omitted from the sum.
    """
    scaled = F.rint(value * 100)
    overflow_error = F.when(
        value.isNotNull(),
        F.raise_error(F.concat(F.lit("Cannot add up exactly: "), value)),
    )
    return F.coalesce(
        scaled.try_cast("long").cast(INTEGER_DECIMAL_TYPE),
        scaled.try_cast(INTEGER_DECIMAL_TYPE),
        overflow_error,
    )


def from_hundredths(value: Column) -> Column:
    """Convert integer hundredths back to a double."""
    return value.cast("double") / 100


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < math.inf


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    divisor = F.lit(divisor)
    return F.call_function("div", value, divisor) - (value % divisor < 0).cast("long")


def clamp_non_negative(value: Column) -> Column:
    """Clamp negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
