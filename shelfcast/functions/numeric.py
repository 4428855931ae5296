"""Decimal-accurate rounding and aggregation on doubles.

Prices and rates are decimal numbers that arrive as doubles, so 1.005 is stored as 1.00499999999999989
and would round down. These helpers match decimal arithmetic for results of up to 14 significant
digits and ten places beyond the rounding digit. Unlike casts to ``DecimalType``, they need no per-row
allocation, impose no fixed scale on the inputs, and cannot overflow on an extreme price.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    signum,
    try_divide,
    when,
)

# Floating-point error tolerances for a short chain of double operations: relative to operand magnitude,
# and absolute in units of the last retained digit. The cap prevents very large amounts from shifting.
_RELATIVE_TOLERANCE = 2e-15
_ABSOLUTE_TOLERANCE = 5e-11
_MAX_TOLERANCE = 0.01


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def round_half_up(
    value: Column, digits: int, magnitude: Column | None = None
) -> Column:
    """Round to ``digits`` decimal places, with ties away from zero. Never returns ``-0.0``.

    A difference inherits the floating-point error of its operands, which may be much larger than
    the result. In that case, pass the size of the operands as ``magnitude``.
    """
    scale = 10.0**digits
    abs_magnitude = F.abs(value if magnitude is None else magnitude)
    tolerance = least(
        abs_magnitude * (scale * _RELATIVE_TOLERANCE) + _ABSOLUTE_TOLERANCE,
        lit(_MAX_TOLERANCE),
    )
    return rint(value * scale + signum(value) * tolerance) / scale + 0.0


def percent(
    numerator: Column | str, denominator: Column | str, digits: int = 1
) -> Column:
    """Return ``numerator`` as a rounded percentage of ``denominator``, or null if ``denominator`` is 0."""
    return round_half_up(try_divide(numerator, denominator) * 100, digits)


def to_cents(col_name: str) -> Column:
    """Convert a monetary amount to whole cents, which sum exactly as doubles."""
    return rint(col(col_name) * 100)


def money_sum(col_name: str) -> Column:
    """Sum monetary amounts exactly, regardless of row order."""
    return F.sum(to_cents(col_name)) / 100


def decimal_sum(col_name: str) -> Column:
    """Sum a column without the error growing with the row count, for totals that will be rounded.

    Values are scaled by 10,000 so the integer parts sum exactly; only the tiny remainders are summed as fractions.
    """
    scaled = col(col_name) * 10_000
    rounded = rint(scaled)
    return (F.sum(rounded) + F.sum(scaled - rounded)) / 10_000


def decimal_mean(col_name: str) -> Column:
    """Compute the mean of the non-null values using ``decimal_sum``."""
    return try_divide(decimal_sum(col_name), count(col_name))


def clip_lower(value: Column | str, lower_bound: float) -> Column:
    """Clip ``value`` to a minimum of ``lower_bound``. Nulls also become ``lower_bound``."""
    return greatest(value, lit(lower_bound))
