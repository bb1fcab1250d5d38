"""Arithmetic helpers that behave the same with ANSI mode on or off. Missing values are null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkbars.settings import EQUALITY_TOLERANCE

LONG_LIMIT = 2.0**63


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(value, F.lit(None))


def is_below(left: Column | float, right: Column | float) -> Column:
    """Return `left < right`, or false if either is null or they are equal within floating-point tolerance."""
    left, right = F.lit(left), F.lit(right)
    return F.coalesce(
        right - left > F.greatest(F.abs(left), F.abs(right)) * EQUALITY_TOLERANCE,
        F.lit(False),
    )


def is_below_scalar(left: float, right: float) -> bool:
    """Compare Python floats like `is_below`, with NaN in place of null."""
    return right - left > max(abs(left), abs(right)) * EQUALITY_TOLERANCE


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return `value / base - 1`, or null when `base` is 0."""
    return F.try_divide(value, base) - 1


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 when it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group, or 0 when it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double to a long, returning null on 64-bit overflow."""
    return F.when((value >= -LONG_LIMIT) & (value < LONG_LIMIT), value.cast("long"))
