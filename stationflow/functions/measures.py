"""Unit conversions and predicates on readings and daily rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, get, shiftright, when

# Bounds just outside the world record air temperatures, in tenths of a degree Celsius.
MIN_PLAUSIBLE_TEMPERATURE = -900
MAX_PLAUSIBLE_TEMPERATURE = 600


def to_fahrenheit(tenths_c: Column) -> Column:
    """Convert tenths of a degree Celsius to degrees Fahrenheit.

    For integer input, only the final division rounds, so the result is the double nearest to
    the exact two-decimal value and equals the same number parsed from text.
    """
    return (tenths_c.cast("double") * 18 + 3200) / 100


def mean_fahrenheit(tmax: Column, tmin: Column) -> Column:
    """Return the mean of ``tmax`` and ``tmin`` in Fahrenheit, without integer truncation."""
    return to_fahrenheit((tmax.cast("double") + tmin) / 2)


def has_both_temperatures() -> Column:
    """Check that both ``tmax`` and ``tmin`` are non-null. Reports use only these daily rows."""
    return col("tmax").isNotNull() & col("tmin").isNotNull()


def failed_quality_check() -> Column:
    """Check whether a reading's quality flag is non-null and non-empty. Never returns null."""
    return col("qflag").isNotNull() & (col("qflag") != "")


def null_if_implausible(tenths_c: Column) -> Column:
    """Return the temperature, or null if it is outside the plausible range."""
    return when(
        tenths_c.between(MIN_PLAUSIBLE_TEMPERATURE, MAX_PLAUSIBLE_TEMPERATURE), tenths_c
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def median_of_sorted(values: Column, count: Column) -> Column:
    """Return the median of the first ``count`` sorted values, averaging the middle two if even."""
    lower = get(values, shiftright(count - 1, 1))
    upper = get(values, shiftright(count, 1))
    return (lower.cast("double") + upper) / 2
