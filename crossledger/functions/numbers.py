"""Numeric column expressions that use null as the only representation of a missing value."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 1_000_000.0


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. Columns are returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def positive(value: Column | str) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    value = as_column(value)
    return F.when(value > 0, value)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def floor_at_zero(value: Column | str) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0.0).otherwise(value)


def clamp(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range [``low``, ``high``], preserving nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def to_millions(value: Column | str) -> Column:
    """Convert an amount from base units to millions."""
    return as_column(value) / MILLION


def array_median(values: Column | str) -> Column:
    """Return the lower median of an array's non-null elements, or null if there are none."""
    wrapped_sorted = F.array(F.sort_array(F.array_compact(values)))
    # Bind the sorted array to a lambda variable so that it is evaluated only once.
    return F.transform(
        wrapped_sorted, lambda arr: F.get(arr, F.shiftright(F.size(arr) - 1, 1))
    )[0]


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = F.array_compact(values)
    return F.try_divide(
        F.aggregate(non_null, F.lit(0.0), lambda acc, x: acc + x), F.size(non_null)
    )
