"""Exact summation of doubles, with support for retracting terms later.

Each double is split into three 27-bit integer limbs at its ``magnitude``, and these *parts* are summed
instead. Adding and then retracting a very large value causes no loss of precision in the small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.numbers import as_column, clamp, coalesce_zero
from crossledger.operators.reshape import union_by_name

LIMB_COLUMNS = ("high", "middle", "low")
PARTS_SCHEMA = "magnitude int, high bigint, middle bigint, low bigint, terms bigint"

_LIMB_BITS = 27
_LIMB_BASE = float(1 << _LIMB_BITS)


def split_into_parts(value: Column | str) -> list[Column]:
    """Split a finite value into the columns of ``PARTS_SCHEMA``, with a ``terms`` count of 1."""
    magnitude = clamp(
        coalesce_zero(F.floor(F.log2(F.abs(value)) / _LIMB_BITS)), -38, 37
    ).cast("int")
    scaled = as_column(value) / F.pow(_LIMB_BASE, magnitude)
    limbs = scaled, scaled % 1 * _LIMB_BASE, scaled * _LIMB_BASE % 1 * _LIMB_BASE
    columns = (
        limb.cast("long").alias(name)
        for limb, name in zip((*limbs, F.lit(1)), (*LIMB_COLUMNS, "terms"))
    )
    return [magnitude.alias("magnitude"), *columns]


def parts_to_value(
    magnitude: Column, high: Column, middle: Column, low: Column
) -> Column:
    """Reconstruct a double from its magnitude and limbs."""
    return (high + middle / _LIMB_BASE + low / _LIMB_BASE**2) * F.pow(
        _LIMB_BASE, magnitude
    )


def row_parts_to_value() -> Column:
    """Reconstruct a double from the row's magnitude and limb columns."""
    return parts_to_value(*map(F.col, ("magnitude", *LIMB_COLUMNS)))


def sum_parts(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the parts and sum them by key and magnitude."""
    return (
        union_by_name(parts)
        .groupBy(*keys, "magnitude")
        .agg(*(F.sum(name).alias(name) for name in (*LIMB_COLUMNS, "terms")))
    )


def compute_net_change(
    keys: Sequence[str], added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Compute the net change in each key's parts from the ``value`` of the added and removed rows."""

    def to_signed_parts(df: DataFrame, sign: int) -> DataFrame:
        terms = df.where(F.col("value").isNotNull()).select(
            *keys, *split_into_parts("value")
        )
        return terms.withColumns(
            {name: F.col(name) * sign for name in (*LIMB_COLUMNS, "terms")}
        )

    return sum_parts(
        [
            to_signed_parts(df, sign)
            for df, sign in ((added, 1), (removed, -1))
            if df is not None
        ],
        keys,
    )
