"""Exact medians for groups of any size.

Spark's ``median`` holds every distinct value of a group in a single task. For large groups, quantile
sketches first narrow down a range that must contain the middle values. Clamping all values to that
range preserves the median and leaves few distinct values, so the result is still exact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.numbers import clamp
from crossledger.operators.skew import Lookup

# Maximum number of values from one group that a single task may hold.
LARGE_GROUP_THRESHOLD = 200_000

# Each sketch splits the current range into this many equal-frequency buckets, with a rank error of at
# most a quarter of a bucket. One full bucket is kept as a safety margin on each side of the median.
_QUANTILE_STEPS = 256
_SKETCH_ACCURACY = 4 * _QUANTILE_STEPS


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    *agg_exprs: Column,
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute the ``median`` of the non-null values per group, along with any ``agg_exprs``.

    For an even count, the median is the mean of the two middle values. ``df`` is scanned multiple
    times, so it should be materialized or cheap to compute.
    """
    low = F.col("range_low")
    high = F.col("range_high")
    value_in_range = F.when((value > low) & (value < high), value)
    bounded_df = df.withColumns(
        {"range_low": F.lit(-math.inf), "range_high": F.lit(math.inf)}
    )
    while (
        not bounded_df.groupBy(*keys)
        .agg(F.count(value_in_range).alias("n"))
        .where(F.col("n") > large_group)
        .isEmpty()
    ):
        sketches_df = bounded_df.groupBy(*keys, "range_low", "range_high").agg(
            ((F.count(value) + 1) / 2 - F.count_if(value <= low)).alias("middle"),
            F.count(value_in_range).alias("n"),
            F.percentile_approx(
                value_in_range,
                [step / _QUANTILE_STEPS for step in range(_QUANTILE_STEPS + 1)],
                _SKETCH_ACCURACY,
            ).alias("steps"),
        )
        ranges_df = sketches_df.select(
            *keys,
            F.coalesce(_get_rank_bound(F.floor("middle"), -1), low).alias("range_low"),
            F.coalesce(_get_rank_bound(F.ceil("middle"), 1), high).alias("range_high"),
        )
        bounded_df = Lookup(ranges_df, keys).join(df)
    return bounded_df.groupBy(*keys).agg(
        F.median(clamp(value, low, high)).alias("median"), *agg_exprs
    )


def _get_rank_bound(rank: Column, direction: int) -> Column:
    """Return a sketch quantile at or beyond ``rank`` in ``direction``, or null if the rank is past that end of the range."""
    count = F.col("n")
    step = F.try_divide(rank * _QUANTILE_STEPS, count)
    index = F.floor(step) - 1 if direction < 0 else F.ceil(step) + 1
    has_bound = rank >= 1 if direction < 0 else rank <= count
    return F.when(
        has_bound, F.get("steps", clamp(index, 0, _QUANTILE_STEPS).cast("int"))
    )
