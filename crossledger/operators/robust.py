"""Outlier-robust location estimation using an M-estimator with the pseudo-Huber loss."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.operators.skew import Lookup
from crossledger.storage.workspace import materialize

# At this bin width, the histogram estimate is within ``scale`` / 1000 of the true centre. Newton's method
# converges quadratically, so only rounding error remains once a step falls below the tolerance.
_BINS_PER_SCALE = 16
_CONVERGENCE_TOLERANCE = 1e-5


def estimate_robust_centre(
    df: DataFrame, keys: Sequence[str], value_col: str, scale: float, *agg_exprs: Column
) -> DataFrame:
    """Compute the ``centre`` m of each group, where the sum of (x-m)/sqrt(scale^2 + (x-m)^2) is zero.

    The estimator behaves like a mean for values within ``scale`` of the centre and like a median for outliers.
    The equation is first solved by bisection on a per-group histogram, whose size depends only on the value
    range, then refined with Newton's method on the raw values until all groups converge. This usually takes
    two passes, so ``df`` should be materialized or cheap to compute. Any ``agg_exprs`` are also computed.
    """
    x = F.col(value_col)

    def compute_influence(residual: Column) -> Column:
        return residual / F.sqrt(residual * residual + scale**2)

    def bisect_interval(interval: Column, _: Column) -> Column:
        midpoint = interval["middle"]
        step = interval["half"] / 2
        total_influence = F.aggregate(
            "bins",
            F.lit(0.0),
            lambda acc, bucket: acc
            + bucket["n"] * compute_influence(bucket["x"] - midpoint),
        )
        return F.struct(
            (midpoint + F.signum(total_influence) * step).alias("middle"),
            step.alias("half"),
        )

    bins_df = df.groupBy(*keys, F.floor(x * (_BINS_PER_SCALE / scale))).agg(
        F.count("*").alias("n"), F.avg(x).alias("x")
    )
    histograms_df = bins_df.groupBy(*keys).agg(
        F.collect_list(F.struct("n", "x")).alias("bins"),
        F.expr(
            "struct((max(x) + min(x)) / 2 AS middle, (max(x) - min(x)) / 2 AS half)"
        ).alias("span"),
    )
    num_bisections = F.ceil(
        F.log2(F.col("span.half") / (scale * _CONVERGENCE_TOLERANCE) + 2)
    )
    final_interval = F.aggregate(
        F.sequence(F.lit(1), num_bisections), F.col("span"), bisect_interval
    )
    centres_df = histograms_df.select(*keys, final_interval["middle"].alias("centre"))

    residual = x - F.col("centre")
    hessian = scale**2 * F.pow(residual * residual + scale**2, -1.5)
    step = F.sum(compute_influence(residual)) / F.sum(hessian)
    max_step = math.inf
    while max_step > scale * _CONVERGENCE_TOLERANCE:
        grouped = (
            Lookup(centres_df.select(*keys, "centre"), keys).join(df).groupBy(*keys)
        )
        centres_df = materialize(
            grouped.agg(
                (F.max("centre") + step).alias("centre"), step.alias("step"), *agg_exprs
            )
        )
        prev_max_step = max_step
        max_step = centres_df.agg(F.max(F.abs("step"))).first()[0] or 0.0
        if max_step >= prev_max_step:
            raise ArithmeticError(
                f"the centres don't settle: one has moved by {max_step}"
            )
    return centres_df.drop("step")
