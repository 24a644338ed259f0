"""Log-linear regression of flows on GDP and population, without assuming proportionality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS
from crossledger.operators.reshape import unpivot_sides
from crossledger.operators.skew import Lookup
from crossledger.plans.accounts.build import SIDE_PEER_KEYS, FlowBuild
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize

# One regression is fitted per combination of these columns.
FIT_KEYS = ("flow", "side", "year")

# A fit needs at least this many more rows than groups.
MIN_RESIDUAL_DOF = 10

# The regressors count as collinear if less than this share of one's variance is unexplained by the other.
COLLINEARITY_TOLERANCE = 1e-12

# The covariances needed for least squares, among log gdp (g), log population (p) and log amount (a).
_MOMENTS = ("gg", "gp", "pp", "ga", "pa")


def flow_regression_fill(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate missing amounts from ln(amount) = a + b * ln(gdp) + c * ln(population).

    Each flow, side and year has its own slopes, and each peer group its own intercept. Both are
    saved under ``models``. An estimate is null where the slopes or the intercept are unknown.
    """
    output = Output(spark, output_dir)
    reported = FlowBuild(Inputs(spark, data_dir), years).reported.where(
        "gdp > 0 AND population > 0"
    )
    amounts = unpivot_sides(reported, amount="{side}").withColumns(
        {"g": F.log("gdp"), "p": F.log("population"), "a": F.log("amount")}
    )
    moments = materialize(_compute_group_moments(amounts.where(F.col("amount") > 0)))
    slopes = Lookup(output.save("models/flow_slopes", _solve_slopes(moments)), FIT_KEYS)
    slope_terms = F.col("gdp_slope") * F.col("g") + F.col("population_slope") * F.col(
        "p"
    )
    intercepts = slopes.join(moments, "inner").select(
        *SIDE_PEER_KEYS, (F.col("a") - slope_terms).alias("intercept")
    )
    intercepts = Lookup(
        output.save("models/flow_intercepts", intercepts), SIDE_PEER_KEYS
    )

    gaps = intercepts.join(slopes.join(amounts.where(F.isnull("amount"))))
    estimate = F.exp(F.col("intercept") + slope_terms).alias("estimate")
    return gaps.select(
        "flow", "side", "economy", "year", "gdp_slope", "population_slope", estimate
    )


def _compute_group_moments(training: DataFrame) -> DataFrame:
    """Compute each group's count, means and covariances. Centring within groups absorbs their intercepts."""
    return training.groupBy(*SIDE_PEER_KEYS).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(name) for name in "gpa"),
        *(F.covar_pop(*pair).alias(pair) for pair in _MOMENTS),
    )


def _solve_slopes(moments: DataFrame) -> DataFrame:
    """Solve the two normal equations for each fit that has enough rows and non-collinear regressors."""
    pooled = moments.groupBy(*FIT_KEYS).agg(
        F.sum(F.col("n") - 1).alias("spare_rows"),
        *(F.sum(F.col("n") * F.col(pair)).alias(pair) for pair in _MOMENTS),
    )
    gg, gp, pp, ga, pa = map(F.col, _MOMENTS)
    determinant = gg * pp - gp * gp
    return pooled.where(
        (F.col("spare_rows") >= MIN_RESIDUAL_DOF)
        & (determinant > gg * pp * COLLINEARITY_TOLERANCE)
    ).select(
        *FIT_KEYS,
        F.try_divide(ga * pp - pa * gp, determinant).alias("gdp_slope"),
        F.try_divide(pa * gg - ga * gp, determinant).alias("population_slope"),
    )
