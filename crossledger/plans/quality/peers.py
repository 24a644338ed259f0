"""Outlier detection and imputation backtesting for peer groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, SIDES
from crossledger.operators.imputation import is_donor, add_leave_one_out_estimates
from crossledger.operators.medians import exact_median
from crossledger.operators.reshape import unpivot_sides
from crossledger.operators.skew import Lookup
from crossledger.plans.accounts.build import SIDE_PEER_KEYS, FlowBuild
from crossledger.sources.inputs import Inputs
from crossledger.storage.workspace import materialize

# Outlier scores are not meaningful for groups below this sample size or spread.
MIN_AMOUNTS = 5
MIN_SPREAD = 1e-6


def peer_ratio_outliers(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    threshold: float = 4.0,
) -> DataFrame:
    """Find economies whose flow-to-GDP ratio is an outlier in their peer group and distorts its estimates.

    ``score`` is the signed distance of the log ratio from the group median, in median absolute
    deviations (MAD). Rows are returned when the absolute score exceeds ``threshold``.
    """
    ratios_df = FlowBuild(Inputs(spark, data_dir), years).own_ratios.where(
        F.col("amount") > 0
    )
    ratios_df = materialize(ratios_df.select(*SIDE_PEER_KEYS, "economy", "ratio"))
    medians_df = exact_median(
        ratios_df, SIDE_PEER_KEYS, F.log("ratio"), F.count("*").alias("amounts")
    )
    medians_df = medians_df.where(F.col("amounts") >= MIN_AMOUNTS).selectExpr(
        *SIDE_PEER_KEYS, "median AS centre"
    )
    with_median_df = Lookup(medians_df, SIDE_PEER_KEYS).join(ratios_df, "inner")

    deviation = F.log("ratio") - F.col("centre")
    mad_df = exact_median(
        with_median_df,
        SIDE_PEER_KEYS,
        F.abs(deviation),
        F.max("centre").alias("centre"),
    )
    mad_df = mad_df.withColumnRenamed("median", "spread").where(
        F.col("spread") >= MIN_SPREAD
    )
    outliers_df = (
        Lookup(mad_df, SIDE_PEER_KEYS)
        .join(ratios_df, "inner")
        .where(F.abs(deviation) > F.col("spread") * threshold)
    )
    return outliers_df.select(
        "flow",
        "side",
        "economy",
        "year",
        "fill_group",
        "ratio",
        F.exp("centre").alias("typical_ratio"),
        (deviation / F.col("spread")).alias("score"),
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Measure imputation error with leave-one-out validation over the donors in each peer group.

    ``weighted_error`` is the sum of absolute errors divided by the sum of absolute amounts.
    ``median_error`` is the median absolute relative error.
    """
    build = FlowBuild(Inputs(spark, data_dir), years)
    estimates_df = add_leave_one_out_estimates(
        build.reported.where(is_donor(SIDES)), SIDES, "gdp", build.peers
    )
    holdout_df = unpivot_sides(
        estimates_df, amount="{side}", estimate="{side}_estimate"
    ).where(F.col("estimate").isNotNull())
    group_keys = ["flow", "side", "year"]
    errors_df = materialize(
        holdout_df.selectExpr(
            *group_keys, "abs(estimate - amount) AS miss", "abs(amount) AS size"
        )
    )
    metrics_df = exact_median(
        errors_df,
        group_keys,
        F.try_divide("miss", "size"),
        F.count("*").alias("tested"),
        F.try_divide(F.sum("miss"), F.sum("size")).alias("weighted_error"),
    )
    return metrics_df.selectExpr(
        *group_keys, "tested", "weighted_error", "median AS median_error"
    )
