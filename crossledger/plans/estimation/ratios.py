"""Robust estimates, quantiles and standard errors of flow-to-GDP ratios within peer groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, LATEST_YEAR, SIDES
from crossledger.functions.numbers import clamp
from crossledger.operators.imputation import is_donor
from crossledger.operators.resampling import bootstrap_ratio_errors
from crossledger.operators.reshape import unpivot_sides
from crossledger.operators.robust import estimate_robust_centre
from crossledger.plans.accounts.build import SIDE_PEER_KEYS, FlowBuild
from crossledger.sources.inputs import Inputs

# Log ratios further than this from the centre are down-weighted.
ROBUST_SCALE = 0.5

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# With fewer donors, the bootstrap standard error is too unreliable to report.
MIN_DONORS = 5


def robust_peer_ratios(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Return plain peer ratios alongside robust ones that a single large economy or unit error cannot dominate.

    Each positive amount counts once regardless of its size, and outlying ratios are down-weighted.
    """
    ratios_df = FlowBuild(Inputs(spark, data_dir), years).own_ratios.where(
        F.col("amount") > 0
    )
    centres_df = estimate_robust_centre(
        ratios_df.withColumn("log_ratio", F.log("ratio")),
        SIDE_PEER_KEYS,
        "log_ratio",
        ROBUST_SCALE,
        F.count("*").alias("economies"),
        F.min("ratio").alias("lowest"),
        F.max("ratio").alias("highest"),
        (F.sum("amount") / F.sum("gdp")).alias("plain_ratio"),
    )
    robust_ratio = clamp(F.exp("centre"), F.col("lowest"), F.col("highest"))
    return centres_df.select(
        *SIDE_PEER_KEYS, "economies", robust_ratio.alias("robust_ratio"), "plain_ratio"
    )


def approx_ratio_quantiles(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute approximate flow-to-GDP percentiles, by peer group and worldwide, as ranges for imputed values.

    The percentiles come from mergeable sketches with a relative rank error of at most ``rank_error``.
    """
    ratios_df = FlowBuild(Inputs(spark, data_dir), years).own_ratios
    approx_percentiles = F.percentile_approx(
        "ratio", list(PERCENTILES.values()), int(1 / rank_error)
    )
    world_keys = ["flow", "side", "year"]
    quantiles_df = ratios_df.groupingSets(
        [SIDE_PEER_KEYS, world_keys], *SIDE_PEER_KEYS
    ).agg(F.count("*").alias("economies"), approx_percentiles.alias("sketch"))
    return quantiles_df.select(
        *world_keys,
        F.when(F.isnull("fill_group"), "world").otherwise("group").alias("scope"),
        F.coalesce("fill_group", F.lit("all")).alias("fill_group"),
        "economies",
        *(F.col("sketch")[index].alias(name) for index, name in enumerate(PERCENTILES)),
    )


def bootstrap_peer_ratios(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR, draws: int = 1000
) -> DataFrame:
    """Return each peer ratio with its bootstrap standard error, from resampling the group's donors."""
    reported_df = FlowBuild(Inputs(spark, data_dir), [year]).reported
    donors_df = reported_df.where(is_donor(SIDES) & (F.col("gdp") > 0))
    peer_keys = ["flow", "fill_group"]
    ratios_df = donors_df.groupBy(*peer_keys).agg(
        F.count("*").alias("donors"),
        *((F.sum(side) / F.sum("gdp")).alias(side) for side in SIDES),
    )
    std_errors_df = bootstrap_ratio_errors(
        donors_df, peer_keys, "economy", SIDES, "gdp", draws, MIN_DONORS
    )
    long_df = unpivot_sides(
        ratios_df.join(std_errors_df, peer_keys, "left"),
        ratio="{side}",
        std_error="{side}_error",
    )
    return long_df.select("flow", "side", "fill_group", "donors", "ratio", "std_error")
