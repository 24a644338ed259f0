"""Alternatives to paired peer-ratio imputation, and the sensitivity of the accounts to the method used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossledger.catalog import (
    BENCHMARK_YEARS,
    FLOWS,
    LATEST_VERSION,
    LATEST_YEAR,
    SIDES,
)
from crossledger.operators.balancing import Imbalance, floor_amounts
from crossledger.operators.imputation import RatioFill, is_donor
from crossledger.operators.neighbours import nearest_neighbours
from crossledger.operators.regions import explode_regions
from crossledger.operators.reshape import unpivot_sides, cross_join_values
from crossledger.operators.skew import Lookup, with_group_statistics
from crossledger.plans.accounts.build import SIDE_PEER_KEYS, FlowBuild
from crossledger.plans.accounts.measures import compute_regional_measures
from crossledger.sources.inputs import Inputs
from crossledger.storage.workspace import materialize

SCENARIOS = ("base", "population_weight", "world_peers", "no_estimates")


def fill_sensitivity(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
) -> DataFrame:
    """Compare the accounts under alternative imputation scenarios with the published baseline.

    The scenarios weight by population instead of GDP, use a single global peer group, or skip
    imputation. Each is balanced on its own totals, and all are computed in the same Spark jobs.
    """
    inputs = Inputs(spark, data_dir)
    regions = inputs.classification(version)
    scenario = F.col("scenario")
    weight = F.when(scenario == "population_weight", F.col("population")).when(
        scenario != "no_estimates", F.col("gdp")
    )
    fill_group = F.when(scenario == "world_peers", "world").otherwise(
        F.col("fill_group")
    )
    reported_df = cross_join_values(
        FlowBuild(inputs, [year], regions).reported, scenario=SCENARIOS
    )
    scenarios_df = reported_df.withColumns({"weight": weight, "fill_group": fill_group})

    imputer = RatioFill(
        scenarios_df, {SIDES: "weight"}, ["fill_group", "scenario", "flow"]
    )
    reconciled_df = floor_amounts(
        Imbalance(imputer.group_totals, scenario=SCENARIOS, flow=FLOWS).balance(
            imputer.filled
        )
    )
    base_value = F.max(F.when(scenario == "base", F.col("value"))).over(
        Window.partitionBy("measure", "ordinal")
    )
    return compute_regional_measures(
        explode_regions(reconciled_df), regions, scenario=SCENARIOS
    ).select(
        "scenario",
        "measure",
        "ordinal",
        "region",
        "value",
        F.try_divide("value", base_value).alias("ratio_to_base"),
    )


def fallback_impute(
    spark: SparkSession, data_dir: str, years: Sequence[int] = BENCHMARK_YEARS
) -> DataFrame:
    """Take each side's amount from the first non-null source in a fallback chain, recorded in ``basis``.

    The order is the economy's ``own`` value, the ratio of peers with a complete ``pair``, the ratio of all
    peers in the ``group`` with this side, then the ``world`` ratio. Imputed values never feed other estimates.
    """
    build = FlowBuild(Inputs(spark, data_dir), years)
    amounts_df = unpivot_sides(
        build.reported.withColumn("paired", is_donor(SIDES)), own="{side}"
    )
    group_totals_df = amounts_df.groupBy(*SIDE_PEER_KEYS).agg(
        F.expr(
            "try_divide(sum(own) FILTER (WHERE paired), sum(gdp) FILTER (WHERE paired)) AS pair"
        ),
        F.expr("sum(own) AS own_sum"),
        F.expr("sum(gdp) FILTER (WHERE own IS NOT NULL) AS gdp_sum"),
    )
    world_ratio = F.try_divide(F.sum("own_sum"), F.sum("gdp_sum")).alias("world")
    ratios_df = with_group_statistics(
        materialize(group_totals_df), ["flow", "side", "year"], world_ratio
    ).select(
        *SIDE_PEER_KEYS,
        "pair",
        F.try_divide("own_sum", "gdp_sum").alias("group"),
        "world",
    )
    candidates = {"own": F.col("own")} | {
        name: F.col("gdp") * F.col(name) for name in ("pair", "group", "world")
    }
    basis = F.coalesce(
        *(F.when(amount.isNotNull(), name) for name, amount in candidates.items()),
        F.lit("none"),
    )
    return (
        Lookup(ratios_df, SIDE_PEER_KEYS)
        .join(amounts_df)
        .select(
            "flow",
            "side",
            "economy",
            "year",
            F.coalesce(*candidates.values()).alias("amount"),
            basis.alias("basis"),
        )
    )


def nearest_peer_fill(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR, neighbours: int = 5
) -> DataFrame:
    """Impute missing amounts from the k nearest donors in the same peer group.

    Distance is Euclidean over log population and log GDP. Every non-donor economy gets a row,
    and any side it already has is preserved.
    """
    reported_df = FlowBuild(Inputs(spark, data_dir), [year]).reported.where(
        "population > 0 AND gdp > 0"
    )
    peer_keys = ["flow", "fill_group"]
    points_df = reported_df.selectExpr(
        *peer_keys,
        "economy AS id",
        "ln(population) AS x",
        "ln(gdp) AS y",
        "gdp",
        *SIDES,
    )
    recipients_df = points_df.where(~is_donor(SIDES))
    neighbours_df = nearest_neighbours(
        recipients_df.drop("gdp", *SIDES),
        points_df.where(is_donor(SIDES)),
        peer_keys,
        neighbours,
    )
    ratios_df = neighbours_df.groupBy("id", *peer_keys).agg(
        F.max("place").alias("neighbours"),
        F.min_by("neighbour.id", "place").alias("nearest_economy"),
        *(
            (F.sum(f"neighbour.{side}") / F.sum("neighbour.gdp")).alias(f"{side}_ratio")
            for side in SIDES
        ),
    )
    return recipients_df.join(ratios_df, ["id", *peer_keys], "left").selectExpr(
        "flow",
        "id AS economy",
        "coalesce(neighbours, 0) AS neighbours",
        "nearest_economy",
        *(f"coalesce({side}, gdp * {side}_ratio) AS {side}" for side in SIDES),
    )
