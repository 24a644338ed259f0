"""Jobs on the regional classifications: aggregation by region and concordances between versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crossledger.catalog import LATEST_YEAR
from crossledger.functions.numbers import to_millions, total
from crossledger.operators.components import connected_components
from crossledger.operators.interpolation import interpolate_at_years
from crossledger.operators.regions import REGION_KEYS
from crossledger.operators.skew import Lookup
from crossledger.plans.accounts.build import WeightBuild
from crossledger.plans.quarantine import run_with_quarantine, find_invalid_map_entries
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize


def aggregate_regions(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = None,
    versions: Sequence[str] | None = None,
    output_dir: str | None = None,
    indicators: Sequence[str] | None = None,
) -> DataFrame:
    """Sum every additive indicator over each version's ordered regions, in millions.

    Defaults to all years, versions and additive indicators. Series are gap-filled over time first. A
    region without members or data gets 0. Invalid entries in the region sheets are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    regions = inputs.classification(*versions) if versions else inputs.regions
    indicators = sorted(set(indicators or inputs.additive_indicators))
    # Pack each economy's series into one row and sum them as arrays; only the sums are exploded by year.
    interpolated = interpolate_at_years(inputs.panel, years or inputs.panel.axis)
    members = regions.assign(interpolated.by_economy(*indicators))
    series = interpolated.with_rows(
        members.select(*REGION_KEYS, F.explode("series").alias("indicator", "cells"))
    )
    sums = series.sum_by(*REGION_KEYS, "indicator")
    invalid_entries = find_invalid_map_entries(regions=regions)
    materialized_sums = run_with_quarantine(
        Output(spark, output_dir), sums.materialized, map_entries=invalid_entries
    )
    dense_df = regions.complete(
        materialized_sums.to_long(),
        ["value"],
        indicator=indicators,
        year=interpolated.axis,
    )
    return dense_df.select(
        "version",
        "indicator",
        "year",
        "ordinal",
        "region",
        to_millions("value").alias("value"),
    )


def version_concordance(
    spark: SparkSession, data_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Compute GDP-weighted shares for allocating a region's values to the regions of another version."""
    inputs = Inputs(spark, data_dir)
    gdp = WeightBuild(inputs, [year]).weights.select("economy", "gdp")
    weighted = inputs.regions.placements.join(gdp, "economy", "left")
    blocks = weighted.groupBy("regions").agg(
        F.count("*").alias("economies"), total("gdp").alias("gdp")
    )
    # A block (economies with identical mappings) has one region per version, so the version count bounds its pairs.
    region_pairs = blocks.withColumn("source", F.explode("regions")).withColumn(
        "target", F.explode("regions")
    )
    overlaps = (
        region_pairs.where(F.col("source.version") != F.col("target.version"))
        .groupBy(
            *(F.col(f"source.{name}").alias(f"from_{name}") for name in REGION_KEYS),
            *(F.col(f"target.{name}").alias(f"to_{name}") for name in REGION_KEYS),
        )
        .agg(F.sum("economies").alias("economies"), F.sum("gdp").alias("gdp"))
    )
    total_gdp = F.sum("gdp").over(
        Window.partitionBy("from_version", "from_region", "to_version")
    )
    return overlaps.withColumn("share", F.try_divide("gdp", total_gdp))


def common_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest zones that split no region of any version, so that versions can be compared.

    Economies with identical regions in every version are first merged into one block. Connected
    components are then computed on the region graph, whose size is independent of the number of economies.
    """
    placements = materialize(Inputs(spark, data_dir).regions.placements)
    first_region = F.col("regions")[0].alias("node")
    blocks = materialize(
        placements.groupBy("regions").agg(
            F.min("economy").alias("economy"), F.count("*").alias("economies")
        )
    )
    components = connected_components(
        blocks.select(first_region, F.explode("regions").alias("neighbour"))
    )

    # Attribute each block to its first region only, to avoid double counting.
    node_stats = blocks.groupBy(first_region).agg(
        F.min("economy").alias("economy"), F.sum("economies").alias("economies")
    )
    zone_window = Window.partitionBy("component")
    zones = components.join(node_stats, "node", "left").select(
        "node",
        F.min("economy").over(zone_window).alias("zone_id"),
        F.sum("economies").over(zone_window).alias("zone_economies"),
        F.count("*").over(zone_window).alias("zone_regions"),
    )
    return (
        Lookup(zones, ["node"])
        .join(placements.select("economy", first_region))
        .drop("node")
    )
