"""Alternatives to linear interpolation that fill gaps using the growth of related series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import FLOW_INDICATORS, GDP, WEIGHTS
from crossledger.functions.cells import Cell
from crossledger.functions.numbers import positive
from crossledger.operators.mappings import peer_groups
from crossledger.operators.skew import Lookup
from crossledger.sources.inputs import Inputs
from crossledger.storage.workspace import materialize


def gdp_guided_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in flow series by interpolating their share of GDP.

    Filled values track the economy's growth, whereas forward-filled amounts would stay flat.
    """
    panel = Inputs(spark, data_dir).panel
    economies_df = panel.by_economy(GDP, *FLOW_INDICATORS).withColumn(
        "cells", F.col("series")[GDP]
    )
    gdp_table = panel.with_rows(economies_df).at_years(
        panel.axis, lambda cell: positive(cell.filled)
    )
    series_df = gdp_table.rows.selectExpr(
        "economy", "cells AS gdp", "explode(series) AS (indicator, amounts)"
    )
    flows_df = series_df.where(F.col("indicator") != GDP)
    shares_table = panel.with_rows(
        flows_df.withColumn("cells", F.zip_with("amounts", "gdp", F.try_divide))
    )

    observed = Cell(cells="amounts").value
    estimate = Cell().filled * Cell(cells="gdp").value
    filled_df = shares_table.by_year().withColumn(
        "value", F.coalesce(observed, estimate)
    )
    origin = (
        F.when(observed.isNotNull(), "observed")
        .when(F.isnull("value"), "missing")
        .otherwise("guided")
    )
    return filled_df.select(
        "indicator", "economy", "year", "value", origin.alias("origin")
    )


def backcast_leading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backcast population and GDP before each series' first observation by chain-linking peer growth.

    Each link is the ratio of a year's total to the next year's, over peers that are positive in both years.
    A value is null if any link between its year and the series' ``anchor_year`` is missing.
    """
    inputs, cell = Inputs(spark, data_dir), Cell()
    panel = inputs.distinct_panel.only(*WEIGHTS.values())
    peer_keys = ["fill_group", "indicator"]
    series_df = materialize(panel.rows.join(peer_groups(inputs.fill_map), "economy"))

    next_year_value = Cell(cell.position + 1).value
    links_df = (
        panel.with_rows(series_df)
        .by_year()
        .where((cell.value > 0) & (next_year_value > 0))
        .groupBy(*peer_keys, "position")
        .agg((F.sum(cell.value) / F.sum(next_year_value)).alias("link"))
        .groupBy(*peer_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "link"))).alias(
                "links"
            )
        )
    )
    series_to_backcast_df = Lookup(links_df, peer_keys, width=2 * len(panel.axis)).join(
        series_df.where("cells[0] IS NULL")
    )

    def apply_link(acc: Column, position: Column) -> Column:
        return acc * F.col("links")[position]

    link_positions = F.sequence(cell.next_position - 1, cell.position, F.lit(-1))
    leading_gaps_df = (
        panel.with_rows(series_to_backcast_df)
        .by_year()
        .where(
            cell.value.isNull()
            & (cell.previous_position == 0)
            & (cell.next_position > 0)
        )
    )
    return leading_gaps_df.select(
        "indicator",
        "economy",
        "year",
        panel.year_at(cell.next_position).alias("anchor_year"),
        F.aggregate(link_positions, cell.next_value, apply_link).alias("value"),
    )
