"""Two-way fixed effects imputation, from a series' own level and its peer group's year effects.

Within each group, ln(cell) is fitted by least squares with one effect per economy and one per year.
The economy effects are determined by the year effects, so they can be eliminated. This leaves one
equation per year, whose coefficients are simple sums over the group's economies.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import PANEL_FLOWS
from crossledger.functions.cells import OBSERVED, Cell
from crossledger.functions.numbers import array_mean
from crossledger.operators.mappings import peer_groups
from crossledger.operators.series import SeriesTable
from crossledger.operators.skew import Lookup
from crossledger.sources.inputs import Inputs
from crossledger.storage.workspace import materialize


def two_way_effects_fill(
    spark: SparkSession, data_dir: str, indicator: str = PANEL_FLOWS["remittances"][1]
) -> DataFrame:
    """Return an ``estimate`` for every gap in an indicator (default: received remittances), including leading gaps.

    Only positive cells are used for fitting. The estimate is null if no path of such cells connects
    the economy to the year, since the model is then not identified for that cell.
    """
    inputs = Inputs(spark, data_dir)
    panel = inputs.distinct_panel.only(indicator)
    grouped = panel.rows.join(peer_groups(inputs.fill_map), "economy").where(
        F.array_max("cells") > 0
    )
    log_df = grouped.withColumns(
        {
            "amounts": F.col("cells"),
            "cells": F.transform("cells", lambda value: F.log(value)),
        }
    )
    log_series = panel.with_rows(materialize(log_df))

    fitted = Lookup(
        _fit_year_effects(log_series), ["fill_group"], width=2 * len(panel.axis)
    ).join(log_series.rows)
    level = array_mean(
        F.zip_with("cells", "effects", lambda value, effect: value - effect)
    )
    gaps = (
        panel.with_rows(fitted.withColumn("level", level))
        .by_year()
        .where(Cell(cells="amounts").value.isNull())
    )
    is_connected = (
        Cell(cells="components").value
        == Cell(F.instr("pattern", OBSERVED), "components").value
    )
    estimate = F.when(is_connected, F.exp(F.col("level") + Cell(cells="effects").value))
    return gaps.select("economy", "year", "fill_group", estimate.alias("estimate"))


def _fit_year_effects(log_series: SeriesTable) -> DataFrame:
    """Fit each group's year ``effects``, and label each year's connected component in ``components``."""
    num_years = len(log_series.axis)
    series = log_series.with_columns(
        mean=array_mean("cells"), part=1 / F.size(F.array_compact("cells"))
    )
    observed = series.by_year().where(Cell().value.isNotNull())
    overlap_sql = ", ".join(
        f"sum(if(cells[{index}] IS NULL, 0, part))" for index in range(num_years)
    )
    equations = observed.groupBy("fill_group", "position").agg(
        F.expr(
            f"array(position - 1, sum(cells[position - 1] - mean), {overlap_sql})"
        ).alias("equation")
    )

    @F.pandas_udf("effects array<double>, components array<int>")
    def solve(groups: pd.Series) -> pd.DataFrame:
        residuals = np.zeros((len(groups), num_years, 1))
        overlap = np.zeros((len(groups), num_years, num_years))
        for group_index, flat_equations in enumerate(groups):
            rows = np.reshape(flat_equations, (-1, num_years + 2))
            years = rows[:, 0].astype(int)
            residuals[group_index, years, 0], overlap[group_index, years] = (
                rows[:, 1],
                rows[:, 2:],
            )
        connected = (overlap > 0) | np.eye(num_years, dtype=bool)
        for _ in range(num_years.bit_length()):
            connected = connected @ connected
        # Effects are only identified up to a constant per component, so constrain each component's sum to 0.
        system = (
            overlap.sum(axis=2)[:, :, None] * np.eye(num_years) - overlap + connected
        )
        effects = np.linalg.solve(system, residuals)[:, :, 0]
        return pd.DataFrame(
            {
                "effects": list(effects),
                "components": list(connected.argmax(axis=2).astype("int32")),
            }
        )

    systems = equations.groupBy("fill_group").agg(
        F.flatten(F.collect_list("equation")).alias("equations")
    )
    return systems.select("fill_group", solve("equations").alias("solution")).select(
        "fill_group", "solution.*"
    )
