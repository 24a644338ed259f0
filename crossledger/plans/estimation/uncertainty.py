"""Monte Carlo uncertainty intervals for the published accounts, covering gap-filling and imputation error.

The error distribution of each fill method is estimated from known values. Every filled amount is then
perturbed accordingly over many draws, and each draw is balanced, floored and aggregated like the
published accounts. An amount imputed from peers also inherits the error of its GDP if that was filled too.
Observed values and manual overrides are treated as exact.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import FLOWS, GDP, LATEST_VERSION, LATEST_YEAR, MEASURES, SIDES
from crossledger.functions.cells import Cell
from crossledger.functions.numbers import coalesce_zero, positive
from crossledger.operators.balancing import Imbalance, floor_amounts
from crossledger.operators.imputation import is_donor, add_leave_one_out_estimates
from crossledger.operators.regions import REGION_KEYS
from crossledger.operators.reshape import unpivot_sides, union_by_name
from crossledger.operators.series import SeriesTable
from crossledger.operators.skew import Lookup, repartition_by_keys
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.figures import (
    PANEL_FLOW_SLOTS,
    compensation_series,
    panel_series,
)
from crossledger.plans.accounts.measures import ACCOUNT_COLUMNS, to_measures
from crossledger.sources.inputs import Inputs
from crossledger.storage.workspace import materialize

# Error components and their seed keys; amounts with equal keys share that component's noise. An amount has an
# idiosyncratic error, a shared error (from its group's ratio or the gap-filled years), and the same two for its GDP.
_ERROR_COMPONENT_KEYS = {
    "own": ("economy", "series"),
    "shared": ("series", "shared_by"),
    "own_gdp": ("economy",),
    "shared_gdp": ("gdp_shared_by",),
}

_BASELINE_DRAW = 0


def accounts_uncertainty(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    coverage: float = 0.9,
    draws: int = 200,
    unit_mistake: float = 100.0,
) -> DataFrame:
    """Return each published value with a ``std_error`` and an interval from ``low`` to ``high``, in millions.

    The interval spans the central ``coverage`` fraction of the draws, widened if necessary to include
    the published value. Draws are seeded from hashes of the keys, so results are deterministic.
    A value that differs from the previous year or from its peer estimate by a factor of ``unit_mistake``
    or more is treated as a unit error and excluded when estimating the error parameters.
    """
    inputs = Inputs(spark, data_dir)
    build = FlowBuild(
        inputs, [year], inputs.classification(version), note=_gap_exposure
    )
    totals_df = materialize(
        _simulate_regional_totals(
            _with_error_parameters(build, math.log(unit_mistake)), draws
        )
    )
    imbalance = Imbalance(totals_df, flow=FLOWS, draw=range(_BASELINE_DRAW, draws + 1))
    measures_df = to_measures(
        floor_amounts(imbalance.balance(totals_df)), [*REGION_KEYS, "draw"]
    )

    published_value = F.max(F.when(F.col("draw") == _BASELINE_DRAW, F.col("value")))
    simulated_value = F.when(F.col("draw") != _BASELINE_DRAW, F.col("value"))
    bounds = F.percentile(simulated_value, [(1 - coverage) / 2, (1 + coverage) / 2])
    aggregates = {
        "value": published_value,
        "low": F.least(bounds[0], published_value),
        "high": F.greatest(bounds[1], published_value),
        "std_error": F.stddev(simulated_value),
    }
    intervals_df = measures_df.groupBy(*REGION_KEYS, "measure").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    all_regions_df = build.regions.complete(
        intervals_df, list(aggregates), measure=list(MEASURES)
    )
    return all_regions_df.withColumn("year", F.lit(year)).select(
        *ACCOUNT_COLUMNS, "low", "high", "std_error"
    )


def _with_error_parameters(build: FlowBuild, max_log_ratio: float) -> DataFrame:
    """Return each unbalanced amount with its log-scale ``bias`` and a standard deviation per error component."""
    series_key = F.concat_ws("_", "flow", "side")
    donors_df = build.reported.where(is_donor(SIDES))
    known_gdp_df = build.weights.where("gdp IS NOT NULL AND NOT gdp_imputed")
    flow_holdout_df = unpivot_sides(
        add_leave_one_out_estimates(donors_df, SIDES, "gdp", build.peers),
        amount="{side}",
        estimate="{side}_estimate",
    )
    gdp_holdout_df = add_leave_one_out_estimates(
        known_gdp_df, ["gdp"], "population", ["fill_group"]
    )
    residuals_df = union_by_name(
        [
            flow_holdout_df.select(
                series_key.alias("series"),
                _log_ratio("amount", "estimate", max_log_ratio).alias("miss"),
            ),
            gdp_holdout_df.select(
                F.lit("gdp").alias("series"),
                _log_ratio("gdp", "gdp_estimate", max_log_ratio).alias("miss"),
            ),
        ]
    )
    peer_std_df = residuals_df.groupBy("series").agg(
        F.stddev("miss").alias("peer_spread")
    )
    params_df = (
        _estimate_random_walk_parameters(build.inputs, max_log_ratio)
        .join(peer_std_df, "series", "full")
        .fillna(0)
    )
    params_lookup = Lookup(
        params_df.select("series", F.struct(*params_df.columns[1:]).alias("scales")),
        ["series"],
    )

    def weight_concentration(weight_col: str) -> Column:
        return F.try_divide(
            F.sqrt(F.sum(F.pow(weight_col, 2))), F.sum(F.abs(weight_col))
        )

    flow_group_lookup = Lookup.of_groups(
        donors_df, build.peers, weight_concentration("gdp").alias("concentration")
    )
    gdp_group_lookup = Lookup.of_groups(
        known_gdp_df,
        ["fill_group"],
        weight_concentration("population").alias("gdp_concentration"),
    )
    flows_df = params_lookup.join(
        gdp_group_lookup.join(flow_group_lookup.join(build.estimated)).withColumn(
            "series", F.lit("gdp")
        )
    )
    amounts_df = unpivot_sides(
        flows_df, amount="{side}", imputed="{side}_imputed", note="{side}_note"
    ).dropna(subset="amount")
    enriched_df = params_lookup.join(
        amounts_df.withColumnRenamed("scales", "gdp_scales").withColumn(
            "series", series_key
        )
    )

    bias, own_std, shared_std, shared_by = _error("")
    # GDP error only applies to amounts imputed from peers, as only those are proportional to GDP.
    gdp_bias, own_gdp_std, shared_gdp_std, gdp_shared_by = (
        F.when(F.col("imputed"), expr) for expr in _error("gdp_")
    )
    std_cols = (
        coalesce_zero(std).alias(name)
        for std, name in zip(
            (own_std, shared_std, own_gdp_std, shared_gdp_std), _ERROR_COMPONENT_KEYS
        )
    )
    return enriched_df.select(
        *("economy", "series", "flow", "side", "amount"),
        F.inline_outer("regions"),
        (coalesce_zero(bias) + coalesce_zero(gdp_bias)).alias("bias"),
        *std_cols,
        shared_by.alias("shared_by"),
        gdp_shared_by.alias("gdp_shared_by"),
    )


def _error(prefix: str) -> tuple[Column, Column, Column, Column]:
    """Return a value's bias, idiosyncratic and shared standard deviations, and the key for the shared error."""
    imputed, gap_info, params = (
        F.col(prefix + name) for name in ("imputed", "note", "scales")
    )
    own_std = params["peer_spread"]
    shared_std = params["peer_spread"] * F.col(f"{prefix}concentration")
    sqrt_exposure = F.sqrt(gap_info["exposure"])
    # A ratio of sums is unbiased, so its error factor has mean 1. A forward-filled value is biased by missed growth.
    return (
        F.when(imputed, -(own_std * own_std + shared_std * shared_std) / 2).otherwise(
            params["drift"] * gap_info["years_carried"]
        ),
        F.when(imputed, own_std).otherwise(params["volatility"] * sqrt_exposure),
        F.when(imputed, shared_std).otherwise(params["shock"] * sqrt_exposure),
        F.when(imputed, F.col("fill_group")),
    )


def _estimate_random_walk_parameters(inputs: Inputs, max_log_ratio: float) -> DataFrame:
    """Estimate each series' ``drift``, common ``shock`` and idiosyncratic ``volatility`` from annual log changes."""

    def extract_log_changes(
        table: SeriesTable, select_series: Callable[..., DataFrame]
    ) -> DataFrame:
        def log_change(cell: Cell) -> Column:
            is_consecutive = (
                table.year_at(cell.position) - table.year_at(cell.position - 1) == 1
            )
            return F.when(
                is_consecutive,
                _log_ratio(
                    cell.value, F.get(cell.cells, cell.position - 2), max_log_ratio
                ),
            )

        series_df = (
            select_series(table, years=table.axis, change=log_change)
            .select("economy", "slot", "change")
            .distinct()
        )
        return series_df.select(
            F.col("slot").alias("series"),
            F.posexplode_outer("change").alias("position", "change"),
        )

    panel_changes_df = extract_log_changes(
        inputs.panel, partial(panel_series, slots={"gdp": GDP, **PANEL_FLOW_SLOTS})
    )
    changes_df = union_by_name(
        [panel_changes_df, extract_log_changes(inputs.bop, compensation_series)]
    ).dropna()
    yearly_stats_df = changes_df.groupBy("series", "position").agg(
        F.count("*").alias("n"),
        F.avg("change").alias("mean"),
        F.variance("change").alias("variance"),
    )
    # Subtract the sampling variance of the yearly means so that it is not counted as a common shock.
    return (
        yearly_stats_df.where("n > 1")
        .groupBy("series")
        .agg(
            F.avg("mean").alias("drift"),
            F.expr("sqrt(greatest(variance(mean) - avg(variance / n), 0)) AS shock"),
            F.expr("sqrt(sum(variance * n) / sum(n)) AS volatility"),
        )
    )


def _log_ratio(
    numerator: Column | str, denominator: Column | str, max_log_ratio: float
) -> Column:
    log_ratio = F.log(F.try_divide(numerator, denominator))
    return F.when(F.abs(log_ratio) < max_log_ratio, log_ratio)


def _gap_exposure(cell: Cell) -> Column:
    """Return a struct measuring a gap-filled cell's distance from the nearest observations.

    ``exposure`` is the variance of a random walk at the cell, in units of annual variance, conditional on
    both neighbouring observations for an interpolated cell, or on the previous one for a forward-filled cell.
    """
    steps_back = cell.position - cell.previous_position
    steps_ahead = cell.next_position - cell.position
    is_filled = cell.value.isNull()
    is_trailing = cell.next_position == 0
    return F.struct(
        F.when(is_filled & is_trailing, steps_back)
        .when(
            is_filled, F.try_divide(steps_back * steps_ahead, steps_back + steps_ahead)
        )
        .alias("exposure"),
        F.when(is_filled & is_trailing, steps_back).alias("years_carried"),
    )


def _simulate_regional_totals(amounts_df: DataFrame, draws: int) -> DataFrame:
    """Simulate ``paid`` and ``rec`` totals per draw, flow and region. Unmapped economies have a null region.

    Balancing scales a whole side by one factor, so amounts with the same sign are floored identically and
    can be pre-aggregated. Only these partial sums are shuffled, never the per-economy draws.
    """
    group_keys = [*REGION_KEYS, "flow", "side", "is_negative"]
    signed_df = amounts_df.withColumn("is_negative", F.col("amount") < 0)
    is_exact = F.greatest(F.abs("bias"), *_ERROR_COMPONENT_KEYS) == 0
    draw_id = F.explode(F.sequence(F.lit(_BASELINE_DRAW), F.lit(draws)))
    exact_df = (
        signed_df.where(is_exact)
        .groupBy(*group_keys)
        .agg(F.sum("amount").alias("amount"))
        .withColumn("draw", draw_id)
    )

    seed_cols = {
        f"{name}_seed": F.xxhash64(F.lit(name), *seed_keys)
        for name, seed_keys in _ERROR_COMPONENT_KEYS.items()
    }
    seeded_df = (
        signed_df.where(~is_exact)
        .withColumns(seed_cols)
        .select(*group_keys, "amount", "bias", *_ERROR_COMPONENT_KEYS, *seed_cols)
    )
    log_error = F.col("bias") + sum(
        coalesce_zero(positive(name) * _standard_normal(f"{name}_seed"))
        for name in _ERROR_COMPONENT_KEYS
    )
    error_factor = F.when(F.col("draw") == _BASELINE_DRAW, 1.0).otherwise(
        F.exp(log_error)
    )
    draws_df = repartition_by_keys(seeded_df, "own_seed").withColumn("draw", draw_id)
    perturbed_df = draws_df.select(
        *group_keys, "draw", (F.col("amount") * error_factor).alias("amount")
    )

    side_totals = (
        F.sum(F.when(F.col("side") == side, F.col("amount"))).alias(side)
        for side in SIDES
    )
    return (
        exact_df.unionByName(perturbed_df)
        .groupBy(*REGION_KEYS, "flow", "is_negative", "draw")
        .agg(*side_totals)
    )


def _standard_normal(seed_col: str) -> Column:
    """Generate a standard normal variate from a hash of the row's seed and draw, using the Box-Muller transform."""
    hash_bits = F.xxhash64(seed_col, "draw")
    u1 = (F.shiftrightunsigned(hash_bits, 32) + 0.5) / 2**32
    u2 = hash_bits.bitwiseAND(2**32 - 1) / 2**32
    return F.sqrt(F.log(u1) * -2) * F.cos(u2 * math.tau)
