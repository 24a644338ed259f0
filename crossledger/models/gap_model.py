"""A linear model that predicts the missing cells of flow series.

In log space, a flow is its economy's GDP, plus a series-specific share, plus a deviation. The model
predicts that deviation from the series' own deviations before and after the gap and from those of
its peers in the same year. It is trained on a copy of each series (``is_practice``) in which known
cells are masked, so that the training examples resemble real gaps.
"""

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.catalog import FLOW_INDICATORS, GDP
from crossledger.functions.cells import Cell, gap_pattern
from crossledger.functions.numbers import array_median, clamp, coalesce_zero
from crossledger.operators.mappings import peer_groups
from crossledger.operators.reshape import cross_join_values, single_row_df
from crossledger.operators.series import SeriesTable
from crossledger.operators.skew import Lookup
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize

# Predicate on a year that returns whether the cell is masked. It may also reference the series' columns.
Mask = Callable[[Column], Column]

# Log deviations are clipped to this bound, so that unit errors have no more influence than real fluctuations.
MAX_DEVIATION = 1.0
# Deviations decay with distance at a learned mixture of these rates, per year of the axis.
DECAY_RATES = (0.6, 0.9)
# Prior weight, in members, for shrinking a group's mean deviation towards the global mean.
WORLD_WEIGHT = 2.0

_MAX_LOG = 700.0


def predict_gaps(
    inputs: Inputs,
    holdout_mask: Mask,
    training_mask: Mask,
    output: Output,
    model_name: str,
) -> DataFrame:
    """Train and save the model, then predict the missing and held-out cells that have a positive baseline.

    The result has indicator, economy, year, ``actual``, ``predicted`` and ``baseline``, which is the
    value from the time-series fill. Held-out cells are masked before training.
    """
    series = _compute_deviations(
        _build_flows_with_gdp(inputs), holdout_mask, training_mask
    )
    gaps = _with_peer_deviations(series).by_year().where(Cell().value.isNull())
    features = _build_features()
    examples = gaps.withColumns(features)

    trend = Cell(cells="guide").value + F.col("share")
    actual = Cell(cells="truth").value
    deviation = clamp(F.log(actual) - trend, -MAX_DEVIATION, MAX_DEVIATION)
    training = (
        examples.where("is_practice")
        .select(*features, deviation.alias("label"))
        .dropna()
    )
    # An all-zero row does not affect a fit through the origin, and prevents an error on an empty panel.
    zero_row = single_row_df(inputs.spark).withColumns(
        dict.fromkeys(training.columns, F.lit(0.0))
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regressor = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-4)
    model = Pipeline(stages=[assembler, regressor]).fit(
        materialize(training.unionByName(zero_row))
    )
    output.save_model(model_name, model)

    baseline = Cell(cells="amounts", pattern="amounts_pattern")
    to_predict = examples.where(
        ~F.col("is_practice") & baseline.value.isNull() & (baseline.filled > 0)
    )
    predicted = F.exp(clamp(trend + F.col("prediction"), -_MAX_LOG, _MAX_LOG))
    return model.transform(to_predict).select(
        "indicator",
        "economy",
        "year",
        actual.alias("actual"),
        baseline.filled.alias("baseline"),
        predicted.alias("predicted"),
    )


def _build_flows_with_gdp(inputs: Inputs) -> SeriesTable:
    """Return the distinct flow series with their ``fill_group`` and gap-filled log GDP as ``guide``.

    Outside its observed range, or if it is never observed, GDP is assumed to grow at the mean rate of all economies.
    """
    panel = inputs.panel
    growth = _compute_mean_growth(panel.only(GDP).distinct())
    trend = F.lit([growth * (year - panel.axis[0]) for year in panel.axis])
    economies = panel.by_economy(GDP, *FLOW_INDICATORS).join(
        peer_groups(inputs.fill_map), "economy", "left"
    )
    gdp = F.coalesce(F.col("series")[GDP], F.array())
    detrended = economies.withColumn(
        "cells", F.zip_with(gdp, trend, lambda value, offset: F.log(value) - offset)
    )

    def fill_log_gdp(cell: Cell) -> Column:
        return coalesce_zero(F.coalesce(cell.filled, cell.next_value)) + F.element_at(
            trend, cell.position
        )

    with_log_gdp = panel.with_rows(detrended).at_years(panel.axis, fill_log_gdp).rows
    series = with_log_gdp.selectExpr(
        "economy",
        "fill_group",
        "cells AS guide",
        "explode(series) AS (indicator, cells)",
    )
    return panel.with_rows(series.where(F.col("indicator") != GDP))


def _compute_mean_growth(series: SeriesTable) -> float:
    """Return the mean log growth per calendar year between consecutive positive observations."""
    log_series = series.with_columns(
        cells=F.transform("cells", lambda value: F.log(value))
    )
    cell = Cell()
    growth = (cell.value - cell.previous_value) / (
        F.col("year") - series.year_at(cell.previous_position)
    )
    return (
        log_series.by_year()
        .agg(coalesce_zero(F.avg(clamp(growth, -MAX_DEVIATION, MAX_DEVIATION))))
        .first()[0]
    )


def _compute_deviations(
    flows: SeriesTable, holdout_mask: Mask, training_mask: Mask
) -> SeriesTable:
    """Return the original series and their training copies, with deviations as cells.

    ``amounts`` holds the unmasked cells and ``truth`` the ground truth. ``share`` is the series'
    median log ratio to GDP.
    """
    is_practice = F.col("is_practice")

    def apply_mask(cells: str, mask: Mask) -> Column:
        return F.transform(
            cells, lambda cell, index: F.when(~mask(flows.year_at(index + 1)), cell)
        )

    copies = (
        cross_join_values(
            flows.rows.withColumn("known", apply_mask("cells", holdout_mask)),
            is_practice=[False, True],
        )
        .withColumn(
            "amounts",
            F.when(is_practice, apply_mask("known", training_mask)).otherwise(
                F.col("known")
            ),
        )
        .withColumn(
            "shares",
            F.zip_with(
                "amounts", "guide", lambda amount, log_gdp: F.log(amount) - log_gdp
            ),
        )
        .withColumn("share", array_median("shares"))
    )
    deviations = F.transform(
        "shares", lambda x: clamp(x - F.col("share"), -MAX_DEVIATION, MAX_DEVIATION)
    )
    rows = copies.select(
        *flows.labels,
        "is_practice",
        "share",
        "amounts",
        gap_pattern("amounts").alias("amounts_pattern"),
        F.when(is_practice, F.col("known")).otherwise(F.col("cells")).alias("truth"),
        deviations.alias("cells"),
    )
    return flows.with_rows(materialize(rows))


def _with_peer_deviations(series: SeriesTable) -> SeriesTable:
    """Add ``peers``, the mean deviation of the series' group in each year, and ``own_offset``."""
    world_keys = ["is_practice", "indicator"]
    num_years = len(series.axis)
    group_keys = ["fill_group", *world_keys]

    def agg_per_year(template: str, name: str) -> Column:
        return F.expr(
            f"array({', '.join(template.format(index) for index in range(num_years))})"
        ).alias(name)

    sums = series.rows.groupBy(*group_keys).agg(
        agg_per_year("sum(cells[{}])", "sums"),
        agg_per_year("count(cells[{}])", "counts"),
    )
    groups = Lookup(sums, group_keys, width=2 * num_years)
    means = groups.table.groupBy(*world_keys).agg(
        agg_per_year("try_divide(sum(sums[{0}]), sum(counts[{0}]))", "world")
    )
    rows = Lookup(means, world_keys, width=num_years).join(groups.join(series.rows))

    def shrink_group_mean(world_mean: Column, index: Column) -> Column:
        pooled = coalesce_zero(F.col("sums")[index]) + world_mean * WORLD_WEIGHT
        return pooled / (coalesce_zero(F.col("counts")[index]) + WORLD_WEIGHT)

    with_peers = rows.withColumn("peers", F.transform("world", shrink_group_mean))
    own_offset = array_median(
        F.zip_with("cells", "peers", lambda own, peer: own - peer)
    )
    return series.with_rows(with_peers.withColumn("own_offset", own_offset))


def _build_features() -> dict[str, Column]:
    cell = Cell()
    peers = Cell(cells="peers")
    offset = F.col("own_offset")
    neighbours = {
        "before": (
            cell.previous_value - peers.previous_value - offset,
            cell.position - cell.previous_position,
        ),
        "after": (
            cell.next_value - peers.next_value - offset,
            cell.next_position - cell.position,
        ),
    }
    features = {"offset": offset, "peers_now": peers.value}
    for index, rate in enumerate(DECAY_RATES):
        for side, (deviation, distance) in neighbours.items():
            features[f"own_{side}_{index}"] = deviation * F.pow(rate, distance)
        # Fall back to the peers' earlier deviation for years in which no peer has reported yet.
        decayed = peers.previous_value * F.pow(
            rate, cell.position - cell.previous_position
        )
        features[f"peers_before_{index}"] = F.when(peers.value.isNull(), decayed)
    return {name: coalesce_zero(value) for name, value in features.items()}
