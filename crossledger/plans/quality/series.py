"""Coverage profiling, gap and spike detection, and interpolation backtesting for time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS
from crossledger.functions.cells import Cell
from crossledger.functions.numbers import positive
from crossledger.operators.reshape import union_by_name
from crossledger.sources.inputs import Inputs

ORIGINS = ("observed", "interpolated", "carried", "missing")


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed, interpolated, carried and missing values by source, indicator and year."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "panel": inputs.panel,
        "bop": inputs.bop.where(F.col("indicator").isNotNull()),
    }
    origin_counts = [
        F.count_if(F.col("origin") == origin).alias(origin) for origin in ORIGINS
    ]
    return union_by_name(
        series.gaps_by_year()
        .withColumn("origin", Cell().origin)
        .groupBy(F.lit(source).alias("source"), "indicator", "year")
        .agg(F.count("*").alias("series_count"), *origin_counts)
        for source, series in sources.items()
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive missing cells, with its gap type and number of benchmark years."""
    panel = Inputs(spark, data_dir).panel
    cell = Cell()
    is_leading = cell.previous_position == 0
    is_trailing = cell.next_position == 0
    end_position = F.when(is_trailing, len(panel.axis)).otherwise(
        cell.next_position - 1
    )
    gap_type = (
        F.when(is_leading & is_trailing, "empty")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    gap_starts_df = panel.gaps_by_year().where(
        ~cell.is_observed & (cell.previous_position == cell.position - 1)
    )
    gaps_df = gap_starts_df.select(
        "indicator",
        "economy",
        F.col("year").alias("first_year"),
        panel.year_at(end_position).alias("last_year"),
        (end_position - cell.position + 1).alias("cells"),
        gap_type.otherwise("inner").alias("kind"),
    )
    benchmark_flags = (
        F.lit(year).between(F.col("first_year"), F.col("last_year")).cast("int")
        for year in BENCHMARK_YEARS
    )
    return gaps_df.withColumn("benchmark_years", sum(benchmark_flags))


def series_spikes(spark: SparkSession, data_dir: str, factor: float = 8.0) -> DataFrame:
    """Find likely unit errors: observations at least ``factor`` times above or below both neighbours.

    Only positive observations of additive indicators are compared.
    """
    inputs, cell = Inputs(spark, data_dir), Cell()
    panel = inputs.panel.only(*inputs.additive_indicators)
    value = cell.value
    previous_value = cell.previous_value
    next_value = cell.next_value
    is_high = (value >= previous_value * factor) & (value >= next_value * factor)
    is_low = (value * factor <= previous_value) & (value * factor <= next_value)
    cells_df = panel.with_columns(cells=F.transform("cells", positive)).by_year()
    spikes_df = cells_df.where(is_high | is_low).select(
        "indicator",
        "economy",
        "year",
        value.alias("value"),
        F.when(is_high, "high").otherwise("low").alias("direction"),
        panel.year_at(cell.previous_position).alias("previous_year"),
        previous_value.alias("previous_value"),
        panel.year_at(cell.next_position).alias("next_year"),
        next_value.alias("next_value"),
    )
    # Deduplicate last so that only the few spike rows are shuffled instead of the whole panel.
    return spikes_df.distinct()


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure linear interpolation and forward-fill error with leave-one-out validation.

    ``span`` is the distance between the held-out observation's neighbours. Each error metric is the
    sum of absolute errors divided by the sum of absolute values.
    """
    cell = Cell()
    cells_df = Inputs(spark, data_dir).distinct_panel.by_year()
    holdout_df = cells_df.where(
        cell.value.isNotNull() & (cell.previous_position > 0) & (cell.next_position > 0)
    )

    def compute_weighted_error(estimate: Column) -> Column:
        return F.try_divide(
            F.sum(F.abs(estimate - cell.value)), F.sum(F.abs(cell.value))
        )

    return holdout_df.groupBy(
        "indicator", (cell.next_position - cell.previous_position).alias("span")
    ).agg(
        F.count("*").alias("cells"),
        compute_weighted_error(cell.on_line).alias("linear_error"),
        compute_weighted_error(cell.previous_value).alias("carry_error"),
    )
