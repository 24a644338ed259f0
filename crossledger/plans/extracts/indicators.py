"""Extracts from the wide panel of annual indicators."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import CONSTANT_PRICE_GDP
from crossledger.operators.interpolation import extract_filled_series, interpolate
from crossledger.operators.series import SeriesTable
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import SERIES_KEYS
from crossledger.storage.output import Output, log_report

OBSERVATION_COLUMNS = ("indicator", "economy", "year", "value")

# Approximate row limit per task, because each task sorts all the rows it writes to a partitioned table.
OBSERVATIONS_PER_TASK = 1_000_000


def wide_to_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the wide panel to one row per series and year, including null values, and write it.

    The table is partitioned by indicator. Range partitioning bounds each task's size, so a large indicator
    is split across many tasks and each task opens few files. Rerunning overwrites the existing rows.
    """
    inputs = Inputs(spark, data_dir)
    wide_df = inputs.table("indicator_panel")
    num_partitions = math.ceil(
        wide_df.count() * len(inputs.panel.axis) / OBSERVATIONS_PER_TASK
    )
    repartitioned_df = wide_df.repartitionByRange(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        "indicator",
        "economy",
    )
    series = SeriesTable.from_wide(
        repartitioned_df.dropDuplicates(list(SERIES_KEYS)), SERIES_KEYS
    )
    observations_df = series.to_long().select(*OBSERVATION_COLUMNS)
    saved_df = Output(spark, output_dir).save(
        "observations", observations_df, ["indicator"]
    )
    # Spark reads an empty partition value back as null.
    return saved_df.fillna("", subset=["indicator"])


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in every series by linear interpolation, recording each value's source in ``origin``."""
    return interpolate(Inputs(spark, data_dir).distinct_panel).select(
        *OBSERVATION_COLUMNS, "origin"
    )


def series_since(
    spark: SparkSession,
    data_dir: str,
    indicators: Sequence[str] = (CONSTANT_PRICE_GDP,),
    first_year: int = 2015,
    output_dir: str | None = None,
) -> DataFrame:
    """Return gap-filled series from ``first_year`` onward, for economies with a value in that period.

    Earlier observations are still used as interpolation endpoints. ``first_year`` need not be a panel column.
    """
    panel = Inputs(spark, data_dir).panel
    years = [year for year in panel.axis if year >= first_year]
    return _extract_indicators(panel, indicators, years, Output(spark, output_dir))


def series_at_years(
    spark: SparkSession,
    data_dir: str,
    indicators: Sequence[str] = (CONSTANT_PRICE_GDP,),
    years: Sequence[int] = (2015, 2023),
    output_dir: str | None = None,
) -> DataFrame:
    """Return gap-filled values for ``years``, for economies with a value in at least one of them.

    Observations in other years are still used as interpolation endpoints. A year with no column raises an error.
    """
    return _extract_indicators(
        Inputs(spark, data_dir).panel, indicators, years, Output(spark, output_dir)
    )


def extract_and_report(
    series: SeriesTable, years: Iterable[int], output: Output
) -> DataFrame:
    """Extract ``years`` in long format and write per-year row and non-null counts to ``reports/counts``."""
    long_df = extract_filled_series(series, years).materialized().to_long()
    counts_df = long_df.groupBy("year").agg(
        F.count("*").alias("rows"), F.count("value").alias("non_null")
    )
    log_report("extracted", output.report("counts", counts_df))
    return long_df


def _extract_indicators(
    panel: SeriesTable, codes: Sequence[str], years: Iterable[int], output: Output
) -> DataFrame:
    series = panel.only(codes) if isinstance(codes, str) else panel.only(*codes)
    return extract_and_report(series, years, output).select(*OBSERVATION_COLUMNS)
