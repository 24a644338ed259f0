"""Extract and ingestion jobs for balance-of-payments (BOP) series and downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, BOP_ENTRIES, COMPENSATION_TITLE
from crossledger.functions.codes import get_code_field, is_valid_series_code
from crossledger.functions.numbers import MILLION
from crossledger.plans.extracts.indicators import extract_and_report
from crossledger.plans.quarantine import (
    find_malformed_series_codes,
    run_with_quarantine,
)
from crossledger.sources.inputs import Inputs
from crossledger.storage.downloads import CELLS, DOWNLOAD_TABLES, load_downloads
from crossledger.storage.loads import LoadStore
from crossledger.storage.output import Output


def bop_extract(
    spark: SparkSession,
    data_dir: str,
    indicator: str = COMPENSATION_TITLE,
    entry: str = BOP_ENTRIES["paid"],
    years: Sequence[int] = BENCHMARK_YEARS,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract one side of a BOP indicator by economy, gap-filled and converted from millions.

    The item, currency and frequency code fields are not filtered, so an economy can have multiple
    series. Malformed codes are quarantined. Requesting a year with no source column raises an error.
    """
    output = Output(spark, output_dir)
    indicator_series = Inputs(spark, data_dir).bop.only(indicator)
    entry_series = indicator_series.where(
        is_valid_series_code("series_code")
        & (get_code_field("series_code", "entry") == entry)
    )
    cells_df = run_with_quarantine(
        output,
        lambda: extract_and_report(entry_series, years, output),
        series_codes=find_malformed_series_codes(indicator_series),
    )
    economy = get_code_field("series_code", "economy").alias("economy")
    return cells_df.select(
        "series_code", economy, "year", (F.col("value") * MILLION).alias("value")
    )


def ingest_bop_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest downloaded exports, each with its own year headers, into one long-format table.

    Invalid files, lines and cells are quarantined with their raw text and a rejection reason.
    Ingestion is idempotent: files already loaded into ``output_dir`` are skipped.
    """
    store = LoadStore(
        spark, Output(spark, output_dir).path("downloads"), DOWNLOAD_TABLES
    )
    load_downloads(store, Inputs(spark, data_dir).table("bop_downloads"), "files")
    return store.read(CELLS)
