"""Build the regional accounts and publish them by version and year."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import BENCHMARK_YEARS, LATEST_VERSION, LATEST_YEAR, MEASURES
from crossledger.concurrency import run_together
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.measures import compute_accounts, measure_column_name
from crossledger.plans.quarantine import (
    find_malformed_series_codes,
    run_with_quarantine,
    find_invalid_map_entries,
)
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output, log_report
from crossledger.storage.published import (
    VersionYear,
    PublishedAccounts,
    in_pairs,
    read_sheets,
    write_sheets,
)
from crossledger.storage.versions import AddedVersionStore
from crossledger.storage.workspace import materialize

log = logging.getLogger(__name__)

HANDOVER_PAIRS = (("v12", 2023), ("v12", 2019), ("v11c", 2017))


def regional_accounts(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    output_dir: str | None = None,
    peer_map: str | None = None,
) -> DataFrame:
    """Build and write the remittance, investment-income and aid accounts for one version and year.

    Returns the six measures of each listed region, in millions, as written under ``accounts``. Only the
    output for this version and year is overwritten. Raises an error if the version is unknown or either
    source has no column for the year. ``peer_map`` is the path to an alternative peer-group mapping.
    """
    output = Output(spark, output_dir)
    store = PublishedAccounts(spark, output.path("accounts"))
    pairs = [(version, year)]
    inputs = AddedVersionStore(output).extend(Inputs(spark, data_dir, peer_map))
    store.publish(build_accounts(inputs, pairs, output), pairs)
    return store.read(pairs)


def regional_accounts_batch(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    versions: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the accounts for multiple years and versions in one resumable run.

    ``versions`` defaults to every version with a region list. Version-year pairs already completed in
    ``output_dir`` are skipped. The remaining pairs are built in a single pass over the sources.
    """
    output = Output(spark, output_dir)
    inputs = AddedVersionStore(output).extend(Inputs(spark, data_dir))
    store = PublishedAccounts(spark, output.path("accounts"))
    pairs = cross_versions_and_years(
        inputs.versions if versions is None else versions, years
    )
    pending_pairs = sorted(set(pairs) - store.complete_pairs())
    log.info(
        "%d of %d version-year pairs are still to be built",
        len(pending_pairs),
        len(pairs),
    )
    if pending_pairs:
        store.publish(build_accounts(inputs, pending_pairs, output), pending_pairs)
    return store.read(pairs)


def write_accounts(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    file_format: str = "csv",
    output_dir: str | None = None,
) -> DataFrame:
    """Write one year's accounts for every version as CSV, JSON, ORC or Parquet, and read them back."""
    output = Output(spark, output_dir)
    inputs = AddedVersionStore(output).extend(Inputs(spark, data_dir))
    store = PublishedAccounts(
        spark, output.path(f"accounts_{file_format}"), file_format=file_format
    )
    pairs = cross_versions_and_years(inputs.versions, [year])
    if pairs:
        store.publish(build_accounts(inputs, pairs, output), pairs)
    return store.read(pairs)


def export_account_sheets(
    spark: SparkSession,
    data_dir: str,
    pairs: Sequence[VersionYear] = HANDOVER_PAIRS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the accounts as six ordered text sheets per version and year.

    Returns the data read back from ``sheets``, pivoted to one column per sheet and one row per line position.
    """
    output = Output(spark, output_dir)
    inputs = AddedVersionStore(output).extend(Inputs(spark, data_dir))
    write_sheets(build_accounts(inputs, pairs, output), output.path("sheets"), pairs)
    measure_cols = (
        F.max(F.when(F.col("sheet") == measure, F.col("value"))).alias(
            measure_column_name(measure)
        )
        for measure in MEASURES
    )
    lines_df = read_sheets(spark, output.path("sheets"), pairs)
    return lines_df.groupBy("version", "year", "position", "region").agg(*measure_cols)


def cross_versions_and_years(
    versions: Sequence[str], years: Sequence[int]
) -> list[VersionYear]:
    """Return all distinct (version, year) combinations, sorted."""
    return sorted({(version, year) for version in versions for year in years})


def build_accounts(
    inputs: Inputs, pairs: Sequence[VersionYear], output: Output
) -> DataFrame:
    """Validate the parameters and inputs, then compute the accounts for ``pairs``.

    Invalid mapping entries and malformed series codes are quarantined under ``output``. Each flow's imbalance
    is written to ``reports/balance``, overwriting only the partitions of the years being built.
    """
    inputs.check_schemas()
    regions = inputs.classification(*{version for version, _ in pairs})
    build = FlowBuild(inputs, {year for _, year in pairs}, regions)

    def compute_and_report() -> DataFrame:
        accounts_df = compute_accounts(build).where(in_pairs(pairs))
        report_df = build.imbalance.report
        log_report(
            "world payments over receipts", report_df.select("year", "flow", "scale")
        )
        write_report = partial(
            output.replace_partitions, "reports/balance", report_df, ["year"]
        )
        return run_together(
            inputs.spark, partial(materialize, accounts_df), write_report
        )[0]

    return run_with_quarantine(
        output,
        compute_and_report,
        map_entries=find_invalid_map_entries(inputs.fill_map, regions),
        series_codes=find_malformed_series_codes(inputs.bop),
    )
