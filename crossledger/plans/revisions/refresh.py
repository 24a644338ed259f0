"""Rebuild the accounts after changes to mappings or source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import (
    BENCHMARK_YEARS,
    COMPENSATION_TITLE,
    UPCOMING_YEAR,
    LATEST_VERSION,
    LATEST_YEAR,
)
from crossledger.concurrency import run_together
from crossledger.operators.regions import Classification
from crossledger.operators.revisions import apply_revisions
from crossledger.operators.series import SeriesTable
from crossledger.plans.accounts.build import FlowBuild
from crossledger.plans.accounts.measures import (
    compute_accounts,
    compute_regional_measures,
)
from crossledger.plans.accounts.publish import cross_versions_and_years, build_accounts
from crossledger.plans.quarantine import run_with_quarantine
from crossledger.plans.revisions.merges import (
    BOP_CELLS,
    BOP_TITLES,
    edited_region_map,
    merged_bop,
)
from crossledger.plans.revisions.vintages import load_account_series
from crossledger.sources.inputs import ACCOUNT_TABLES, Inputs
from crossledger.storage.downloads import QUARANTINE
from crossledger.storage.output import Output
from crossledger.storage.published import ACCOUNT_KEYS, PublishedAccounts
from crossledger.storage.workspace import materialize


def republish_after_map_edits(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    published_years: Sequence[int] = BENCHMARK_YEARS[-2:],
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild one (version, year) partition with the edited region map and return all published accounts.

    Missing partitions for ``published_years`` are backfilled first using the unedited maps.
    All other partitions are left untouched. Imputation and balancing do not depend on regions,
    so economy-level amounts are computed once and reused for both steps.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    inputs.check_schemas([*ACCOUNT_TABLES, "region_map_edits"])
    region_set = inputs.classification(version).region_set
    store = PublishedAccounts(spark, output.path("accounts"))
    missing_partitions = (
        set(cross_versions_and_years(inputs.versions, published_years))
        - store.complete_pairs()
    )
    build = FlowBuild(
        inputs,
        {year, *(missing_year for _, missing_year in missing_partitions)},
        inputs.regions,
    )

    def backfill_missing_partitions() -> None:
        if missing_partitions:
            store.publish(compute_accounts(build), missing_partitions)

    _, edited_map_df = run_together(
        spark, backfill_missing_partitions, lambda: edited_region_map(inputs, output)
    )
    edited_regions = Classification(edited_map_df, region_set).only(version)
    store.publish(
        compute_regional_measures(
            edited_regions.assign(build.reconciled), edited_regions, year=[year]
        ),
        [(version, year)],
    )
    return store.read().withColumn(
        "rebuilt", (F.col("version") == version) & (F.col("year") == year)
    )


def refresh_accounts(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = BENCHMARK_YEARS,
    new_year: int = UPCOMING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored accounts after source revisions and return the old and new values.

    ``old_value`` is computed from the unrevised panel on the first run and preserved on later runs.
    ``new_value`` is always fully recomputed, since one revision can affect other years through
    interpolation and every region through peer ratios and balancing. Both are written to
    ``refreshed_accounts``, and the new values overwrite those in ``accounts``.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    inputs.check_schemas([*ACCOUNT_TABLES, "indicator_revisions"])
    value_types = {"old_value": "double", "new_value": "double"}
    store = PublishedAccounts(spark, output.path("refreshed_accounts"), value_types)
    partitions = cross_versions_and_years(inputs.versions, years)
    missing_partitions = set(partitions) - store.complete_pairs()
    revised_inputs = inputs.replacing(
        panel=apply_revisions(*load_account_series(inputs, new_year))
    )

    def backfill_baseline() -> None:
        if missing_partitions:
            baseline_df = compute_accounts(
                FlowBuild(
                    inputs, {year for _, year in missing_partitions}, inputs.regions
                )
            )
            store.publish(
                baseline_df.withColumns(dict.fromkeys(value_types, F.col("value"))),
                missing_partitions,
            )

    def rebuild_accounts() -> DataFrame:
        return materialize(
            compute_accounts(FlowBuild(revised_inputs, years, inputs.regions))
        )

    _, refreshed_df = run_together(spark, backfill_baseline, rebuild_accounts)
    updated_df = (
        store.read(partitions)
        .join(refreshed_df, list(ACCOUNT_KEYS), "right")
        .withColumn("new_value", F.col("value"))
    )
    run_together(
        spark,
        lambda: store.publish(updated_df.fillna(0, subset=["old_value"]), partitions),
        lambda: PublishedAccounts(spark, output.path("accounts")).publish(
            refreshed_df, partitions
        ),
    )
    return store.read(partitions)


def current_accounts(
    spark: SparkSession,
    data_dir: str,
    year: int = LATEST_YEAR,
    version: str = LATEST_VERSION,
    new_year: int = UPCOMING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Build and publish one (version, year) partition with all pending source changes applied.

    Revisions update the panel, downloads update compensation of employees, and edits update the region map.
    Both sources are extended with ``new_year``, so accounts can also be built for that year. Unparseable
    download lines are quarantined, as are downloaded compensation values for any other new year.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    inputs.check_schemas(
        [*ACCOUNT_TABLES, "indicator_revisions", "bop_downloads", "region_map_edits"]
    )
    region_set = inputs.classification(version).region_set
    current_inputs = inputs.replacing(
        panel=apply_revisions(*load_account_series(inputs, new_year)),
        bop=merge_current_compensation(inputs, output, new_year),
        regions=Classification(edited_region_map(inputs, output), region_set),
    )
    store = PublishedAccounts(spark, output.path("accounts"))
    partitions = [(version, year)]
    store.publish(build_accounts(current_inputs, partitions, output), partitions)
    return store.read(partitions)


def merge_current_compensation(
    inputs: Inputs, output: Output, new_year: int
) -> SeriesTable:
    """Return the merged series titled compensation of employees in the base extract or any download."""
    store = merged_bop(inputs, output)
    year_axis = inputs.bop.with_year(new_year).axis
    compensation_codes_df = store.read(BOP_TITLES).where(
        F.col("indicator") == COMPENSATION_TITLE
    )
    cells_df = materialize(
        store.read(BOP_CELLS).join(compensation_codes_df, "series_code", "left_semi")
    )
    series = SeriesTable.from_long(cells_df, ["series_code"], year_axis).with_columns(
        indicator=F.lit(COMPENSATION_TITLE)
    )
    invalid_year_df = cells_df.where(~F.col("year").isin(*year_axis)).withColumn(
        "reason", F.lit("unusable_year")
    )
    return run_with_quarantine(
        output,
        series.materialized,
        downloads=store.read(QUARANTINE),
        downloaded_cells=invalid_year_df,
    )
