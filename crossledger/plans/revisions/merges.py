"""Upsert revisions, new downloads and mapping edits into stored tables.

Each merge job performs a one-time initial load, then merges its feed in ``loads`` incremental batches.
The latest change per key takes precedence, so batch order does not matter and an interrupted job can
safely be rerun with the same ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.catalog import UPCOMING_YEAR
from crossledger.functions.codes import is_valid_series_code
from crossledger.operators.arrival import split_into_incremental_loads
from crossledger.operators.mappings import get_assigned_regions, flag_listed_regions
from crossledger.operators.revisions import apply_revisions
from crossledger.plans.quarantine import run_with_quarantine
from crossledger.sources.downloads import (
    get_accepted_cells,
    build_file_ledger,
    get_rejections,
)
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import COLUMNS, to_ddl
from crossledger.storage.downloads import LEDGER, QUARANTINE, parse_new_files
from crossledger.storage.folders import Folder
from crossledger.storage.loads import LoadStore, Table
from crossledger.storage.observations import ObservationStore
from crossledger.storage.output import Output

BOP_CELLS = Table(
    "cells",
    "series_code string, year int, value double, downloaded_at timestamp, file_id bigint, line_no int",
    keys=("series_code", "year"),
    order=("downloaded_at", "file_id", "line_no"),
)

# All indicator titles seen for each series, in the base extract or any download.
BOP_TITLES = Table(
    "titles", "series_code string, indicator string", keys=("series_code", "indicator")
)

# Deleted entries are kept as tombstones (null region) so that an older edit cannot restore them.
MAP_ENTRIES = Table(
    "entries",
    to_ddl(COLUMNS["region_map_edits"]),
    keys=("economy", "version"),
    order=("edited_at", "edit_id"),
)


def merge_revisions(
    spark: SparkSession,
    data_dir: str,
    new_year: int = UPCOMING_YEAR,
    loads: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge all revisions into the panel and return its cells, each with the ID of the applied revision, if any.

    Revisions for years other than the panel's years and ``new_year`` are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    panel = inputs.panel.with_year(new_year)
    revisions_df = inputs.revisions
    store = ObservationStore(spark, output.path("merged_observations"), panel.axis)
    invalid_year_df = revisions_df.where(~F.col("year").isin(*panel.axis)).withColumn(
        "reason", F.lit("unusable_year")
    )
    run_with_quarantine(
        output, lambda: store.start_from(panel), revisions=invalid_year_df
    )
    for batch_df in split_into_incremental_loads(revisions_df, "received_at", loads):
        store.merge(batch_df, "revisions")
    cells_df = store.series().to_long().where(F.col("value").isNotNull())
    return cells_df.selectExpr(
        "indicator",
        "economy",
        "year",
        "value",
        "revised[year].revision_id AS revision_id",
    )


def extend_panel_year(
    spark: SparkSession,
    data_dir: str,
    new_year: int = UPCOMING_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the next edition of the wide panel, with all revisions applied and a column for ``new_year``.

    The output uses the input table's name so that the next build can read it directly.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    if (
        Folder(spark, output.path("next_edition")).address
        == Folder(spark, data_dir).address
    ):
        raise ValueError(
            "the next edition would replace the panel that it is made from; name another output folder"
        )
    panel = inputs.distinct_panel.with_year(new_year).with_columns(in_panel=F.lit(True))
    revised_panel = apply_revisions(panel, inputs.revisions).where(
        F.col("in_panel") | F.array_max("cells").isNotNull()
    )
    wide_df = revised_panel.with_rows(
        revised_panel.rows.select("indicator", "economy", "cells")
    ).to_wide()
    return output.save("next_edition/indicator_panel.parquet", wide_df)


def merge_bop_downloads(
    spark: SparkSession, data_dir: str, loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Merge all downloads and return the annual balance-of-payments cells, each with its source file ID.

    The most recent export takes precedence. Missing or invalid cells never overwrite an existing
    value. Files already recorded in the store's ledger are not parsed again.
    """
    store = merged_bop(Inputs(spark, data_dir), Output(spark, output_dir), loads)
    return store.read(BOP_CELLS).select("series_code", "year", "value", "file_id")


def merged_bop(inputs: Inputs, output: Output, loads: int = 1) -> LoadStore:
    """Initialize the store from the base extract and upsert the downloads, matching series by code, not title."""
    store = LoadStore(
        inputs.spark,
        output.path("merged_bop"),
        (BOP_CELLS, BOP_TITLES, QUARANTINE, LEDGER),
    )
    series = inputs.bop.where(is_valid_series_code("series_code")).distinct()
    downloads_df = inputs.table("bop_downloads")
    store.start_from(
        {
            BOP_CELLS: series.to_long().where(F.col("value").isNotNull()),
            BOP_TITLES: _distinct_titles(series.rows),
        }
    )
    for batch_df in split_into_incremental_loads(downloads_df, "file_id", loads):
        lines_df = parse_new_files(store, batch_df)
        updates_df = get_accepted_cells(lines_df).where(F.col("state") == "ok")
        audit_tables = {
            QUARANTINE: get_rejections(lines_df),
            LEDGER: build_file_ledger(lines_df),
        }
        store.commit(
            "files",
            {
                BOP_CELLS: updates_df,
                BOP_TITLES: _distinct_titles(lines_df),
                **audit_tables,
            },
        )
    return store


def _distinct_titles(df: DataFrame) -> DataFrame:
    return df.select(*BOP_TITLES.keys).dropna().distinct()


def apply_map_edits(
    spark: SparkSession, data_dir: str, loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Return the region mappings after applying all inserts, updates and deletes.

    ``listed`` indicates whether the entry's region is in the region list for its version.
    """
    inputs = Inputs(spark, data_dir)
    entries_df = edited_region_map(inputs, Output(spark, output_dir), loads)
    return flag_listed_regions(entries_df, inputs.regions.region_set).select(
        "version", "economy", "region", "edit_id", "listed"
    )


def edited_region_map(inputs: Inputs, output: Output, loads: int = 1) -> DataFrame:
    """Store the region map's unambiguous entries, upsert the edits and return the non-deleted entries."""
    store = LoadStore(inputs.spark, output.path("edited_region_map"), [MAP_ENTRIES])
    edits_df = inputs.table("region_map_edits")
    store.start_from({MAP_ENTRIES: get_assigned_regions(inputs.regions.region_map)})
    for batch_df in split_into_incremental_loads(edits_df, "edit_id", loads):
        store.commit("edits", {MAP_ENTRIES: batch_df})
    return store.read(MAP_ENTRIES).where(F.col("region").isNotNull())
