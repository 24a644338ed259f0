"""Storage for parsed balance-of-payments exports: the cells, quarantine and file ledger tables."""

from pyspark.sql import DataFrame

from crossledger.sources.downloads import (
    get_accepted_cells,
    build_file_ledger,
    parse_lines,
    get_rejections,
)
from crossledger.storage.loads import LoadStore, Table
from crossledger.storage.workspace import materialize

CELLS = Table(
    "cells",
    "file_id bigint, line_no int, series_code string, indicator string, year int, value double, state string",
)
QUARANTINE = Table(
    "quarantine",
    "file_id bigint, line_no int, year int, scope string, reason string, text string",
)
LEDGER = Table(
    "ledger",
    "file_id bigint, outcome string, lines_accepted bigint, lines_rejected bigint,"
    " cells_ok bigint, cells_missing bigint, cells_bad bigint",
    # File ids increase in arrival order, so checking for new files only scans the latest partitions.
    partition="file_id div 100000",
)
DOWNLOAD_TABLES = (CELLS, QUARANTINE, LEDGER)


def parse_new_files(store: LoadStore, downloads_df: DataFrame) -> DataFrame:
    """Parse the files that are not yet recorded in the ledger."""
    processed_df = store.read_matching(LEDGER, downloads_df.select("file_id"))
    return materialize(
        parse_lines(downloads_df.join(processed_df, "file_id", "left_anti"))
    )


def load_downloads(store: LoadStore, downloads_df: DataFrame, label: str) -> None:
    """Ingest new files. All three tables are committed atomically, so no file is loaded twice."""
    lines_df = parse_new_files(store, downloads_df)
    store.commit(
        label,
        {
            CELLS: get_accepted_cells(lines_df),
            QUARANTINE: get_rejections(lines_df),
            LEDGER: build_file_ledger(lines_df),
        },
    )
