"""Helpers for writing test data directories from inline rows."""

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crossledger.sources.schemas import COLUMNS

PANEL_YEARS = (1990, 1995, *range(2000, 2025))
BOP_YEARS = (2000, 2002, 2004, 2005, *range(2007, 2012), *range(2014, 2025))
QUARTERS = tuple(
    f"{year}_q{quarter}" for year in (2022, 2023) for quarter in range(1, 5)
)

_PERIODS = {"indicator_panel": PANEL_YEARS, "bop_series": (*BOP_YEARS, *QUARTERS)}
_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(offset_days: float) -> datetime:
    """Return the UTC timestamp ``offset_days`` days after the start of 2026."""
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(days=offset_days)


def make_revision(
    revision_id: int,
    cell_key: tuple[str, str, int],
    value: float | None,
    released_day: float,
    received_day: float | None = None,
) -> tuple:
    """Build a revision feed row. ``cell_key`` is (indicator, economy, year), and times are offsets for ``day``."""
    return (
        revision_id,
        *cell_key,
        value,
        "final",
        day(released_day),
        day(released_day if received_day is None else received_day),
    )


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write tuples to Parquet using the table's declared schema. Wide-table rows end with a period-to-value dict."""
    columns = {
        column: pa.array([row[index] for row in rows], _TYPES[dtype])
        for index, (column, dtype) in enumerate(COLUMNS[table_name].items())
    }
    # Write the period columns in reverse order, since jobs must not depend on column order.
    for period in reversed(_PERIODS.get(table_name, ())):
        columns[f"yr{period}"] = pa.array(
            [row[-1].get(period) for row in rows], pa.float64()
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a complete data directory and return its path. Tables that aren't provided are written empty."""
    for table_name in COLUMNS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)
