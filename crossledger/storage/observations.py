"""Storage for indicator series, updated incrementally by merging revisions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.functions.cells import Cell
from crossledger.operators.revisions import REVISED_TYPE, apply_revisions
from crossledger.operators.series import SeriesTable
from crossledger.sources.schemas import SERIES_KEYS
from crossledger.storage.loads import LoadStore, Table, hash_partitioning
from crossledger.storage.workspace import materialize

_REVISED_DDL = f"revised {REVISED_TYPE}"
_FILLED_DDL = "filled array<struct<year: int, value: double, origin: string>>"


class ObservationStore:
    """A wide table with one row per series, holding a column per year in ``axis`` and the winning revisions.

    Each row also stores the gap-filled values for ``filled_years``. A load rewrites and gap-fills only
    the affected series. ``derived`` tables are updated in the same commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        axis: Sequence[int],
        filled_years: Sequence[int] = (),
        derived: Sequence[Table] = (),
    ):
        self._years = ", ".join(f"yr{year:04d} double" for year in axis)
        self._filled_years = filled_years
        self._whole = _project_table(self._years, _REVISED_DDL, _FILLED_DDL)
        self.loads = LoadStore(spark, root, [self._whole, *derived])

    def start_from(
        self, panel: SeriesTable, derived: Mapping[Table, DataFrame] | None = None
    ) -> None:
        """Run the initial load of the panel and the derived tables, unless it is already committed."""
        self.loads.start_from(
            {self._whole: self._to_rows(panel.distinct()), **(derived or {})}
        )

    def merge(
        self,
        revisions_df: DataFrame,
        label: str,
        derive: Callable[[DataFrame], Mapping[Table, DataFrame]] | None = None,
    ) -> None:
        """Upsert or delete the cells for which ``revisions_df`` has a newer release.

        ``derive`` receives the updated series and returns the rows to write to the derived tables.
        """
        existing_df = self.loads.read_matching(
            _project_table(self._years, _REVISED_DDL), revisions_df.select(*SERIES_KEYS)
        )
        revised_series = apply_revisions(
            SeriesTable.from_wide(existing_df, SERIES_KEYS),
            revisions_df,
            touched_only=True,
        )
        updated_df = (
            materialize(self._to_rows(revised_series))
            if derive
            else self._to_rows(revised_series)
        )
        self.loads.commit(
            label, {self._whole: updated_df, **(derive(updated_df) if derive else {})}
        )

    def series(self) -> SeriesTable:
        """Return the current version of each series, including the ``revised`` column."""
        return SeriesTable.from_wide(
            self.loads.read(_project_table(self._years, _REVISED_DDL)), SERIES_KEYS
        )

    def filled(self) -> DataFrame:
        """Return one row per current series with ``filled``, an array of ``(year, value, origin)`` structs."""
        return self.loads.read(_project_table(_FILLED_DDL))

    def _to_rows(self, series: SeriesTable) -> DataFrame:
        def to_filled_struct(cell: Cell) -> Column:
            year = series.year_at(cell.position)
            return F.struct(
                year.alias("year"),
                cell.filled.alias("value"),
                cell.origin.alias("origin"),
            )

        if self._filled_years:
            return (
                series.with_pattern()
                .with_columns(
                    filled=series.read_cells(self._filled_years, to_filled_struct)
                )
                .to_wide()
            )
        return series.to_wide()


def _project_table(*column_ddls: str) -> Table:
    """Define the series table with only its keys and the given columns, so the rest are not read or shuffled."""
    schema_ddl = ", ".join(["economy string, indicator string", *column_ddls])
    return Table(
        "series", schema_ddl, SERIES_KEYS, partition=hash_partitioning("economy")
    )
