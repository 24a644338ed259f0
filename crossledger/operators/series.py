"""Annual time series stored as one array per row, with conversions to and from wide and long formats."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.cells import Cell, gap_pattern
from crossledger.functions.numbers import finite
from crossledger.storage.workspace import materialize

_YEAR_HEADER = re.compile(r"(?:yr)?([0-9]{4})", re.IGNORECASE)

# Builds a column expression from a cell and its neighbouring observations.
CellReader = Callable[[Cell], Column]


def find_year_columns(column_names: Iterable[str]) -> dict[int, str]:
    """Map years to columns named like ``yr2019``, ``YR2019`` or ``2019``, in ascending year order."""
    year_cols: dict[int, str] = {}
    for name in column_names:
        if match := _YEAR_HEADER.fullmatch(name):
            year = int(match[1])
            if year in year_cols:
                raise ValueError(
                    f"columns {year_cols[year]} and {name} both hold the year {year}"
                )
            year_cols[year] = name
    if not year_cols:
        raise ValueError("the table has no year columns")
    return dict(sorted(year_cols.items()))


@dataclass(frozen=True)
class SeriesTable:
    """A collection of time series with a shared year axis.

    ``rows`` contains the ``keys``, any other label columns, and ``cells``: an array with a finite number
    or null for each year in ``axis``. It may contain duplicate series until ``distinct`` is called.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    axis: tuple[int, ...]

    @classmethod
    def from_wide(cls, wide_df: DataFrame, keys: Sequence[str]) -> "SeriesTable":
        """Build from wide format, inferring the axis from the year columns. NaN and infinite values become null."""
        year_cols = find_year_columns(wide_df.columns)
        label_cols = [
            name for name in wide_df.columns if name not in year_cols.values()
        ]
        cells = F.transform(
            F.expr(f"array({', '.join(f'`{name}`' for name in year_cols.values())})"),
            finite,
        )
        return cls(
            wide_df.select(*label_cols, cells.alias("cells")),
            tuple(keys),
            tuple(year_cols),
        )

    @classmethod
    def from_long(
        cls,
        long_df: DataFrame,
        keys: Sequence[str],
        axis: Sequence[int],
        precedence: str = "value",
    ) -> "SeriesTable":
        """Build from long-format ``year`` and ``value`` rows, ignoring non-finite values and years not on the axis.

        If a cell has multiple rows, the one with the highest ``precedence`` is kept.
        """
        valid_df = long_df.where(
            F.col("year").isin(*axis) & finite("value").isNotNull()
        )
        cells_sql = ", ".join(
            f"max_by(value, if(year = {year}, `{precedence}`, null))" for year in axis
        )
        series_df = valid_df.groupBy(*keys).agg(
            F.expr(f"array({cells_sql})").alias("cells")
        )
        return cls(series_df, tuple(keys), tuple(axis))

    @property
    def labels(self) -> list[str]:
        """All column names except ``cells``."""
        return [name for name in self.rows.columns if name != "cells"]

    def with_rows(self, df: DataFrame) -> "SeriesTable":
        """Return a copy backed by ``df``, with the same keys and axis."""
        return replace(self, rows=df)

    def with_columns(self, **columns: Column) -> "SeriesTable":
        """Add or replace label columns, or replace ``cells``."""
        return self.with_rows(self.rows.withColumns(columns))

    def where(self, condition: Column) -> "SeriesTable":
        """Filter to the series that match ``condition``."""
        return self.with_rows(self.rows.where(condition))

    def only(self, *indicators: str) -> "SeriesTable":
        """Filter to the given indicators."""
        return self.where(F.col("indicator").isin(list(indicators)))

    def distinct(self) -> "SeriesTable":
        """Deduplicate by key. Rows with the same keys are assumed to be identical."""
        return self.with_rows(self.rows.dropDuplicates(list(self.keys)))

    def materialized(self) -> "SeriesTable":
        """Materialize the series so that downstream steps can reuse them without recomputation."""
        return self.with_rows(materialize(self.rows))

    def positions(self, years: Iterable[int]) -> dict[int, int]:
        """Map each distinct year to its 1-based axis position. Raise ``ValueError`` for years not on the axis."""
        years = sorted(set(years))
        if missing_years := [year for year in years if year not in self.axis]:
            raise ValueError(
                f"the source has no column for {missing_years}; its years are {list(self.axis)}"
            )
        return {year: self.axis.index(year) + 1 for year in years}

    def year_at(self, position: Column) -> Column:
        """Return the year at a 1-based axis position, or null if it is out of bounds."""
        return F.get(_int_array_literal(self.axis), position - 1)

    def position_of(self, year: Column) -> Column:
        """Return the 1-based position of a year, or null if it is not on the axis."""
        return F.nullif(
            F.array_position(_int_array_literal(self.axis), year), F.lit(0)
        ).cast("int")

    def with_pattern(self) -> "SeriesTable":
        """Add the ``pattern`` column, which ``Cell()`` uses to locate the observations around a position."""
        return self.with_columns(pattern=gap_pattern("cells"))

    def by_year(self, years: Iterable[int] | None = None) -> DataFrame:
        """Explode to one row per series and year, with ``year`` and the columns that ``Cell()`` requires."""
        return self._each_year(
            self.with_pattern().rows, self.axis if years is None else years
        )

    def gaps_by_year(self) -> DataFrame:
        """Like ``by_year``, but deduplicated and with gap patterns instead of ``cells`` to keep the shuffle small."""
        return self._each_year(
            self.with_pattern().rows.drop("cells").distinct(), self.axis
        )

    def read_cells(self, years: Iterable[int], reader: CellReader) -> Column:
        """Return an array of ``reader`` applied to each year's cell. Requires the ``pattern`` column."""
        return F.transform(
            _int_array_literal(self.positions(years).values()),
            lambda position: reader(Cell(position)),
        )

    def at_years(
        self, years: Iterable[int], cells: CellReader, **extra_readers: CellReader
    ) -> "SeriesTable":
        """Restrict the axis to ``years``, computing each new cell from the full original series.

        Each of ``extra_readers`` produces an additional array column.
        """
        axis = tuple(self.positions(years))
        # Select the new ``cells`` last, or Spark would resolve ``cells`` in later lambdas to the new column.
        array_exprs = (
            self.read_cells(axis, reader).alias(name)
            for name, reader in {**extra_readers, "cells": cells}.items()
        )
        return SeriesTable(
            self.with_pattern().rows.select(*self.labels, *array_exprs), self.keys, axis
        )

    def sum_by(self, *keys: str) -> "SeriesTable":
        """Group by ``keys`` and sum the series element-wise. Years with no values remain null."""
        sums_sql = ", ".join(f"sum(cells[{index}])" for index in range(len(self.axis)))
        return SeriesTable(
            self.rows.groupBy(*keys).agg(F.expr(f"array({sums_sql}) AS cells")),
            keys,
            self.axis,
        )

    def by_economy(self, *indicators: str) -> DataFrame:
        """Return one row per economy with ``series``, a map from each of its available ``indicators`` to the cells.

        Duplicate series are dropped before the shuffle, so row size is bounded by the number of
        indicators. A subsequent join on economy needs no additional shuffle.
        """
        series_map = F.map_from_entries(F.collect_set(F.struct("indicator", "cells")))
        return (
            self.only(*indicators)
            .rows.groupBy("economy")
            .agg(series_map.alias("series"))
        )

    def with_year(self, year: int) -> "SeriesTable":
        """Add ``year`` to the axis with null cells, unless it is already present."""
        if year in self.axis:
            return self
        axis = tuple(sorted((*self.axis, year)))
        cells = F.array_insert(
            "cells", axis.index(year) + 1, F.lit(None).cast("double")
        )
        return SeriesTable(self.rows.withColumn("cells", cells), self.keys, axis)

    def to_long(self) -> DataFrame:
        """Convert to long format: one row per series and ``year`` with its ``value``, including nulls."""
        exploded_df = self.rows.select(
            *self.labels, F.posexplode_outer("cells").alias("index", "value")
        )
        return exploded_df.select(
            *self.labels, self.year_at(F.col("index") + 1).alias("year"), "value"
        )

    def to_wide(self) -> DataFrame:
        """Convert to wide format: one row per series and one column per year, named like ``yr2019``."""
        year_exprs = (
            f"cells[{index}] AS yr{year:04d}" for index, year in enumerate(self.axis)
        )
        return self.rows.selectExpr(*self.labels, *year_exprs)

    def _each_year(self, df: DataFrame, years: Iterable[int]) -> DataFrame:
        exploded_df = df.withColumn(
            "position", F.explode(_int_array_literal(self.positions(years).values()))
        )
        return exploded_df.withColumn("year", self.year_at(F.col("position")))


def first_in_slot(slot: str, array_col: str = "cells") -> Column:
    """Return an aggregate that selects ``array_col`` from the series with the given ``slot`` value.

    Using one such aggregate per slot pivots a key's series into columns. This replaces a chain of
    outer joins with a single shuffle and drops duplicate series before that shuffle.
    """
    return F.expr(f"max({array_col}) FILTER (WHERE slot = '{slot}')")


def pivot_slots(
    series_df: DataFrame, keys: Sequence[str], slots: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with one array column of cells per slot."""
    return series_df.groupBy(*keys).agg(
        *(first_in_slot(slot).alias(slot) for slot in slots)
    )


def explode_years(
    df: DataFrame, array_cols: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Explode each row by ``year``, replacing each of ``array_cols`` with its element for that year."""
    other_cols = [name for name in df.columns if name not in array_cols]
    exploded_df = df.select(
        "*", F.posexplode(_int_array_literal(years)).alias("index", "year")
    )
    return exploded_df.selectExpr(
        *other_cols, "year", *(f"{name}[index] AS {name}" for name in array_cols)
    )


def _int_array_literal(values: Iterable[int]) -> Column:
    return F.expr(
        f"cast(array({', '.join(f'{value:d}' for value in values)}) AS array<int>)"
    )
