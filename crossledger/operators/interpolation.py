"""Gap filling for annual time series.

Interior gaps are linearly interpolated between the nearest observations, weighted by axis position
rather than calendar distance. The last observation is forward-filled without limit. Cells before
the first observation remain null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.functions.cells import Cell
from crossledger.operators.series import SeriesTable


def interpolate(series: SeriesTable, years: Iterable[int] | None = None) -> DataFrame:
    """Return one row per series and year with the filled ``value`` and its ``origin``.

    Observations outside ``years`` are still used as interpolation endpoints.
    """
    cell = Cell()
    return series.by_year(years).select(
        *series.labels, "year", cell.filled.alias("value"), cell.origin.alias("origin")
    )


def interpolate_at_years(series: SeriesTable, years: Iterable[int]) -> SeriesTable:
    """Return the filled values for ``years``, keeping one row per series."""
    return series.at_years(years, lambda cell: cell.filled)


def extract_filled_series(series: SeriesTable, years: Iterable[int]) -> SeriesTable:
    """Return the filled values for ``years``, dropping duplicate and all-null series."""
    return (
        interpolate_at_years(series, years)
        .distinct()
        .where(F.array_max("cells").isNotNull())
    )
