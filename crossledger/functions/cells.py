"""Column expressions for a time series stored in a single row, as an array with one cell per year.

Each array is paired with a *gap pattern*: a string mask with an ``x`` for each observation and a space
for each null. A cell's neighbouring observations can then be found with two string searches, so
interpolation and forward filling need no window, sort or shuffle.
"""

from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossledger.functions.numbers import as_column

OBSERVED = "x"


def gap_pattern(cells: Column | str) -> Column:
    """Return the gap pattern of an array, e.g. ``" x x"`` for ``[null, 4, null, 6]``."""
    return F.array_join(
        F.transform(cells, lambda cell: F.when(cell.isNotNull(), OBSERVED)), "", " "
    )


class Cell:
    """Column expressions for a 1-based position in a series and its neighbouring observations."""

    def __init__(
        self,
        position: Column | str = "position",
        cells: Column | str = "cells",
        pattern: Column | str = "pattern",
    ):
        self.position = as_column(position)
        self.cells = as_column(cells)
        self.pattern = as_column(pattern)

    @cached_property
    def value(self) -> Column:
        """The observation at this position, or null."""
        return F.get(self.cells, self.position - 1)

    @cached_property
    def is_observed(self) -> Column:
        """Whether there is an observation at this position."""
        return F.substr(self.pattern, self.position, F.lit(1)) == OBSERVED

    @cached_property
    def previous_position(self) -> Column:
        """The position of the previous observation, or 0 if there is none."""
        return F.length(F.rtrim(F.left(self.pattern, self.position - 1)))

    @cached_property
    def next_position(self) -> Column:
        """The position of the next observation, or 0 if there is none."""
        return F.position(F.lit(OBSERVED), self.pattern, self.position + 1)

    @cached_property
    def previous_value(self) -> Column:
        """The previous observation, or null."""
        return F.get(self.cells, self.previous_position - 1)

    @cached_property
    def next_value(self) -> Column:
        """The next observation, or null."""
        return F.get(self.cells, self.next_position - 1)

    @cached_property
    def on_line(self) -> Column:
        """The linear interpolation between the previous and next observations, or null if either is missing."""
        delta = self.next_value - self.previous_value
        slope = F.try_divide(delta, self.next_position - self.previous_position)
        return slope * (self.position - self.previous_position) + self.previous_value

    @cached_property
    def filled(self) -> Column:
        """The observed value, falling back to linear interpolation and then to forward fill."""
        return F.coalesce(self.value, self.on_line, self.previous_value)

    @cached_property
    def origin(self) -> Column:
        """The provenance of ``filled``: observed, interpolated, carried (forward-filled) or missing."""
        return (
            F.when(self.is_observed, "observed")
            .when(self.previous_position == 0, "missing")
            .when(self.next_position == 0, "carried")
            .otherwise("interpolated")
        )
