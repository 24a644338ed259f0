"""Balance flows so that global payments equal global receipts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.catalog import SIDES
from crossledger.functions.numbers import floor_at_zero, total
from crossledger.operators.reshape import (
    cross_join_values,
    single_row_df,
    union_by_name,
)


def compute_balancing_factors(
    paid_total: Column, rec_total: Column
) -> dict[str, Column]:
    """Return the factor that scales each side's total to the mean of both totals, or null for a zero total."""
    mean = (paid_total + rec_total) / 2
    return {
        "paid": F.try_divide(mean, paid_total),
        "rec": F.try_divide(mean, rec_total),
    }


class Imbalance:
    """The discrepancy between the ``paid`` and ``rec`` totals in each slice of ``amounts``.

    ``slices`` maps each grouping column to its values, as in ``year=[2019, 2023]``. The number of
    slices is therefore known in advance and doesn't grow with the data, so the totals are safe
    to broadcast.
    """

    def __init__(self, amounts: DataFrame, **slices: Sequence):
        self._slices = slices
        self._amounts = amounts.select(*slices, *SIDES)
        for name, values in slices.items():
            self._amounts = self._amounts.where(F.col(name).isin(list(values)))

    @property
    def report(self) -> DataFrame:
        """Each side's total and factor, and the ratio of the totals as ``scale``. Includes slices without data."""
        all_slices = cross_join_values(
            single_row_df(self._amounts.sparkSession), **self._slices
        )
        return self._measure(union_by_name([all_slices, self._amounts]))

    def balance(self, df: DataFrame) -> DataFrame:
        """Multiply ``paid`` and ``rec`` by their factors, and add the slice's ``scale`` for auditing."""
        with_factors = df.join(
            F.broadcast(self._measure(self._amounts)), list(self._slices), "left"
        )
        scaled = {side: F.col(side) * F.col(f"{side}_factor") for side in SIDES}
        return with_factors.withColumns(scaled).select(*df.columns, "scale")

    def _measure(self, amounts: DataFrame) -> DataFrame:
        totals = {side: total(side) for side in SIDES}
        factors = compute_balancing_factors(*totals.values())
        return amounts.groupBy(*self._slices).agg(
            *(totals[side].alias(f"{side}_total") for side in SIDES),
            F.try_divide(*totals.values()).alias("scale"),
            *(factors[side].alias(f"{side}_factor") for side in SIDES),
        )


def floor_amounts(df: DataFrame) -> DataFrame:
    """Set negative amounts to 0. After balancing, this can leave the two totals unequal again."""
    return df.withColumns({side: floor_at_zero(side) for side in SIDES})
