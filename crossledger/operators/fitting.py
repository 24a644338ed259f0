"""Iterative proportional fitting of bilateral flows to each region's total payments and receipts."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def fit_bilateral(
    margins: DataFrame, slice_keys: Sequence[str], num_iterations: int
) -> DataFrame:
    """Estimate the ``amount`` from each ``payer`` to each ``receiver`` other than itself, per slice.

    ``margins`` has a row per slice and ``region`` with its ``paid`` and ``rec``. All amounts start
    at 1; each iteration scales them to the payer totals and then to the receiver totals. ``payer_fit``
    is a payer's share of the fitted amounts divided by its share of ``paid``, 1 for a perfect fit.

    Each slice is a small region-by-region matrix and is fitted in a single task.
    """

    def fit_slice(key: tuple, regions: pd.DataFrame) -> pd.DataFrame:
        regions = regions.sort_values("region")
        names, paid, rec = (
            regions[name].to_numpy() for name in ("region", "paid", "rec")
        )
        valid_pairs = np.outer(paid > 0, rec > 0) & ~np.eye(len(names), dtype=bool)
        amounts = valid_pairs.astype(float)
        for _ in range(num_iterations):
            for axis, target in ((1, paid[:, None]), (0, rec[None, :])):
                totals = amounts.sum(axis=axis, keepdims=True)
                amounts *= np.divide(
                    target, totals, out=np.zeros_like(totals), where=totals > 0
                )
        payers, receivers = np.nonzero(valid_pairs)
        fitted_share = amounts.sum(axis=1)[payers] / amounts.sum()
        return pd.DataFrame(
            {
                **dict(zip(slice_keys, key)),
                "payer": names[payers],
                "receiver": names[receivers],
                "amount": amounts[payers, receivers],
                "payer_fit": fitted_share / (paid[payers] / paid.sum()),
            }
        )

    fit_schema = StructType.fromDDL(
        "payer string, receiver string, amount double, payer_fit double"
    )
    return margins.groupBy(*slice_keys).applyInPandas(
        fit_slice, StructType([*margins.select(*slice_keys).schema, *fit_schema])
    )
