"""Ratio imputation: estimate missing values from a row's weight and its peers' value-to-weight ratio."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.numbers import coalesce_zero, total
from crossledger.operators.exact_sums import (
    LIMB_COLUMNS,
    sum_parts,
    split_into_parts,
    parts_to_value,
)
from crossledger.operators.skew import Lookup
from crossledger.storage.workspace import materialize


def is_donor(value_cols: Sequence[str]) -> Column:
    """Return whether all of ``value_cols`` are non-null. Zeros and negative values are valid."""
    return reduce(and_, (F.col(value).isNotNull() for value in value_cols))


class RatioFill:
    """Imputes each missing value as the row's weight times the ratio of its group's donors.

    Rows are grouped by ``peer_keys``. A group's ratio is the donors' sum of a value divided by their
    sum of weights. If there are no donors, or their weights sum to zero, the value stays null.

    ``weights`` maps each set of value columns to its weight column, as in ``{("paid", "rec"): "gdp"}``.
    A donor must have every value in the set; a partial row keeps its values but is excluded from the ratios.

    ``rows`` is read more than once, so it should be materialized or cheap to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        weights: Mapping[tuple[str, ...], str],
        peer_keys: Sequence[str],
    ):
        self._rows, self._peers = rows, peer_keys
        self._weights = {
            value: F.col(weight)
            for values, weight in weights.items()
            for value in values
        }
        donors = {
            value: is_donor([weight, *values])
            for values, weight in weights.items()
            for value in values
        }
        statistics = []
        for value, weight in self._weights.items():
            ratio = F.try_divide(
                F.sum(F.when(donors[value], F.col(value))),
                F.sum(F.when(donors[value], weight)),
            )
            filled_total = total(value) + coalesce_zero(
                ratio * F.sum(F.when(F.isnull(value), weight))
            )
            statistics += [
                ratio.alias(f"{value}_ratio"),
                filled_total.alias(f"{value}_total"),
            ]
        self._groups = Lookup.of_groups(rows, peer_keys, *statistics)

    @property
    def filled(self) -> DataFrame:
        """The rows with missing values imputed. ``<value>_imputed`` flags the imputed values."""
        return self.fill(self._rows)

    def fill(self, rows: DataFrame) -> DataFrame:
        """Impute as in ``filled``, for the same rows with additional columns."""
        columns = {}
        for value, weight in self._weights.items():
            estimate = weight * F.col(f"{value}_ratio")
            columns[value] = F.coalesce(value, estimate)
            columns[f"{value}_imputed"] = F.isnull(value) & estimate.isNotNull()
        passthrough_cols = [name for name in rows.columns if name not in columns]
        return self._groups.join(rows).select(
            *passthrough_cols, *(column.alias(name) for name, column in columns.items())
        )

    @property
    def group_totals(self) -> DataFrame:
        """Each group's totals after imputation, available without rescanning the rows."""
        return self._groups.table.selectExpr(
            *self._peers, *(f"{value}_total AS {value}" for value in self._weights)
        )


def impute_by_ratio(
    rows: DataFrame, value_cols: Sequence[str], weight: str, peer_keys: Sequence[str]
) -> DataFrame:
    """Apply ``RatioFill`` to a single set of value columns."""
    return RatioFill(rows, {tuple(value_cols): weight}, peer_keys).filled


def add_leave_one_out_estimates(
    donors: DataFrame, value_cols: Sequence[str], weight: str, peer_keys: Sequence[str]
) -> DataFrame:
    """Add ``<value>_estimate``: each donor's value as imputed from the other donors in its group.

    The estimate is null for a group's only donor, and where the other weights sum to zero. Group sums are
    exact, which avoids catastrophic cancellation when subtracting a donor much larger than the others.
    """
    sum_cols = [weight, *value_cols]
    terms = donors.unpivot(list(peer_keys), sum_cols, "name", "value").select(
        *peer_keys, "name", *split_into_parts("value")
    )
    parts = F.sort_array(
        F.collect_list(F.struct("name", "magnitude", *LIMB_COLUMNS)), asc=False
    )
    groups = materialize(
        sum_parts([terms], [*peer_keys, "name"])
        .groupBy(*peer_keys)
        .agg(parts.alias("parts"))
    )
    max_parts = groups.agg(coalesce_zero(F.max(F.size("parts")))).first()[0]

    def sum_other_donors(name: str) -> Column:
        def sum_excluding(own_parts: Column) -> Column:
            def add_part(acc: Column, part: Column) -> Column:
                same_magnitude = (part["magnitude"] == own_parts["magnitude"]).cast(
                    "long"
                )
                return acc + parts_to_value(
                    part["magnitude"],
                    *(
                        part[limb] - own_parts[limb] * same_magnitude
                        for limb in LIMB_COLUMNS
                    ),
                )

            return F.aggregate(
                F.filter("parts", lambda part: part["name"] == name),
                F.lit(0.0),
                add_part,
            )

        # Bind the donor's parts to a lambda variable, so that they are computed only once.
        return F.transform(F.array(F.struct(*split_into_parts(name))), sum_excluding)[0]

    with_parts = Lookup(
        groups, peer_keys, len(peer_keys) + (2 + len(LIMB_COLUMNS)) * max_parts
    ).join(donors)
    with_other_sums = with_parts.withColumns(
        {f"other_{name}": sum_other_donors(name) for name in sum_cols}
    )
    estimates = (
        F.col(weight) * F.try_divide(f"other_{value}", f"other_{weight}")
        for value in value_cols
    )
    return with_other_sums.select(
        *donors.columns,
        *(
            estimate.alias(f"{value}_estimate")
            for estimate, value in zip(estimates, value_cols)
        ),
    )
