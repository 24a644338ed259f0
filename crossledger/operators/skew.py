"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution (AQE) cannot split a skewed partition when the other side of the join comes
directly from an aggregate, which is the case when joining group statistics back to their source rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.storage.workspace import materialize

# Session config key for the maximum number of values (row count times row width) to broadcast.
BROADCAST_SETTING = "spark.crossledger.broadcastValues"
DEFAULT_BROADCAST_VALUES = 2_000_000

# Lookup table column holding the number of probe-side rows for each key.
GROUP_SIZE_COLUMN = "_members"

# Maximum ratio of key count to table row count at which prefiltering is worthwhile.
MAX_KEY_FRACTION = 0.1


class Lookup:
    """A materialized lookup table with a known row count and at most one row per key.

    Given a broadcast limit of *n* rows, the whole table is broadcast if its ``size`` is at most *n*. If the
    probe side has at most *n* distinct keys, only the matching entries are broadcast. Otherwise only entries
    for hot keys are: those with more than 1/*n* of the probe-side rows, so there are at most *n* of them.
    Hot-key rows are joined without a shuffle; the rest use an evenly distributed sort-merge join.

    ``width`` is the maximum number of values per row. It is only needed for tables with array columns.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], width: int | None = None):
        self._stored = materialize(df)
        self._keys = list(keys)
        self.table = self._stored.drop(GROUP_SIZE_COLUMN)
        self.size = self.table.count()
        self._limit = get_broadcast_row_limit(self.table, width)

    @classmethod
    def of_groups(
        cls, df: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> "Lookup":
        """Build a lookup of per-group aggregates, counting group sizes in the same pass to detect hot keys."""
        return cls(
            df.groupBy(*keys).agg(F.count("*").alias(GROUP_SIZE_COLUMN), *agg_exprs),
            keys,
        )

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup columns onto ``df``; ``how`` must be ``left`` or ``inner``."""
        keys = self._keys
        if self.size <= self._limit:
            return df.join(F.broadcast(self.table), keys, how)
        key_counts_df = self._stored
        if GROUP_SIZE_COLUMN not in key_counts_df.columns:
            key_counts_df = materialize(
                df.groupBy(*keys).agg(F.count("*").alias(GROUP_SIZE_COLUMN))
            )
        key_count, row_count = key_counts_df.agg(
            F.count("*"), F.sum(GROUP_SIZE_COLUMN)
        ).first()
        if key_count <= self._limit:
            return df.join(self._entries_of(key_counts_df), keys, how)

        hot_keys_df = materialize(
            key_counts_df.where(
                F.col(GROUP_SIZE_COLUMN) > row_count / self._limit
            ).select(*keys)
        )
        # Struct comparison treats null fields as equal, so a hot null key also bypasses the shuffle.
        hot_key_structs_df = F.broadcast(
            hot_keys_df.select(F.struct(*keys).alias("_hot_key"))
        )
        hot_df, cold_df = (
            df.join(hot_key_structs_df, F.struct(*keys) == F.col("_hot_key"), join_type)
            for join_type in ("semi", "anti")
        )
        cold_joined_df = cold_df.join(self.table.hint("merge"), keys, how)
        return hot_df.join(self._entries_of(hot_keys_df), keys, how).unionByName(
            cold_joined_df
        )

    def _entries_of(self, keys_df: DataFrame) -> DataFrame:
        return F.broadcast(self.table.join(F.broadcast(keys_df), self._keys, "semi"))


def get_broadcast_row_limit(df: DataFrame, width: int | None = None) -> int:
    """Return the maximum number of rows of ``df`` that may be broadcast."""
    max_values = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_VALUES))
    )
    return max(max_values // (width or len(df.columns)), 1)


def with_group_statistics(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without moving each group to one partition.

    ``df`` is scanned multiple times, so it should be materialized or cheap to compute.
    """
    return Lookup.of_groups(df, keys, *agg_exprs).join(df)


def should_prefilter(keys: DataFrame, df: DataFrame) -> bool:
    """Return whether ``keys`` can be broadcast and is small enough relative to ``df`` to make filtering worthwhile."""
    key_count = keys.count()
    return (
        key_count <= get_broadcast_row_limit(keys)
        and key_count <= df.count() * MAX_KEY_FRACTION
    )


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to ``keys_df`` with a broadcast semi join if the key set is small; otherwise return it unchanged.

    This avoids shuffling a large table for a small change. With more keys, the filter would cost
    as much as the shuffle it saves.
    """
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if should_prefilter(keys_df, df)
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions before a compute-intensive step.

    AQE sizes partitions by bytes alone and would otherwise coalesce these rows into too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
