"""Aggregate economies into the ordered regions of one or more classifications."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.numbers import to_millions, total
from crossledger.operators.mappings import region_members
from crossledger.operators.reshape import cross_join_values

REGION_KEYS = ("version", "region")


def in_versions(versions: Sequence[str]) -> Column:
    """Return a predicate matching rows whose version is in ``versions``."""
    return F.col("version").isin(list(versions))


@dataclass(frozen=True)
class Classification:
    """A versioned regional classification: the economy-to-region mapping and each version's region list."""

    region_map: DataFrame
    region_set: DataFrame

    def only(self, *versions: str) -> "Classification":
        """Return a copy filtered to the given versions."""
        version_filter = in_versions(versions)
        return Classification(
            self.region_map.where(version_filter), self.region_set.where(version_filter)
        )

    @property
    def members(self) -> DataFrame:
        """The version, region and economy of every valid assignment."""
        return region_members(self.region_map, self.region_set)

    @property
    def placements(self) -> DataFrame:
        """One row per economy with ``regions``, a sorted array of its valid assignment in each version."""
        return self.members.groupBy("economy").agg(
            F.sort_array(F.collect_list(F.struct(*REGION_KEYS))).alias("regions")
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Join version and region on economy, producing one row per version that assigns the economy."""
        return df.join(self.members, "economy")

    def complete(
        self,
        metrics_df: DataFrame,
        zero_fill_cols: Sequence[str],
        **dimensions: Sequence
    ) -> DataFrame:
        """Return one row per listed region and combination of ``dimensions``, with the region's ``ordinal``.

        For combinations missing from ``metrics_df``, ``zero_fill_cols`` are 0 and the other metrics are null.
        """
        grid_df = cross_join_values(
            self.region_set.select("version", "ordinal", "region"), **dimensions
        )
        return grid_df.join(metrics_df, [*REGION_KEYS, *dimensions], "left").fillna(
            0, subset=list(zero_fill_cols)
        )


def explode_regions(df: DataFrame) -> DataFrame:
    """Explode the ``regions`` array into rows. Equivalent to ``Classification.assign`` without the join."""
    return df.select("*", F.inline("regions")).drop("regions")


def sum_by_region(
    members_df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` by region and ``group_cols``, in millions. Partial aggregation handles skewed regions."""
    return members_df.groupBy(*REGION_KEYS, *group_cols).agg(
        *(to_millions(total(name)).alias(name) for name in value_cols)
    )
