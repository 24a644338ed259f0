"""Apply revisions (updates, inserts and withdrawals) to series.

Each cell takes the value of its latest release, regardless of arrival order. A series stores the latest
revision of each cell, including withdrawals, so applying revisions is idempotent and order-independent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossledger.functions.instants import utc_date
from crossledger.functions.numbers import finite
from crossledger.operators.series import SeriesTable

RELEASE_ORDER = ("released_at", "revision_id")

# Data type of the ``revised`` column, which maps each revised year to its latest revision.
REVISED_TYPE = (
    "map<int, struct<released_at: timestamp, revision_id: bigint, value: double>>"
)


def apply_revisions(
    series: SeriesTable, revisions_df: DataFrame, touched_only: bool = False
) -> SeriesTable:
    """Merge revisions into the already deduplicated ``series`` and update the ``revised`` column.

    A finite value is upserted, creating the series if needed; any other value sets the cell to null.
    Revisions for years not on the axis are ignored. ``touched_only`` excludes series with no incoming revisions.
    """
    joined_df = _join_incoming_revisions(
        series,
        revisions_df,
        F.max(_release_struct()),
        "right" if touched_only else "full",
    )
    revised = F.col("incoming")
    if "revised" in series.labels:
        merged = F.map_zip_with(
            "revised", "incoming", lambda year, old, new: F.greatest(old, new)
        )
        revised = F.coalesce(merged, "revised", "incoming")
    return _overlay_revisions(series.with_rows(joined_df), revised)


def build_vintages(
    series: SeriesTable, revisions_df: DataFrame, as_of_dates: Sequence[date]
) -> SeriesTable:
    """Build a snapshot of the already deduplicated ``series`` per ``as_of`` date, using revisions received before it.

    Dates are exploded after the join to avoid shuffling either table once per date.
    """
    latest_as_of = (
        F.max(F.when(utc_date("received_at") < as_of, _release_struct()))
        for as_of in as_of_dates
    )
    joined_df = _join_incoming_revisions(
        series, revisions_df, F.array(*latest_as_of), "full"
    )
    vintages_df = joined_df.select(
        "*", F.posexplode(F.lit(list(as_of_dates))).alias("edition", "as_of")
    )
    revised = F.transform_values(
        "incoming", lambda year, releases: releases[F.col("edition")]
    )
    return _overlay_revisions(
        SeriesTable(vintages_df, (*series.keys, "as_of"), series.axis), revised
    )


def _release_struct() -> Column:
    return F.struct(*RELEASE_ORDER, finite("value").alias("value"))


def _join_incoming_revisions(
    series: SeriesTable, revisions_df: DataFrame, agg_expr: Column, how: str
) -> DataFrame:
    """Join an ``incoming`` column to the series, mapping each revised year to the result of ``agg_expr``."""
    keys = list(series.keys)
    cells_df = (
        revisions_df.where(F.col("year").isin(*series.axis))
        .groupBy(*keys, "year")
        .agg(agg_expr.alias("deciding"))
    )
    # There is now one row per cell, so the list collected for each series is bounded by the axis length.
    incoming_df = cells_df.groupBy(*keys).agg(
        F.expr("map_from_entries(collect_list(struct(year, deciding))) AS incoming")
    )
    return series.rows.join(incoming_df, keys, how)


def _overlay_revisions(series: SeriesTable, revised: Column) -> SeriesTable:
    def resolve_value(cell: Column, index: Column) -> Column:
        revision = F.col("revised")[series.year_at(index + 1)]
        return F.when(revision.isNull(), cell).otherwise(revision["value"])

    cells = F.coalesce(
        "cells", F.array_repeat(F.lit(None).cast("double"), len(series.axis))
    )
    updated_df = series.rows.withColumn("revised", revised).withColumn(
        "cells", F.transform(cells, resolve_value)
    )
    return series.with_rows(updated_df.drop("incoming"))
