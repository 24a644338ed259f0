"""Build cell-level change history and summary statistics from the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossledger.functions.instants import utc_month
from crossledger.functions.numbers import finite, total
from crossledger.operators.arrival import split_into_incremental_loads
from crossledger.operators.medians import exact_median
from crossledger.operators.periods import mark_validity_periods
from crossledger.operators.reshape import union_by_name
from crossledger.operators.revisions import RELEASE_ORDER
from crossledger.sources.inputs import Inputs
from crossledger.sources.schemas import CELL_KEYS
from crossledger.storage.loads import LoadStore, Table, hash_partitioning
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize

# Releases with an unchanged value are also stored: a late-arriving earlier release can turn them into changes.
HISTORY = Table(
    "releases",
    "indicator string, economy string, year int, released_at timestamp, revision_id bigint, value double,"
    " opens_period boolean, valid_to timestamp",
    keys=(*CELL_KEYS, "released_at"),
    partition=hash_partitioning(*CELL_KEYS),
)

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def revision_history(
    spark: SparkSession, data_dir: str, loads: int = 2, output_dir: str | None = None
) -> DataFrame:
    """Return the SCD Type 2 history of each cell: every published value with its validity period.

    A null value marks a withdrawal. ``valid_to`` is exclusive, and null for the current period.
    The stored history is updated in ``loads`` incremental batches, in arrival order.
    """
    store = LoadStore(
        spark, Output(spark, output_dir).path("revision_history"), [HISTORY]
    )
    for batch_df in split_into_incremental_loads(
        Inputs(spark, data_dir).revisions, "received_at", loads
    ):
        extend_history(store, batch_df)
    periods_df = (
        store.read(HISTORY)
        .where("opens_period")
        .withColumnRenamed("released_at", "valid_from")
    )
    return periods_df.select(
        "indicator", "economy", "year", "valid_from", "valid_to", "value", "revision_id"
    )


def extend_history(store: LoadStore, revisions_df: DataFrame) -> None:
    """Upsert revisions into the stored history. Late-arriving revisions can split or merge validity periods.

    Only the affected cells are recomputed, and only new or changed rows are written.
    """
    incoming_df = revisions_df.select(
        *CELL_KEYS, *RELEASE_ORDER, finite("value").alias("value")
    )
    period = F.struct("opens_period", "valid_to")
    existing_df = store.read_matching(HISTORY, incoming_df.select(*CELL_KEYS))
    combined_df = union_by_name(
        [
            existing_df.select(*incoming_df.columns, period.alias("stored_period")),
            incoming_df,
        ]
    )
    periods_df = mark_validity_periods(
        combined_df, CELL_KEYS, ["revision_id", "stored_period"]
    )
    changed_df = periods_df.where(~period.eqNullSafe(F.col("stored_period")))
    store.commit("revisions", {HISTORY: changed_df})


def revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the change between each cell's first and last release, by indicator and initial status.

    Revision size is the absolute change relative to the first value. Withdrawals are excluded, as are
    cells with only one release or a first value of zero.
    """
    releases_df = Inputs(spark, data_dir).revisions.where(finite("value").isNotNull())
    first_last_df = releases_df.groupBy(*CELL_KEYS).agg(
        F.min(F.struct(*RELEASE_ORDER, "value", "status")).alias("first"),
        F.max(F.struct(*RELEASE_ORDER, "value")).alias("last"),
    )
    changes_df = first_last_df.where(
        "first.revision_id <> last.revision_id AND first.value <> 0"
    ).selectExpr(
        "indicator",
        "coalesce(first.status, 'unknown') AS first_status",
        "(last.value - first.value) / abs(first.value) AS change",
    )
    change = F.col("change")
    stats_df = exact_median(
        materialize(changes_df),
        ["indicator", "first_status"],
        F.abs(change),
        F.count("*").alias("cells"),
        F.count_if(change > 0).alias("raised"),
        F.count_if(change < 0).alias("lowered"),
        F.avg(F.abs(change)).alias("mean_size"),
    )
    return stats_df.withColumn("median_size", F.col("median")).drop("median")


def approx_revision_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of revised economies and cells by indicator, by month, by both and overall.

    The feed is scanned once to build HyperLogLog sketches per indicator and month, which are merged
    for the coarser groupings. Rolled-up dimensions have the value ``all``.
    """
    revisions_df = Inputs(spark, data_dir).revisions
    key_hashes = {"economies": F.xxhash64("economy"), "cells": F.xxhash64(*CELL_KEYS)}
    sketches_df = revisions_df.groupBy(
        "indicator", utc_month("released_at").alias("month")
    ).agg(
        F.count("*").alias("deliveries"),
        *(
            F.hll_sketch_agg(key_hash, SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    agg_exprs = [
        total("deliveries").alias("deliveries"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
            for name in key_hashes
        ),
    ]
    grouped = sketches_df.groupingSets(
        [["indicator", "month"], ["indicator"], ["month"]], "indicator", "month"
    )
    # Unlike a grouping set, a global aggregation returns a row even when the feed is empty.
    counts_df = grouped.agg(*agg_exprs).unionByName(
        sketches_df.agg(*agg_exprs), allowMissingColumns=True
    )
    has_indicator = F.col("indicator").isNotNull()
    has_month = F.col("month").isNotNull()
    scope = (
        F.when(has_indicator & has_month, "both")
        .when(has_indicator, "indicator")
        .when(has_month, "month")
    )
    return counts_df.select(scope.otherwise("total").alias("scope"), "*").fillna("all")
