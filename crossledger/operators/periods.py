"""Derive validity periods (SCD Type 2) from the release history of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossledger.operators.reshape import latest_per_key
from crossledger.operators.skew import Lookup
from crossledger.storage.workspace import materialize

# Maximum number of releases for one key that a single task may sort.
LONG_HISTORY_THRESHOLD = 1_000_000


def mark_validity_periods(
    releases_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    skew_threshold: int = LONG_HISTORY_THRESHOLD,
) -> DataFrame:
    """Deduplicate releases by key and ``released_at``, adding ``opens_period`` and the period end ``valid_to``.

    Among releases with the same timestamp, the highest by ``precedence`` is kept. It opens a period unless
    its ``value`` equals the previous one (null-safe). The last period of a key is open-ended. Histories longer
    than ``skew_threshold`` are range-partitioned by time into chunks that are sorted separately and then merged.

    ``releases_df`` is scanned multiple times, so it should be materialized or cheap to compute.
    """
    hot_keys = Lookup(
        releases_df.groupBy(*keys).count().where(F.col("count") > skew_threshold), keys
    )
    if not hot_keys.size:
        return _mark_periods_by_key(releases_df, keys, precedence)

    joined_df = hot_keys.join(releases_df)
    cold_df = joined_df.where(F.isnull("count")).drop("count")
    hot_df = joined_df.where(F.col("count").isNotNull()).drop("count")
    release_keys = [*keys, "released_at"]
    num_chunks = hot_keys.table.agg(F.sum("count")).first()[0] // skew_threshold + 1
    partitioned_df = latest_per_key(
        hot_df, release_keys, precedence
    ).repartitionByRange(num_chunks, *release_keys)
    # Range boundaries are sampled, so materialize to fix the chunk assignment before it is read twice.
    chunked_df = materialize(
        _mark_periods_by_key(
            partitioned_df.withColumn("stretch", F.spark_partition_id()),
            [*keys, "stretch"],
            precedence,
        )
    )
    return _mark_periods_by_key(cold_df, keys, precedence).unionByName(
        _merge_chunk_boundaries(chunked_df, keys)
    )


def _mark_periods_by_key(
    releases_df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Mark periods using one window partition per key. All three window steps share one shuffle and sort."""
    window = Window.partitionBy(*keys).orderBy("released_at", *precedence)
    released_at = F.col("released_at")
    # Wrap the value in a struct to distinguish a withdrawn (null) value from having no previous release.
    value = F.struct("value")
    next_period_start = F.expr(
        "lead(if(opens_period, released_at, NULL)) IGNORE NULLS"
    ).over(window)
    return (
        releases_df.withColumn(
            "superseded", released_at.eqNullSafe(F.lead(released_at).over(window))
        )
        .where(~F.col("superseded"))
        .withColumn("opens_period", ~value.eqNullSafe(F.lag(value).over(window)))
        .withColumn("valid_to", F.when(F.col("opens_period"), next_period_start))
        .drop("superseded")
    )


def _merge_chunk_boundaries(chunked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Correct the first release and last period of each chunk using the neighbouring chunks."""
    chunk_keys = [*keys, "stretch"]
    window = Window.partitionBy(*keys).orderBy("start")
    chunk_summary_df = chunked_df.groupBy(*chunk_keys).agg(
        F.min("released_at").alias("start"),
        F.min("valid_to").alias("first_change"),
        F.min_by(F.struct("value"), "released_at").alias("first"),
        F.max_by(F.struct("value"), "released_at").alias("last"),
    )
    boundaries_df = chunk_summary_df.withColumn(
        "continues", F.col("first").eqNullSafe(F.lag("last").over(window))
    ).select(
        *chunk_keys,
        F.when(F.col("continues"), F.col("start")).alias("false_start"),
        F.expr("lead(if(continues, first_change, start)) IGNORE NULLS")
        .over(window)
        .alias("next_opening"),
    )
    opens_period = F.col("opens_period") & ~F.col("released_at").eqNullSafe(
        F.col("false_start")
    )
    corrections = {
        "opens_period": opens_period,
        "valid_to": F.when(opens_period, F.coalesce("valid_to", "next_opening")),
    }
    return (
        Lookup(boundaries_df, chunk_keys)
        .join(chunked_df)
        .withColumns(corrections)
        .drop("stretch", "false_start", "next_opening")
    )
