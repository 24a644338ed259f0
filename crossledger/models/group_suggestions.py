"""Peer group suggestions for economies missing from the manually maintained mapping.

The model is a heavy-tailed naive Bayes classifier stored as tables, with parameters per feature (``trait``) and
per group and feature, so it scales to any number of groups and indicators. The result is the same as that of
scoring every group. An economy's binned features first select the most frequent groups as candidates, which gives
a lower bound on its best score. A branch-and-bound search over nested blocks of groups then prunes a block only
if none of its groups can reach that score.

Economies and groups are cogrouped in tiles of bounded size, so no task has to hold either table in full. Within
a tile, scores and bounds are computed with matrix operations.
"""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from crossledger.catalog import WEIGHTS
from crossledger.concurrency import run_together
from crossledger.functions.numbers import array_median
from crossledger.models import group_scores
from crossledger.models.group_scores import best_of_all, best_proposed
from crossledger.models.holdout import is_held_out
from crossledger.operators.mappings import peer_groups
from crossledger.operators.series import SeriesTable
from crossledger.operators.skew import Lookup, with_group_statistics
from crossledger.sources.inputs import Inputs
from crossledger.storage.output import Output
from crossledger.storage.workspace import materialize

# Feature values are binned for candidate lookup: bins per standard deviation, and candidate groups per bin.
BINS_PER_STDDEV = 8
CANDIDATES_PER_BIN = 3

# Approximate maximum number of values on each side of a tile. Like the candidate settings, this affects performance only.
TILE_VALUES = 1 << 20

# Prior weight, in members, for shrinking a group's variance towards the pooled within-group variance.
_PRIOR_MEMBERS = 10

# Pickle the scoring module by value, so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(group_scores)


def suggest_fill_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest the group whose members most resemble each economy, using a model of all groups and indicators.

    Suggestions for economies without a ``known_group`` are saved for review. Held-out economies also
    get a suggestion, so that accuracy can be measured against their known group. Codes and names are
    never used as features. An economy without usable features is assigned the largest group.
    """
    inputs = Inputs(spark, data_dir)
    output = Output(spark, output_dir)
    known_groups = peer_groups(inputs.fill_map).withColumnRenamed(
        "fill_group", "known_group"
    )
    economies = materialize(
        _build_features(inputs.panel).join(known_groups, "economy", "left")
    )
    is_training = F.col("known_group").isNotNull() & ~is_held_out()
    training = economies.where(is_training).withColumnRenamed("known_group", "group")
    to_predict = economies.where(~is_training)

    moments = F.avg("value").alias("centre"), F.stddev_pop("value").alias("scale")
    scales = (
        training.select(F.inline("traits"))
        .groupBy("trait")
        .agg(*moments)
        .where("scale > 1e-9")
    )
    scales = Lookup(output.save("models/fill_groups/scales", scales), ["trait"])
    model_tables = _fit(training, _standardize_features(training, scales))
    save_tasks = (
        partial(output.save, f"models/fill_groups/{name}", df)
        for name, df in model_tables.items()
    )
    groups, proposals = run_together(spark, *save_tasks)

    largest_group = groups.agg(F.max(F.struct("members", "group"))["group"]).first()[0]
    best_groups = _find_best_groups(
        _standardize_features(to_predict, scales), groups, proposals, scales.size
    )
    suggestions = to_predict.join(best_groups, "economy", "left")
    suggested = F.coalesce("group", F.lit(largest_group)).alias("suggested_group")
    suggestions = materialize(suggestions.select("economy", "known_group", suggested))
    output.report(
        "suggested_groups",
        suggestions.where(F.isnull("known_group")).drop("known_group"),
    )
    return suggestions


def _build_features(panel: SeriesTable) -> DataFrame:
    """Build each economy's ``traits``: per indicator, the median log change and median log ratio to each weight."""
    log_series = F.struct("indicator", F.transform("cells", lambda value: F.log(value)))
    economies = panel.rows.groupBy("economy").agg(
        F.map_from_entries(F.collect_set(log_series)).alias("series")
    )

    def build_indicator_features(entry: Column) -> Column:
        def build_feature(name: str, reference: Column) -> Column:
            median_diff = array_median(
                F.zip_with(entry["value"], reference, lambda x, y: x - y)
            )
            return F.struct(
                F.concat(F.lit(f"{name}:"), entry["key"]).alias("trait"),
                median_diff.alias("value"),
            )

        ratios = (
            build_feature(name, F.col("series")[code]) for name, code in WEIGHTS.items()
        )
        return F.array(
            build_feature("growth", F.slice(entry["value"], 2, len(panel.axis))),
            *ratios,
        )

    traits = F.flatten(F.transform(F.map_entries("series"), build_indicator_features))
    return economies.select(
        "economy", F.filter(traits, lambda x: x["value"].isNotNull()).alias("traits")
    )


def _standardize_features(economies: DataFrame, scales: Lookup) -> DataFrame:
    """Return one row per economy and feature, with its z-score ``z`` and the corresponding ``bin``."""
    z = (F.col("value") - F.col("centre")) / F.col("scale")
    traits = scales.join(
        economies.select("*", F.inline("traits")).drop("traits"), "inner"
    )
    # Bins widen away from the centre, where values are sparse.
    return traits.withColumns(
        {"z": z, "bin": F.round(F.asinh(z) * BINS_PER_STDDEV).cast("int")}
    )


def _fit(training: DataFrame, traits: DataFrame) -> dict[str, DataFrame]:
    count, members = F.count("*"), F.col("n")
    moments = (
        count.alias("n"),
        F.avg("z").alias("mean"),
        (count * F.var_pop("z")).alias("squares"),
    )
    within_var = F.least(
        (F.sum("squares") + 0.1) / (F.sum(members - 1) + 0.1), F.lit(1.0)
    ).alias("within")
    pooled = with_group_statistics(
        materialize(traits.groupBy("group", "trait").agg(*moments)),
        ["trait"],
        within_var,
    )
    # Shrink a group's mean more when the feature varies little between groups or the group has few members.
    reliability = F.expr("n * (1 - within) / (n * (1 - within) + within)")
    variance = (F.col("squares") + _PRIOR_MEMBERS * F.col("within")) / (
        members - 1 + _PRIOR_MEMBERS
    )
    params = F.struct(
        (F.col("mean") * reliability).alias("mean"),
        (variance * (1 + reliability / members)).alias("variance"),
    )
    with_params = pooled.withColumn("shape", params)
    profiles = with_params.groupBy("group").agg(
        F.expr("map_from_entries(collect_list(struct(trait, shape))) AS profile")
    )
    groups = (
        training.groupBy("group")
        .agg(count.alias("members"))
        .join(profiles, "group", "left")
    )

    rank = F.row_number().over(
        Window.partitionBy("trait", "bin").orderBy(F.desc("count"), "group")
    )
    ranked = traits.groupBy("trait", "bin", "group").count().withColumn("place", rank)
    top_groups = ranked.where(F.col("place") <= CANDIDATES_PER_BIN).groupBy(
        "trait", "bin"
    )
    return {
        "groups": groups,
        "proposals": top_groups.agg(F.collect_list("group").alias("proposed")),
    }


def _find_best_groups(
    traits: DataFrame, groups: DataFrame, proposals: DataFrame, width: int
) -> DataFrame:
    """Return the most likely ``group`` for each economy. ``width`` is the number of distinct features."""
    with_candidates = Lookup(
        proposals, ["trait", "bin"], width=2 + CANDIDATES_PER_BIN
    ).join(traits)
    economies = with_candidates.groupBy("economy").agg(
        F.collect_list(F.struct("trait", "z", "bin")).alias("traits"),
        F.array_distinct(F.flatten(F.collect_list("proposed"))).alias("proposed"),
    )
    economies = materialize(economies)
    params = F.expr(
        "transform(map_entries(profile), e -> struct(e.key, e.value.mean, e.value.variance))"
    )
    params = params.cast("array<struct<trait: string, mean: double, variance: double>>")
    groups = groups.select(
        "group", "members", F.coalesce(params, F.array()).alias("shapes")
    )
    candidates = groups.join(
        proposals.select(F.explode("proposed").alias("group")), "group", "semi"
    )
    lower_bounds = _find_best_in_tiles(
        economies, candidates, best_proposed, width
    ).select("economy", F.col("score").alias("to_beat"))
    with_bounds = materialize(
        economies.drop("proposed").join(lower_bounds, "economy", "left")
    )
    return _find_best_in_tiles(with_bounds, groups, best_of_all, width).drop("score")


def _find_best_in_tiles(
    economies: DataFrame,
    groups: DataFrame,
    score_tile: Callable[[pa.Table, pa.Table], pa.Table],
    width: int,
) -> DataFrame:
    """Return each economy's best ``score`` and ``group`` across tiles. Each economy-group pair is in exactly one tile."""
    parallelism = economies.sparkSession.sparkContext.defaultParallelism
    num_cols = max(math.ceil(groups.count() * width / TILE_VALUES), 1)
    num_rows = max(
        math.ceil(economies.count() * width / TILE_VALUES),
        math.ceil(parallelism / num_cols),
    )
    tile_row = F.pmod(F.hash("economy"), num_rows)
    tile_col = F.pmod(F.hash("group"), num_cols)

    def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
        return (
            df.withColumn("tile", F.explode(tile_ids))
            .repartition(num_rows * num_cols, "tile")
            .groupBy("tile")
        )

    economy_tiles = group_by_tile(
        economies, F.sequence(tile_row * num_cols, (tile_row + 1) * num_cols - 1)
    )
    group_tiles = group_by_tile(
        groups, F.sequence(tile_col, F.lit(num_rows * num_cols - 1), F.lit(num_cols))
    )
    best_per_tile = economy_tiles.cogroup(group_tiles).applyInArrow(
        score_tile, "economy string, score double, group string"
    )
    return (
        best_per_tile.groupBy("economy")
        .agg(F.max(F.struct("score", "group")).alias("best"))
        .select("economy", "best.*")
    )
