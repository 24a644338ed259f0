"""Compare the skew-handling operators, which spread large groups across tasks, with brute-force results.

Thresholds are lowered so that a few hundred rows exercise the code paths intended for billions.
"""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from crossledger.operators.arrival import split_into_incremental_loads
from crossledger.operators.components import connected_components
from crossledger.operators.medians import exact_median
from crossledger.operators.neighbours import nearest_neighbours
from crossledger.operators.periods import mark_validity_periods
from crossledger.operators.skew import Lookup, prefilter, with_group_statistics
from tests.support import get_physical_plan, to_sorted_rows, make_df
from tests.tables import day


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_too_large_to_broadcast_matches_plain_join(cramped_spark, how):
    keys = (
        ["hot"] * 90
        + ["hot without entry"] * 90
        + [None] * 60
        + [f"k{i}" for i in range(30)]
    )
    df = make_df(cramped_spark, "id int, key string", enumerate(keys))
    lookup_df = make_df(
        cramped_spark,
        "key string, entry int",
        [("hot", -1), *((f"k{n}", n) for n in range(10, 40))],
    )
    joined_df = Lookup(lookup_df, ["key"]).join(df, how)
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "SortMergeJoin" in get_physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == to_sorted_rows(df.join(lookup_df, "key", how))


def test_hot_key_rows_stay_spread_across_partitions(cramped_spark):
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END")
    df = cramped_spark.range(600, numPartitions=4).withColumn("key", key)
    joined_df = Lookup(cramped_spark.range(600).toDF("key"), ["key"]).join(df)
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert [
        len({partition_id for key, partition_id in key_partitions if key == hot_key})
        for hot_key in (0, None)
    ] == [4, 4]


def test_large_lookup_is_not_shuffled_for_few_join_keys(cramped_spark):
    lookup_df = cramped_spark.range(100).withColumn("entry", F.col("id") * 2)
    joined_df = Lookup(lookup_df, ["id"]).join(cramped_spark.range(98, 101))
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert to_sorted_rows(joined_df) == [(98, 196), (99, 198), (100, None)]


def test_adds_group_statistics_to_every_row_without_window(cramped_spark):
    df = make_df(
        cramped_spark, "key int, value int", [(min(i, 40), i) for i in range(90)]
    )
    counts_df = with_group_statistics(df, ["key"], F.count("*").alias("n"))
    assert "Window" not in get_physical_plan(counts_df)
    assert to_sorted_rows(counts_df, "value", "n") == [
        (i, 1 if i < 40 else 50) for i in range(90)
    ]


@pytest.mark.parametrize(("wanted", "kept"), [(3, 3), (6, 50), (20, 50)])
def test_prefilter_applies_only_to_small_key_sets(cramped_spark, wanted, kept):
    assert (
        prefilter(cramped_spark.range(50), cramped_spark.range(wanted)).count() == kept
    )


def test_median_is_exact_for_large_groups(spark, chance):
    groups = {
        "odd": [chance.lognormvariate(0, 3) for _ in range(3001)],
        "even": [chance.gauss(0, 1) for _ in range(2000)],
        "ties": [float(chance.randrange(4)) for _ in range(1000)],
        "two halves": [0.0] * 300 + [1e9] * 300,
        "constant": [2.5] * 200,
        "small": [1.0, 4.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    medians_df = exact_median(
        make_df(spark, "key string, value double", rows),
        ["key"],
        F.col("value"),
        large_group=10,
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    } | {"none": None}


def test_nearest_neighbours_match_brute_force_search(spark, chance):
    def random_point() -> tuple[float, float]:
        gaussian_point = chance.gauss(0, 1), chance.gauss(0, 1)
        grid_point = float(chance.randrange(3)), float(chance.randrange(3))
        return chance.choice(
            [
                gaussian_point,
                gaussian_point,
                grid_point,
                (0.5, 0.5),
                (gaussian_point[0] * 1e3, 1.0),
            ]
        )

    sizes = {"large": 400, "medium": 30, "tiny": 2}
    candidates = [
        (group, f"c{i:03d}", *random_point())
        for group, size in sizes.items()
        for i in range(size)
    ]
    queries = [
        (group, f"s{i:03d}", *random_point())
        for group in (*sizes, "alone")
        for i in range(40)
    ]
    expected = []
    for group, query_id, x, y in queries:
        ranked = sorted(
            ((cx - x) ** 2 + (cy - y) ** 2, name)
            for candidate_group, name, cx, cy in candidates
            if candidate_group == group
        )
        expected += [
            (group, query_id, rank, name)
            for rank, (_, name) in enumerate(ranked[:5], start=1)
        ]

    input_dfs = (
        make_df(spark, "group string, id string, x double, y double", rows)
        for rows in (queries, candidates)
    )
    neighbours_df = nearest_neighbours(*input_dfs, ["group"], k=5, tile_size=12)
    assert to_sorted_rows(
        neighbours_df, "group", "id", "place", "neighbour.id"
    ) == sorted(expected)


@pytest.mark.parametrize("long_history", [9, 1000])
def test_validity_periods_match_runs_of_equal_values(spark, chance, long_history):
    lengths = {"restless": 200, "steady": 120, "short": 4}
    releases = [
        (
            key,
            day(chance.randrange(length)),
            release_id,
            chance.choices([1.0, None, 2.0], weights)[0],
        )
        for key, length in lengths.items()
        for weights in [[30, 1, 1] if key == "steady" else None]
        for release_id in range(length)
    ]
    expected = []
    for key in lengths:
        latest = {
            released_at: value
            for release_key, released_at, _, value in sorted(releases)
            if release_key == key
        }
        starts = [next(run) for _, run in itertools.groupby(latest, latest.get)]
        start_seconds = [start.timestamp() for start in starts]
        expected += [
            (key, *period)
            for period in zip(
                start_seconds, [*start_seconds[1:], None], map(latest.get, starts)
            )
        ]

    releases_df = make_df(
        spark,
        "key string, released_at timestamp, id int, value double",
        releases + releases[:1] * 150,
    )
    periods_df = mark_validity_periods(
        releases_df, ["key"], ["id"], long_history
    ).where("opens_period")
    assert to_sorted_rows(
        periods_df.selectExpr("key", "double(released_at)", "double(valid_to)", "value")
    ) == sorted(expected)


def test_long_chain_forms_single_connected_component(spark, chance):
    chain = chance.sample(range(10, 110), 100)
    edges = [*itertools.pairwise(chain), (1, 2), (2, 1), (3, 2), (5, 5)]
    components_df = connected_components(
        make_df(spark, "node int, neighbour int", edges)
    )
    assert dict(components_df.collect()) == dict.fromkeys(chain, 10) | {
        1: 1,
        2: 1,
        3: 1,
        5: 5,
    }


@pytest.mark.parametrize(
    "ids", [[], [4], [1, 2], [-(2**63), 0, 2**63 - 1], list(range(20))]
)
def test_incremental_loads_contain_each_row_once_in_order(spark, ids):
    loads = split_into_incremental_loads(
        make_df(spark, "id bigint", [(row_id,) for row_id in ids]), "id", 3
    )
    ids_per_load = [[row_id for (row_id,) in to_sorted_rows(load)] for load in loads]
    assert sum(ids_per_load, []) == ids
    assert max(map(len, ids_per_load)) <= math.ceil(len(ids) / 3)
