"""Tests for SetSketch, connected components and near-duplicate grouping."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossledger.llm import near_duplicates, set_links
from crossledger.llm.batches import sizes_to_offsets
from crossledger.llm.components import find_roots
from crossledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from crossledger.llm.set_sketch import SetSketch
from crossledger.llm.words import Words, mix64
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    reference_components,
    generate_prose,
    words,
)
from tests.support import get_physical_plan, to_sorted_rows, make_df

SKETCH = SetSketch()
COMPONENT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def registers(*sets: range) -> np.ndarray:
    elements = np.array([element for members in sets for element in members], np.uint64)
    return SKETCH.registers(
        Words(mix64(elements), sizes_to_offsets(list(map(len, sets))))
    )


def apply_random_edits(tokens: list[str], n_edits: int, seed: object) -> list[str]:
    edited, rng = list(tokens), Random(str(seed))
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(10**9)}"
    return edited


@pytest.fixture
def tiled(monkeypatch) -> list:
    """Spy on ``set_links._tiles`` and record the DataFrames it returns."""
    tile_dfs, original_tiles = [], set_links._tiles
    monkeypatch.setattr(
        set_links,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    return tile_dfs


def test_merged_sketches_equal_sketch_of_union():
    left, right, singleton, empty, union = registers(
        range(700), range(400, 5000), range(1), range(0), range(5000)
    )
    assert np.array_equal(SKETCH.merge(left, right), union)
    assert np.array_equal(SKETCH.merge(left, singleton), left)
    assert singleton.all() and not empty.any()


@pytest.mark.parametrize(
    ("size", "other_size", "shared"),
    [(20, 20, 18), (1000, 1000, 500), (1000, 850, 850)],
)
def test_similarity_estimate_is_accurate_and_upper_bound_holds(
    size, other_size, shared
):
    true_jaccard = shared / (size + other_size - shared)
    estimates = []
    for start in range(0, 10**6, 10**4):
        overlap_start = start + size - shared
        left, right = registers(
            range(start, start + size), range(overlap_start, overlap_start + other_size)
        )
        sketch_args = left, size, right[None], np.array([other_size])
        estimates.append(SKETCH.similarity(*sketch_args)[0])
        assert true_jaccard <= SKETCH.upper_bound(*sketch_args)[0] < true_jaccard + 0.3
    assert (
        np.mean(estimates) == pytest.approx(true_jaccard, abs=0.01)
        and np.std(estimates) < 0.035
    )


def test_find_roots_handles_long_chain_and_star_graph(cramped_spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    roots_df = find_roots(make_df(cramped_spark, "node long, neighbour long", edges))
    assert to_sorted_rows(roots_df) == [
        *((node, 0) for node in range(300)),
        *((n, 1000) for n in [*range(1000, 1500), 2000]),
    ]


def test_find_roots_plan_size_estimate_does_not_grow_with_chain_length(spark, capsys):
    roots_df = find_roots(
        make_df(
            spark, "node long, neighbour long", [(node, node + 1) for node in range(20)]
        )
    )
    roots_df.explain("cost")
    units = set(re.findall(r"sizeInBytes=[\d.]+(\S* \w+)", capsys.readouterr().out))
    assert units and units <= {" B", " KiB"}
    assert to_sorted_rows(roots_df) == [(node, 0) for node in range(21)]


def test_threshold_is_inclusive_and_short_texts_yield_one_shingle(spark):
    tokens = [f"w{i}" for i in range(22)]
    other_tokens = [word.upper() + "x" for word in tokens]
    texts = [
        tokens,
        tokens[:19],
        other_tokens,
        other_tokens[:18],
        ["Two", "words"],
        ["two\twords"],
        ["words two"],
        ["É"],
        ["é"],
        [],
        [],
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, [" ".join(text) for text in texts]), 3, 0.85
    )
    shingle_counts = [20, 17, 20, 16, 1, 1, 1, 1, 1, 0, 0]
    component_ids = [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]
    assert to_sorted_rows(groups_df, *COMPONENT_COLUMNS) == list(
        zip(range(11), shingle_counts, component_ids)
    )


@pytest.mark.parametrize("block_elements", [set_links.BLOCK_ELEMENTS, 20_000])
def test_large_groups_match_all_pairs_reference(cramped_spark, block_elements):
    base_text = words(150, "centre")
    shared_passage = words(120, "passage")
    variants = [base_text]
    for i in range(350):
        variants.append(
            apply_random_edits(
                Random(i).choice(
                    [base_text, base_text, variants[-1], *variants[-9:-7]]
                ),
                i % 6,
                i,
            )
        )
    texts_with_passage = [shared_passage + words(3 + i % 40, i) for i in range(250)]
    texts = [
        " ".join(text)
        for text in [*variants, *texts_with_passage, *[words(30, "copy")] * 300]
    ]
    rows = list(zip(Random(1).sample(range(10**6), len(texts)), texts))
    groups_df = group_near_duplicates(
        make_df(cramped_spark, DOCUMENTS_SCHEMA, rows),
        3,
        0.85,
        block_elements=block_elements,
    )
    expected = reference_components(rows, 3, "0.85")
    assert to_sorted_rows(groups_df, *COMPONENT_COLUMNS) == sorted(expected)
    assert (
        sum(
            size > 1
            for size in Counter(
                component_id for _, _, component_id in expected
            ).values()
        )
        > 10
    )


def test_large_cluster_and_shared_passage_do_not_require_tiling(spark, tiled):
    base_text = words(300, "centre")
    shared_passage = words(150, "passage")
    texts = [
        *(apply_random_edits(base_text, i % 4, i) for i in range(1500)),
        *(shared_passage + words(40, i) for i in range(1500)),
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, [" ".join(text) for text in texts]), 3, 0.85
    )
    assert groups_df.select("component_id").distinct().count() == 1501
    assert tiled[0].count() == 0


def test_clusters_with_shared_passage_are_separated_without_tiling(spark, tiled):
    shared_passage = words(200, "passage")
    cluster_sizes = [2] * 600 + [9] * 20 + [300] * 3
    cluster_ids = [
        cluster_id for cluster_id, size in enumerate(cluster_sizes) for _ in range(size)
    ]
    texts = [
        " ".join(apply_random_edits(shared_passage + words(80, cluster_id), 1, i))
        for i, cluster_id in enumerate(cluster_ids)
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), 3, 0.85, block_elements=20_000
    )
    assert to_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(map(cluster_ids.index, cluster_ids))
    )
    assert [tiles_df.count() for tiles_df in tiled] == [0, 0]


def test_similar_sets_always_share_a_prefix_bucket(cramped_spark):
    rng, threshold = Random(0), Fraction(4, 5)
    sets = [set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(300)]
    rows = [
        (7, node, np.array(sorted(elements), np.uint64).tobytes())
        for node, elements in enumerate(sets)
    ]
    sets_df = make_df(
        cramped_spark, "neighbourhood long, node long, elements binary", rows
    )
    buckets = [set() for _ in sets]
    for bucket, node in to_sorted_rows(
        set_links.assign_prefix_buckets(sets_df, threshold)
    ):
        buckets[node].add(bucket)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 500 and all(
        buckets[a] & buckets[b] for a, b in similar_pairs
    )
    assert max(map(len, buckets)) == 3


def test_bands_sketches_and_texts_are_not_auto_broadcast_based_on_file_size(
    spark, monkeypatch
):
    plans = []

    def with_plan_capture(func):
        return lambda df, *args: plans.append(get_physical_plan(df)) or func(df, *args)

    for func_name in ("materialize", "store"):
        monkeypatch.setattr(
            near_duplicates,
            func_name,
            with_plan_capture(getattr(near_duplicates, func_name)),
        )
    texts = [" ".join(apply_random_edits(words(200, i // 2), 1, i)) for i in range(400)]
    deduplicated_df = drop_near_duplicates(
        near_duplicates.store(make_documents_df(spark, texts), "documents")
    )
    assert [
        plan
        for plan in [*plans, get_physical_plan(deduplicated_df)]
        if "BroadcastExchange" in plan
    ] == []
    assert to_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 400, 2)
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = generate_prose(200, 1)
    text_b = generate_prose(200, 2)
    rows = [
        (None, text_a),
        (3, text_a + " more"),
        (3, text_a + " more"),
        (5, text_a),
        (3, text_b),
        (7, None),
        (8, None),
    ]
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"key": F.lit("mine"), "row": F.lit(1)}
    )
    expected = [(3, text_a + " more"), (3, text_b), (7, None), (8, None)]
    assert Counter(to_sorted_rows(drop_near_duplicates(documents_df))) == Counter(
        (*row, "mine", 1) for row in expected
    )
