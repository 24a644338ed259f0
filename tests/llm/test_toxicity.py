"""Tests for maximal scoring segments and the toxicity model. The insults are made-up nonsense words."""

from itertools import accumulate, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossledger.llm.toxicity import ToxicityModel, find_maximal_segments
from crossledger.llm.words import split_terms
from tests.llm.support import make_documents_df, generate_prose, words
from tests.support import to_sorted_rows, make_df

INSULTS = ("zorkx", "quux", "wyxzy", "xvarch", "jizzock")
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_text(seed: int) -> str:
    """Generate a random text, inserting three insults if the seed is a multiple of five."""
    tokens, rng = words(120, seed), Random(seed)
    for _ in range(0 if seed % 5 else 3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    # Half of the toxic texts also contain the same benign phrase, which the model must not learn as toxic.
    texts = [
        generate_text(seed) + (" ba honeyed wavelets" if seed % 10 == 0 else "")
        for seed in range(500)
    ]
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(seed, int(seed % 5 == 0)) for seed in range(500)]
    )
    return ToxicityModel.fit(make_documents_df(spark, texts), labels_df)


@given(st.lists(st.integers(-4, 4), max_size=14))
@settings(max_examples=1000, deadline=None)
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]

    def find_reference_segments(low: int, high: int) -> list[tuple[int, int]]:
        """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
        candidates = [
            (prefix_sums[end] - prefix_sums[start], start - end, start)
            for start, end in combinations(range(low, high + 1), 2)
        ]
        best_score, negative_length, start = max(candidates, default=(0, 0, 0))
        end = start - negative_length
        return (
            [
                *find_reference_segments(low, start),
                (start, end - 1),
                *find_reference_segments(end, high),
            ]
            if best_score > 0
            else []
        )

    positive_indices = [i for i, score in enumerate(scores) if score > 0]
    segments = find_maximal_segments(
        [prefix_sums[i] for i in positive_indices],
        [prefix_sums[i + 1] for i in positive_indices],
    )
    assert [
        (positive_indices[first], positive_indices[last]) for first, last in segments
    ] == find_reference_segments(0, len(scores))


def test_classifies_held_out_texts(spark, model):
    scored_df = model.score(
        make_documents_df(spark, [generate_text(seed) for seed in range(1000, 1300)])
    )
    assert to_sorted_rows(scored_df.where("score >= 0.3"), "doc_id") == [
        (doc_id,) for doc_id in range(0, 300, 5)
    ]


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    first = "Zorkx, you QUUX"
    second = "xvarch ba xvarchings"
    text = (
        f"😀 {generate_prose(20_000, 1)} {first}! {generate_prose(20_000, 2)} {second}"
    )
    (row,) = model.score(make_documents_df(spark, [text])).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.9


def test_texts_without_insults_get_minimum_score(spark, model):
    documents_df = make_documents_df(spark, [None, "", "honeyed wavelets"]).withColumn(
        "passages", F.lit("old")
    )
    ((score, passages),) = (
        model.score(documents_df).select("score", "passages").distinct().collect()
    )
    assert 0 < score < 0.01 and passages == []


def test_training_text_is_scored_with_leave_one_out_counts(model):
    lexicon = model.lexicon
    terms = split_terms(pa.array(["ba quux be quux ba quux quux"]))
    (term_index,) = lexicon.index.find(terms.hashes[1:2])
    clean_rate, toxic_rate = (
        lexicon.uses[:, term_index] - [0, 2]
    ) / lexicon.shares + lexicon.prior
    assert lexicon.scores(terms, np.array([1])) == pytest.approx(
        [lexicon.neutral, np.log(toxic_rate / clean_rate)] * 3 + [0]
    )


def test_learns_term_from_two_toxic_documents_but_not_from_one(spark):
    def make_text_repeating(word: str, seed: int) -> str:
        return " ".join(f"{filler} {word}" for filler in words(9, seed))

    texts = [generate_text(seed) for seed in range(200)]
    for seed, word in ((0, "vexhag"), (5, "vexhag"), (10, "orchid")):
        texts[seed] += f" {make_text_repeating(word, seed)}"
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(seed, int(seed % 5 == 0)) for seed in range(200)]
    )
    held_out_df = make_documents_df(
        spark,
        [
            f"{generate_prose(90, 1)} {make_text_repeating(word, 1)}"
            for word in ("vexhag", "orchid")
        ],
    )
    scored_df = ToxicityModel.fit(make_documents_df(spark, texts), labels_df).score(
        held_out_df
    )
    assert to_sorted_rows(scored_df.where("score >= 0.3"), "doc_id") == [(0,)]


def test_model_fit_without_toxic_examples_flags_nothing(spark):
    documents_df = make_documents_df(spark, [generate_text(seed) for seed in range(10)])
    model = ToxicityModel.fit(
        documents_df, make_df(spark, LABELS_SCHEMA, [(1, 0), (2, None)])
    )
    assert model.score(documents_df).agg(F.max("score")).first()[0] < 0.1
