"""Tests for the PII regex patterns, CRF, network and tagger. All addresses and numbers are synthetic."""

import time
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossledger.llm.pii import crf
from crossledger.llm.pii.bootstrap import (
    generate_synthetic_labels,
    insert_synthetic_value,
)
from crossledger.llm.pii.detection import find_personal_data, mask_personal_data
from crossledger.llm.pii.network import Network
from crossledger.llm.pii.patterns import pattern_spans
from crossledger.llm.pii.tagger import CORE, SPANS_TYPE, Tagger
from tests.llm.support import make_documents_df, reference_pii_spans, generate_prose
from tests.support import to_sorted_rows, make_df

FRAGMENTS = [
    *"@.-+_ (",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "007",
    "1.2.",
    "4111 1111 1111 1111",
    "+1 202 555",
    "é",
    "٣",
]


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return Tagger.fit(
        generate_synthetic_labels(
            make_documents_df(
                spark, [generate_prose(40, seed).capitalize() for seed in range(400)]
            )
        )
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None)
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_pattern_spans_finds_adjacent_matches():
    assert pattern_spans("a@b.c_d@e.f") == [(0, 5, "email"), (5, 11, "email")]


def test_pattern_spans_takes_linear_time_on_long_alphanumeric_runs():
    start_time = time.process_time()
    assert pattern_spans("a" * 300_000 + " @ " + "7" * 300_000 + ".1.1.1") == []
    assert time.process_time() - start_time < 5


def test_crf_matches_brute_force_path_enumeration():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(4, 3, 40)) + [[1.5], [0], [0]]
    transitions = rng.normal(size=(3, 3)) / 2
    paths = np.array(list(product(range(3), repeat=4)))
    scores = (
        emissions[np.arange(4), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    best_indices = (
        scores + (transitions[0, paths[:, 0]] + transitions[paths[:, -1], 0])[:, None]
    ).argmax(axis=0)
    best_paths = paths[best_indices].T
    assert np.array_equal(crf.viterbi_decode(emissions, transitions), best_paths)
    assert np.array_equal(
        crf.has_nonzero_tag(emissions, transitions), best_paths.any(axis=0)
    )
    assert 0 < best_paths.any(axis=0).sum() < 40
    loss = (
        np.log(np.exp(scores).sum(axis=0)) - scores[best_indices, np.arange(40)]
    ).sum()
    assert crf.gradients(emissions, transitions, best_paths)[0] == pytest.approx(loss)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = Network(
        *(
            param.astype(float)
            for param in vars(Network.untrained(5, 3, 2, 3, rng)).values()
        )
    )
    symbols = rng.integers(5, size=(7, 4))
    tags = rng.integers(3, size=(7, 4))
    loss, grads = network.gradients(symbols, tags)
    for name, weights in vars(network).items():
        perturbation = rng.normal(size=weights.shape) * 1e-7
        weights += perturbation
        assert network.gradients(symbols, tags)[0] - loss == pytest.approx(
            (vars(grads)[name] * perturbation).sum(), 1e-3
        )
        weights -= perturbation


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    examples = [
        insert_synthetic_value(
            generate_prose(30, f"held out {seed}"), Random(f"held out {seed}")
        )
        for seed in range(1500)
    ]
    predicted = {
        (i, span)
        for i, spans in enumerate(tagger.spans([text for text, _ in examples]))
        for span in spans
    }
    expected = {(i, span) for i, (_, spans) in enumerate(examples) for span in spans}
    assert len(predicted & expected) > 0.9 * max(len(predicted), len(expected))


def test_spans_are_not_split_or_duplicated_at_window_boundaries(tagger):
    card_number = "4000 1234 5678 9011"
    filler = generate_prose(300, 1).replace(".", "")
    starts = range(2 * CORE - 45, 2 * CORE + 30)
    predicted = tagger.spans(
        [f"{filler[: start - 2]}a {card_number} {filler}" for start in starts]
    )
    assert predicted == [
        [(start, start + len(card_number), "card")] for start in starts
    ]


def test_batch_tagging_matches_single_text_tagging(tagger):
    texts = [
        "",
        "call (202) 555-0143",
        "202-555-0143 it is",
        generate_prose(9000, 2) + " zoé@example.org",
        generate_prose(500, 3),
    ]
    assert tagger.spans(texts) == [tagger.spans([text])[0] for text in texts]
    assert list(map(len, tagger.spans(texts))) == [0, 1, 1, 1, 0]


def test_tagger_and_pattern_spans_are_merged_and_masked(spark, tagger):
    texts = [
        "😀 ask ann@example.org or call (202) 555-0143 today",
        "on 2024-05-17 it cost $19.99",
        "",
        None,
    ]
    documents_df = make_documents_df(spark, texts).withColumn("spans", F.lit("mine"))
    spans_df = find_personal_data(documents_df, tagger).select(
        "doc_id", "pattern_spans.kind", "spans.start"
    )
    assert to_sorted_rows(spans_df) == [
        (0, ["email"], [6, 30]),
        (1, [], []),
        (2, [], []),
        (3, [], []),
    ]
    masked_texts = ["😀 ask [EMAIL] or call [PHONE] today", *texts[1:]]
    assert to_sorted_rows(mask_personal_data(documents_df, tagger)) == [
        (doc_id, text, "mine") for doc_id, text in enumerate(masked_texts)
    ]


def test_tagger_learns_custom_entity_type_from_labelled_documents(spark):
    def make_labelled_example(seed: int) -> tuple:
        prefix = generate_prose(20 + seed % 150, seed)
        return f"{prefix} QX-{seed * 7919 % 10**5:05} {generate_prose(30, -seed)}", [
            (len(prefix) + 1, len(prefix) + 9, "badge")
        ]

    tagger = Tagger.fit(
        make_df(
            spark,
            f"text string, spans {SPANS_TYPE}",
            map(make_labelled_example, range(300)),
        ),
        steps=80,
    )
    text, spans = make_labelled_example(1234)
    assert tagger.spans([text]) == [spans]


def test_tagger_fit_without_labels_predicts_no_spans(spark):
    tagger = Tagger.fit(
        make_df(
            spark, f"text string, spans {SPANS_TYPE}", [(None, None), ("plain", [])]
        )
    )
    assert tagger.spans(["ann@example.org"]) == [[]]


def test_fit_ignores_null_and_invalid_spans(spark):
    invalid_spans = [
        None,
        (None, 3, "a"),
        (0, None, "b"),
        (0, 3, None),
        (5, 2, "c"),
        (90, 99, "d"),
    ]
    rows = [
        ("call Ann today", [*invalid_spans, (5, 8, "name")]),
        (None, [(0, 3, "e")]),
        ("plain", None),
    ]
    assert Tagger.fit(
        make_df(spark, f"text string, spans {SPANS_TYPE}", rows), steps=2
    ).kinds == ["name"]
