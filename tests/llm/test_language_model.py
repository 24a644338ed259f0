"""Tests for the log-frequency Bloom filter and the n-gram language model built on it."""

import math
from collections import Counter

import numpy as np
import pytest

from crossledger.llm.bloom import LogFrequencyFilter
from crossledger.llm.language_model import BloomModel, score_unigram_baseline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_edge_case_rows,
    reference_words,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, to_sorted_rows, make_df


def test_filter_never_underestimates_and_rarely_overestimates_levels():
    keys = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    counts = np.append(
        np.random.default_rng(1).zipf(2, 100_000), np.zeros(100_000, int)
    )
    levels = LogFrequencyFilter.of_counts(
        keys[counts > 0], counts[counts > 0], 10
    ).levels(keys)
    errors = levels.astype(int) - [int(count).bit_length() for count in counts]
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.025
        and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize("order", [1, 3])
def test_oversized_filter_matches_quantized_count_reference(spark, order):
    def tokenize_with_markers(text):
        return ["<begin >", *reference_words(text), "<end >"]

    train_texts = [None, *(generate_prose(300, seed) for seed in range(30))]
    test_texts = [generate_prose(300, 1), generate_prose(50, 99), "Unseen", ""]
    ngram_counts = Counter(
        tuple(tokens[i : i + size])
        for tokens in map(tokenize_with_markers, train_texts)
        for size in range(1, order + 1)
        for i in range(len(tokens) - size + 1)
    )
    n_tokens = sum(len(tokenize_with_markers(text)) - 1 for text in train_texts)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts) - 1

    def quantized_count(ngram):
        level = ngram_counts[tuple(ngram)].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    def probability(ngram):
        if len(ngram) == 1:
            return (quantized_count(ngram) + 1) / (n_tokens + vocab_size + 1)
        n_continuations = 1 + 4 * quantized_count(ngram[:-1]) ** 0.75
        return (quantized_count(ngram) + n_continuations * probability(ngram[1:])) / (
            quantized_count(ngram[:-1]) + n_continuations
        )

    expected = [
        sum(
            math.log10(probability(tokens[max(end - order, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )
        for tokens in map(tokenize_with_markers, test_texts)
    ]
    model = BloomModel.fit(
        make_documents_df(spark, train_texts), order, bits_per_entry=2000
    )
    scores = to_sorted_rows(
        model.score(make_documents_df(spark, test_texts)), "key.doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected)


@pytest.mark.parametrize("training_rows", [3, 20])
def test_sharded_scoring_matches_broadcast_scoring(cramped_spark, training_rows):
    documents_df = make_df(cramped_spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    model = BloomModel.fit(
        make_df(cramped_spark, DOCUMENTS_SCHEMA, make_edge_case_rows()[:training_rows])
    )
    assert_same_rows(
        *(
            model.score(documents_df, broadcast_limit).select(
                "key.*", "n_tokens", "score"
            )
            for broadcast_limit in (0, 1 << 30)
        )
    )


def test_reversed_word_order_scores_lower(spark):
    phrases = [" ".join(words(4, seed)) for seed in range(60)]
    texts = [
        " ".join(np.random.default_rng(seed).choice(phrases, 30)) for seed in range(41)
    ]
    test_df = make_documents_df(
        spark, [texts[-1], " ".join(reversed(texts[-1].split()))]
    )
    (_, original_score), (_, reversed_score) = to_sorted_rows(
        BloomModel.fit(make_documents_df(spark, texts[:-1])).score(test_df),
        "key",
        "score",
    )
    assert original_score > reversed_score / 1.5


def test_unigram_baseline_matches_hand_computed_scores(spark):
    # The training tokens are a, a, b and the end marker, so the add-one smoothing denominator is
    # 4 tokens + 3 distinct tokens + 1 = 8.
    scores_df = score_unigram_baseline(
        make_documents_df(spark, ["A c", None]),
        make_documents_df(spark, ["a A b"]),
        max_frequent=1,
    )
    assert to_sorted_rows(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    ) == [
        (0, 3, 2, 4, pytest.approx(math.log10(3 * 1 * 2 / 8**3))),
        (1, 1, 1, 4, pytest.approx(math.log10(2 / 8))),
    ]
