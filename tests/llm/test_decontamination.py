"""Tests for the BM25 index and benchmark leak detection. All benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crossledger.llm import bm25
from crossledger.llm.decontamination import to_question_answer_pairs, find_leaks
from crossledger.llm.words import split_words
from tests.llm.support import make_documents_df, generate_prose, words
from tests.support import assert_same_rows, to_sorted_rows, make_df

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.25, 1.0])
def test_wand_matches_exhaustive_scoring(monkeypatch, block_size, threshold):
    monkeypatch.setattr(bm25, "_PORTION", 5000)
    entries = [words(3 + seed % 40, seed) for seed in range(90)]
    queries = [
        [],
        *(words(seed, -seed) + entries[seed][: seed % 50] for seed in range(90)),
    ]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)

    def bm25_score(query: list[str], entry: list[str]) -> float:
        return sum(
            math.log(1 + (len(entries) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for word, term_freq in Counter(entry).items()
            if word in query
        )

    normalized_scores = {
        (query_id, entry_id): bm25_score(query, entry) / bm25_score(entry, entry)
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
    }
    entry_words, query_words = (
        split_words(pa.array(map(" ".join, texts))) for texts in (entries, queries)
    )
    index = bm25.Bm25Index(entry_words, block_size=block_size)
    term_ids = index.vocabulary.find(query_words.hashes)
    query_ids, entry_ids, scores = index.search(
        query_words.owners[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )
    expected = {
        pair: score for pair, score in normalized_scores.items() if score >= threshold
    }
    assert len(scores) == len(expected) > 10
    assert dict(
        zip(zip(query_ids.tolist(), entry_ids.tolist()), np.ravel(scores))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 5000])
def test_detects_quoted_items_without_false_positives(spark, max_index_bytes):
    items = [
        (i, generate_prose(30, f"q{i}"), generate_prose(6, f"a{i}")) for i in range(40)
    ]
    items += [
        (40, generate_prose(12, "short"), generate_prose(300, "essay")),
        (41, generate_prose(20, "open"), None),
        (42, "ba", "be"),
    ]
    _, question, answer = items[7]
    edited_words = question.split()
    edited_words[9] = edited_words[20] = "other"
    expected_by_quote = {
        f"{question} {answer}": [(7, 1, 1)],
        f"{question.upper().replace(' ', ', ')} Answer: {answer}": [(7, 1, 1)],
        question: [(7, 1, 0)],
        f"{' '.join(edited_words)} {answer}": [(7, 28 / 30, 1)],
        f"{items[3][1]} {generate_prose(900, 0)} {items[41][1]}": [
            (3, 1, 0),
            (41, 1, None),
        ],
        items[40][1]: [(40, 1, 0)],
        items[40][2]: [(40, 0, 1)],
        " ".join(sorted(f"{question} {answer}".split())): [],
        f"{' '.join(question.split()[:9])} ba be": [],
        answer: [],
    }
    texts = [
        f"{generate_prose(50 + 37 * i, i)} {quote} {generate_prose(200, -i - 1)}"
        for i, quote in enumerate(expected_by_quote)
    ]
    documents_df = make_documents_df(spark, [*texts, "", None]).withColumn(
        "leaks", F.lit("old")
    )
    result_df = find_leaks(
        documents_df,
        make_df(spark, ITEMS_SCHEMA, items * 2),
        max_index_bytes=max_index_bytes,
    ).sort("doc_id")
    actual = [
        [(leak[0], *leak[2:]) for leak in row.leaks] for row in result_df.collect()
    ]
    assert actual == [*expected_by_quote.values(), [], []]


@pytest.mark.parametrize("max_index_bytes", [1 << 20, 1000])
def test_13_gram_overlap_is_detected_regardless_of_item_length(spark, max_index_bytes):
    long_words = [f"long{i}" for i in range(300)]
    short_words = [f"short{i}" for i in range(59)]
    items = [
        (1, " ".join(long_words), None),
        (2, " ".join(short_words[:50]), " ".join(short_words[50:])),
    ]
    items.append(
        (3, f"{generate_prose(87, 'twin')} {' '.join(long_words[-13:])}", None)
    )
    cases = [
        (long_words[70:210], [(1, 140 / 300, None)]),
        (short_words[5:33], [(2, 28 / 50, 0)]),
        (long_words[54:67], [(1, 13 / 300, None)]),
        (short_words[43:56], [(2, 7 / 50, 6 / 9)]),
        (long_words[-13:], [(1, 13 / 300, None), (3, 13 / 100, None)]),
        (long_words[54:66], []),
        ([*long_words[54:66], "other", *long_words[66:78]], []),
    ]
    paddings = [
        (before, after) for before in (0, 57, 64, 122, 190, 240) for after in (0, 70)
    ]
    texts = [
        " ".join(words(before, 0) + quote + words(after, 1))
        for quote, _ in cases
        for before, after in paddings
    ]
    result_df = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        max_index_bytes=max_index_bytes,
    )
    leaks_per_doc = [row.leaks for row in result_df.sort("doc_id").collect()]
    assert [[(leak[0], *leak[2:]) for leak in leaks] for leaks in leaks_per_doc] == [
        expected for _, expected in cases for _ in paddings
    ]
    scores = sorted(
        {
            round(leak.bm25, 9)
            for leaks in leaks_per_doc
            for leak in leaks
            if leak.item_id == 2
        }
    )
    assert scores == pytest.approx([13 / 59, 28 / 59])


def test_scores_are_independent_of_benchmark_sharding(spark):
    items = [
        (i, generate_prose(21 + 7 * i, f"q{i}"), generate_prose(6, f"a{i}"))
        for i in range(20)
    ]
    texts = [
        f"{generate_prose(80, item_id)} {question[: len(question) * 3 // 4]}"
        for item_id, question, _ in items
    ]
    documents_df = make_documents_df(spark, texts)
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    unsharded, sharded = (
        find_leaks(documents_df, benchmark_df, max_index_bytes=max_bytes)
        .select("doc_id", F.inline("leaks"))
        .toArrow()
        for max_bytes in (1 << 20, 3000)
    )
    assert unsharded.num_rows == 20 and min(unsharded["bm25"].to_pylist()) < 0.8
    assert_same_rows(sharded, unsharded)


def test_detects_item_at_any_offset_including_document_end(spark):
    item = generate_prose(64, "item")
    texts = [
        " ".join([*words(before, before), item, *words(after, 1)])
        for before in range(200)
        for after in (0, 70)
    ]
    result_df = find_leaks(
        make_documents_df(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, item, None)])
    )
    assert to_sorted_rows(
        result_df.select(F.round(F.get("leaks.bm25", 0), 6)).distinct()
    ) == [(1.0,)]


def test_last_sentence_of_plain_text_item_is_parsed_as_answer(spark):
    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        [(1, "So. Why?\nBecause."), (2, "Only this. "), (3, None)],
    )
    assert to_sorted_rows(to_question_answer_pairs(benchmark_df)) == [
        (1, "So. Why?", "Because."),
        (2, "Only this. ", None),
        (3, None, None),
    ]
