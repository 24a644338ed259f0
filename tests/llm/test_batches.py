"""Tests for word hashing, varint encoding and Arrow batch helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossledger.llm.batches import append_columns, sizes_to_offsets, map_groups
from crossledger.llm.varints import pack_varints, unpack_varints
from crossledger.llm.words import HashIndex, hash_strings, split_terms, split_words
from tests.llm.support import reference_words
from tests.support import to_sorted_rows

TEXTS = st.lists(
    st.none() | st.text("aAbé😀\x00 \t\n", max_size=90), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_reference_tokenizer(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [reference_words(text) for text in texts]
    flattened = [word for tokens in expected for word in tokens]
    assert words.sizes.tolist() == list(map(len, expected))
    assert (
        words.hashes.tolist() == hash_strings(pa.array(flattened, pa.string())).tolist()
    )
    assert len(set(words.hashes)) == len(set(flattened))
    assert words.ngrams(2).distinct().sizes.tolist() == [
        len(set(zip(tokens, tokens[1:]))) for tokens in expected
    ]


def test_single_byte_difference_changes_hash():
    strings = [
        "x" * i + "y" + "x" * (size - i - 1)
        for size in range(1, 50)
        for i in range(size)
    ]
    assert len(set(hash_strings(pa.array(strings)))) == len(strings)


def test_split_terms_ignores_case_and_punctuation_and_tracks_offsets():
    terms = split_terms(pa.array(["été bien", None, "😀 «ÉTÉ»—bien!"]))
    assert terms.sizes.tolist() == [2, 0, 3]
    assert terms.hashes[:2].tolist() == terms.hashes[3:].tolist()
    assert np.ravel(terms.span(np.array([3]), np.array([4]))).tolist() == [3, 12]


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), max_size=40),
    st.integers(0, 40),
)
@settings(deadline=None)
def test_hash_index_finds_first_occurrence(hashes, n_indexed):
    positions = HashIndex(np.array(hashes[:n_indexed], np.uint64)).find(
        np.array(hashes, np.uint64)
    )
    assert positions.tolist() == [
        hashes.index(value) if value in hashes[:n_indexed] else -1 for value in hashes
    ]


@given(st.lists(st.lists(st.integers(0, 2**31 - 1) | st.integers(0, 300))))
@settings(deadline=None)
def test_varints_round_trip(sequences):
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    packed = pack_varints(values, sizes_to_offsets(list(map(len, sequences))))
    assert unpack_varints(pa.array(packed, pa.binary())).to_pylist() == sequences


def test_map_groups_keeps_groups_intact_across_batches(spark):
    def compute_group_sizes(batch, offsets):
        return {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}

    df = spark.range(1, 1 << 15).select(F.floor(F.log2(F.col("id") + 0.5)).alias("key"))
    assert to_sorted_rows(
        map_groups(df, ["key"], compute_group_sizes, "key long, size long")
    ) == [(key, 1 << key) for key in range(15)]


def test_append_columns_replaces_columns_with_same_name(spark):
    df = spark.range(2).selectExpr(
        "id", "'old' AS Twice", "timestamp_seconds(id) AS at"
    )
    result_df = append_columns(
        df,
        lambda batch: {"twice": batch["id"].to_numpy() * 2},
        "twice long",
        drop=["id"],
    )
    assert to_sorted_rows(result_df.withColumn("at", F.unix_seconds("at"))) == [
        (0, 0),
        (1, 2),
    ]
