"""Tests for token counts and SentencePiece ids, with nearly all chunks shuffled rather than broadcast."""

import json
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crossledger.llm import sentence_pieces
from crossledger.llm.chunks import is_frequent
from crossledger.llm.reports import SENTENCEPIECE_MODEL_FILE
from crossledger.llm.token_counts import count_tokens, pre_tokenizer
from crossledger.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import get_physical_plan, to_sorted_rows, make_df

FRAGMENTS = [
    *" \n\t'.,<|>=-1éΣ中̸́ \x1c",
    "the",
    "s",
    "re",
    "LL",
    "<|endoftext|>",
    "  ",
]


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pre_tokenization_preserves_token_ids(name):
    split = pre_tokenizer(Path(resolve_tokenizer_path(name)).read_bytes())
    encode = load_reference_encoder(name)

    @given(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=20
        ).map("".join)
    )
    @settings(max_examples=1500, deadline=None)
    def check(text):
        assert [
            token_id
            for chunk in split(pa.array([text]))[0].as_py()
            for token_id in encode(chunk)
        ] == encode(text)

    check()


@pytest.mark.parametrize(
    ("name", "max_frequent"),
    [("word_bpe_49k.json", 0), ("byte_bpe_50k.json", 9), (SENTENCEPIECE_MODEL_FILE, 9)],
)
def test_count_tokens_matches_reference_tokenizer(spark, name, max_frequent):
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows()).withColumn(
        "row", F.lit("mine")
    )
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        documents_df.withColumn("n_tokens", F.lit("old")),
        resolve_tokenizer_path(name),
        max_frequent,
    )
    assert Counter(to_sorted_rows(counts_df)) == Counter(
        (doc_id, "mine", len(encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    )


def test_pre_tokenizer_rejects_config_without_safe_split_boundaries():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="boundaries"):
        pre_tokenizer(json.dumps(tokenizer_config).encode())


def test_encode_and_decode_match_sentencepiece_on_mixed_spaces_and_markers(spark):
    fragments = [*FRAGMENTS, *" ▁▁ā😀\x00", " " * 17, "<s>", "<0x41>"]
    texts = [
        "".join(Random(seed).choices(fragments, k=seed % 9)) for seed in range(6000)
    ]
    processor = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, texts),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        with_decoded=True,
    )
    assert to_sorted_rows(encoded_df) == [
        (doc_id, ids, processor.decode(ids))
        for doc_id, ids in enumerate(processor.encode(texts))
    ]


@pytest.mark.parametrize("max_frequent", [0, 50])
def test_encode_preserves_token_order(cramped_spark, max_frequent):
    documents_df = make_df(cramped_spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    encode = load_reference_encoder(SENTENCEPIECE_MODEL_FILE)
    name_conflict_df = documents_df.withColumn("codes", F.lit(1))
    encoded_df = sentence_pieces.encode(
        name_conflict_df,
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        max_frequent=max_frequent,
    )
    expected = Counter(
        (doc_id, 1, tuple(encode(text or ""))) for doc_id, text in make_edge_case_rows()
    )
    assert (
        Counter(
            (doc_id, codes, tuple(ids)) for doc_id, codes, ids in encoded_df.collect()
        )
        == expected
    )


def test_encode_round_trips_without_shuffling_text_column(spark):
    texts = [
        text
        for text in EDGE_CASE_TEXTS
        if sentence_pieces.WORD_BOUNDARY_MARKER not in (text or "")
    ]
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    encoded_df = sentence_pieces.encode(make_documents_df(spark, texts), model_path)
    assert not any(
        "text#" in node
        for node in get_physical_plan(encoded_df).split("\n\n")
        if ") Exchange" in node
    )
    assert to_sorted_rows(
        sentence_pieces.decode(encoded_df, model_path), "doc_id", "decoded"
    ) == [(doc_id, text or "") for doc_id, text in enumerate(texts)]
    assert to_sorted_rows(
        sentence_pieces.decode(make_df(spark, "ids array<int>", [(None,)]), model_path)
    ) == [(None, "")]


def test_broadcast_chunks_are_limited_in_count_and_length(spark):
    counts = [("x" * 49, 1000), ("a", 100), ("b", 10), ("c", 1), ("d", 1)]
    counts_df = make_df(spark, "chunk string, occurrences long", counts)
    assert to_sorted_rows(counts_df.where(is_frequent(counts_df, 3)), "chunk") == [
        ("a",),
        ("b",),
    ]
