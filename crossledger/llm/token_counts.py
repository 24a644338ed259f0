"""Token counting without materializing token ids. Each distinct pre-token is tokenized only once."""

from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossledger.llm import sentence_pieces
from crossledger.llm.batches import append_columns
from crossledger.llm.chunks import (
    MAX_FREQUENT,
    Splitter,
    count_chunks,
    cut,
    sum_over_chunks,
)
from crossledger.llm.tables import store
from crossledger.llm.vocabularies import PROBE_TEXT, read_tokenizer


def count_tokens(
    documents: DataFrame, tokenizer_file: str, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Replace each document's ``text`` with ``n_tokens``, the number of token ids the tokenizer produces for it.

    ``tokenizer_file`` must be a SentencePiece ``.model``, or a ``tokenizers`` ``.json`` whose pre-tokenizer separates
    letters, digits and symbols; anything else is rejected. No special tokens, truncation or padding are applied.
    ``max_frequent`` limits the number of broadcast pre-tokens and never affects the counts.

    Null and empty texts have 0 tokens. Each input row yields one output row, including duplicates and rows with
    a null id. Other columns are preserved, but an existing ``n_tokens`` column is overwritten.
    """
    spark = documents.sparkSession
    if tokenizer_file.endswith(".model"):
        splitter = sentence_pieces.marked_words
        model = sentence_pieces.load_word_model(spark, tokenizer_file)
        lookup_df = sentence_pieces.segment_words(
            count_chunks(documents, splitter), model
        )
        lookup_df = lookup_df.select(
            "chunk", "occurrences", F.size("ids").cast("long").alias("n_tokens")
        )
    else:
        content = read_tokenizer(spark, tokenizer_file)
        splitter = pre_tokenizer(content)
        tokenizer_broadcast = spark.sparkContext.broadcast(content)
        lookup_df = append_columns(
            count_chunks(documents, splitter),
            lambda batch: {
                "n_tokens": _count_chunk_tokens(
                    tokenizer_broadcast.value, batch["chunk"]
                )
            },
            "n_tokens long",
        )
    return sum_over_chunks(
        documents, splitter, store(lookup_df, "pre-tokens"), max_frequent
    )


def pre_tokenizer(content: bytes) -> Splitter:
    """Build a splitter that splits texts wherever two adjacent bytes guarantee a pre-token boundary.

    Such boundaries occur before whitespace and between ASCII letters, digits and symbols. Context-dependent
    positions (after an apostrophe or whitespace, next to non-ASCII text, inside a special token) are not split;
    the tokenizer handles them when it encodes each distinct chunk.
    """
    letter, digit, space, symbol, unknown = range(5)
    byte_classes = np.full(256, unknown)
    byte_classes[33:127] = symbol
    for byte_class, predicate in (
        (letter, bytes.isalpha),
        (digit, bytes.isdigit),
        (space, bytes.isspace),
    ):
        byte_classes[[predicate(bytes([byte])) for byte in range(256)]] = byte_class
    prev_class, next_class = np.meshgrid(byte_classes, byte_classes, indexing="ij")
    boundaries = (
        (prev_class != next_class)
        & (prev_class != space)
        & (prev_class != unknown)
        & (next_class != unknown)
    )
    boundaries[ord("'"), byte_classes == letter] = False

    tokenizer = _load(content)
    if not tokenizer.encode(" \n", add_special_tokens=False).ids:
        boundaries[:, byte_classes == space] = (
            True  # The tokenizer drops whitespace, so runs of it can be split anywhere.
        )
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    for special_token in special_tokens:
        for byte_pair in pairwise(special_token.encode()):
            boundaries[byte_pair] = False

    splitter = partial(cut, cuts=boundaries)
    probe = pa.array([PROBE_TEXT + " ".join(special_tokens) + PROBE_TEXT])
    if [
        sum(_count_chunk_tokens(content, splitter(probe).values))
    ] != _count_chunk_tokens(content, probe):
        raise ValueError(
            "this tokenizer's pieces cross the boundaries between letters, digits and signs"
        )
    return splitter


def _count_chunk_tokens(content: bytes, chunks: pa.Array) -> list[int]:
    encode = _load(content).encode
    return [
        len(encode(chunk, add_special_tokens=False)) for chunk in chunks.to_pylist()
    ]


@lru_cache(maxsize=1)
def _load(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
