"""SentencePiece encoding via a lookup table of distinct words, and decoding.

No piece extends from a word into the whitespace markers that precede the next one. A text's token ids are
therefore the concatenated ids of its space-prefixed words, and each distinct word is segmented only once.

The lookup table of frequent words is broadcast. Occurrences of rare words are shuffled by word, segmented,
and joined back to their documents in position order. For that join, documents are packed into about two
bytes per word: the 1-based index into the frequent-word table, or 0 as a placeholder for a rare word.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crossledger.llm.batches import (
    Columns,
    append_columns,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from crossledger.llm.chunks import (
    MAX_FREQUENT,
    FrequentChunks,
    broadcast_frequent_chunks,
    count_chunks,
    cut,
    is_frequent,
)
from crossledger.llm.tables import store, with_row_ids
from crossledger.llm.varints import pack_varints, unpack_varints
from crossledger.llm.vocabularies import PROBE_TEXT, read_tokenizer

WORD_BOUNDARY_MARKER = "▁"

# A word starts at a space, unless that space follows another space or a literal word boundary marker.
_SPLIT_BOUNDARIES = np.zeros((256, 256), bool)
_SPLIT_BOUNDARIES[:, ord(" ")] = True
_SPLIT_BOUNDARIES[[ord(" "), WORD_BOUNDARY_MARKER.encode()[-1]]] = False


def encode(
    documents: DataFrame,
    model_file: str,
    with_decoded: bool = False,
    max_frequent: int = MAX_FREQUENT,
) -> DataFrame:
    """Replace each document's ``text`` with ``ids``, matching SentencePiece's output without BOS and EOS ids.

    ``with_decoded`` also decodes the ids into a ``decoded`` column in the same pass. ``max_frequent`` limits
    the number of broadcast words and never affects the ids. The model is rejected if its pieces can cross a
    word boundary marker, or if it doesn't add a marker before the first word.

    Null and empty texts produce no ids. Each input row yields one output row, including duplicates and rows
    with a null ``doc_id``. Other columns are preserved unless their names collide with an output column.
    """
    model = load_word_model(documents.sparkSession, model_file)
    output_cols = ["ids", "decoded"] if with_decoded else ["ids"]
    passthrough = F.struct(*documents.drop("text", *output_cols).columns)
    indexed_df = with_row_ids(
        documents.select("doc_id", passthrough.alias("carried"), "text")
    )

    repeated_words_df = store(
        count_chunks(indexed_df, marked_words).where("occurrences > 1"), "marked-words"
    )
    frequent_words = broadcast_frequent_chunks(
        segment_words(
            repeated_words_df.where(is_frequent(repeated_words_df, max_frequent)), model
        )
    )

    # Scanning the texts twice is cheaper than materializing the intermediate results of a single pass.
    rare_words_df = append_columns(
        indexed_df.select("row", "text"),
        lambda batch: _extract_rare_words(batch["text"], frequent_words.value),
        "rare array<struct<position: int, chunk: string>>",
        drop=["text"],
    )
    occurrences_df = (
        rare_words_df.select("row", F.inline("rare"))
        .hint("rebalance", "chunk")
        .sortWithinPartitions("chunk")
    )
    rare_ids_df = append_columns(
        occurrences_df,
        lambda batch: _segment_rare_words(model, batch["chunk"]),
        "ids binary",
        drop=["chunk"],
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
    rare_ids_df = (
        rare_ids_df.repartition("row").groupBy("row").agg(ordered_ids.alias("rare"))
    )
    word_codes_df = append_columns(
        indexed_df.drop("doc_id"),
        lambda batch: _encode_word_codes(batch["text"], frequent_words.value),
        "codes binary",
        drop=["text"],
    )

    def build_output_columns(batch: pa.RecordBatch) -> Columns:
        ids = _assemble_token_ids(batch["codes"], batch["rare"], frequent_words.value)
        return (
            {"ids": ids, "decoded": _decode(model, ids)}
            if with_decoded
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    joined_df = word_codes_df.join(rare_ids_df, "row", "left").drop("row")
    return append_columns(
        joined_df, build_output_columns, schema, drop=["codes", "rare"]
    ).select("carried.*", *output_cols)


def decode(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. Null ids decode to an empty string."""
    model = read_tokenizer(encoded_df.sparkSession, model_file)
    return append_columns(
        encoded_df,
        lambda batch: {"decoded": _decode(model, batch["ids"])},
        "decoded string",
    )


def marked_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words with their leading spaces. The first word gets the model's dummy prefix space."""
    texts = texts.cast(pa.string())
    return cut(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        ),
        _SPLIT_BOUNDARIES,
    )


def load_word_model(spark: SparkSession, model_file: str) -> bytes:
    """Return the serialized model, raising ``ValueError`` if it doesn't encode text word by word."""
    model = read_tokenizer(spark, model_file)
    processor = _load(model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    word_by_word_ids = [
        token_id
        for ids in _segment(model, marked_words(pa.array([PROBE_TEXT])).values)
        for token_id in ids
    ]
    if word_by_word_ids != processor.encode(PROBE_TEXT) or any(
        re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
        for piece in pieces
    ):
        raise ValueError(f"{model_file} doesn't encode a text word by word")
    return model


def segment_words(words_df: DataFrame, model: bytes) -> DataFrame:
    """Add the token ``ids`` of each space-prefixed word in the ``chunk`` column."""
    return append_columns(
        words_df,
        lambda batch: {"ids": _segment(model, batch["chunk"])},
        "ids array<int>",
    )


def _segment_rare_words(model: bytes, occurrences: pa.Array) -> Columns:
    words = occurrences.dictionary_encode()
    ids = pa.array(_segment(model, words.dictionary), pa.list_(pa.int32()))
    return {
        "ids": pa.array(
            pack_varints(ids.values.to_numpy(), ids.offsets.to_numpy())
        ).take(words.indices)
    }


def _segment(model: bytes, words: pa.Array) -> list[list[int]]:
    """Encode each word without its first space, which SentencePiece adds back as the dummy prefix.

    Empty input gets no prefix, so a text's single trailing space is handled separately.
    """
    processor = _load(model)
    trailing_space_ids = processor.encode("a ")[len(processor.encode("a")) :]
    unprefixed_words = pc.utf8_slice_codeunits(words, 1).to_pylist()
    return [
        ids if word else trailing_space_ids
        for word, ids in zip(
            unprefixed_words, processor.encode(unprefixed_words, num_threads=1)
        )
    ]


def _entries(
    texts: pa.Array, frequent_words: FrequentChunks
) -> tuple[pa.ListArray, np.ndarray]:
    words = marked_words(texts)
    dict_encoded = words.values.dictionary_encode()
    return (
        words,
        frequent_words.find(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()],
    )


def _extract_rare_words(texts: pa.Array, frequent_words: FrequentChunks) -> Columns:
    words, lookup_indices = _entries(texts, frequent_words)
    word_offsets = words.offsets.to_numpy()
    rare_indices = np.flatnonzero(lookup_indices < 0)
    rare_offsets = np.searchsorted(rare_indices, word_offsets)
    positions = (
        rare_indices - word_offsets[offsets_to_segment_ids(rare_offsets)]
    ).astype(np.int32)
    rare_words = pa.StructArray.from_arrays(
        [positions, words.values.take(rare_indices)], ["position", "chunk"]
    )
    return {"rare": to_list_array(rare_words, rare_offsets)}


def _encode_word_codes(texts: pa.Array, frequent_words: FrequentChunks) -> Columns:
    words, lookup_indices = _entries(texts, frequent_words)
    return {"codes": pack_varints(lookup_indices + 1, words.offsets.to_numpy())}


def _assemble_token_ids(
    packed_codes: pa.Array, rare_ids: pa.ListArray, frequent_words: FrequentChunks
) -> pa.ListArray:
    """Look up the token ids of frequent words and fill the placeholders with the rare words' ids, in order."""
    code_lists = unpack_varints(packed_codes)
    codes = code_lists.values.to_numpy()
    frequent_mask = codes > 0
    id_arrays = [
        frequent_words.entries["ids"]
        .take(codes[frequent_mask] - 1)
        .cast(code_lists.type),
        unpack_varints(rare_ids.flatten()),
    ]
    ids_per_word = pa.concat_arrays(id_arrays).take(
        np.where(
            frequent_mask,
            np.cumsum(frequent_mask),
            frequent_mask.sum() + np.cumsum(~frequent_mask),
        )
        - 1
    )
    return to_list_array(
        ids_per_word.flatten(),
        sizes_to_offsets(ids_per_word.value_lengths().to_numpy())[
            code_lists.offsets.to_numpy()
        ],
    )


def _decode(model: bytes, ids: pa.ListArray) -> list[str]:
    processor = _load(model)
    end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
    return [
        processor.decode(token_ids.tolist()) if len(token_ids) else ""
        for token_ids in np.split(ids.flatten().to_numpy(), end_offsets[:-1])
    ]


@lru_cache(maxsize=1)
def _load(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)
