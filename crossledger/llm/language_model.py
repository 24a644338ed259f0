"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Every n-gram in the training texts is counted, with no pruning. The filter therefore grows with the corpus,
and is built and stored in shards. A small enough filter is broadcast. Otherwise the lookups are shuffled
to the shards, which gives identical scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import (
    Columns,
    to_list_array,
    sizes_to_offsets,
    map_batches,
    map_groups,
    pack_binary,
    unpack_binary,
)
from crossledger.llm.bloom import LogFrequencyFilter, assign_shards, levels_to_counts
from crossledger.llm.chunks import MAX_FREQUENT, count_chunks, sum_over_chunks
from crossledger.llm.tables import row_key, store
from crossledger.llm.words import Words, combine_hashes, split_words

MAX_BROADCAST_BYTES = 128 << 20

# Bytes of training text per shard, and the number of n-grams a task buffers before flushing its counts.
_SHARD_TEXT_BYTES = 8 << 20
_MAX_BUFFERED_NGRAMS = 3_000_000

# Hashes of the start-of-text and end-of-text markers. The lowest bit of a key is set for unigrams.
_BEGIN = np.uint64(0x5BD1E9955BD1E995)
_END = np.uint64(0xC2B2AE3D27D4EB4F)
_SINGLE = np.uint64(1)

_KEY_TYPE = "struct<doc_id: long, digest: long>"
_SCORES_SCHEMA = f"key {_KEY_TYPE}, n_tokens long, score double"


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities. Tokens are a text's ASCII-lowercased words plus an end-of-text marker.

    Unigrams use add-one smoothing. Each higher order is combined with the next lower one by Witten-Bell
    interpolation, with a history's number of distinct continuations estimated from its count by Heaps' law.
    """

    order: int
    train_tokens: int
    vocabulary: int

    def score(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        """Score the texts, calling ``lookup_levels`` once with the sorted distinct keys of their n-grams."""
        tokens, keys = _compute_ngram_keys(texts, self.order)
        distinct_keys, inverse = np.unique(keys, return_inverse=True)
        counts = levels_to_counts(lookup_levels(distinct_keys))[
            inverse.reshape(keys.shape)
        ] * (keys != 0)
        probabilities = np.minimum(
            (counts[0] + 1) / (self.train_tokens + self.vocabulary + 1), 1
        )
        for history_size in range(1, self.order):
            history_counts = np.roll(counts[history_size - 1], 1) * (
                keys[history_size] != 0
            )
            # An n-gram cannot be more frequent than its prefix or suffix; capping it removes many false positives.
            counts[history_size] = np.minimum(
                counts[history_size],
                np.minimum(history_counts, counts[history_size - 1]),
            )
            continuations = 1 + 4 * history_counts**0.75
            probabilities = (counts[history_size] + continuations * probabilities) / (
                history_counts + continuations
            )
        probabilities[tokens.bounds[:-1]] = 1
        return {
            "n_tokens": tokens.sizes - 1,
            "score": tokens.sums(np.log10(probabilities)),
        }


@dataclass
class BloomModel:
    """A sharded n-gram model. ``shards`` is a materialized table of the filter ``words`` of each non-empty ``shard``."""

    smoothing: Smoothing
    shards: DataFrame
    shard_count: int
    filter_bytes: int

    @classmethod
    def fit(
        cls, training: DataFrame, order: int = 2, bits_per_entry: int = 10
    ) -> "BloomModel":
        """Count all n-grams up to ``order`` in every ``text``. Ten bits per entry give about 2% incorrect levels."""
        texts = training.select("text")
        text_count, text_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        shard_count = 16 + (text_bytes or 0) * max(order - 1, 1) // _SHARD_TEXT_BYTES
        partial_counts = map_batches(
            texts,
            partial(_count, order, shard_count),
            "shard long, keys binary, counts binary",
        )
        schema = "shard long, words binary, singles long, occurrences long"
        shards = store(
            map_groups(
                partial_counts,
                ["shard"],
                partial(_build_shards, bits_per_entry),
                schema,
            ),
            "ngram-filter",
        )
        totals = shards.agg(
            F.sum(F.length("words")), F.sum("singles"), F.sum("occurrences")
        ).fillna(0)
        filter_bytes, distinct_unigrams, occurrences = totals.first()
        return cls(
            Smoothing(order, occurrences - text_count, max(distinct_unigrams - 1, 0)),
            shards,
            shard_count,
            filter_bytes,
        )

    def score(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return each row's ``key`` (see ``row_key``), ``n_tokens`` and ``score``, the text's log10 probability.

        A null or empty text has one token, the end marker. Duplicate rows get the same score. A model fitted on no
        rows scores every text as 0. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        keyed_df = documents.select(row_key().alias("key"), "text")
        if self.filter_bytes > max_broadcast_bytes:
            return self._score_by_shuffle(keyed_df)
        smoothing = self.smoothing
        filter_broadcast = documents.sparkSession.sparkContext.broadcast(
            self._whole_filter()
        )

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    "key": batch["key"],
                    **smoothing.score(batch["text"], filter_broadcast.value.levels),
                }

        return map_batches(keyed_df, score_batches, _SCORES_SCHEMA)

    def _whole_filter(self) -> LogFrequencyFilter:
        shard_bytes = dict(self.shards.select("shard", F.length("words")).collect())
        bounds = sizes_to_offsets(
            [shard_bytes.get(shard, 0) // 8 for shard in range(self.shard_count)]
        )
        words = np.empty(bounds[-1], np.uint64)
        for shard, content in self.shards.select("shard", "words").toLocalIterator():
            words[bounds[shard] : bounds[shard + 1]] = np.frombuffer(content, np.uint64)
        return LogFrequencyFilter(words, bounds)

    def _score_by_shuffle(self, keyed_df: DataFrame) -> DataFrame:
        """Query each shard once per block of documents, so a frequent n-gram is shuffled only once per block."""
        blocks = map_batches(
            keyed_df, _pack_text_blocks, f"keys array<{_KEY_TYPE}>, texts array<string>"
        )
        blocks = store(
            blocks.withColumn("block", F.monotonically_increasing_id()), "text-blocks"
        )
        build_queries = partial(
            _build_shard_queries, self.smoothing.order, self.shard_count
        )
        queries = map_batches(
            blocks.drop("keys"), build_queries, "shard long, block long, content binary"
        )
        shards = self.shards.select(
            "shard", F.lit(None).alias("block"), F.col("words").alias("content")
        )
        partitioned_df = (
            shards.unionByName(queries)
            .repartition("shard")
            .sortWithinPartitions("shard", "block")
        )
        results = map_batches(
            partitioned_df, _run_shard_queries, "block long, shard long, levels binary"
        )
        ordered_levels = F.sort_array(F.collect_list(F.struct("shard", "levels")))[
            "levels"
        ]
        blocks_with_levels = blocks.join(
            results.groupBy("block").agg(ordered_levels.alias("levels")), "block"
        )
        return map_batches(
            blocks_with_levels, partial(_score_blocks, self.smoothing), _SCORES_SCHEMA
        )


def score_unigram_baseline(
    documents: DataFrame, training: DataFrame, max_frequent: int = MAX_FREQUENT
) -> DataFrame:
    """Replace each ``text`` with its score under an exact add-one unigram model, as a baseline for other models.

    Adds ``base_score`` (log10), ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. Tokens are
    defined as in ``Smoothing``, so a null or empty text has one. All rows and all other columns are preserved.
    """
    counts = store(count_chunks(training, _split_word_lists), "word-counts")
    distinct_words, total_words = (
        counts.agg(F.count("*"), F.sum("occurrences")).fillna(0).first()
    )
    end_tokens = training.count()
    denominator = total_words + end_tokens + distinct_words + (end_tokens > 0) + 1
    table = counts.withColumns(
        {
            "n_known": F.lit(1).cast("long"),
            "base_score": F.log10(F.col("occurrences") + 1),
        }
    )
    return sum_over_chunks(
        documents, _split_word_lists, table, max_frequent, count_as="n_tokens"
    ).withColumns(
        {
            "n_tokens": F.col("n_tokens") + 1,
            "n_known": F.col("n_known") + int(end_tokens > 0),
            "train_tokens": F.lit(total_words + end_tokens).cast("long"),
            "base_score": F.col("base_score")
            + np.log10(end_tokens + 1)
            - (F.col("n_tokens") + 1) * np.log10(denominator),
        }
    )


def _split_word_lists(texts: pa.Array) -> pa.ListArray:
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    is_non_empty = pc.not_equal(word_lists.values, "").to_numpy(zero_copy_only=False)
    return to_list_array(
        word_lists.values.filter(is_non_empty),
        sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[Words, np.ndarray]:
    """Return the tokens with start and end markers and, per order, the key of the n-gram ending at each (0 if none)."""
    words = split_words(texts)
    bounds = sizes_to_offsets(words.sizes + 2)
    tokens = Words(np.full(bounds[-1], _END), bounds)
    tokens.hashes[bounds[:-1]] = _BEGIN
    tokens.hashes[np.arange(len(words.hashes)) + 2 * words.owners + 1] = words.hashes
    positions = np.arange(bounds[-1]) - bounds[tokens.owners]
    keys = [tokens.hashes | _SINGLE]
    for history_size in range(1, order):
        keys.append(
            (combine_hashes(np.roll(keys[-1], 1), tokens.hashes) & ~_SINGLE)
            * (positions >= history_size)
        )
    return tokens, np.stack(keys)


def _group_by_shard(
    keys: np.ndarray, shard_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group sorted keys by shard, returning the shard ids and the offsets that delimit the groups."""
    shards = assign_shards(keys, shard_count)
    bounds = np.flatnonzero(np.diff(shards, prepend=-1, append=shard_count))
    return shards[bounds[:-1]], bounds


def _count(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def flush_counts() -> Columns:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys, counts = np.unique(keys, return_counts=True)
        shards, bounds = _group_by_shard(keys, shard_count)
        return {
            "shard": shards,
            "keys": pack_binary(keys, bounds),
            "counts": pack_binary(counts.astype(np.uint32), bounds),
        }

    buffer: list[np.ndarray] = []
    for batch in batches:
        _, keys = _compute_ngram_keys(batch["text"], order)
        buffer.append(keys[keys != 0])
        if sum(map(len, buffer)) >= _MAX_BUFFERED_NGRAMS:
            yield flush_counts()
    if buffer:
        yield flush_counts()


def _build_shards(
    bits_per_entry: int, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    rows = []
    for start, end in zip(bounds, bounds[1:]):
        keys, inverse = np.unique(
            unpack_binary(batch["keys"][start:end], np.uint64)[0], return_inverse=True
        )
        counts = np.bincount(
            inverse, unpack_binary(batch["counts"][start:end], np.uint32)[0]
        )
        words = LogFrequencyFilter.of_counts(keys, counts, bits_per_entry).words
        unigram_counts = counts[keys & _SINGLE != 0]
        rows.append(
            (
                batch["shard"][start].as_py(),
                words.tobytes(),
                len(unigram_counts),
                int(unigram_counts.sum()),
            )
        )
    return dict(zip(("shard", "words", "singles", "occurrences"), zip(*rows)))


def _pack_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        yield {
            "keys": to_list_array(batch["key"], [0, len(batch)]),
            "texts": to_list_array(batch["text"], [0, len(batch)]),
        }


def _build_shard_queries(
    order: int, shard_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
            keys, _ = np.unique(
                _compute_ngram_keys(texts.values, order)[1], return_counts=True
            )
            shards, bounds = _group_by_shard(keys, shard_count)
            yield {
                "shard": shards,
                "block": np.full(len(shards), block),
                "content": pack_binary(keys, bounds),
            }


def _run_shard_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Look up the levels for each query. A shard's filter row, which has a null block, must precede its queries."""
    filter_by_shard = {}
    empty_filter = LogFrequencyFilter.of_words(np.zeros(0, np.uint64))
    for batch in batches:
        levels = []
        for shard, block, content in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if block is None:
                filter_by_shard = {
                    shard: LogFrequencyFilter.of_words(
                        np.frombuffer(content, np.uint64)
                    )
                }
            else:
                levels.append(
                    filter_by_shard.get(shard, empty_filter)
                    .levels(np.frombuffer(content, np.uint64))
                    .tobytes()
                )
        queries = batch.select(["block", "shard"]).drop_null()
        yield {"block": queries["block"], "shard": queries["shard"], "levels": levels}


def _score_blocks(
    smoothing: Smoothing, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for keys, texts, packed_levels in zip(
            batch["keys"], batch["texts"], batch["levels"]
        ):
            levels, _ = unpack_binary(packed_levels.values, np.uint8)
            yield {
                "key": keys.values,
                **smoothing.score(texts.values, lambda _, levels=levels: levels),
            }
