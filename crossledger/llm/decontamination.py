"""Detect test items in training texts: retrieve candidates with BM25, then verify question and answer overlap.

Items are indexed as entries of at most ``ENTRY_WORDS`` words. Texts are queried as passages of twice that length
with 50% overlap, so a quoted entry always falls entirely within one passage. Case and punctuation are ignored.
A partial quote of an entry may score too low to be retrieved, so exact n-gram matches are also looked up by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import (
    Columns,
    append_columns,
    sizes_to_offsets,
    map_batches,
    offsets_to_segment_ids,
    concat_ranges,
)
from crossledger.llm.bm25 import Bm25Index, TermStatistics
from crossledger.llm.tables import store
from crossledger.llm.words import HashIndex, Words, split_terms

ENTRY_WORDS = 64

# Approximate bytes of test items per broadcast index. A larger benchmark is partitioned, with one pass per partition.
MAX_INDEX_BYTES = 16 << 20

_LEAKS_SCHEMA = "leaks array<struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double>>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for flagging an item as leaked.

    A passage retrieves every entry for which it reaches the fraction ``min_score`` of the entry's BM25 self-score.
    An item's word is covered if it is part of an n-gram of length ``run_words`` that occurs in the text near those
    passages; a shorter question or answer must occur in full. The item is leaked if the covered fraction reaches
    ``min_overlap`` overall or ``min_question_overlap`` for the question. Fewer than ``min_words`` covered words
    are treated as a chance match.

    Regardless of score and overlap, an item is also leaked if the text contains ``quote_words`` of its words in a row.
    """

    min_score: float = 0.4
    run_words: int = 4
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_words: int = 8
    quote_words: int = 13


class NgramIndex:
    """An inverted index from each n-gram of ``size`` words to the items that contain it."""

    def __init__(self, items: Words, size: int):
        ngrams = items.ngrams(size).distinct()
        hashes, item_counts = np.unique(ngrams.hashes, return_counts=True)
        self._size = size
        self._runs = HashIndex(hashes)
        self._bounds = sizes_to_offsets(item_counts).astype(np.int32)
        self._items = ngrams.owners[np.argsort(ngrams.hashes)].astype(np.int32)

    def search(self, texts: Words) -> Iterator[tuple[int, int, int]]:
        """Yield distinct (text, window, item) triples, with the ``ENTRY_WORDS``-word window where a match starts."""
        ngrams = texts.ngrams(self._size)
        ngram_ids = self._runs.find(ngrams.hashes)
        positions = np.flatnonzero(ngram_ids >= 0)
        text_ids = np.searchsorted(ngrams.bounds, positions, "right") - 1
        windows = (positions - ngrams.bounds[text_ids]) // ENTRY_WORDS
        group_starts = np.flatnonzero(
            np.diff(text_ids, prepend=-1) | np.diff(windows, prepend=-1)
        )
        for start, matched_ids in zip(
            group_starts, np.split(ngram_ids[positions], group_starts[1:])
        ):
            items = self._items[
                concat_ranges(
                    self._bounds[matched_ids],
                    self._bounds[matched_ids + 1] - self._bounds[matched_ids],
                )
            ]
            for item in np.unique(items).tolist():
                yield int(text_ids[start]), int(windows[start]), item


class ItemIndex:
    """Test items with a BM25 index of their entries and an n-gram index for exact quotes."""

    def __init__(
        self,
        items: pa.Table,
        rules: LeakRules,
        statistics: TermStatistics | None = None,
    ):
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._parts = _tokenize_items(items)
        entries, self._items = _entries(self._parts, rules.min_words)
        self._index = Bm25Index(entries, statistics)
        self._entries_by_item = np.argsort(self._items)
        self._entry_bounds = sizes_to_offsets(
            np.bincount(self._items, minlength=len(self._ids))
        )
        self._quotes = NgramIndex(
            Words(self._parts.hashes, self._parts.bounds[::2]), rules.quote_words
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the id, best score, question overlap and answer overlap of every item leaked by each text."""
        words = split_terms(texts)
        passage_bounds = sizes_to_offsets(
            np.maximum(-(-words.sizes // ENTRY_WORDS) - 1, 1)
        )
        terms = self._index.vocabulary.find(words.hashes)
        vocab_hits = np.flatnonzero(terms >= 0)
        text_ids = words.owners[vocab_hits]
        later_passages = (
            passage_bounds[text_ids]
            + (vocab_hits - words.bounds[text_ids]) // ENTRY_WORDS
        )
        passages = np.maximum(later_passages - 1, passage_bounds[text_ids]), np.minimum(
            later_passages, passage_bounds[text_ids + 1] - 1
        )
        passages, entries, scores = self._index.search(
            np.concatenate(passages),
            np.tile(terms[vocab_hits], 2),
            self._rules.min_score,
        )

        text_ids = offsets_to_segment_ids(passage_bounds)[passages]
        starts = (passages - passage_bounds[text_ids]) * ENTRY_WORDS
        leaks_by_text: list[list[tuple]] = [[] for _ in range(len(texts))]
        matches = list(
            zip(
                text_ids.tolist(),
                self._items[entries].tolist(),
                starts.tolist(),
                scores.tolist(),
            )
        )
        quoted_pairs = set()
        last_passages = (np.diff(passage_bounds) - 1).tolist()
        for text_id, window, item in self._quotes.search(words):
            start = min(window, last_passages[text_id]) * ENTRY_WORDS
            passage = terms[words.bounds[text_id] : words.bounds[text_id + 1]][
                start : start + 2 * ENTRY_WORDS
            ]
            matches.append(
                (text_id, item, start, self._score(item, passage[passage >= 0]))
            )
            quoted_pairs.add((text_id, item))
        for (text_id, item), group in groupby(
            sorted(matches), key=lambda match: match[:2]
        ):
            _, _, match_starts, match_scores = zip(*group)
            text = words.hashes[words.bounds[text_id] : words.bounds[text_id + 1]]
            context = [
                text[max(offset - ENTRY_WORDS, 0) : offset + 3 * ENTRY_WORDS]
                for offset in set(match_starts)
            ]
            context = Words(
                np.concatenate(context), sizes_to_offsets(list(map(len, context)))
            )
            if overlaps := self._verify(item, context, (text_id, item) in quoted_pairs):
                leaks_by_text[text_id].append(
                    (self._ids[item], max(match_scores), *overlaps)
                )
        return leaks_by_text

    def _score(self, item: int, terms: np.ndarray) -> float:
        entries = self._entries_by_item[
            self._entry_bounds[item] : self._entry_bounds[item + 1]
        ]
        return float(self._index.score(terms, entries).max(initial=0))

    def _verify(
        self, item: int, context: Words, is_quoted: bool
    ) -> tuple[float | None, float | None] | None:
        start, answer_start, end = self._parts.bounds[2 * item : 2 * item + 3].tolist()
        question = self._parts.hashes[start:answer_start]
        answer = self._parts.hashes[answer_start:end]
        question_hits = self._covered(question, context)
        answer_hits = self._covered(answer, context)
        rules = self._rules
        meets_min_overlap = question_hits + answer_hits >= max(
            rules.min_overlap * (end - start), rules.min_words
        )
        if not (is_quoted or meets_min_overlap) and question_hits < max(
            rules.min_question_overlap * len(question), rules.min_words
        ):
            return None
        return question_hits / len(question) if len(question) else None, (
            answer_hits / len(answer) if len(answer) else None
        )

    def _covered(self, hashes: np.ndarray, context: Words) -> int:
        size = min(self._rules.run_words, len(hashes))
        if not size:
            return 0
        is_present = np.isin(
            Words(hashes, np.array([0, len(hashes)])).ngrams(size).hashes,
            context.ngrams(size).hashes,
        )
        return np.count_nonzero(np.convolve(is_present, np.ones(size)))


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    drop: tuple[str, ...] = (),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``leaks``, the test items found in each ``text``, and ``contaminated``, which is true if there are any.

    ``items`` has ``item_id``, ``question`` and ``answer``. Each leak has the ``item_id``, its best normalized ``bm25``
    score, and ``question_overlap`` and ``answer_overlap``, which are null for a field with no words. Texts are not
    shuffled. ``max_index_bytes`` limits the size of the items broadcast per pass and never affects the result.

    Null and empty texts have no leaks, nor does any text if ``items`` is empty. Items are deduplicated. Every input
    row, including duplicates, produces one output row. Other columns are preserved unless they are listed in
    ``drop`` or share a name with an output column.
    """
    sc = documents.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("long"), "question", "answer").distinct()
    total_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "question", "answer")) + 8)
        ).first()[0]
        or 0
    )
    num_partitions = total_bytes // max_index_bytes + 1
    items = items.withColumn(
        "part", F.pmod(F.xxhash64(*items.columns), F.lit(num_partitions))
    )
    for partition, statistics in enumerate(
        _iter_partition_statistics(items, num_partitions, rules)
        if num_partitions > 1
        else [None]
    ):
        index_broadcast = sc.broadcast(
            ItemIndex(
                items.where(F.col("part") == partition).toArrow(), rules, statistics
            )
        )

        def search_batch(
            batch: pa.RecordBatch,
            index_broadcast=index_broadcast,
            is_first_pass=partition == 0,
        ) -> Columns:
            leaks_by_text = index_broadcast.value.leaks(batch["text"])
            if not is_first_pass:
                for text_leaks, previous_leaks in zip(
                    leaks_by_text, batch["leaks"].to_pylist()
                ):
                    text_leaks.extend(tuple(leak.values()) for leak in previous_leaks)
            return {"leaks": leaks_by_text}

        if partition < num_partitions - 1:
            documents = store(
                append_columns(documents, search_batch, _LEAKS_SCHEMA), "leaks"
            )
    leaks_df = append_columns(documents, search_batch, _LEAKS_SCHEMA, drop)
    return leaks_df.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def to_question_answer_pairs(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question and an answer: the last sentence, or null if there is only one."""
    text = F.regexp_replace("text", r"\s+", " ")
    question = F.regexp_extract(text, r"(?s)^(.*[.?!]) \S", 1)
    is_multi_sentence = question != ""
    answer = F.when(
        is_multi_sentence, F.substring(text, F.length(question) + 2, F.length(text))
    ).alias("answer")
    return benchmark.select(
        "item_id",
        F.when(is_multi_sentence, question).otherwise(text).alias("question"),
        answer,
    )


def _tokenize_items(items: pa.Table | pa.RecordBatch) -> Words:
    """Tokenize each item's question, followed by its answer."""
    texts = [
        text
        for pair in zip(items["question"].to_pylist(), items["answer"].to_pylist())
        for text in pair
    ]
    terms = split_terms(pa.array(texts, pa.string()))
    return Words(terms.hashes, terms.bounds)


def _entries(words: Words, min_words: int) -> tuple[Words, np.ndarray]:
    """Split tokenized questions and answers into entries, and return them with the item index of each."""
    entries = []
    for item in range(len(words.sizes) // 2):
        start, answer_start, end = words.bounds[2 * item : 2 * item + 3].tolist()
        # A question shorter than its answer could not retrieve the item by itself, so it is also indexed separately.
        for stop in {end, answer_start if 2 * answer_start < start + end else end}:
            if stop - start >= min_words:
                num_entries = -(-(stop - start) // ENTRY_WORDS)
                boundaries = (
                    start + (stop - start) * i // num_entries
                    for i in range(num_entries + 1)
                )
                entries += [
                    (entry_end - entry_start, entry_start, item)
                    for entry_start, entry_end in pairwise(boundaries)
                ]
    # Entries of similar length have similar scores, so sorting by length keeps the block-max bounds tight.
    sizes, starts, items = np.array(sorted(entries), int).reshape(-1, 3).T
    return (
        Words(words.hashes[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)),
        items,
    )


def _iter_partition_statistics(
    items: DataFrame, num_partitions: int, rules: LeakRules
) -> Iterator[TermStatistics]:
    """Yield benchmark-wide statistics for each ``part``, restricted to the terms in that partition."""
    schema = (
        "part long, entries long, words long, terms array<long>, holders array<long>"
    )
    partial_counts = store(
        map_batches(items, partial(_count_terms, rules.min_words), schema), "item-terms"
    )
    num_entries, num_words = partial_counts.agg(
        F.sum("entries"), F.sum("words")
    ).first()
    by_term = partial_counts.select(
        "part", F.inline(F.arrays_zip("terms", "holders"))
    ).groupBy("terms")
    totals = store(
        by_term.agg(
            F.sum("holders").alias("holders"), F.collect_set("part").alias("parts")
        ),
        "term-holders",
    )
    for partition in range(num_partitions):
        doc_freqs = (
            totals.where(F.array_contains("parts", partition)).drop("parts").toArrow()
        )
        yield TermStatistics(
            num_entries,
            num_words,
            doc_freqs["terms"].to_numpy().view(np.uint64),
            doc_freqs["holders"].to_numpy(),
        )


def _count_terms(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        partitions = batch["part"].to_numpy()
        for partition in np.unique(partitions):
            entries, _ = _entries(
                _tokenize_items(batch.filter(partitions == partition)), min_words
            )
            statistics = TermStatistics.of(entries)
            sizes = {
                "part": [partition],
                "entries": [statistics.entries],
                "words": [statistics.words],
            }
            yield {
                **sizes,
                "terms": [statistics.terms.view(np.int64)],
                "holders": [statistics.holders],
            }
