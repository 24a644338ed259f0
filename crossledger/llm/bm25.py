"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Scores are normalized by each entry's self-score, so a single threshold works for entries of any length.
Blocks are ranges of entry ids shared by all terms. A query first sums its terms' maximum scores per block
and prunes the blocks below the threshold. In the remaining blocks, WAND advances the posting cursors from pivot
to pivot and scores only the entries where enough cursors align. The search is vectorized across queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from crossledger.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from crossledger.llm.words import HashIndex, Words

# Approximate number of block maxima scanned per batch of queries.
_PORTION = 400_000

# Tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-7


@dataclass(frozen=True)
class TermStatistics:
    """Collection statistics: counts of ``entries`` and ``words``, and each term's document frequency (``holders``)."""

    entries: int
    words: int
    terms: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, entries: Words) -> "TermStatistics":
        """Compute statistics from the given entries only."""
        return cls(
            len(entries.sizes),
            len(entries.hashes),
            *np.unique(entries.distinct().hashes, return_counts=True),
        )


class Bm25Index:
    """An inverted index with postings sorted by term and entry, and each term's maximum score per block.

    When indexing one shard of a collection, pass the global ``statistics`` so that scores match the full index.
    """

    def __init__(
        self,
        entries: Words,
        statistics: TermStatistics | None = None,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 4,
    ):
        statistics = statistics or TermStatistics.of(entries)
        self._count = max(len(entries.sizes), 1)
        self._block_count = -(-self._count // block_size)
        vocabulary, terms = np.unique(entries.hashes, return_inverse=True)
        self.vocabulary = HashIndex(vocabulary)
        self._postings, term_freqs = np.unique(
            terms * self._count + entries.owners, return_counts=True
        )
        terms, self._entries = np.divmod(self._postings, self._count)

        doc_freqs = statistics.holders[HashIndex(statistics.terms).find(vocabulary)]
        idf = np.log1p((statistics.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_ratios = (
            entries.sizes[self._entries] * statistics.entries / max(statistics.words, 1)
        )
        scores = (
            idf[terms]
            * term_freqs
            * (k1 + 1)
            / (term_freqs + k1 * (1 - b + b * length_ratios))
        )
        self._scores = scores / np.bincount(self._entries, scores)[self._entries]

        # A segment is the postings of one term in one block. ``_stretches`` holds the segment offsets.
        block_ids = self._entries // block_size
        self._stretches = _get_run_offsets(terms * self._block_count + block_ids)
        segment_starts = self._stretches[:-1]
        self._blocks, self._maxima = block_ids[segment_starts], np.maximum.reduceat(
            self._scores, segment_starts
        )
        self._term_bounds = np.searchsorted(
            terms[segment_starts], np.arange(len(vocabulary) + 1)
        )

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, entry ids and scores of all matches at or above ``threshold``, which must be positive.

        Query ``query_ids[i]`` contains ``terms[i]``, a term id from ``vocabulary``. Duplicate terms count once.
        """
        pairs = np.sort(query_ids << 32 | terms)
        pairs = pairs[_get_run_offsets(pairs)[:-1]]
        query_ids, terms = pairs >> 32, pairs & 0xFFFFFFFF
        query_offsets = _get_run_offsets(query_ids)
        maxima_offsets = sizes_to_offsets(np.diff(self._term_bounds)[terms])[
            query_offsets[:-1]
        ]
        cumulative_cost = (
            maxima_offsets + np.arange(len(maxima_offsets)) * self._block_count
        )
        results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start, end in pairwise(_get_run_offsets(cumulative_cost // _PORTION)):
            batch_offsets = query_offsets[start : end + 1]
            query_blocks, segments = self._live_stretches(
                offsets_to_segment_ids(batch_offsets),
                terms[batch_offsets[0] : batch_offsets[-1]],
                threshold - _ROUNDING_TOLERANCE,
            )
            for matched_blocks, entry_ids, scores in self._wand(
                query_blocks, segments, threshold - _ROUNDING_TOLERANCE
            ):
                results.append(
                    (
                        query_ids[batch_offsets[matched_blocks // self._block_count]],
                        entry_ids,
                        scores,
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))

    def score(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score ``entries`` against a single query made up of ``terms``, without applying a threshold."""
        posting_keys = np.unique(terms)[:, None] * self._count + entries
        indices = np.minimum(
            np.searchsorted(self._postings, posting_keys), len(self._postings) - 1
        )
        return (self._scores[indices] * (self._postings[indices] == posting_keys)).sum(
            axis=0
        )

    def _live_stretches(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the (query, block) pairs whose summed block maxima reach the threshold, with their segments."""
        segment_counts = self._term_bounds[terms + 1] - self._term_bounds[terms]
        segments = concat_ranges(self._term_bounds[terms], segment_counts)
        query_blocks = (
            np.repeat(query_ids * self._block_count, segment_counts)
            + self._blocks[segments]
        )
        candidates = np.flatnonzero(
            (np.bincount(query_blocks, self._maxima[segments]) >= threshold)[
                query_blocks
            ]
        )
        return query_blocks[candidates], segments[candidates]

    def _wand(
        self, query_blocks: np.ndarray, segments: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        cursors = self._stretches[segments]
        while len(cursors):
            order = np.argsort(
                query_blocks * self._count + self._entries[cursors], kind="stable"
            )
            query_blocks = query_blocks[order]
            segments = segments[order]
            cursors = cursors[order]
            group_offsets = _get_run_offsets(query_blocks)
            entries = self._entries[cursors]
            group_starts = group_offsets[:-1]
            group_ids = offsets_to_segment_ids(group_offsets)

            # The pivot is the first cursor at which the cumulative score upper bound reaches the threshold.
            cumulative_maxima = np.append(0, np.cumsum(self._maxima[segments]))
            pivots = (
                np.searchsorted(
                    cumulative_maxima, cumulative_maxima[group_starts] + threshold
                )
                - 1
            )
            has_pivot = pivots < group_offsets[1:]
            pivot_entries = entries[np.minimum(pivots, group_offsets[1:] - 1)]
            is_aligned = has_pivot & (entries[group_starts] == pivot_entries)
            scores = np.bincount(
                group_ids, self._scores[cursors] * (entries == pivot_entries[group_ids])
            )
            is_match = is_aligned & (scores >= threshold)
            yield query_blocks[group_starts[is_match]], pivot_entries[is_match], scores[
                is_match
            ]

            skip_distances = (pivot_entries + is_aligned)[group_ids] - entries
            to_advance = np.flatnonzero((skip_distances > 0) & has_pivot[group_ids])
            cursors[to_advance] = np.searchsorted(
                self._postings,
                self._postings[cursors[to_advance]] + skip_distances[to_advance],
            )
            is_active = has_pivot[group_ids] & (cursors < self._stretches[segments + 1])
            query_blocks = query_blocks[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]


def _get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1, append=-2))
