"""A character-level tagger for texts of any length, trained on labelled spans.

Each text is split into overlapping windows. A character is scored by the one window whose core contains it,
so it has context on both sides. Each window is first decoded independently. Windows with a hit are then
concatenated with their neighbours and decoded as one sequence, so a span is neither split at a window
boundary nor reported twice, however many windows it crosses.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossledger.llm.batches import (
    Columns,
    sizes_to_offsets,
    map_batches,
    offsets_to_segment_ids,
    concat_ranges,
)
from crossledger.llm.pii import crf
from crossledger.llm.pii.network import Network
from crossledger.llm.pii.patterns import Span

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"

CORE, MARGIN = 272, 24
EXAMPLE_CHARS = 64
_WINDOW_BATCH_SIZE = 2048

# The network sees only character classes, so it learns formats rather than a language. Symbol 0 is padding,
# and the two symbols after these classes represent other ASCII and non-ASCII characters.
_CHAR_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    *".@+-_:/,",
    "([",
    ")]",
)
_OTHER_ASCII = len(_CHAR_CLASSES) + 1
_NOT_ASCII = len(_CHAR_CLASSES) + 2
_CHAR_TO_SYMBOL = {
    ord(character): symbol
    for symbol, char_class in enumerate(_CHAR_CLASSES, 1)
    for character in char_class
}
_BYTE_TO_SYMBOL = bytes(
    _CHAR_TO_SYMBOL.get(byte, _OTHER_ASCII if byte < 128 else _NOT_ASCII)
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass
class Tagger:
    """A trained sequence tagger. Tag 0 is plain text, and tag *i* is ``kinds[i - 1]``."""

    kinds: list[str]
    network: Network

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 12_000,
        steps: int = 500,
        hidden_size: int = 8,
        seed: int = 0,
    ) -> "Tagger":
        """Train on rows with a ``text`` and its ``spans``, each of which has a ``start``, ``end`` and ``kind``.

        Spark extracts a short example around every span and at random offsets. Training uses at most
        ``max_examples`` of them, sampled by hash. Spans that are null or have a null field are ignored, and spans
        are clipped to the bounds of their text. A tagger trained without any spans detects nothing.
        """
        valid_spans = F.filter(
            "spans",
            lambda span: (span["start"] < span["end"]) & span["kind"].isNotNull(),
        ).alias("spans")
        examples_df = map_batches(
            labelled_df.select("text", valid_spans),
            _extract_examples,
            f"text string, spans {SPANS_TYPE}",
        )
        samples = (
            examples_df.orderBy(F.xxhash64("text", "spans"))
            .limit(max_examples)
            .toArrow()
            .to_pylist()
        )
        kinds = sorted(
            {span["kind"] for example in samples for span in example["spans"]}
        )
        symbols, tags = np.zeros((2, EXAMPLE_CHARS, len(samples)), np.uint8)
        rng = np.random.default_rng(seed)
        for i, example in enumerate(samples):
            encoded = _encode_symbols(example["text"])
            offset = rng.integers(EXAMPLE_CHARS - len(encoded) + 1)
            symbols[offset : offset + len(encoded), i] = encoded
            for span in example["spans"]:
                tags[offset + span["start"] : offset + span["end"], i] = (
                    kinds.index(span["kind"]) + 1
                )
        network = Network.untrained(_NOT_ASCII + 1, len(kinds) + 1, 7, hidden_size, rng)
        network.train(symbols, tags, steps if kinds else 0, rng)
        return cls(kinds, network)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text. Results don't depend on how the texts are batched."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        bounds = sizes_to_offsets([-(-len(text) // CORE) for text in texts])
        if not bounds[-1]:
            return spans_by_text
        text_indices = offsets_to_segment_ids(bounds)
        windows = np.concatenate([_split_into_windows(text) for text in texts if text])
        hits = np.concatenate(
            [
                crf.has_nonzero_tag(emissions, self.network.transitions)
                for emissions in self._scores(windows)
            ]
        )

        same_text = text_indices[1:] == text_indices[:-1]
        near_hit = (
            hits
            | np.append(hits[1:] & same_text, False)
            | np.append(False, hits[:-1] & same_text)
        )
        continues_run = np.append(False, near_hit[:-1] & same_text)[near_hit]
        selected_indices = np.flatnonzero(near_hit)
        if not len(selected_indices):
            return spans_by_text
        scores = np.concatenate(list(self._scores(windows[selected_indices])), axis=2)[
            MARGIN:-MARGIN
        ]
        run_starts = np.flatnonzero(~continues_run)
        run_lengths = np.diff(run_starts, append=len(selected_indices))
        for length in np.unique(run_lengths):
            starts = run_starts[run_lengths == length]
            run_scores = scores[
                :,
                :,
                concat_ranges(starts, np.full(len(starts), length)).reshape(-1, length),
            ]
            run_scores = run_scores.transpose(3, 0, 1, 2).reshape(
                length * CORE, -1, len(starts)
            )
            for window_idx, tags in zip(
                selected_indices[starts],
                crf.viterbi_decode(run_scores, self.network.transitions).T,
            ):
                text_idx = text_indices[window_idx]
                offset = int(window_idx - bounds[text_idx]) * CORE
                spans_by_text[text_idx] += self._stretches(
                    tags[: len(texts[text_idx]) - offset], offset
                )
        return [sorted(text_spans) for text_spans in spans_by_text]

    def _scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield emission scores for the windows, in batches small enough to fit in the CPU cache."""
        for batch in np.array_split(windows, -(-len(windows) // _WINDOW_BATCH_SIZE)):
            yield self.network.emissions(np.ascontiguousarray(batch.T))

    def _stretches(self, tags: np.ndarray, offset: int) -> list[Span]:
        boundaries = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
        segments = zip(boundaries, boundaries[1:])
        return [
            (offset + start, offset + end, self.kinds[tags[start] - 1])
            for start, end in segments
            if tags[start]
        ]


def _encode_symbols(text: str) -> np.ndarray:
    return np.frombuffer(
        text.encode().translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
    )


def _split_into_windows(text: str) -> np.ndarray:
    num_windows = -(-len(text) // CORE)
    padded = np.zeros(num_windows * CORE + 2 * MARGIN, np.uint8)
    padded[MARGIN : MARGIN + len(text)] = _encode_symbols(text)
    return np.ndarray(
        (num_windows, CORE + 2 * MARGIN), np.uint8, padded, strides=(CORE, 1)
    )


def _extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        texts, spans = [], []
        for row in batch.to_pylist():
            text, labels = row["text"] or "", row["spans"] or []
            rng = Random(zlib.crc32(text.encode()))
            midpoints = [
                (span["start"] + span["end"]) // 2 + rng.randint(-12, 12)
                for span in labels
            ]
            midpoints += [
                rng.randrange(len(text))
                for _ in range(0, len(text), 16 * EXAMPLE_CHARS)
            ]
            for offset in {
                max(min(midpoint - EXAMPLE_CHARS // 2, len(text) - EXAMPLE_CHARS), 0)
                for midpoint in midpoints
            }:
                excerpt = text[offset : offset + EXAMPLE_CHARS]
                clipped_spans = [
                    (
                        max(s["start"] - offset, 0),
                        min(s["end"] - offset, len(excerpt)),
                        s["kind"],
                    )
                    for s in labels
                ]
                texts.append(excerpt)
                spans.append([span for span in clipped_spans if span[0] < span[1]])
        yield {"text": texts, "spans": spans}
