"""Vectorised tokenization of text batches into word hashes, without creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crossledger.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    unpack_binary,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32

# Byte translation tables that map word delimiters to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    _SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

# UTF-8 encodings of Latin-1, general and CJK punctuation: (lead byte, min second byte, max second byte, length).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


@dataclass
class Words:
    """Ordered word hashes for a batch of texts. The words of text *i* are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    def ngrams(self, size: int) -> "Words":
        """Return the hashed n-grams of ``size`` words, excluding those that cross a text boundary."""
        count = max(len(self.hashes) - size + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, size):
            hashes = combine_hashes(hashes, self.hashes[offset : offset + count])
        in_same_text = self.owners[:count] == self.owners[size - 1 :]
        return Words(
            hashes[in_same_text], sizes_to_offsets(np.maximum(self.sizes - size + 1, 0))
        )

    def distinct(self) -> "Words":
        """Return the distinct words of each text, sorted by hash."""
        hashes = self.hashes.copy()
        for text_hashes in np.split(hashes, self.bounds[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[self.bounds] = True
        indices = np.flatnonzero(is_first[:-1])
        return Words(hashes[indices], np.searchsorted(indices, self.bounds))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.bounds) - 1).astype(float)


@dataclass
class Terms(Words):
    """Word hashes together with their byte offsets in the source texts."""

    edges: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes of each word longer than ``size``. Other words get 0."""
        long_idx = np.flatnonzero(self.edges[1::2] - self.edges[::2] > size)
        stems = np.zeros_like(self.hashes)
        stems[long_idx] = ~_hash_spans(
            self.data, self.edges[2 * long_idx], np.full(len(long_idx), size)
        )
        return stems

    def span(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``first`` word and end of each ``last`` word, as code point offsets in its text."""
        continuation_idx = np.flatnonzero((self.data & 0xC0) == 0x80)
        byte_offsets = np.stack(
            [
                self.text_starts[self.owners[first]],
                self.edges[2 * first],
                self.edges[2 * last + 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_idx, byte_offsets
        )
        return start - text_start, end - text_start


class HashIndex:
    """Static lookup index over an array of hashes, bucketed by their leading bits."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        prefix_bits = (len(hashes) + 4096).bit_length()
        self._shift = np.uint64(64 - prefix_bits)
        self._hashes = np.append(hashes[order], _LOW_BYTE_MASKS[8])
        self._places = np.append(order, -1).astype(np.int32)
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._firsts = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each query hash, or -1 if it is absent."""
        positions = self._firsts[(queries >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[positions] < queries)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < queries[pending]]
        return np.where(
            self._hashes[positions] == queries, self._places[positions], np.int64(-1)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A to Z. Null texts yield no words."""
    data, offsets = _concat_with_spaces(texts)
    hashes, token_offsets = _hash_tokens(
        np.frombuffer(data.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8)
    )
    return Words(hashes, np.searchsorted(token_offsets, offsets) // 2)


def split_terms(texts: pa.Array) -> Terms:
    """Lowercase texts and split them on whitespace and punctuation. Null texts yield no terms."""
    data, offsets = _concat_with_spaces(pc.utf8_lower(texts))
    normalised = np.frombuffer(
        bytearray(data).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
        matches = np.flatnonzero(data == lead_byte)
        matches = matches[(data[matches + 1] >= low) & (data[matches + 1] <= high)]
        normalised[matches[:, None] + np.arange(length)] = _SPACE
    hashes, token_offsets = _hash_tokens(normalised)
    return Terms(
        hashes,
        np.searchsorted(token_offsets, offsets) // 2,
        token_offsets,
        data,
        offsets,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = unpack_binary(strings, np.uint8)
    return _hash_spans(data, offsets[:-1], np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more element."""
    return mix64(prefix_hashes * GOLDEN_RATIO_64 + next_values)


def _concat_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of all texts, with a space after each so that no word spans two texts."""
    return unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " "),
        np.uint8,
    )


def _hash_tokens(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    token_offsets = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    return (
        _hash_spans(data, token_offsets[::2], token_offsets[1::2] - token_offsets[::2]),
        token_offsets,
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in vectorised 8-byte blocks. The rare long spans are hashed individually with xxHash."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = combine_hashes(
        lengths.astype(np.uint64),
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            blocks[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(padded[starts[i] : starts[i] + lengths[i]])
    return hashes
