"""A log-frequency Bloom filter, based on Talbot and Osborne (2007).

A key with count *c* has level 1 + floor(log2 *c*) and is inserted once for each level from 1 to its own.
A lookup probes levels 1, 2, ... until the first miss. It never underestimates the level, and the
probability of overestimating by *d* decays exponentially in *d*. All bits for an insertion are in the same
64-bit word, so each probe costs a single memory access.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from crossledger.llm.words import combine_hashes

_BITS_PER_INSERTION = 5


@dataclass
class LogFrequencyFilter:
    """A Bloom filter sharded into equal key ranges. Shard *i* is ``words[bounds[i]:bounds[i + 1]]``."""

    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_counts(
        cls, keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
    ) -> "LogFrequencyFilter":
        """Build a single shard, sized by its number of insertions to keep the false positive rate constant."""
        levels = np.frexp(counts)[1]
        shard = cls.of_words(
            np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
        )
        for level in range(1, levels.max(initial=0) + 1):
            word_indices, masks = _get_bit_masks(
                keys, level, np.uint64(len(shard.words))
            )
            np.bitwise_or.at(shard.words, word_indices, masks)
            keys = keys[levels > level]
            levels = levels[levels > level]
        return shard

    @classmethod
    def of_words(cls, words: np.ndarray) -> "LogFrequencyFilter":
        """Wrap a single shard's bit array. Only query it for keys that belong to that shard."""
        return cls(words, np.array([0, len(words)]))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, where 0 means the key was never inserted."""
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        shard_starts = self.bounds[shard_ids]
        shard_sizes = np.diff(self.bounds).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(shard_sizes)
        for level in count(1):
            if not len(active):
                break
            word_indices, masks = _get_bit_masks(
                keys[active], level, shard_sizes[active]
            )
            active = active[
                self.words[shard_starts[active] + word_indices] & masks == masks
            ]
            levels[active] = level
        return levels


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each key. The mapping is monotonic, so sorted keys give sorted shard ids."""
    return _hash_to_range(keys, np.uint64(num_shards))


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's minimum and maximum count."""
    max_counts = np.exp2(np.arange(256)) - 1
    return np.sqrt(max_counts * (max_counts + 1) / 2)[levels]


def _hash_to_range(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * sizes >> np.uint64(32)).view(np.int64)


def _get_bit_masks(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hashes = combine_hashes(keys, np.uint64(level))
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_INSERTION):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return _hash_to_range(hashes, shard_sizes), masks
