"""SetSketch, based on Ertl (2021), "SetSketch: Filling the Gap between MinHash and HyperLogLog".

Each element's hash seeds a Poisson process whose points are assigned to random registers. A register stores
only the truncated logarithm of its earliest point, in one byte. The probability that two sets agree on a register
approximates their Jaccard similarity, and the sketch of a union is the element-wise maximum of the sketches.
"""

from dataclasses import dataclass

import numpy as np

from crossledger.llm.words import GOLDEN_RATIO_64, Words, mix64

# Points are scaled by this rate so that even a single-element set leaves no register at 0.
_RATE = 20.0

_SET_BATCH_SIZE = 256
_GRID = np.linspace(0, 1, 101)


@dataclass(frozen=True)
class SetSketch:
    """Sketch parameters: the number of registers and the logarithm base."""

    size: int = 256
    base: float = 1.1

    def registers(self, sets: Words) -> np.ndarray:
        """Compute one row of registers per set. An empty set's registers are all 0."""
        register_batches = []
        for start in range(0, len(sets.sizes), _SET_BATCH_SIZE):
            offsets = sets.bounds[start : start + _SET_BATCH_SIZE + 1]
            earliest = self._earliest_points(
                Words(sets.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])
            )
            register_batches.append(
                np.floor(
                    1 - np.log(earliest / (self.size * _RATE)) / np.log(self.base)
                ).clip(0, 255)
            )
        return np.concatenate(register_batches).astype(np.uint8)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the registers of the union of two sets."""
        return np.maximum(left, right)

    def band_size(self, similarity: float, max_miss_rate: float) -> int:
        """Return the largest LSH band size whose false negative rate at ``similarity`` is at most ``max_miss_rate``."""
        sizes = range(1, self.size + 1)
        return max(
            (
                size
                for size in sizes
                if (1 - similarity**size) ** (self.size // size) <= max_miss_rate
            ),
            default=1,
        )

    def similarity(
        self,
        sketch: np.ndarray,
        count: int,
        other_sketches: np.ndarray,
        other_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity between a set of ``count`` elements and each other set."""
        similarities, log_likelihoods = self._log_likelihoods(
            sketch, count, other_sketches, other_counts
        )
        return similarities[
            np.arange(len(other_sketches)), log_likelihoods.argmax(axis=1)
        ]

    def upper_bound(
        self,
        sketch: np.ndarray,
        count: int,
        other_sketches: np.ndarray,
        other_counts: np.ndarray,
        deviations: float = 5.0,
    ) -> np.ndarray:
        """Return the highest similarity not rejected by a likelihood-ratio test at ``deviations`` standard deviations."""
        similarities, log_likelihoods = self._log_likelihoods(
            sketch, count, other_sketches, other_counts
        )
        is_plausible = (
            log_likelihoods
            >= log_likelihoods.max(axis=1, keepdims=True) - deviations**2 / 2
        )
        return np.minimum(
            (similarities * is_plausible).max(axis=1) + _GRID[1], similarities[:, -1]
        )

    def _log_likelihoods(
        self,
        sketch: np.ndarray,
        count: int,
        other_sketches: np.ndarray,
        other_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a grid of the similarities feasible for the set sizes, and their log-likelihoods.

        The likelihoods are based on the counts of greater, smaller and equal registers.
        """
        n_greater = (sketch > other_sketches).sum(axis=1, keepdims=True)
        n_smaller = (sketch < other_sketches).sum(axis=1, keepdims=True)
        relative_size = (count / (count + other_counts))[:, None]
        similarities = (
            _GRID
            * (np.minimum(count, other_counts) / np.maximum(count, other_counts))[
                :, None
            ]
        )

        def compute_greater_probability(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarities, 1e-12
            )
            return -np.log1p(-exclusive_fraction * (1 - 1 / self.base)) / np.log(
                self.base
            )

        p_greater = compute_greater_probability(relative_size)
        p_smaller = compute_greater_probability(1 - relative_size)
        n_equal = self.size - n_greater - n_smaller
        return similarities, n_greater * np.log(p_greater) + n_smaller * np.log(
            p_smaller
        ) + n_equal * np.log1p(-p_greater - p_smaller)

    def _earliest_points(self, sets: Words) -> np.ndarray:
        """Return each register's earliest point, sampling each element in ascending order until it can't lower any."""
        earliest = np.full((len(sets.sizes), self.size), np.inf, np.float32)
        seeds = sets.hashes
        set_indices = sets.owners
        last_points = np.zeros(len(sets.hashes), np.float32)
        n_drawn = 0
        while len(seeds):
            draw_indices = np.arange(
                n_drawn + 1, n_drawn + n_drawn // 3 + 2, dtype=np.uint64
            )
            random_bits = mix64(seeds + draw_indices[:, None] * GOLDEN_RATIO_64).view(
                np.uint32
            )
            interarrival_times = np.float32(1e-12) - np.log(
                (random_bits[:, ::2].astype(np.float32) + 1) / np.float32(2**32)
            )
            points = last_points + interarrival_times.cumsum(axis=0)
            register_indices = set_indices * self.size + random_bits[
                :, 1::2
            ] % np.uint32(self.size)
            np.minimum.at(earliest.ravel(), register_indices.ravel(), points.ravel())
            is_active = points[-1] < earliest.max(axis=1)[set_indices]
            seeds = seeds[is_active]
            set_indices = set_indices[is_active]
            last_points = points[-1][is_active]
            n_drawn = n_drawn + len(draw_indices)
        return earliest
