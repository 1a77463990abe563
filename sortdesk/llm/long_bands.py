"""LSH bands of many registers, for large clusters of texts that are similar but not near-duplicates.

Pages generated from one template agree in most registers, so short bands hash them all to the same few buckets.
Each extra register lowers a band's collision probability more for these pairs than for true matches, and adding
bands recovers the lost recall. With about ``sqrt(n)`` bands, a cluster of ``n`` texts yields fewer than ``n^2``
candidate pairs, by an exponent that grows with their distance from the threshold (Indyk and Motwani, 1998).

Some bands happen to sample registers determined by the template. Their buckets remain oversized and are split in
the same way, each using its own sample of registers. Within a bucket, a signature of one bit from each of 64
additional registers filters out most accidental collisions before they become candidate pairs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from sortdesk.llm.setsketch import SetSketch, mix64

# All bands sample their registers from one sketch of this size.
POOL_SKETCH = SetSketch(4096)
# Approximate false negative rate for a pair exactly at the threshold, including splits and signature filtering.
MISS_PROBABILITY = 3e-6
# Maximum split depth, and the probabilities that such a pair collides in a given sub-bucket and in none of them.
MAX_SPLITS, SPLIT_HIT, SPLIT_LOSS = 3, 0.07, 0.05
SIGNATURE_BITS = 64

_REGISTER_FRACTIONS = np.arange(POOL_SKETCH.registers) / POOL_SKETCH.registers


@dataclass(frozen=True, eq=False)
class LongBands:
    """An LSH banding scheme in which band ``i`` uses the sampled registers from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray

    @classmethod
    def for_crowd(cls, n_candidates: float, threshold: float) -> Self:
        """Return bands sized for texts that would otherwise each be compared with ``n_candidates`` others."""
        flips = np.arange(max_hamming_distance(threshold) + 1)[:, None]
        flip_probs = (1 - _REGISTER_FRACTIONS) / 2
        coeffs = np.array(
            [[float(math.comb(SIGNATURE_BITS, count))] for (count,) in flips]
        )
        p_pass = (
            coeffs * flip_probs**flips * (1 - flip_probs) ** (SIGNATURE_BITS - flips)
        ).sum(axis=0)
        return cls._sized(
            n_candidates**-0.5,
            threshold,
            MISS_PROBABILITY,
            p_pass * (1 - SPLIT_LOSS) ** MAX_SPLITS,
        )

    @classmethod
    def for_splitting(cls, threshold: float) -> Self:
        """Return bands for splitting a bucket that is still oversized."""
        return cls._sized(SPLIT_HIT, threshold, SPLIT_LOSS)

    @classmethod
    def _sized(
        cls,
        p_collision: float,
        threshold: float,
        p_miss: float,
        p_pass: np.ndarray | float = 1,
    ) -> Self:
        """Size bands for a pair at the threshold: each collides with ``p_collision``, and all miss with ``p_miss``.

        Bands are independent conditional on the number of matching pool registers, which is binomially distributed.
        Mixing the two nearest integer widths lets the cost grow smoothly with the cluster size.
        """
        similarity = min(threshold, 0.99)
        n_matching = np.arange(POOL_SKETCH.registers)
        width = max(math.log(p_collision, similarity), 1)
        log_coeffs = np.append(
            0,
            np.log((POOL_SKETCH.registers - n_matching[:-1]) / n_matching[1:]).cumsum(),
        )
        log_odds = math.log(similarity / (1 - similarity))
        pmf = np.exp(
            log_coeffs
            + n_matching * log_odds
            + POOL_SKETCH.registers * math.log1p(-similarity)
        )
        log_miss = np.log1p(-p_pass * _REGISTER_FRACTIONS**width)
        n_bands = 1
        while pmf @ np.exp(n_bands * log_miss) > p_miss:
            n_bands = math.ceil(1.02 * n_bands)
        return cls((np.arange(n_bands + 1) * width).astype(np.int64))

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def buckets(
        self, elements: np.ndarray, parent_buckets: Sequence[int] = (0,)
    ) -> np.ndarray:
        """Return two rows: the set's bucket key for each parent bucket and band, and its signature in that bucket."""
        pool = mix64(
            POOL_SKETCH.of(elements)
            + (np.arange(POOL_SKETCH.registers, dtype=np.uint64) << 16)
        )
        seeds = mix64(np.array(parent_buckets, np.int64).view(np.uint64))[:, None]
        indices = (
            mix64(seeds + np.arange(self.bounds[-1], dtype=np.uint64))
            % POOL_SKETCH.registers
        )
        buckets = (
            np.add.reduceat(pool[indices], self.bounds[:-1], axis=1) + seeds
        ).ravel()
        signatures = np.packbits(pool & 1).view(np.uint64)
        return np.stack([buckets, signatures[buckets % len(signatures)]])


def max_hamming_distance(threshold: float) -> int:
    """Return the maximum Hamming distance between signatures: 25% above the expected distance at the threshold."""
    return round(1.25 * SIGNATURE_BITS * (1 - threshold) / 2)
