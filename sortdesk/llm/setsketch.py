"""SetSketch, based on O. Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (VLDB 2021).

Each element generates an exponentially distributed value per register. A register stores the minimum,
quantized to powers of ``base``. Sketches merge by element-wise maximum. The register collision probability
of two sets approximates their Jaccard similarity, so registers support LSH banding like MinHash values.
"""

from dataclasses import dataclass

import numpy as np

REGISTER_DTYPE = np.dtype("<u2")

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GRID = np.linspace(0, 1, 101)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class SetSketch:
    """Builds and compares sketches. Defaults match the paper's 16-bit setting, for sets of up to 10^18 elements."""

    registers: int
    base: float = 1.001
    rate: float = 20.0

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Compute the sketch of a set of 64-bit hashes. The empty set gives all zeros.

        Each element draws ascending values with exponential spacings and assigns them to random registers. It
        stops once its values cannot lower any register's minimum, so a large set costs about one draw per element.
        """
        minima = np.full(self.registers, np.inf)
        last_values = np.zeros(len(elements))
        while len(elements):
            num_draws = 1 + 8 * self.registers // len(elements)
            states = (
                elements
                + _INCREMENT * np.arange(1, num_draws + 1, dtype=np.uint64)[:, None]
            )
            bits = mix64(states)
            spacings = np.log(((bits >> 24) + 0.5) * 2.0**-40) * (
                -1 / (self.rate * self.registers)
            )
            spacings[0] += last_values
            values = spacings.cumsum(axis=0)
            np.minimum.at(
                minima,
                ((bits & 0xFFFFFF) * self.registers >> 24).view(np.int64).ravel(),
                values.ravel(),
            )
            is_active = values[-1] < minima.max()
            elements = states[-1, is_active]
            last_values = values[-1, is_active]
        levels = np.floor(1 - np.log(minima) / np.log(self.base))
        return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge two sketches into the sketch of their sets' union."""
        return np.maximum(left, right)

    def estimate(
        self, left: np.ndarray, right: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum-likelihood Jaccard similarity per pair. Inputs have one row per pair of sets."""
        grid = _GRID * (sizes.min(axis=1) / sizes.max(axis=1))[:, None]
        return grid[
            np.arange(len(grid)),
            self.log_likelihood(left, right, sizes, grid).argmax(axis=1),
        ]

    def log_likelihood(
        self,
        left: np.ndarray,
        right: np.ndarray,
        sizes: np.ndarray,
        jaccard: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood of each pair's candidate similarities in ``jaccard``, given the number of
        registers in which the left sketch is greater than, less than and equal to the right.
        """
        left_share, right_share = np.hsplit(sizes / sizes.sum(axis=1, keepdims=True), 2)
        p_greater = self._chance_of_lead(left_share - right_share * jaccard)
        p_less = self._chance_of_lead(right_share - left_share * jaccard)
        outcomes = (
            (left > right, p_greater),
            (left < right, p_less),
            (left == right, 1 - p_greater - p_less),
        )
        return sum(
            mask.sum(axis=1, keepdims=True) * np.log(prob.clip(min=1e-300))
            for mask, prob in outcomes
        )

    def _chance_of_lead(self, exclusive_share: np.ndarray) -> np.ndarray:
        """Return the probability that a set has the greater register value, given its exclusive share of the union."""
        return -np.log1p(-exclusive_share * (1 - 1 / self.base)) / np.log(self.base)
