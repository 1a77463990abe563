"""Longest common extension (LCE) queries using a difference cover sample of the suffixes.

A difference cover modulo ``v`` is a set of remainders such that any two positions can be shifted into it by a
common offset smaller than ``v``. Only the suffixes at those remainders therefore need to be sorted. A query compares
words until both positions are sampled, then gets the rest from a range minimum query over the sorted samples (Puglisi
and Turpin, "Space-Time Tradeoffs for Longest-Common-Prefix Array Computation", 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


class DifferenceCover:
    """A cover of ``6r + 4`` remainders modulo ``24r^2 + 36r + 13``, where r is ``order`` (Colbourn and Ling, 2000).

    A higher order sorts fewer suffixes (4 in 13, 10 in 73, 16 in 181) but compares more words per query.
    """

    def __init__(self, order: int) -> None:
        gaps = [1, order + 1, 2 * order + 1, 4 * order + 3, 2 * order + 2, 1]
        repeats = [order, 1, order, 2 * order + 1, order + 1, order]
        self.remainders = np.append(0, np.repeat(gaps, repeats).cumsum())
        self.modulus = 2 * int(self.remainders[-1]) + 1
        # Lookup table from each difference d to a remainder x such that x and x + d are both in the cover.
        self._meeting = np.empty(self.modulus, np.int64)
        self._meeting[(self.remainders[:, None] - self.remainders) % self.modulus] = (
            self.remainders
        )

    def positions(self, length: int) -> np.ndarray:
        """Return the sampled positions of a sequence, in ascending order."""
        grid = (np.arange(0, length, self.modulus)[:, None] + self.remainders).ravel()
        return grid[grid < length]

    def sample_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of each sampled position in the output of :meth:`positions`."""
        periods, remainders = np.divmod(positions, self.modulus)
        return periods * len(self.remainders) + np.searchsorted(
            self.remainders, remainders
        )

    def steps_to_samples(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the offset that shifts both positions of each pair onto sampled positions."""
        return (self._meeting[(right - left) % self.modulus] - left) % self.modulus


class SparseTable:
    """Range minimum query table: row ``k`` holds the minimum of the ``2**k`` values starting at each index."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.tile(values, (max(len(values).bit_length(), 1), 1))
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty ``values[start:end]``, using two spans that cover it."""
        level = np.frexp(end - start)[1] - 1
        return np.minimum(
            self._table[level, start], self._table[level, end - (1 << level)]
        )


class CommonExtensions:
    """Computes the longest common prefix (LCP) length of two suffixes. Symbols must be positive integers."""

    def __init__(self, symbols: np.ndarray, cover: DifferenceCover) -> None:
        self._cover = cover
        # The first padding zero is a sentinel: it ends every comparison, as the other suffix still has a symbol there.
        self._symbols = np.pad(
            symbols.astype(np.uint32, copy=False), (0, cover.modulus)
        )
        samples = cover.positions(len(symbols) + 1)
        *partial_rankings, self._ranks = self._rankings(samples)
        sort_order = np.argsort(self._ranks)
        self._minima = SparseTable(
            self._shared_prefixes(
                samples, sort_order[:-1], sort_order[1:], partial_rankings
            )
        )

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of distinct positions. A position may be one past the end."""
        offsets = self._cover.steps_to_samples(left, right)
        lcp = self._compare(left, right, offsets)
        pending = np.flatnonzero(lcp == offsets)
        ranks = np.sort(
            [
                self._ranks[self._cover.sample_numbers(pos[pending] + offsets[pending])]
                for pos in (left, right)
            ],
            axis=0,
        )
        lcp[pending] += self._minima.between(*ranks)
        return lcp

    def _rankings(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the samples by their first ``v``, ``2v``, ``4v``, ... symbols, until all ranks are unique.

        A sample shifted by a multiple of ``v`` is also a sample, so prefix doubling never needs an unsampled suffix.
        """
        windows = sliding_window_view(self._symbols, self._cover.modulus)[samples]
        keys = windows.view(f"S{windows[0].nbytes}").ravel()
        stride = len(self._cover.remainders)
        rankings = []
        while True:
            unique_keys, ranks = np.unique(keys, return_inverse=True)
            rankings.append(ranks.astype(np.int32))
            if len(unique_keys) == len(samples):
                return rankings
            keys = ranks * len(samples)
            keys[:-stride] += ranks[stride:]
            stride *= 2

    def _shared_prefixes(
        self,
        samples: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        rankings: list[np.ndarray],
    ) -> np.ndarray:
        """Return the LCP length for each pair of sample indices.

        Whole periods of ``v`` symbols are matched using the rankings, and the rest by direct comparison.
        """
        periods = np.zeros(len(left), np.int64)
        samples_per_period = len(self._cover.remainders)
        for level, ranks in reversed(list(enumerate(rankings))):
            periods += (
                ranks[left + periods * samples_per_period]
                == ranks[right + periods * samples_per_period]
            ) * (1 << level)
        matched = periods * self._cover.modulus
        limits = np.full(len(left), self._cover.modulus)
        return (
            matched
            + self._compare(samples[left] + matched, samples[right] + matched, limits)
        ).astype(np.int32)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count the matching leading symbols for each pair of positions, up to ``limits``."""
        lcp = np.zeros(len(left), np.int64)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            active = active[
                self._symbols[left[active] + offset]
                == self._symbols[right[active] + offset]
            ]
            offset += 1
            lcp[active] = offset
            active = active[limits[active] > offset]
        return lcp
