"""Detect and collapse consecutively repeated word sequences, as produced by text generators and broken templates.

In a run of period ``q``, every word except the last ``q`` equals the word ``q`` positions later. Any sufficiently
long run therefore covers a point on a grid whose spacing grows with ``q``, and the grids for all periods total about
``n log n`` points. From each point, one longest-common-extension query in each direction finds the run's boundaries
at a cost independent of its length. Words are compared exactly, never by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sortdesk.llm.common_extensions import CommonExtensions, DifferenceCover
from sortdesk.llm.support.batches import append_columns
from sortdesk.llm.support.text import to_valid_utf8
from sortdesk.schema import InputError

RUN_COLUMNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
# Process grid points in batches of roughly this size to keep memory linear in the text length.
POINTS_PER_BATCH = 1 << 16


class _WordBatch(NamedTuple):
    """The flattened words of a batch of texts, with each text's start offset and the final end offset."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.ascii_split_whitespace(texts)
        batch = cls(word_lists.values, word_lists.offsets.to_numpy().astype(np.int64))
        return batch.where(pc.binary_length(batch.flat).to_numpy() > 0)

    def where(self, mask: np.ndarray) -> Self:
        return self._replace(
            flat=self.flat.filter(mask),
            offsets=np.append(0, mask.cumsum())[self.offsets],
        )

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as integer IDs starting at 1."""
        return self.flat.dictionary_encode().indices.to_numpy() + 1

    def joined(self) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(self.offsets, self.flat.cast(pa.string())), " "
        )


@dataclass(frozen=True)
class PeriodicRuns:
    """Detects runs: maximal spans of at least ``min_words`` words whose smallest period repeats at least
    ``min_repeats`` times. ``cover_order`` affects performance only; see :class:`DifferenceCover`.
    """

    min_words: int = 6
    min_repeats: int = 4
    cover_order: int = 1

    def __post_init__(self) -> None:
        if self.min_repeats < 2 or self.cover_order < 0:
            raise InputError(
                "a run repeats its period at least twice, and a cover's order is not negative"
            )

    def find(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``runs``, sorted by start and then period, and the ``collapsed`` text, without a shuffle.

        Words are split on ASCII whitespace and indexed from 0. ``collapsed`` drops every word that falls after the
        first period of any run and joins the rest with single spaces; runs may overlap or nest. Null is treated as
        empty text, which has no runs, and invalid UTF-8 is replaced with U+FFFD. Each text is searched in full for
        every period, using about 200 bytes of memory per word. All rows are preserved, including duplicates; empty
        input yields empty output. Existing columns with the same names are replaced.
        """
        return append_columns(df, to_valid_utf8(text_col), self._of_batch, RUN_COLUMNS)

    def _of_batch(self, texts: pa.Array) -> list[pa.Array]:
        words = _WordBatch.of(texts)
        start, length, period = self._runs(words)
        text_idx = np.searchsorted(words.offsets, start, "right") - 1
        runs = pa.StructArray.from_arrays(
            [start - words.offsets[text_idx], length, period],
            ["start", "length", "period"],
        )
        start_counts, end_counts = (
            np.bincount(positions, minlength=len(words.flat) + 1)
            for positions in (start + period, start + length)
        )
        keep_mask = (start_counts - end_counts).cumsum()[:-1] == 0
        return [
            pa.ListArray.from_arrays(np.searchsorted(start, words.offsets), runs),
            words.where(keep_mask).joined(),
        ]

    def _runs(self, words: _WordBatch) -> np.ndarray:
        """Return all runs as three rows: starts, lengths and periods. All texts share one pair of indexes."""
        symbols = words.symbols()
        cover = DifferenceCover(self.cover_order)
        forward = CommonExtensions(symbols, cover)
        backward = CommonExtensions(symbols[::-1], cover)
        run_batches = [np.empty((3, 0), np.int64)]
        for text_idx, period, pos in self._grid(words.offsets):
            is_match = symbols[pos] == symbols[pos + period]
            text_idx = text_idx[is_match]
            period = period[is_match]
            pos = pos[is_match]
            reversed_pos = len(symbols) - pos
            spacing = self._spacing(period)
            forward_len = np.minimum(
                forward.lengths(pos, pos + period),
                words.offsets[text_idx + 1] - pos - period,
            )
            backward_len = np.minimum(
                backward.lengths(reversed_pos, reversed_pos - period),
                pos - words.offsets[text_idx],
            )
            # Emit each run only from the first grid point it covers.
            emit_mask = (backward_len + forward_len >= spacing) & (
                backward_len < spacing
            )
            run_batches.append(
                np.stack(
                    [pos - backward_len, backward_len + period + forward_len, period]
                )[:, emit_mask]
            )
        return _deduplicate_runs(np.hstack(run_batches))

    def _spacing(self, period: np.ndarray) -> np.ndarray:
        """Return the grid spacing: how many consecutive words of the shortest run match the word one period later."""
        return np.maximum(self.min_words, self.min_repeats * period) - period

    def _grid(
        self, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text index, period and position of every grid point, in batches."""
        word_counts = np.diff(offsets)
        text_idx, period = _expand_counts(word_counts // self.min_repeats)
        spacing = self._spacing(period)
        point_counts = (word_counts[text_idx] - period) // spacing
        split_indices = np.searchsorted(
            point_counts.cumsum(),
            np.arange(POINTS_PER_BATCH, point_counts.sum(), POINTS_PER_BATCH),
        )
        for batch in np.split(np.arange(len(point_counts)), np.unique(split_indices)):
            local_idx, point_number = _expand_counts(point_counts[batch])
            grid_idx = batch[local_idx]
            yield text_idx[grid_idx], period[grid_idx], offsets[
                text_idx[grid_idx]
            ] + point_number * spacing[grid_idx] - 1


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each index ``i`` of ``counts`` with every integer from 1 to ``counts[i]``."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(1, len(indices) + 1) - (counts.cumsum() - counts)[indices]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by span, keeping the smallest period, and sort them by start and period.

    Duplicates arise because a run is also detected at multiples of its period.
    """
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    return runs[:, np.sort(np.unique(runs[:2], axis=1, return_index=True)[1])]
