"""Deterministic range partitioning.

``repartitionByRange`` resamples its boundaries on every run and does not expose them. Here they come from
a hash-based sample, so they are reproducible and multiple tables can be partitioned on the same boundaries.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.expressions import if_else, nested_literal

MAX_RANGES = 100_000
MAX_SAMPLE_SIZE = 1_000_000
SAMPLES_PER_RANGE = 100


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges over the string or numeric columns ``keys``.

    ``cuts`` holds the inclusive lower bound of every range except the first.
    """

    keys: list[str]
    cuts: list[dict]
    key_type: str

    @classmethod
    def sample(cls, keys_df: DataFrame, row_count: int, num_ranges: int) -> Self:
        """Sample ``keys_df``, which has ``row_count`` rows, to build at most ``num_ranges`` ranges of similar size."""
        num_ranges = min(num_ranges, MAX_RANGES)
        is_sampled = F.pmod(F.xxhash64(*keys_df.columns), max(row_count, 1)) < min(
            num_ranges * SAMPLES_PER_RANGE, MAX_SAMPLE_SIZE
        )
        sample = (
            keys_df.where(is_sampled)
            .distinct()
            .orderBy(*keys_df.columns)
            .limit(2 * MAX_SAMPLE_SIZE)
            .toArrow()
        )
        indices = sorted(
            {i * len(sample) // num_ranges for i in range(num_ranges)} - {0}
        )
        return cls(
            keys_df.columns,
            sample.take(indices).to_pylist() if indices else [],
            keys_df.schema.simpleString(),
        )

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self) -> Column:
        """Return each row's zero-based range index, using binary search over the boundaries."""
        bounds = nested_literal(self.cuts, f"array<{self.key_type}>")
        key = F.struct(*self.keys)
        steps = nested_literal(
            [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))],
            "array<int>",
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda i, step: if_else(F.get(bounds, i + step - 1) <= key, i + step, i),
        )
