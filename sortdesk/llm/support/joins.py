"""Join helpers for handling data skew."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.expressions import if_else, nested_literal

# These affect only the query plan, not results. Any key outside the top MAX_HOT_KEYS has under 0.1% of the rows.
MAX_HOT_KEYS = 1024
MAX_SALTS = 8192
ROWS_PER_SALT = 128
MAX_BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of join column ``key``. ``salts`` maps each value's hash to its salt bucket count."""

    key: str
    salts: dict[int, int]

    @classmethod
    def count(cls, rows: DataFrame, key: str) -> Self:
        """Detect hot keys in a single pass over the key column, using partial aggregation."""
        return cls.from_counts(rows.groupBy(key).count(), key, "count")

    @classmethod
    def from_counts(cls, counts_df: DataFrame, key: str, count: str) -> Self:
        """Detect hot keys from precomputed row counts, given one row per key."""
        skewed_df = counts_df.where(F.col(count) > 2 * ROWS_PER_SALT).select(
            F.xxhash64(key), count
        )
        top_keys = skewed_df.orderBy(F.desc(count)).limit(MAX_HOT_KEYS).collect()
        return cls(
            key,
            {
                key_hash: min(math.ceil(size / ROWS_PER_SALT), MAX_SALTS)
                for key_hash, size in top_keys
            },
        )

    def join(
        self,
        rows: DataFrame,
        right_df: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted equivalent of ``rows.join(right_df, key, how)``. Supports inner, left, semi and anti joins.

        Rows with a hot key are salted by the hash of ``salt_by``, and matching rows in ``right_df`` are
        replicated for each salt. The salt depends only on the row, so task retries are deterministic.
        """
        if not self.salts:
            return rows.join(right_df, self.key, how)
        salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), self._parts()))
        replicated_df = right_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )
        return salted_df.join(replicated_df, [self.key, "_salt"], how).drop("_salt")

    def _parts(self) -> Column:
        hashes, counts = (
            nested_literal(list(values), "array<bigint>")
            for values in (self.salts, self.salts.values())
        )
        is_hot = F.expr(
            f"xxhash64(`{self.key}`) IN ({', '.join(f'{key_hash}L' for key_hash in self.salts)})"
        )
        return if_else(
            is_hot,
            F.element_at(F.map_from_arrays(hashes, counts), F.xxhash64(self.key)),
            F.lit(1),
        )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a narrow, materialized table and hint a broadcast if it is small, to avoid shuffling a join's wide side."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
