"""Match block heads against a list of contact names, using the same joins regardless of the list's size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.expressions import if_else, let
from sortdesk.session import (
    Materializer,
    checkpoint,
    checkpoint_partitioned_by,
    spread,
    stored,
)

# Matches are joined back to their tickets with a broadcast join up to this size, and a sort-merge join above it.
MAX_BROADCAST_BYTES = 32 << 20

HELPER_COLUMNS = ("_blocks", "_names")
# For overlapping batches, holds the labels of the batches that a ticket or name belongs to.
BATCHES_COLUMN = "_batches"


def head_hashes(heads: Column) -> Column:
    """Return the distinct hashes of an array of block heads, for joining with ``xxhash64(name)`` of the name list."""
    return F.array_distinct(F.transform(heads, lambda head: F.xxhash64(head)))


def is_listed(head: Column) -> Column:
    """Return whether a block head is in the name list. Requires the output of :meth:`NameList.match`."""
    return F.array_contains("_names", head)


@dataclass(frozen=True)
class NameList:
    """A lookup table of distinct ``name`` rows, optionally grouped by the non-null ``within`` columns.

    A block head matches a name by equality or, if ``rows`` has a ``_head`` column, by that precomputed hash.
    If ``rows`` has :data:`BATCHES_COLUMN`, it holds the name lists of several overlapping batches.
    """

    rows: DataFrame
    within: tuple[str, ...] = ()
    store: Materializer = stored

    def prepared(self) -> Self:
        """Return a copy that is hashed and partitioned once, for reuse across a stream's micro-batches.

        Streams run indefinitely, so micro-batches are materialized as checkpoints, which Spark cleans up individually.
        """
        return replace(
            self,
            rows=checkpoint_partitioned_by(self._hashed, *self.within, "_head"),
            store=checkpoint,
        )

    def match(
        self,
        tickets: DataFrame,
        blocks: Column,
        get_heads: Callable[[Column], Column],
        own_name: Column | None = None,
        drop_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Add ``_blocks``, computed once, and ``_names``, which includes every listed name among the ticket's heads.

        Tickets are materialized with their blocks and without ``drop_columns``, and the join reads only the hashes
        of the heads from ``get_heads``. Hashes are deduplicated per ticket partition before the lookup. Matches are
        joined back on head and partition ID, which acts as a salt: even a head shared by a third of all tickets is
        distributed as evenly as the tickets are. ``own_name`` must be in the list and skips the join. Most
        signatures use that name, so the join produces few matches.

        A ticket with several batches in :data:`BATCHES_COLUMN` yields one row per distinct set of matched names.
        """
        known_names = F.array() if own_name is None else F.array(own_name)
        lookup_heads = F.array_except(get_heads(F.col("_blocks")), known_names)
        temp_columns = {
            "_heads": let(
                lookup_heads,
                lambda h: F.struct(
                    head_hashes(h).alias("hashes"),
                    _estimate_broadcast_bytes(h).alias("bytes"),
                ),
            ),
            "_ticket": F.monotonically_increasing_id(),
            "_part": F.spark_partition_id(),
        }
        blocks_df = self.store(
            spread(tickets)
            .withColumn("_blocks", blocks)
            .withColumns(temp_columns)
            .drop(*drop_columns)
        )
        join_keys = [*self.within, "_head"]
        heads = blocks_df.select(
            "_ticket", "_part", *self.within, F.explode("_heads.hashes").alias("_head")
        )
        listed_heads_df = heads.drop("_ticket").distinct().join(self._hashed, join_keys)
        attach_names = (
            self._names_by_batch if BATCHES_COLUMN in self.rows.columns else self._names
        )
        matched_df = attach_names(
            blocks_df, heads.join(listed_heads_df, [*join_keys, "_part"])
        )
        # Skip the concat when possible: Spark re-evaluates this for every block, and it is slow even with an empty array.
        names = if_else(
            F.size("_names") == 0, known_names, F.concat("_names", known_names)
        )
        return matched_df.withColumn("_names", names).drop(*temp_columns)

    def _names(self, blocks_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        ticket_names_df = matches_df.groupBy("_ticket").agg(
            F.collect_set("name").alias("_names")
        )
        # If all heads fit in a broadcast, so do the matches, and there is no need to materialize and measure them.
        if not (can_broadcast := _fits_broadcast(blocks_df, F.col("_heads.bytes"))):
            ticket_names_df = self.store(ticket_names_df)
            can_broadcast = _fits_broadcast(
                ticket_names_df, _estimate_broadcast_bytes(F.col("_names"))
            )
        return _join_matched_names(blocks_df, ticket_names_df, can_broadcast)

    def _names_by_batch(self, blocks_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        entries_df = matches_df.groupBy("_ticket").agg(
            F.collect_list(F.struct("name", BATCHES_COLUMN)).alias("entries")
        )
        ticket_names_df = self.store(
            entries_df.selectExpr(
                "_ticket",
                "entries.name AS _names",
                f"entries.{BATCHES_COLUMN} AS _lists",
            )
        )
        matched_df = _join_matched_names(
            blocks_df,
            ticket_names_df,
            _fits_broadcast(
                ticket_names_df,
                _estimate_broadcast_bytes(F.concat("_names", F.flatten("_lists"))),
            ),
        )

        def get_batch_names(batch: Column) -> Column:
            return F.filter(
                "_names",
                lambda _, index: F.array_contains(F.get("_lists", index), batch),
            )

        return (
            matched_df.withColumn(
                "_by_batch", F.transform(BATCHES_COLUMN, get_batch_names)
            )
            .withColumn("_names", F.explode_outer(F.array_distinct("_by_batch")))
            .withColumn(
                BATCHES_COLUMN,
                F.filter(
                    BATCHES_COLUMN,
                    lambda _, index: F.get("_by_batch", index) == F.col("_names"),
                ),
            )
            .drop("_lists", "_by_batch")
        )

    @property
    def _hashed(self) -> DataFrame:
        return (
            self.rows
            if "_head" in self.rows.columns
            else self.rows.withColumn("_head", F.xxhash64("name"))
        )


def _join_matched_names(
    blocks_df: DataFrame, ticket_names_df: DataFrame, can_broadcast: bool
) -> DataFrame:
    matched_df = blocks_df.join(
        ticket_names_df.hint("broadcast" if can_broadcast else "merge"),
        "_ticket",
        "left",
    )
    return matched_df.withColumn("_names", F.coalesce("_names", F.array()))


def _estimate_broadcast_bytes(names: Column) -> Column:
    """Estimate the broadcast size of a ticket's names, in bytes."""
    return F.octet_length(F.array_join(names, "")) + 16 * F.size(names) + 48


def _fits_broadcast(rows: DataFrame, row_bytes: Column) -> bool:
    return rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES
