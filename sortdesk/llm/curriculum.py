"""Data mixing with source weights that vary over training, using only built-in functions.

Training runs from position 0 to position 1. A source's schedule lists its weight at equally spaced positions,
with linear interpolation in between. The schedule's integral determines how many words the source contributes.
Its running integral is the source's cumulative demand, which is inverted to get each document's position.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.functions.expressions import if_else, nested_literal, let
from sortdesk.llm.support.joins import broadcast_if_small
from sortdesk.llm.support.ranges import KeyRanges
from sortdesk.llm.support.text import split_words
from sortdesk.schema import InputError
from sortdesk.session import checkpoint

type Schedule = Sequence[float]

# The sources table is sorted in a single task and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 200_000
# Approximate documents per slice, and minimum slice count, for the running sum over a source's shuffled documents.
SLICE_DOCUMENTS, MIN_SLICES = 200_000, 256


def _to_knots(schedule: Schedule) -> list[float]:
    if not schedule or not all(0 <= weight < float("inf") for weight in schedule):
        raise InputError(
            "a schedule needs one or more finite weights, none of them negative"
        )
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)


def assign_schedules_by_name(
    schedules: Mapping[str, Schedule], default: Schedule = (0,)
) -> Column:
    """Look up each source's schedule by name. Unlisted sources and the null source use ``default``."""
    names = nested_literal(list(schedules), "array<string>")
    schedule_map = F.map_from_arrays(
        names,
        nested_literal(
            list(map(_to_knots, schedules.values())), "array<array<double>>"
        ),
    )
    return F.coalesce(
        F.try_element_at(schedule_map, F.col("source")),
        nested_literal(_to_knots(default), "array<double>"),
    )


def assign_schedules_round_robin(schedules: Sequence[Schedule]) -> Column:
    """Assign the schedules round-robin to the sources, ordered by code point with nulls last."""
    schedule_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(schedules)
    return F.get(
        nested_literal(list(map(_to_knots, schedules)), "array<array<double>>"),
        schedule_index,
    )


@dataclass(frozen=True)
class Curriculum:
    """A data mix of ``volume`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``schedule`` comes from :func:`assign_schedules_by_name` or :func:`assign_schedules_round_robin`. Words that a
    source cannot supply within ``max_epochs`` are redistributed to the other sources by weight. Documents are
    sampled whole, in an order reshuffled from ``seed`` for each epoch, so a source misses its target by at most
    half a document. Results are deterministic.

    Only ``doc_id``, ``source`` and ``text`` are read. Null is a valid source and a valid id. Null and blank texts
    have size 0 and are never sampled. Rows that are duplicates on all three columns are kept or dropped together.
    Empty input produces empty output.
    """

    schedule: Column
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1:
            raise InputError(
                "the volume must not be negative, and at least one epoch must be allowed"
            )

    def plan(self, documents_df: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id``, ``source``, ``size`` in words, its source's ``source_size`` and
        ``target``, the number of words ``taken`` from it, and the training ``positions`` of its occurrences.
        """
        plan_df = self._positions(documents_df).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        words_taken = (F.col("size") * F.size("positions")).alias("taken")
        return plan_df.select(
            "key.doc_id",
            "key.source",
            "size",
            "source_size",
            "target",
            words_taken,
            "positions",
        )

    def mix(
        self, documents_df: DataFrame, position: str | None = "position"
    ) -> DataFrame:
        """Return one row per document occurrence, with all columns, range-partitioned and sorted by training position.

        If ``position`` is set, the position is added under that column name, replacing any existing column.
        Ties are broken by ``doc_id``. Range boundaries, for one range per shuffle partition, are sampled from the
        checkpointed positions; ``orderBy`` would read and join all texts a second time just to sample them.
        """
        sampled_df = self._positions(documents_df).where(F.size("positions") > 0)
        positions_df = checkpoint(
            sampled_df.select(_fixed_width_key(F.col("key")), "positions")
        )
        exploded_df = positions_df.select(F.explode("positions").alias("at"))
        num_partitions = int(
            documents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        ranges = KeyRanges.sample(exploded_df, exploded_df.count(), num_partitions)
        position_cols = [position] if position else []
        keyed_df = documents_df.drop(*position_cols).select(
            _fixed_width_key(_key()), F.struct("*").alias("document")
        )
        joined_df = keyed_df.join(broadcast_if_small(positions_df), "key").withColumn(
            "at", F.explode("positions")
        )
        partitioned_df = joined_df.withColumn("range", ranges.number()).repartitionById(
            len(ranges), "range"
        )
        sorted_df = partitioned_df.sortWithinPartitions("at", "key")
        return sorted_df.select(
            "document.*", *(F.col("at").alias(name) for name in position_cols)
        )

    def _positions(self, documents_df: DataFrame) -> DataFrame:
        sizes_df = documents_df.select(
            _key(), F.size(split_words("text")).cast("bigint").alias("size")
        )
        deduplicated_df = sizes_df.groupBy("key", "size").agg(
            F.count("*").alias("copies"), F.sum("size").alias("words")
        )
        occurrences_df = self._occurrences(
            checkpoint(deduplicated_df.withColumn("source", F.col("key.source")))
        )
        positions = F.sort_array(F.collect_list("position")).alias("positions")
        return occurrences_df.groupBy(
            "key", "size", "copies", "source_size", "target"
        ).agg(positions)

    def _targets(self, sources_df: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling. If the first k sources to be exhausted were all
        capped, the rest would get ``level`` words per unit of weight. The actual level is the maximum over k.
        """
        weighted_df = sources_df.withColumn("schedule", self.schedule).withColumn(
            "demand", _integrate_schedule(F.col("schedule"))
        )
        weight = F.element_at("demand", -1)
        cap = if_else(weight > 0, F.col("source_size") * self.max_epochs, F.lit(0))
        exhaustion_window = Window.orderBy(F.try_divide(cap, weight), "source")
        preceding_window = exhaustion_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = exhaustion_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        remaining_words = self.volume * F.sum("source_size").over(
            full_window
        ) - F.zeroifnull(F.sum(cap).over(preceding_window))
        remaining_weight = F.sum(weight).over(full_window) - F.zeroifnull(
            F.sum(weight).over(preceding_window)
        )
        levels_df = weighted_df.withColumn(
            "level", F.try_divide(remaining_words, remaining_weight)
        )
        return levels_df.withColumn(
            "target",
            F.least(cap.cast("double"), F.max("level").over(full_window) * weight),
        )

    def _occurrences(self, sizes_df: DataFrame) -> DataFrame:
        """Return one row per document and epoch of its source. ``position`` is null unless the row is sampled."""
        sources_df = checkpoint(
            sizes_df.groupBy("source").agg(
                F.sum("words").alias("source_size"), F.count("*").alias("n")
            )
        )
        source_count, max_documents = sources_df.agg(
            F.count("*"), F.zeroifnull(F.max("n"))
        ).first()
        if source_count > MAX_SOURCES:
            raise InputError(
                f"a mix can have {MAX_SOURCES:,} sources, not {source_count:,}"
            )
        targets_df = self._targets(sources_df).withColumnRenamed("source", "name")
        joined_df = sizes_df.join(
            F.broadcast(targets_df), F.col("source").eqNullSafe(F.col("name"))
        )
        num_epochs = F.greatest(F.ceil(F.try_divide("target", "source_size")), F.lit(1))
        epochs_df = joined_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1))
        )
        shuffled_df = epochs_df.withColumn(
            "draw", F.xxhash64(F.lit(self.seed), "epoch", "key")
        )
        cumulative_df = _with_cumulative_words(
            shuffled_df, max(max_documents // SLICE_DOCUMENTS, MIN_SLICES)
        )
        midpoint = (
            F.col("epoch") * F.col("source_size")
            + F.col("words_before")
            + F.col("words") / 2
        )
        is_sampled = (F.col("size") > 0) & (midpoint < F.col("target"))
        position = _invert_schedule(
            F.col("schedule"), F.col("demand"), midpoint / F.col("target")
        )
        return cumulative_df.withColumn("position", F.when(is_sampled, position))


def _key() -> Column:
    return F.struct(
        "doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text")
    ).alias("key")


def _fixed_width_key(key: Column) -> Column:
    """Build a join key whose width is independent of the source name, so the row count bounds the broadcast size."""
    return F.struct(key["doc_id"].alias("doc_id"), F.xxhash64(key).alias("hash")).alias(
        "key"
    )


def _with_cumulative_words(rows: DataFrame, num_slices: int) -> DataFrame:
    """Add the running word count per source and epoch, ordered by ``draw``, without sorting a source in one task.

    The leading bits of ``draw`` partition each source into slices. Only the slice totals are summed per source.
    """
    sliced_df = rows.withColumn(
        "slice",
        F.struct("source", "epoch", F.shiftright("draw", 65 - num_slices.bit_length())),
    )
    slice_window = Window.partitionBy("slice.source", "slice.epoch").orderBy("slice")
    totals_df = sliced_df.groupBy("slice").agg(F.sum("words").alias("total"))
    offsets_df = totals_df.select(
        "slice",
        (F.sum("total").over(slice_window) - F.col("total")).alias("slice_start"),
    )
    preceding_window = (
        Window.partitionBy("slice")
        .orderBy("draw", "key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    words_before = F.col("slice_start") + F.zeroifnull(
        F.sum("words").over(preceding_window)
    )
    return sliced_df.join(offsets_df, "slice").withColumn("words_before", words_before)


def _integrate_schedule(schedule: Column) -> Column:
    """Return the cumulative integral of a schedule from position 0 to each of its knots."""
    num_segments = F.size(schedule) - 1
    areas = F.zip_with(
        F.slice(schedule, 1, num_segments),
        F.slice(schedule, 2, num_segments),
        lambda a, b: (a + b) / (2 * num_segments),
    )
    initial = F.array(F.lit(0.0))
    return F.aggregate(
        areas,
        initial,
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _invert_schedule(schedule: Column, demand: Column, fraction: Column) -> Column:
    """Return the position at which cumulative demand reaches ``fraction`` of its total, for 0 < fraction < 1."""
    target_demand = fraction * F.element_at(demand, -1)
    num_segments = F.size(schedule) - 1

    def solve_in_segment(segment: Column) -> Column:
        # Solves weight * x + slope * x^2 / 2 = area, in a form that also holds for slope 0.
        weight = F.get(schedule, segment)
        area = (target_demand - F.get(demand, segment)) * num_segments
        slope = F.get(schedule, segment + 1) - weight
        return (
            segment
            + 2
            * area
            / (
                weight
                + F.sqrt(F.greatest(weight * weight + 2 * slope * area, F.lit(0.0)))
            )
        ) / num_segments

    return let(
        F.size(F.filter(demand, lambda knot_demand: knot_demand < target_demand)) - 1,
        solve_in_segment,
    )
