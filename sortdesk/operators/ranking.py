"""Consecutive row numbering that scales to large DataFrames.

``row_number`` partitioned by board or class would sort a third of all tickets in one task. This
module uses a range-partitioned sort instead and collects only the partition sizes to the driver.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortdesk.functions.expressions import nested_literal
from sortdesk.schema import BOARDS
from sortdesk.session import checkpoint

# ``monotonically_increasing_id`` stores the row offset within a partition in this many low bits.
_PARTITION_OFFSET_BITS = 33


def with_position(df: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Add a zero-based ``position`` column ordered by ``sort_keys``, which should have no ties.

    Sampling the range boundaries evaluates ``df`` an extra time, so checkpoint it first if it is expensive.
    """
    return with_row_number(
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), "position"
    )


def with_row_number(df: DataFrame, column_name: str) -> DataFrame:
    """Add a consecutive zero-based row number in the current row order, regardless of partition boundaries."""
    with_ids = checkpoint(df.withColumn("_serial", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_serial", _PARTITION_OFFSET_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
    ]
    position = F.get(nested_literal(offsets, "array<bigint>"), partition_id) + F.pmod(
        "_serial", 1 << _PARTITION_OFFSET_BITS
    )
    return with_ids.withColumn(column_name, position).drop("_serial")


def build_priority_queues(scored: DataFrame) -> DataFrame:
    """Rank messages from 1 within each predicted board: highest severity, then highest impact, then oldest.

    Redelivered messages are deduplicated.
    """
    columns = [
        "message_id",
        "ticketnbr",
        "board_predicted",
        "severity_predicted",
        "impact_predicted",
    ]
    ranked = with_position(
        checkpoint(scored.select(*columns, "date_entered").distinct()),
        "board_predicted",
        F.desc("severity_predicted"),
        F.desc("impact_predicted"),
        F.asc_nulls_last("date_entered"),
        "message_id",
    )
    is_known_board = F.col("board_predicted").isin(*BOARDS)
    board_offsets = (
        ranked.where(is_known_board)
        .groupBy("board_predicted")
        .agg(F.min("position").alias("front"))
    )
    with_offsets = ranked.join(F.broadcast(board_offsets), "board_predicted", "left")
    return with_offsets.selectExpr(*columns, "position - front + 1 AS queue_position")
