"""Read a large CSV file in parallel splits, with the same records and record numbers as a sequential read.

A line break may be inside a quoted field, so a task starting mid-file has to guess the offset of its first record
(Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019). The guesses are then validated:
the first split starts at the header, and every other split must start where the previous one stopped. A misaligned
split is reparsed from that offset. This only happens when quoted text looks like records, so one pass usually suffices.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortdesk.session import checkpoint
from sortdesk.sources.export_cells import CSV

# Approximate split size. Each task reads one split.
PART_BYTES = 32 << 20
# Per-split counts up to this size are broadcast when joined to the records. Larger ones use a sort-merge join.
MAX_BROADCAST_BYTES = 32 << 20

_PART_KEY = ["file_name", "begin"]


def is_large_file() -> Column:
    """Return a predicate on ``file_name`` and ``length`` that matches CSV files large enough to split."""
    return F.col("file_name").endswith(CSV) & (F.col("length") > PART_BYTES)


def read_in_parts(
    files_df: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse one or more files in checkpointed splits, with the same result as applying ``parse`` to whole files.

    ``parse`` maps splits to rows like those of :func:`sortdesk.sources.export_cells.read_cells`. Only the split
    metadata rows, one per ``PART_BYTES``, are shuffled by file. Each pass finalizes at least one more split per file.
    """
    splits_df = checkpoint(_split_into_parts(files_df))
    pending_df = splits_df
    attempt_dfs = []
    latest_metadata_df = None
    while pending_count := pending_df.count():
        attempt_dfs.append(
            checkpoint(
                parse(pending_df.repartition(pending_count)).withColumn(
                    "reading", F.lit(len(attempt_dfs))
                )
            )
        )
        metadata_df = (
            attempt_dfs[-1]
            .where("record_no = 0")
            .select(*_PART_KEY, "reading", "start", "stop", "records")
        )
        latest_metadata_df = checkpoint(
            metadata_df
            if latest_metadata_df is None
            else latest_metadata_df.join(
                metadata_df, _PART_KEY, "left_anti"
            ).unionByName(metadata_df)
        )
        pending_df = _find_misaligned_splits(latest_metadata_df).join(
            splits_df, _PART_KEY
        )
    return _assign_record_numbers(
        reduce(DataFrame.unionByName, attempt_dfs), latest_metadata_df
    )


def _split_into_parts(files_df: DataFrame) -> DataFrame:
    begin_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(PART_BYTES))
    ).alias("begin")
    end_offset = F.col("begin") + PART_BYTES
    return files_df.select("*", begin_offsets).select(
        *_PART_KEY,
        "path",
        F.when(end_offset < F.col("length"), end_offset).alias("end"),
    )


def _find_misaligned_splits(metadata_df: DataFrame) -> DataFrame:
    """Return the splits that do not start where the previous split stopped, with ``start`` set to that offset."""
    expected_start = F.lag("stop").over(
        Window.partitionBy("file_name").orderBy("begin")
    )
    return (
        metadata_df.withColumn("due", expected_start)
        .where("start != due")
        .select(*_PART_KEY, F.col("due").alias("start"))
    )


def _assign_record_numbers(parsed_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Keep each split's latest attempt, number its records within the file, and keep one metadata row per file."""
    file_window = Window.partitionBy("file_name")
    record_offset = F.sum("records").over(file_window.orderBy("begin")) - F.col(
        "records"
    )
    total_records = F.sum("records").over(file_window)
    counts_df = metadata_df.select(
        *_PART_KEY,
        "reading",
        record_offset.alias("before"),
        total_records.alias("total"),
    )
    can_broadcast = (
        metadata_df.agg(F.sum(F.octet_length("file_name") + 64)).first()[0]
        <= MAX_BROADCAST_BYTES
    )
    latest_df = parsed_df.join(
        counts_df.hint("broadcast" if can_broadcast else "merge"),
        [*_PART_KEY, "reading"],
    )
    file_level_columns = {
        "record_no": F.expr("if(record_no = 0, 0, before + record_no)"),
        "records": F.expr("if(record_no = 0, total, NULL)"),
    }
    return (
        latest_df.where("record_no > 0 OR begin = 0")
        .withColumns(file_level_columns)
        .drop("reading", "before", "total")
    )
