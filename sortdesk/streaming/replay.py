"""Replay a stored table through a streaming job to backfill its output or test checkpoint recovery.

Rows are randomly divided into two splits. The job processes the first split in two micro-batches
and stops, then restarts from its checkpoint and processes the second.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sortdesk.sources.exports import unpack_files
from sortdesk.streaming.runner import FILES_PER_BATCH, read_parquet_stream

# Relative split sizes. Each weight is also the number of micro-batches for that split.
DELIVERY_WEIGHTS = (2.0, 1.0)


def replay_rows(
    df: DataFrame,
    schema: str,
    landing_dir: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Write ``df`` to ``landing_dir`` as Parquet, running ``start_query(stream)`` after each split."""
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    for num_batches, split_df in zip(
        DELIVERY_WEIGHTS, df.randomSplit(list(DELIVERY_WEIGHTS), seed=0)
    ):
        split_df.repartition(int(num_batches) * files_per_batch).write.parquet(
            landing_dir, mode="append"
        )
        start_query(
            read_parquet_stream(df.sparkSession, landing_dir, schema, files_per_batch)
        ).awaitTermination()


def replay_files(
    files_df: DataFrame, landing_dir: str, process_available: Callable[[int], None]
) -> None:
    """Unpack a table of files into ``landing_dir``, calling ``process_available(files_per_batch)`` after each split."""
    for num_batches, split_df in zip(
        DELIVERY_WEIGHTS, files_df.randomSplit(list(DELIVERY_WEIGHTS), seed=0)
    ):
        process_available(
            min(
                math.ceil(unpack_files(split_df, landing_dir) / num_batches) or 1,
                FILES_PER_BATCH,
            )
        )
