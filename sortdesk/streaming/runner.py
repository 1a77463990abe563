"""Helpers for starting checkpointed streaming queries and reading file sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sortdesk.session import default_settings, local_shuffle_settings

FILES_PER_BATCH = 10_000

# Use RocksDB so that state that grows with the input is stored on disk, not on the executor heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch(batch_df, batch_id)`` on each micro-batch, resuming from ``checkpoint_dir``.

    A micro-batch replayed after a failure keeps its ``batch_id``, so sinks can skip the duplicate write.
    If ``trigger_interval`` is set (e.g. ``"1 minute"``), the query keeps running. Otherwise it
    processes all available data and stops.
    """
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # Epoch IDs restart with a new checkpoint, so prefix them with the checkpoint's query ID.
        write_batch(
            batch_df, f"{sc.getLocalProperty('sql.streaming.queryId')}-batch-{epoch_id}"
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    with default_settings(
        stream_df.sparkSession,
        _STATE_STORE_CONFIG | local_shuffle_settings(stream_df.sparkSession),
    ):
        return writer.start(outputMode=output_mode, checkpointLocation=checkpoint_dir)


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    file_format: str,
    schema: str,
    files_per_batch: int,
) -> DataFrame:
    """Stream files of any age from a directory tree. By default, Spark skips files a week older than the newest."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return spark.readStream.load(input_dir, file_format, schema, **options)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in a directory as a streaming DataFrame."""
    return read_file_stream(spark, input_dir, "parquet", schema, files_per_batch)
