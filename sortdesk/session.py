"""Spark session setup and execution helpers shared by all jobs."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from sortdesk.schema import InputError
from sortdesk.sources import storage

Materializer = Callable[[DataFrame], DataFrame]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# About 100 MB per partition at a few hundred doubles per row.
ROWS_PER_PART = 50_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    _AQE_ENABLED_KEY: "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up a checkpoint as soon as no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Limit the Arrow batches sent to Python. The JVM and the worker each hold several copies of the 64 MB default.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Let sort-merge joins skip the sort for bucketed tables with one sorted file per bucket.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording a Python call site for every column operator slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("sortdesk")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` within a ``with`` block. Values already set on the session take precedence."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def local_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings for shuffles Spark cannot coalesce, where the default 200 partitions add overhead."""
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)} if is_local else {}
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), which all executors must be able to access.

    If none is configured, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sortdesk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, **options: object) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in the checkpoint directory.

    Unlike a checkpoint, it is compact and supports column pruning, but it is only deleted when the application exits.
    """
    spark = rows.sparkSession
    table_dir = scratch_folder(rows.sparkSession, "table")
    rows.write.options(**options).parquet(table_dir)
    storage.remove_at_exit(spark, table_dir)
    return spark.read.schema(rows.schema).parquet(storage.literally(table_dir))


def checkpoint_partitioned_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint the static side of a stream-static join so that joining on ``keys`` needs no shuffle or sort.

    A checkpoint loses its output partitioning under AQE, so it is created in a separate session with AQE disabled.
    """
    spark = rows.sparkSession
    isolated_session = rows.sparkSession.newSession()
    settings = (
        local_shuffle_settings(spark) | spark.conf.getAll | {_AQE_ENABLED_KEY: "false"}
    )
    for key, value in settings.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    return _transfer_to_session(
        spark,
        checkpoint(
            _transfer_to_session(isolated_session, rows)
            .repartition(*keys)
            .sortWithinPartitions(*keys)
        ),
    )


def _transfer_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    rows.createGlobalTempView(view_name := f"handed_{uuid.uuid4().hex}")
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def cached(rows: DataFrame, *, spill: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Without ``spill``, partitions that exceed memory are recomputed."""
    rows.persist(
        StorageLevel(useDisk=spill, useMemory=True, useOffHeap=False, deserialized=True)
    )
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile[T](work: Callable[[], T]) -> Iterator[Callable[[], T]]:
    """Run ``work`` in a background thread during a ``with`` block, so that two sequences of short jobs overlap.

    Yields a callable that blocks until the result is available and returns it.
    """
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(work)
        yield future.result
        future.result()


def spread(rows: DataFrame, bytes_per_core: int = 32 << 20) -> DataFrame:
    """Repartition a small input evenly across all cores. Inputs that are large or of unknown size are not shuffled.

    Spark sizes input splits by read cost, but the text rules cost far more per byte than reading does.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return (
        rows.repartition(num_cores)
        if estimated_bytes < num_cores * bytes_per_core
        else rows
    )


def limit_partition_size(rows: DataFrame) -> DataFrame:
    """Repartition to at most about ``ROWS_PER_PART`` rows per partition if there are more than that per core.

    Spark sizes input splits by the compressed text it reads, but the derived vectors are many times larger.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = math.ceil(rows.count() / (num_cores * ROWS_PER_PART))
    return (
        rows.repartition(num_cores * partitions_per_core)
        if partitions_per_core > 1
        else rows
    )


def collect_small(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small DataFrame to the driver, raising an error rather than truncating if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise InputError(
            f"{description} has more than the {max_rows:,} rows that can be held in memory"
        )
    return table
