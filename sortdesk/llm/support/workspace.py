"""Temporary storage for intermediate tables in the cluster's shared scratch directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from sortdesk.session import scratch_folder

type Store = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame by writing it to Parquet and reading it back.

    Like a checkpoint, this truncates lineage and survives executor loss. Unlike a checkpoint, it supports
    column pruning and provides accurate size statistics. Tables are written to a new, uniquely named
    directory that is deleted on exit, so results must be checkpointed before leaving the context.
    """
    scratch_dir = scratch_folder(spark, purpose)
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
