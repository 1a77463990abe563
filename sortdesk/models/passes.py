"""Repeated aggregation passes over training rows, each producing one fixed-length vector of sums.

Every training routine in this package is a loop of such passes. Rows stay on the executors; the driver
collects only sums whose size depends on the model, never on the data.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from sortdesk.models.arrays import bytes_as_lists, lists_as_bytes
from sortdesk.session import cached

# Maximum number of partial sums that any task, or the driver, merges in the tree aggregation.
FAN_IN = 32

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]
RunPass = Callable[[PartitionAggregator], np.ndarray]
PassContext = AbstractContextManager[RunPass]
_PARTIAL_SUM_SCHEMA = "slot bigint, total binary"
_ARRAY_DTYPES = {
    "array<int>": np.int32,
    "array<float>": np.float32,
    "array<double>": np.float64,
}


def _partial_sum_table(slot: int, total: np.ndarray) -> pa.Table:
    return pa.table({"slot": [slot], "total": [total.tobytes()]})


def _merge_partial_sums(partial_sums: pa.Table) -> np.ndarray:
    """Add partial sums in slot order, so the result does not depend on task completion order."""
    return sum(
        np.frombuffer(total.as_buffer())
        for total in partial_sums.sort_by("slot")["total"]
    )


def _pack_vectors(rows: DataFrame, vectors: Mapping[str, type]) -> DataFrame:
    """Encode the ``vectors`` columns as binary, which Spark transfers to Python in bulk rather than per element."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_columns(
                batch, {name: lists_as_bytes(batch[name]) for name in vectors}
            )

    fields = [
        StructField(f.name, BinaryType() if f.name in vectors else f.dataType)
        for f in rows.schema
    ]
    return rows.mapInArrow(pack, StructType(fields)) if vectors else rows


def _unpack_vectors(
    batches: Iterator[pa.RecordBatch], vectors: Mapping[str, type]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _with_columns(
            batch,
            {
                name: bytes_as_lists(batch[name], dtype)
                for name, dtype in vectors.items()
            },
        )


def _with_columns(
    batch: pa.RecordBatch, columns: dict[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


@contextmanager
def passes_over(
    rows: DataFrame, fan_in: int = FAN_IN, *, spill: bool = True
) -> Iterator[RunPass]:
    """Cache ``rows`` and yield a function that applies an aggregator to each partition and sums the results.

    The aggregator maps a partition's batches, of which there may be none, to a flat array of
    doubles. Checkpoint ``rows`` first so that losing an executor costs only a re-read.
    """
    # Without spilling, rows may be recomputed on every pass, so packing them may not be worth the cost.
    vectors = {
        name: _ARRAY_DTYPES[type_name]
        for name, type_name in rows.dtypes
        if spill and type_name in _ARRAY_DTYPES
    }
    with cached(_pack_vectors(rows, vectors), spill=spill) as rows:
        num_partitions = max(rows.rdd.getNumPartitions(), 1)

        def run_pass(aggregator: PartitionAggregator) -> np.ndarray:
            def aggregate_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                total = aggregator(_unpack_vectors(batches, vectors))
                yield from _partial_sum_table(
                    TaskContext.get().partitionId(), total
                ).to_batches()

            def merge_branch(group: pa.Table) -> pa.Table:
                return _partial_sum_table(
                    group["branch"][0].as_py(), _merge_partial_sums(group)
                )

            partial_sums = rows.mapInArrow(aggregate_partition, _PARTIAL_SUM_SCHEMA)
            num_sums = num_partitions
            while num_sums > fan_in:
                branches = partial_sums.selectExpr(
                    f"slot div {fan_in} AS branch", "slot", "total"
                ).groupBy("branch")
                partial_sums = branches.applyInArrow(merge_branch, _PARTIAL_SUM_SCHEMA)
                num_sums = math.ceil(num_sums / fan_in)
            return _merge_partial_sums(partial_sums.toArrow())

        yield run_pass


def passes_in_place(rows: DataFrame) -> PassContext:
    """Like :func:`passes_over`, for stored rows too large to duplicate on disk; rows that exceed memory are re-read."""
    return passes_over(rows, spill=False)
