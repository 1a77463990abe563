"""Helpers for running Python functions on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Peak memory is many times the input size, so Spark's batches are split to roughly this size.
SLICE_BYTES = 1 << 20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``SLICE_BYTES``. An oversized row gets its own slice."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            midpoint = batch.num_rows // 2
            yield from slice_batches([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif batch.num_rows:
            yield batch


def _batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tuples_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) + 8 if isinstance(value, str | bytes) else 8 for value in row
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def map_tuples(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows, in order, through ``func``, which yields tuples matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _tuples_to_batches(
            func(_batches_to_tuples(batches)), arrow_schema
        ),
        schema,
    )


def append_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Sequence[pa.Array]],
    schema_ddl: str,
) -> DataFrame:
    """Add the ``schema_ddl`` columns by applying ``func`` to batches of ``source``, replacing same-named columns."""
    added_schema = StructType.fromDDL(schema_ddl)
    input_df = df.select("*", source.alias("_source")).drop(*added_schema.names)
    # Use positional names so that columns with special characters or duplicate names survive the Python round trip.
    positional_df = input_df.toDF(
        *(f"_{index}" for index in range(len(input_df.columns)))
    )
    schema = StructType(positional_df.schema.fields[:-1] + added_schema.fields)
    names = schema.names

    def append_to_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            *passthrough_cols, source_values = batch.columns
            yield pa.record_batch(
                [*passthrough_cols, *func(source_values)], names=names
            )

    return positional_df.mapInArrow(append_to_batches, schema).toDF(
        *input_df.columns[:-1], *added_schema.names
    )
