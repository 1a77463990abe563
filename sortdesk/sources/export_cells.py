"""Executor-side reader that streams an export file or split into Arrow batches, matching columns by header name."""

from collections.abc import Iterator, Sequence
from itertools import batched, islice, zip_longest

import numpy as np
import pyarrow as pa

from sortdesk.schema import TEXT_COLUMNS, TICKET_COLUMNS
from sortdesk.sources import storage, workbook
from sortdesk.sources.csv_records import CsvSplit, Record

CSV, WORKBOOK = ".csv", ".xlsx"

# Each file yields its records as raw strings, followed by a metadata row with record_no 0.
# Record numbers are local to a split. Its rows are keyed by begin, and its metadata row holds start and stop.
CELL_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("record_no", pa.int64()),
        ("absent", pa.list_(pa.string())),
        ("damage", pa.string()),
        ("records", pa.int64()),
        ("fault", pa.string()),
        *((name, pa.int64()) for name in ("begin", "start", "stop")),
        *((name, pa.string()) for name in TICKET_COLUMNS),
    ]
)
# Number of records a task buffers at a time, regardless of file size.
RECORDS_PER_BATCH = 2_000

Cells = Sequence[str | None]


def _records(path: str, split: CsvSplit) -> Iterator[Record]:
    """Yield the header followed by the data records."""
    with storage.open_file(path) as file:
        yield from (
            map(Record, workbook.iter_first_sheet_rows(file))
            if path.endswith(WORKBOOK)
            else split.records(file)
        )


def _build_record_batch(count: int, **values: object) -> pa.RecordBatch:
    """Build a :data:`CELL_SCHEMA` batch from arrays and scalars. Scalars are repeated; omitted columns are null."""

    def build_column(field: pa.Field) -> pa.Array:
        value = values.get(field.name)
        return (
            value
            if isinstance(value, pa.Array)
            else pa.repeat(pa.scalar(value, field.type), count)
        )

    return pa.record_batch(list(map(build_column, CELL_SCHEMA)), CELL_SCHEMA)


def _records_to_columns(
    records: Sequence[Cells], column_indices: dict[str, int], is_workbook: bool
) -> dict[str, pa.Array]:
    transposed = list(
        islice(zip_longest(*records), max(column_indices.values(), default=0) + 1)
    )
    columns = {
        name: transposed[index]
        for name, index in column_indices.items()
        if index < len(transposed)
    }
    # In a workbook, only numeric cells are valid in numeric and date columns.
    for name in columns.keys() - set(TEXT_COLUMNS) if is_workbook else ():
        columns[name] = [
            cell if isinstance(cell, workbook.NumericCell) else None
            for cell in columns[name]
        ]
    return {name: pa.array(cells, pa.string()) for name, cells in columns.items()}


def _read_file(
    file_name: str, path: str, **bounds: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the file's records, then its metadata row. Storage errors fail the task and do not count as corruption.

    Workbook corruption may only be detected at the end. The metadata row then gives the number of records to discard.
    """
    split = CsvSplit(**bounds)

    def build_metadata_row(**values: object) -> pa.RecordBatch:
        return _build_record_batch(
            1,
            file_name=file_name,
            record_no=0,
            begin=split.begin,
            start=split.start,
            stop=split.stop,
            **values,
        )

    if not file_name.endswith((CSV, WORKBOOK)) or storage.is_hidden(file_name):
        yield build_metadata_row(
            damage=(
                "the name marks it as hidden" if storage.is_hidden(file_name) else None
            )
        )
        return
    records, record_count = _records(path, split), 0
    try:
        header = [(cell or "").lower() for cell in next(records, Record([])).cells]
        if not header:
            yield build_metadata_row(damage="the file is empty or has no header")
            return
        column_indices = {
            name: header.index(name) for name in TICKET_COLUMNS if name in header
        }
        missing_columns = sorted(TICKET_COLUMNS.keys() - column_indices.keys())
        for chunk in batched(records, RECORDS_PER_BATCH):
            cells, faults = zip(*chunk)
            record_metadata = {
                "record_no": pa.array(np.arange(len(chunk)) + record_count + 1),
                "fault": pa.array(faults, pa.string()),
            }
            columns = _records_to_columns(
                cells, column_indices, file_name.endswith(WORKBOOK)
            )
            yield _build_record_batch(
                len(chunk),
                file_name=file_name,
                begin=split.begin,
                absent=missing_columns,
                **record_metadata,
                **columns,
            )
            record_count += len(chunk)
    except workbook.CORRUPT_WORKBOOK_ERRORS as error:
        yield build_metadata_row(
            damage=f"{type(error).__name__}: {error}", records=record_count
        )
    else:
        yield build_metadata_row(absent=missing_columns, records=record_count)


def read_cells(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map batches of ``file_name`` and ``path`` to :data:`CELL_SCHEMA` batches, coalescing small files into one batch.

    Any additional input columns are passed to :class:`CsvSplit` as the split bounds.
    """
    buffered_batches, buffered_row_count = [], 0
    for file in (file for batch in files for file in batch.to_pylist()):
        for cell_batch in _read_file(**file):
            buffered_batches.append(cell_batch)
            buffered_row_count += len(cell_batch)
            if buffered_row_count >= RECORDS_PER_BATCH:
                yield pa.concat_batches(buffered_batches)
                buffered_batches, buffered_row_count = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)
