"""Read CSV and workbook exports into typed ticket rows, and report invalid files.

Spark's built-in CSV reader matches columns by position rather than by each file's header, and rewrites line
endings inside quotes. Instead, Spark's file source lists and distributes the files, tasks stream the raw cells,
and Spark expressions cast the values and validate the headers. A large CSV file is split across tasks; see
:mod:`sortdesk.sources.csv_parts`. A worksheet is a single compressed stream, so it is read by one task.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sortdesk.schema import TEXT_COLUMNS, TICKET_COLUMNS, InputError, present_columns
from sortdesk.session import checkpoint
from sortdesk.sources import storage
from sortdesk.sources.csv_parts import PART_BYTES, is_large_file, read_in_parts
from sortdesk.sources.csv_records import BEYOND_REPAIR
from sortdesk.sources.export_cells import CELL_SCHEMA, CSV, WORKBOOK, read_cells
from sortdesk.sources.listing import list_files
from sortdesk.sources.outputs import VersionedTable

log = logging.getLogger(__name__)

TRAINABLE, SCORABLE = "trainable", "scorable"
REJECTED_FILES = "rejected_files"
FAULTY_RECORDS = "faulty_records"
RECORD_KEY = ("file_name", "record_no")

# Strings that are read as null.
NULL_VALUES = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan")
# Default values used for scoring when a column is missing from the input file or table.
COLUMN_DEFAULTS = {
    "ticketnbr": "0L",
    "sr_impact_recid": "1",
    "sr_severity_recid": "1",
    "sr_board_recid": "36",
    "date_entered": "timestamp_seconds(0)",
}

# Broadcast up to this many corrupt workbook names, so that their records can be dropped without a shuffle.
MAX_BROADCAST_NAMES = 20_000

# Spark sends Python thousands of rows per batch, so limit each unpacking task to about this much file content.
UNPACKED_BYTES_PER_TASK = 4 << 20

# Excel serial dates count days from 1899-12-30. These are 1970-01-01, the start of year 1 and the end of year 9999.
_EPOCH_DAY = 25_569
_FIRST_DAY = -693_593
_LAST_DAY = 2_958_465.999_99


def _cast_column(name: str, kind: str) -> Column:
    """Cast a raw string column to type ``kind``. Unparseable or out-of-range values become null."""
    if kind == "string":
        return F.expr(f"if({name} IN {NULL_VALUES}, NULL, {name})")
    if kind == "timestamp":
        is_timestamp = rf"{name} RLIKE r'\A(?!0000)\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\z'"
        csv_expr = f"if({is_timestamp}, try_cast({name} || 'Z' AS timestamp), NULL)"
        serial_days = f"try_cast({name} AS double)"
        epoch_seconds = f"bigint(round(({serial_days} - {_EPOCH_DAY}) * 86400))"
        workbook_expr = f"if({serial_days} BETWEEN {_FIRST_DAY} AND {_LAST_DAY}, timestamp_seconds({epoch_seconds}), NULL)"
    else:
        csv_expr = (
            rf"try_cast(regexp_extract({name}, r'\A([+-]?\d+)(\.0)?\z') AS {kind})"
        )
        number = f"try_cast({name} AS decimal(38, 18))"
        workbook_expr = (
            f"if({number} = floor({number}), try_cast({number} AS {kind}), NULL)"
        )
    return F.expr(f"if(endswith(file_name, '{CSV}'), {csv_expr}, {workbook_expr})")


def _file_status() -> Column:
    return F.expr(f"""CASE
            WHEN NOT (endswith(file_name, '{CSV}') OR endswith(file_name, '{WORKBOOK}')) THEN 'unknown_extension'
            WHEN damage IS NOT NULL THEN 'unreadable'
            WHEN arrays_overlap(absent, array{TEXT_COLUMNS}) THEN 'missing_columns'
            WHEN size(absent) > 0 THEN '{SCORABLE}'
            ELSE '{TRAINABLE}'
        END""")


def _parse_files(files: DataFrame) -> DataFrame:
    input_df = files.select(
        "file_name", "path", *present_columns(files, ["begin", "end", "start"])
    )
    cells_df = input_df.mapInArrow(read_cells, from_arrow_schema(CELL_SCHEMA))
    typed_columns = {
        name: _cast_column(name, dtype) for name, dtype in TICKET_COLUMNS.items()
    }
    return cells_df.withColumns({"status": _file_status(), **typed_columns})


def _build_file_report(rows: DataFrame) -> DataFrame:
    detail_exprs = (
        "array_join(absent, ',') AS absent_columns",
        "if(damage IS NULL, records, NULL) AS records",
        "damage",
    )
    return rows.where("record_no = 0").selectExpr("file_name", "status", *detail_exprs)


def validate_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the :meth:`ParsedExports.report` for a file or folder, including hidden entries. No records are stored."""
    files_df = list_files(spark, path, hidden=True)
    parsed_df = _parse_files(files_df.where(~is_large_file()))
    large_files_df = files_df.where(is_large_file())
    if large_files_df.count():
        parsed_df = parsed_df.unionByName(
            read_in_parts(
                large_files_df,
                lambda splits_df: _parse_files(splits_df).where("record_no = 0"),
            )
        )
    return _build_file_report(parsed_df)


@dataclass(frozen=True)
class ParsedExports:
    """Parsed export ``rows``, plus ``notes``: metadata on files and malformed records, without the ticket columns."""

    rows: DataFrame
    notes: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, path: str, extension: str = "") -> Self:
        """Read one file, or recursively read all files in a folder whose names end in ``extension``."""
        return cls.of(
            list_files(spark, path).where(F.col("file_name").endswith(extension))
        )

    @classmethod
    def of(cls, files: DataFrame) -> Self:
        """Eagerly parse the files given by ``file_name``, ``path`` and ``length``, and checkpoint the result.

        If one unsplit file is large enough to skew downstream stages, the parsed rows are repartitioned.
        """
        num_cores = files.sparkSession.sparkContext.defaultParallelism
        unsplit_length = F.when(~is_large_file(), F.col("length"))
        size_aggs = map(
            F.zeroifnull,
            [F.max(unsplit_length), F.sum(unsplit_length), F.sum("length")],
        )
        max_unsplit_bytes, unsplit_bytes, total_bytes = (
            files.where("length > 0").agg(*size_aggs).first()
        )
        parsed_df = _parse_files(files.where(~is_large_file()))
        if max_unsplit_bytes > total_bytes / num_cores / 2:
            parsed_df = parsed_df.repartition(
                max(num_cores, math.ceil(unsplit_bytes / PART_BYTES))
            )
        parsed_df = checkpoint(parsed_df)
        if total_bytes > unsplit_bytes:
            parsed_df = parsed_df.unionByName(
                read_in_parts(files.where(is_large_file()), _parse_files)
            )
        metadata_df = checkpoint(
            parsed_df.where("record_no = 0 OR fault IS NOT NULL").drop(*TICKET_COLUMNS)
        )
        corrupt_files_df = metadata_df.where(
            "damage IS NOT NULL AND records > 0"
        ).select("file_name")
        if corrupt_count := corrupt_files_df.count():
            join_hint = "broadcast" if corrupt_count <= MAX_BROADCAST_NAMES else "merge"
            parsed_df = parsed_df.join(
                corrupt_files_df.hint(join_hint), "file_name", "left_anti"
            )
        return cls(parsed_df, metadata_df)

    def report(self) -> DataFrame:
        """Return one row per file: ``status``, ``absent_columns``, number of ``records`` and any ``damage`` message."""
        return _build_file_report(self.notes)

    def rejected(self, *, for_training: bool = False) -> DataFrame:
        """Return the files that :meth:`tickets` excludes, with ``status`` and ``reason``."""
        reason = f"coalesce(damage, 'the header lacks ' || absent_columns, 'neither {CSV} nor {WORKBOOK}') AS reason"
        return (
            self.report()
            .where(~_is_accepted(for_training))
            .selectExpr("file_name", "status", reason)
        )

    def faults(self) -> DataFrame:
        """Return each malformed record's file, number and ``fault``; see :mod:`sortdesk.sources.csv_records`."""
        return self.notes.where("fault IS NOT NULL").select(*RECORD_KEY, "fault")

    def records(self, *, with_faults: bool = False) -> DataFrame:
        """Return the records of all readable files. Missing columns and unrecoverable records' values are null."""
        records_df = self.rows.where("record_no > 0").select(
            *RECORD_KEY, "fault", *TICKET_COLUMNS
        )
        return records_df if with_faults else records_df.drop("fault")

    def tickets(self, *, for_training: bool = False) -> DataFrame:
        """Return the valid and repaired records of accepted files, filling missing columns with default values.

        ``trainable`` is false for records whose labels may be such defaults.
        """
        columns_with_defaults = {
            name: F.expr(f"if(array_contains(absent, '{name}'), {default}, {name})")
            for name, default in COLUMN_DEFAULTS.items()
        }
        valid_df = self.rows.where(
            f"record_no > 0 AND (fault IS NULL OR fault NOT IN {BEYOND_REPAIR})"
        )
        accepted_df = valid_df.where(_is_accepted(for_training)).withColumns(
            columns_with_defaults
        )
        return accepted_df.selectExpr(
            *RECORD_KEY, *TICKET_COLUMNS, f"status = '{TRAINABLE}' AS trainable"
        )

    def problems(self, *, for_training: bool = False) -> dict[str, DataFrame]:
        """Return the rejected files and malformed records, keyed by table name, for :func:`write_error_reports`."""
        return {
            REJECTED_FILES: self.rejected(for_training=for_training),
            FAULTY_RECORDS: self.faults(),
        }


def _is_accepted(for_training: bool) -> Column:
    return F.col("status").isin([TRAINABLE] if for_training else [TRAINABLE, SCORABLE])


def write_error_reports(reports: Mapping[str, DataFrame], folder: str) -> None:
    """Overwrite the named report tables in ``folder`` concurrently, and log a warning for each non-empty one."""

    def write_report(name: str) -> None:
        table = VersionedTable(reports[name].sparkSession, f"{folder}/{name}")
        table.replace(reports[name])
        if not table.read().isEmpty():
            log.warning(
                "the exports have %s; see %s", name.replace("_", " "), table.folder
            )

    with ThreadPoolExecutor() as pool:
        list(pool.map(write_report, reports))


def read_records(
    spark: SparkSession, path: str, extension: str, report_folder: str
) -> DataFrame:
    """Read every record and its ``fault`` from exports ending in ``extension``, even if columns are missing.

    Unreadable files and malformed records are reported in ``report_folder`` and never fail the job.
    """
    exports = ParsedExports.at(spark, path, extension)
    unreadable_df = exports.rejected().where("status = 'unreadable'")
    write_error_reports(
        exports.problems() | {REJECTED_FILES: unreadable_df}, report_folder
    )
    return exports.records(with_faults=True)


def unpack_files(archive_df: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``file_name`` in ``folder`` from the executors, and return the file count.

    Each write is atomic, so tasks can be retried safely while the folder is being watched.
    """
    target_dir = storage.qualify_path(archive_df.sparkSession, folder)
    storage.make_folder(target_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                if "/" in name or name.startswith((".", "_")) or not name:
                    raise InputError(f"{name!r} is not a plain file name")
                storage.write_bytes(target_dir, name, content.as_py())
            yield batch.select(["file_name"])

    total_bytes = archive_df.agg(
        F.zeroifnull(F.sum(F.octet_length("content")))
    ).first()[0]
    num_partitions = max(
        archive_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / UNPACKED_BYTES_PER_TASK),
    )
    files_df = archive_df.select("file_name", "content").repartition(
        num_partitions, "file_name"
    )
    return files_df.mapInArrow(write_files, "file_name string").count()
