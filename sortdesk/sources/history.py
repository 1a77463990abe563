"""CSV outputs of a run: its predictions and its rows in the metrics and dashboard histories.

A history is either a single CSV file, to which each run appends a line, or a folder, to which each run adds a file.
"""

import csv
import io
import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortdesk.operators.run_summary import DASHBOARD_COLUMNS, RUN_HISTORY_COLUMNS
from sortdesk.schema import InputError
from sortdesk.session import collect_small
from sortdesk.sources import storage

# Appending to a single-file history collects the rows to the driver, so cap the rows per append.
MAX_SINGLE_FILE_ROWS = 100_000
MAX_HEADERS = 100

# Standard CSV that preserves text exactly: doubled quotes, no trimming, no backslash escapes.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and the empty string as "". Spark only distinguishes them
# if nullValue is set to something else, so use a Unicode noncharacter.
_LOSSLESS_READ_OPTIONS = {"multiLine": "true", "nullValue": "\uffff"}
_SCHEMA_FILE = "_schema.json"
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _encode_csv_rows(
    rows: Iterable[Iterable[object]], quoting: int = csv.QUOTE_STRINGS
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(rows)
    return buffer.getvalue().encode()


def _encode_header(names: Sequence[str]) -> bytes:
    return _encode_csv_rows([names], csv.QUOTE_MINIMAL)


def _parse_header(line: str) -> list[str]:
    return next(csv.reader([line.removeprefix("\ufeff")]), [])


class RunPredictions:
    """Per-ticket predictions stored as CSV with a header, in one ``run=<model_name>`` partition per run.

    Each partition holds only the current rows and a hidden schema file, so any CSV reader can read it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)

    def write(self, results: DataFrame) -> None:
        """Overwrite the partition of every ``model_name`` in ``results``, leaving other runs unchanged.

        Spark commits to a hidden staging folder. Each existing partition is then moved to backup and the new one is
        renamed into place, so after an interrupted write a reader sees all of a run's old rows, all new rows or none.
        """
        schema_json = results.schema.json().encode()
        with storage.draft_folder(self.spark, self.folder) as staging_dir:
            writer = results.withColumn("run", F.col("model_name")).write.partitionBy(
                "run"
            )
            writer.csv(staging_dir, header=True, **LOSSLESS_CSV_OPTIONS)
            if not storage.describe(f"{self.folder}/{_SCHEMA_FILE}"):
                storage.write_bytes(self.folder, _SCHEMA_FILE, schema_json)
            for partition in storage.list_folder(staging_dir):
                storage.write_bytes(partition.path, _SCHEMA_FILE, schema_json)
                # If a concurrent writer commits first, the hidden name keeps these rows out of its partition.
                storage.rename_folder(
                    self.spark, partition.path, pending_dir := f"{staging_dir}/_waiting"
                )
                if storage.describe(target_dir := f"{self.folder}/{partition.name}"):
                    storage.move_to_backup(self.spark, self.folder, partition.name)
                storage.rename_folder(self.spark, pending_dir, target_dir)

    def read(self) -> DataFrame:
        """Read all runs, each with the schema it was written with. Missing columns are filled with null.

        Schemas can differ between runs, for example if one was trained on a table and another on export files.
        """
        if not (
            default_schema_file := storage.describe(f"{self.folder}/{_SCHEMA_FILE}")
        ):
            raise InputError(f"nothing has been written to {self.folder}")
        paths_by_schema = defaultdict(list)
        for partition in storage.list_folder(self.folder):
            if partition.name.startswith("run="):
                schema_file = (
                    storage.describe(f"{partition.path}/{_SCHEMA_FILE}")
                    or default_schema_file
                )
                paths_by_schema[storage.read_bytes(schema_file.path)].append(
                    partition.path
                )
        dfs = (
            self._read(*group)
            for group in paths_by_schema.items()
            or [(storage.read_bytes(default_schema_file.path), [])]
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def _read(self, schema_json: bytes, paths: Sequence[str]) -> DataFrame:
        options = {
            "header": True,
            "recursiveFileLookup": True,
            "pathGlobFilter": "part-*.csv",
        }
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema_json)))
        return reader.csv(
            list(map(storage.literally, paths)),
            **options,
            **LOSSLESS_CSV_OPTIONS,
            **_LOSSLESS_READ_OPTIONS,
        )

    def superseded(self) -> list[str]:
        """Return the backup folders of overwritten runs, which a retention job may delete."""
        return storage.superseded(self.folder)


class _CsvHistory:
    """``path`` is treated as a single file if it is one, or is missing and ends in ``.csv``; otherwise as a folder.

    A folder supports concurrent writers. If two writers append to a single file concurrently, the second raises
    :class:`~sortdesk.sources.storage.ConcurrentWriteError` without modifying it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        entry = storage.describe(self.path)
        self._is_file = entry.size is not None if entry else self.path.endswith(".csv")

    def _content(self) -> bytes:
        return storage.read_bytes(self.path) if storage.describe(self.path) else b""

    def _extend_file(self, expected: bytes, prefix: bytes, new_lines: bytes) -> None:
        line_end = b"\n" if prefix and not prefix.endswith(b"\n") else b""
        storage.compare_and_swap_bytes(
            self.path, expected, prefix + line_end + new_lines
        )

    @staticmethod
    def _fetch(df: DataFrame) -> Iterable[tuple]:
        table = collect_small(df, MAX_SINGLE_FILE_ROWS, "an addition to a history file")
        return zip(*(column.to_pylist() for column in table.columns))


class RunHistory(_CsvHistory):
    """The metrics history: one row of 35 columns per run, with a header in every file."""

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the history if needed. Missing columns are null.

        A single-file history keeps its existing rows and column order. New columns are appended to its header.
        """
        unknown_columns = sorted(set(df.columns) - set(RUN_HISTORY_COLUMNS))
        if unknown_columns:
            raise InputError(
                f"the metrics history has no column {', '.join(unknown_columns)}"
            )
        aligned_df = (
            self._no_rows()
            .unionByName(df, allowMissingColumns=True)
            .to(self._no_rows().schema)
        )
        if not self._is_file:
            aligned_df.write.csv(
                self.path, mode="append", header=True, **LOSSLESS_CSV_OPTIONS
            )
            return
        content = self._content()
        header_line, line_end, existing_rows = (
            content or _encode_header(df.columns)
        ).partition(b"\n")
        header = _parse_header(header_line.decode())
        if new_columns := [name for name in RUN_HISTORY_COLUMNS if name not in header]:
            header_line = header_line.rstrip(b"\r")
            line_end = b"," + _encode_header(new_columns)
        reordered_df = aligned_df.select(
            *(
                name if name in RUN_HISTORY_COLUMNS else F.lit(None)
                for name in header + new_columns
            )
        )
        self._extend_file(
            content,
            header_line + line_end + existing_rows,
            _encode_csv_rows(self._fetch(reordered_df)),
        )

    def read(self) -> DataFrame:
        """Read all rows. Each file is parsed with its own header, so a folder may include files with older schemas."""
        path = storage.literally(self.path)
        file_col = F.col("_metadata.file_path").alias("_file")
        header_col = F.substring_index("value", "\n", 1).alias("_header")
        files_df = self.spark.read.text(path, wholetext=True).select(
            file_col, header_col
        )
        history_df = self._no_rows()
        headers = collect_small(
            files_df.select("_header").distinct(), MAX_HEADERS, "the list of headers"
        )
        for header_line in headers[0].to_pylist():
            names = [
                name if name in RUN_HISTORY_COLUMNS else f"_{i}"
                for i, name in enumerate(_parse_header(header_line))
            ]
            schema = _to_ddl(
                {name: RUN_HISTORY_COLUMNS.get(name, "string") for name in names}
            )
            parsed_df = self.spark.read.csv(
                path, schema, header=True, escape='"', **_LOSSLESS_READ_OPTIONS
            ).select("*", file_col)
            matching_df = parsed_df.join(
                files_df.where(F.col("_header") == header_line), "_file", "left_semi"
            )
            history_df = history_df.unionByName(matching_df, allowMissingColumns=True)
        return history_df.select(*RUN_HISTORY_COLUMNS)

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in RUN_HISTORY_COLUMNS.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs)


class DashboardHistory(_CsvHistory):
    """The dashboard history: one line of 18 fields per run, with no header. It may contain manual edits."""

    def append_lines(self, lines_df: DataFrame) -> None:
        """Append the single string column of ``lines_df`` verbatim, for example to import an older history file."""
        if self._is_file:
            new_lines = "".join(f"{line}\n" for (line,) in self._fetch(lines_df))
            content = self._content()
            self._extend_file(content, content, new_lines.encode())
        else:
            lines_df.write.mode("append").text(self.path)

    def append(self, df: DataFrame) -> None:
        """Append one line per row, leaving existing lines unchanged. Line breaks in ``model_name`` become spaces."""
        sanitized_df = df.withColumn(
            "model_name", F.regexp_replace("model_name", r"[\r\n]", " ")
        )
        self.append_lines(
            sanitized_df.select(
                F.to_csv(F.struct(*DASHBOARD_COLUMNS), LOSSLESS_CSV_OPTIONS)
            )
        )

    def read(self) -> DataFrame:
        """Parse the lines that have exactly 18 fields. Empty fields and non-numeric scores become null."""
        parsed_col = F.from_csv(
            "line", _to_ddl(dict.fromkeys(DASHBOARD_COLUMNS, "string")), {"escape": '"'}
        )
        fields_df = (
            self._lines()
            .where("complete")
            .select(parsed_col.alias("fields"))
            .select("fields.*")
        )
        score_columns = (
            name for name, dtype in DASHBOARD_COLUMNS.items() if dtype == "double"
        )
        return fields_df.withColumns(
            {
                c: F.expr(f"if({c} RLIKE r'{_NUMBER_PATTERN}', double({c}), NULL)")
                for c in score_columns
            }
        )

    def junk(self) -> DataFrame:
        """Return the malformed lines that :meth:`read` skips, with their ``field_count``."""
        return self._lines().where("NOT complete").drop("complete")

    def _lines(self) -> DataFrame:
        field_count = F.length(F.regexp_replace("line", r'"[^"]*"|[^,"]+', "")) + 1
        lines_df = self.spark.read.text(storage.literally(self.path)).toDF("line")
        return lines_df.withColumns(
            {
                "field_count": field_count,
                "complete": field_count == len(DASHBOARD_COLUMNS),
            }
        )
