"""Load tickets from a DataFrame, a stored table or export files."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.functions.labels import raw_label
from sortdesk.operators.ranking import with_position, with_row_number
from sortdesk.schema import (
    TARGETS,
    TEXT_COLUMNS,
    TICKET_COLUMNS,
    InputError,
    require_columns,
)
from sortdesk.sources import storage
from sortdesk.sources.export_cells import CSV, WORKBOOK
from sortdesk.sources.exports import COLUMN_DEFAULTS, RECORD_KEY, ParsedExports
from sortdesk.sources.outputs import BatchTable, VersionedTable

PARQUET = ".parquet"

TicketSource = DataFrame | str


class LoadedTickets(NamedTuple):
    """Tickets with the ten lowercase ticket columns and, for exports, their :meth:`ParsedExports.problems`."""

    tickets: DataFrame
    problems: dict[str, DataFrame]


def load_tickets(
    spark: SparkSession, source: TicketSource, *, for_training: bool
) -> LoadedTickets:
    """Read ``source``, choosing the reader by extension.

    Training requires all ten columns. Scoring requires the five text columns and fills the
    rest with defaults. An invalid file raises an error if passed directly, and is skipped if
    found in a folder. A malformed record does not affect other records.
    """
    if isinstance(source, DataFrame):
        return LoadedTickets(_conform_to_schema(source, for_training), {})
    entry = storage.describe(storage.qualify_path(spark, source))
    is_folder = entry is not None and entry.size is None
    for table in (
        (VersionedTable(spark, source), BatchTable(spark, source)) if is_folder else ()
    ):
        if table.exists() and _is_parquet_table(spark, entry.path):
            return LoadedTickets(_conform_to_schema(table.read(), for_training), {})
    if source.endswith(PARQUET) or is_folder and _is_parquet_table(spark, entry.path):
        return LoadedTickets(
            _conform_to_schema(spark.read.parquet(source), for_training), {}
        )
    if not is_folder and not source.endswith((CSV, WORKBOOK)):
        raise InputError(
            f"{source} is neither a folder nor a {CSV}, {WORKBOOK} or {PARQUET} file"
        )

    exports = ParsedExports.at(spark, source)
    if not is_folder and (
        rejection := exports.rejected(for_training=for_training).first()
    ):
        raise InputError(f"cannot use {source}: {rejection.reason}")
    return LoadedTickets(
        exports.tickets(for_training=for_training),
        exports.problems(for_training=for_training),
    )


def _is_parquet_table(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains Parquet files or partitions, and no export files."""
    is_parquet = storage.has_glob_match(spark, folder, f"{{*{PARQUET},*=*}}")
    return is_parquet and not storage.has_glob_match(
        spark, folder, f"{{*{CSV},*{WORKBOOK},*/*{CSV},*/*{WORKBOOK}}}"
    )


def _conform_to_schema(tickets_df: DataFrame, for_training: bool) -> DataFrame:
    require_columns(tickets_df, TICKET_COLUMNS if for_training else TEXT_COLUMNS)
    column_names = [column.lower() for column in tickets_df.columns]
    typed_columns = {
        name: F.expr(
            f"try_cast({name} AS {dtype})"
            if name in column_names
            else COLUMN_DEFAULTS[name]
        )
        for name, dtype in TICKET_COLUMNS.items()
    }
    if for_training and "trainable" in column_names:
        # Rows ingested from unlabeled files have placeholder labels, which must not be used for training.
        typed_columns |= {
            name: F.when(F.col("trainable"), typed_columns[name])
            for name in map(raw_label, TARGETS)
        }
    return tickets_df.toDF(*column_names).withColumns(typed_columns)


def with_row_id(tickets_df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` if missing; splits and folds depend on it. File records are numbered in file order."""
    if "row_id" in tickets_df.columns:
        return tickets_df
    if set(RECORD_KEY) <= set(tickets_df.columns):
        return with_position(tickets_df, *RECORD_KEY).withColumnRenamed(
            "position", "row_id"
        )
    return with_row_number(tickets_df, "row_id")
