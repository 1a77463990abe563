"""Jobs that process the export files in ``ticket_files``. Each job first unpacks them to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.plans.linear import transfer_report
from sortdesk.plans.prediction import predict
from sortdesk.queries.tables import PRODUCTION_MODEL, Tables
from sortdesk.schema import TEST, TRAIN
from sortdesk.session import scratch_folder
from sortdesk.sources.export_cells import CSV, WORKBOOK
from sortdesk.sources.exports import (
    ParsedExports,
    read_records,
    write_error_reports,
    validate_files,
)
from sortdesk.sources.tickets import load_tickets


def _records(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    export_dir = Tables(spark, data_dir).export_folder()
    return read_records(
        spark, export_dir, extension, scratch_folder(spark, "export-problems")
    ).drop("fault")


def read_ticket_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from all CSV exports, leaving text unchanged. Malformed records are reported individually."""
    return _records(spark, data_dir, CSV)


def read_ticket_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the first sheet of each workbook. Corrupt workbooks are reported and skipped."""
    return _records(spark, data_dir, WORKBOOK)


def validate_ticket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as valid for training, valid for scoring only, or invalid."""
    return validate_files(spark, Tables(spark, data_dir).export_folder()).drop("damage")


def fill_scoring_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all valid files, filling missing columns with placeholders."""
    return (
        ParsedExports.at(spark, Tables(spark, data_dir).export_folder())
        .tickets()
        .drop("trainable")
    )


def load_and_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned training table from fully labelled files, and write error reports for the other files."""
    tables = Tables(spark, data_dir)
    tickets, errors = load_tickets(spark, tables.export_folder(), for_training=True)
    write_error_reports(errors, scratch_folder(spark, "export-problems"))
    return tables.cleaner.clean(tickets)


def predict_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the records of all valid files, whether labelled or not."""
    tables = Tables(spark, data_dir)
    return predict(
        tables.new_desk(with_saved_models=True),
        tables.export_folder(),
        PRODUCTION_MODEL,
    )


def train_workbooks_test_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear cascade on the workbooks, test it on the CSV files and return the confusion matrices."""
    tables = Tables(spark, data_dir)
    desk = tables.new_desk()
    subset = F.when(F.col("file_name").endswith(WORKBOOK), TRAIN).otherwise(TEST)
    tickets = desk.load(tables.export_folder(), for_training=True).withColumn(
        "subset", subset
    )
    return transfer_report(desk, tickets, "workbooks")
