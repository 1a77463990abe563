"""Replay the input tables through the streaming jobs, including a stop and restart, and return the output tables."""

from pyspark.sql import DataFrame, SparkSession

from sortdesk.plans.prediction import Predictor
from sortdesk.queries.tables import PRODUCTION_MODEL, Tables
from sortdesk.schema import MESSAGE_SCHEMA, RUN_PREDICTION_SCHEMA
from sortdesk.session import scratch_folder
from sortdesk.streaming.ingest import ExportIngest
from sortdesk.streaming.metrics import RunningMetrics
from sortdesk.streaming.replay import replay_files, replay_rows
from sortdesk.streaming.tickets import (
    BoardWorkload,
    CurrentPredictions,
    PredictionLog,
    TicketStream,
)


def _replay_new_tickets(tables: Tables, job_cls: type[TicketStream]) -> DataFrame:
    desk = tables.new_desk(with_saved_models=True)
    predictor = Predictor.load(desk, PRODUCTION_MODEL).with_contacts_of(
        tables.read("tickets")
    )
    job = job_cls(tables.spark, predictor, desk.path("stream"))
    replay_rows(
        tables.read("new_tickets"), MESSAGE_SCHEMA, desk.path("inbox"), job.start
    )
    return job.table.read()


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per delivery of a new ticket, using the contact names from the labelled tickets."""
    return _replay_new_tickets(Tables(spark, data_dir), PredictionLog)


def stream_board_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of deduplicated new messages by predicted board and severity."""
    return _replay_new_tickets(Tables(spark, data_dir), BoardWorkload)


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert predictions by ticket number, keeping the prediction for the latest message."""
    return _replay_new_tickets(Tables(spark, data_dir), CurrentPredictions)


def stream_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics for each past run, updated incrementally as its predictions arrive."""
    tables = Tables(spark, data_dir)
    work_dir = scratch_folder(spark, "running-metrics")
    job = RunningMetrics(tables.read("tickets"), work_dir)
    replay_rows(
        tables.read("past_predictions"),
        RUN_PREDICTION_SCHEMA,
        f"{work_dir}/inbox",
        job.start,
    )
    return job.table.read()


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tickets from all valid export files as they arrive in a watched directory."""
    work_dir = scratch_folder(spark, "ingest")
    job = ExportIngest(spark, f"{work_dir}/inbox", work_dir)
    files_df = Tables(spark, data_dir).read("ticket_files")
    replay_files(files_df, f"{work_dir}/inbox", job.catch_up)
    return job.table.read()
