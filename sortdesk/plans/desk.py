"""Help desk configuration and storage locations shared by all jobs."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sortdesk.models.encoder import Encoder
from sortdesk.operators.cleaning import Cleaner
from sortdesk.sources.exports import write_error_reports
from sortdesk.sources.history import RunPredictions
from sortdesk.sources.model_store import ModelStore
from sortdesk.sources.tickets import TicketSource, load_tickets
from sortdesk.sources.outputs import VersionedTable


@dataclass(frozen=True)
class Desk:
    """Job context for a help desk: its cleaning rules, text encoder and shared output folder.

    If ``encoder`` is ``None``, the desk can still use bundles that reference their transformer files.
    """

    spark: SparkSession
    cleaner: Cleaner
    encoder: Encoder | None
    folder: str

    def with_rules(self, *, corrected: bool) -> Self:
        """Return this desk configured with either the corrected or the standard cleaning rules."""
        if corrected == self.cleaner.corrected:
            return self
        return replace(self, cleaner=replace(self.cleaner, corrected=corrected))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("models"))

    @property
    def run_predictions(self) -> RunPredictions:
        return RunPredictions(self.spark, self.path("run_predictions"))

    @property
    def dashboard_results(self) -> RunPredictions:
        return RunPredictions(self.spark, self.path("dashboard_results"))

    def load(self, source: TicketSource, *, for_training: bool) -> DataFrame:
        """Load tickets and write any errors found in the exports to ``rejected_files`` and ``faulty_records``."""
        tickets, errors = load_tickets(self.spark, source, for_training=for_training)
        write_error_reports(errors, self.folder)
        return tickets
