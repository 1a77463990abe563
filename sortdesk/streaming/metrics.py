"""Incrementally update each run's metrics from a stream of predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sortdesk.functions.labels import raw_label
from sortdesk.operators import metrics
from sortdesk.schema import TARGETS
from sortdesk.session import checkpoint_partitioned_by
from sortdesk.sources.outputs import VersionedTable
from sortdesk.streaming import runner


class RunningMetrics:
    """Maintain cumulative metrics per run, subset and target in :attr:`table`.

    The streaming state holds only the nine confusion matrix counts per group, so it does not grow
    with the input. Ticket labels are checkpointed and partitioned by the join key once, up front.
    """

    def __init__(self, tickets: DataFrame, output_dir: str) -> None:
        self._labels = checkpoint_partitioned_by(
            tickets.select("row_id", *map(raw_label, TARGETS)), "row_id"
        )
        self._progress = f"{output_dir}/progress"
        self.table = VersionedTable(tickets.sparkSession, f"{output_dir}/metrics")

    def start(
        self, predictions: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream with :data:`sortdesk.schema.RUN_PREDICTION_SCHEMA`."""
        labeled_df = metrics.attach_labels(predictions, self._labels, how="inner")
        metrics_df = metrics.summary_metrics(
            metrics.count_confusions_by_target(labeled_df, "model_name", "subset"),
            "model_name",
            "subset",
        )
        # In complete mode each micro-batch holds the full result, so the overwrite is idempotent.
        return runner.start(
            metrics_df,
            lambda batch_df, _: self.table.replace(batch_df),
            self._progress,
            trigger_interval,
            "complete",
        )
