"""Streaming jobs that score incoming tickets.

Each job takes a stream with :data:`sortdesk.schema.MESSAGE_SCHEMA` and a predictor with a fixed name
list, and stores its output tables and checkpoint under one directory. Messages can arrive
arbitrarily late, so the jobs use no watermarks and never drop late data.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sortdesk.functions.expressions import utc_date
from sortdesk.plans.prediction import Predictor
from sortdesk.session import cached
from sortdesk.sources.outputs import (
    BatchTable,
    KeyedTable,
    VersionedTable,
    get_latest_per_key,
)
from sortdesk.streaming import runner


class TicketStream(ABC):
    """Base class for streaming scoring jobs that write to :attr:`table`."""

    table: BatchTable | KeyedTable | VersionedTable

    def __init__(self, predictor: Predictor, output_dir: str) -> None:
        if predictor.names is None:
            raise ValueError(
                "fix the predictor's name list, or predictions would depend on batch boundaries"
            )
        self._predict = predictor
        self._progress = f"{output_dir}/progress"

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query; see :func:`sortdesk.streaming.runner.start`."""
        return runner.start(
            messages, self.store_batch, self._progress, trigger_interval
        )

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch to the output tables. Must be idempotent for a given ``batch_id``."""


class PredictionLog(TicketStream):
    """Append one prediction per message to :attr:`table`, including redelivered messages."""

    def __init__(
        self, spark: SparkSession, predictor: Predictor, output_dir: str
    ) -> None:
        super().__init__(predictor, output_dir)
        self.table = BatchTable(spark, f"{output_dir}/predictions")

    def store_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.append(self._predict(batch_df, "message_id", "ticketnbr"), batch_id)


class CurrentPredictions(TicketStream):
    """Upsert the prediction for each ticket's latest message into :attr:`table`.

    Messages with a null or zero ticket number are appended to :attr:`unnumbered`.
    """

    _NEWEST_BY = ("received_at", "message_id")

    def __init__(
        self, spark: SparkSession, predictor: Predictor, output_dir: str
    ) -> None:
        super().__init__(predictor, output_dir)
        self.table = KeyedTable(
            spark, f"{output_dir}/current", "ticketnbr", self._NEWEST_BY
        )
        self.unnumbered = BatchTable(spark, f"{output_dir}/unnumbered")

    def store_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        self.unnumbered.append(
            batch_df.where("ticketnbr IS NULL OR ticketnbr = 0"), batch_id
        )
        latest_df = get_latest_per_key(
            batch_df.where("ticketnbr != 0"), "ticketnbr", self._NEWEST_BY
        )
        self.table.merge(
            self._predict(latest_df, "ticketnbr", "message_id", "received_at")
        )


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``message_id`` before the shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so a heavily redelivered message would skew one task.
    """
    for batch in batches:
        yield batch.take(
            np.unique(batch["message_id"].to_numpy(), return_index=True)[1]
        )


class BoardWorkload(TicketStream):
    """Maintain daily message counts by predicted board and severity in :attr:`table`.

    The state store retains every ``message_id``, so redelivered messages are neither scored nor counted.
    """

    _KEYS = ("day", "board_predicted", "severity_predicted")

    def __init__(
        self, spark: SparkSession, predictor: Predictor, output_dir: str
    ) -> None:
        super().__init__(predictor, output_dir)
        self.table = VersionedTable(spark, f"{output_dir}/counts")

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        locally_deduped_df = messages.mapInArrow(_deduplicate_map_side, messages.schema)
        return super().start(
            locally_deduped_df.dropDuplicates(["message_id"]), trigger_interval
        )

    def store_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            # State is committed only if the batch is fully consumed. A replay skips the write, so force a full read.
            batch_df.count()
            scored_df = self._predict(
                batch_df.withColumn("day", utc_date(F.col("date_entered"))), "day"
            )
            counts_df = scored_df.selectExpr(
                *self._KEYS, "1L AS n", "bigint(impact_predicted = 2) AS n_high_impact"
            )
            if self.table.exists():
                counts_df = counts_df.unionByName(self.table.read())
            totals_df = counts_df.groupBy(*self._KEYS).agg(
                *(F.sum(name).alias(name) for name in ("n", "n_high_impact"))
            )
            self.table.replace(totals_df, batch_id)
