"""Watch a folder for export files and ingest each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sortdesk.session import cached, default_settings
from sortdesk.sources import storage
from sortdesk.sources.exports import FAULTY_RECORDS, REJECTED_FILES, ParsedExports
from sortdesk.sources.listing import list_files, with_file_name
from sortdesk.sources.outputs import BatchTable
from sortdesk.streaming import runner

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class ExportIngest:
    """Appends tickets from incoming files to :attr:`table`, invalid files to :attr:`rejected`, and the
    record numbers of malformed records to :attr:`faults`.

    Files must appear atomically in the inbox or one of its subfolders, for example by being written
    under a dot-prefixed name and then renamed.
    """

    def __init__(self, spark: SparkSession, inbox: str, output_dir: str) -> None:
        self._spark = spark
        self._inbox = storage.qualify_path(spark, inbox)
        self._progress = f"{output_dir}/progress"
        self.table = BatchTable(spark, f"{output_dir}/tickets")
        self.rejected = BatchTable(spark, f"{output_dir}/{REJECTED_FILES}")
        self.faults = BatchTable(spark, f"{output_dir}/{FAULTY_RECORDS}")

    def start(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int = runner.FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the streaming query. The stream carries only file metadata; tasks read the content.

        Spark's file sources skip empty files, so those are checked for separately, once per start.
        """
        self._reject_empty_files()
        files_df = runner.read_file_stream(
            self._spark, self._inbox, "binaryFile", _FILE_SCHEMA, files_per_batch
        )
        return runner.start(
            with_file_name(files_df, self._inbox),
            self.store_batch,
            self._progress,
            trigger_interval,
        )

    def catch_up(self, files_per_batch: int = runner.FILES_PER_BATCH) -> None:
        """Ingest all available files and return. All output tables exist afterwards, even if empty."""
        # Cap listing parallelism; otherwise Spark launches one task per file just to look up its size.
        parallelism = str(self._spark.sparkContext.defaultParallelism)
        with default_settings(
            self._spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            self.start(files_per_batch=files_per_batch).awaitTermination()
        if not self.table.exists():
            self.store_batch(self._empty_files().limit(0), "nothing")

    def store_batch(self, files_df: DataFrame, label: str) -> None:
        """Ingest a batch of files, unless a batch with this label has already been written."""
        exports = ParsedExports.of(files_df)
        self.table.append(exports.tickets(), label)
        self.rejected.append(exports.rejected(), label)
        self.faults.append(exports.faults(), label)

    def _empty_files(self) -> DataFrame:
        return list_files(self._spark, self._inbox).where("length = 0")

    def _reject_empty_files(self) -> None:
        empty_files_df = self._empty_files()
        if self.rejected.exists():
            empty_files_df = empty_files_df.join(
                self.rejected.read(), "file_name", "left_anti"
            )
        with cached(empty_files_df):
            if not empty_files_df.isEmpty():
                self.rejected.append(ParsedExports.of(empty_files_df).rejected())
