"""Incremental exact deduplication against all previously indexed texts, using only built-in Spark functions."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.llm.support.joins import HotKeys, broadcast_if_small
from sortdesk.llm.support.text import null_to_empty, replace_whitespace
from sortdesk.schema import InputError
from sortdesk.session import checkpoint
from sortdesk.sources.storage import (
    draft_folder,
    list_folder,
    make_folder,
    qualify_path,
    rename_folder,
)

_GENERATION_PATTERN = re.compile(r"buckets-(\d+)(?:-compacted-(\d+))?")


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(replace_whitespace(text_col, ""), 256))


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``digest`` (SHA-256 of ``text`` with whitespace removed) and ``length`` (in code points).

    Null text is treated as empty. This is the only step that reads the text, so its result is checkpointed.
    """
    digest = _digest("text")
    length = F.length(null_to_empty("text"))
    return checkpoint(
        documents.select(
            F.col("doc_id").cast("bigint"),
            digest.alias("digest"),
            length.alias("length"),
        )
    )


class DigestIndex:
    """A persistent index mapping the ``digest`` of each text to the ``keep_id`` of its canonical document.

    The table is bucketed and sorted by digest, so a batch can be sort-merge joined without shuffling the index.
    ``num_buckets`` is fixed at creation: allow one bucket per ten million expected texts. All state is stored
    in the folder, so any later session can open the index. Concurrent writers are not supported.

    Each batch adds one file per bucket. The index is compacted when it exceeds ``files_per_bucket``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        num_buckets: int | None = None,
        files_per_bucket: int = 16,
    ) -> None:
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._files_per_bucket = files_per_bucket
        if not self._generations():
            make_folder(
                f"{self._folder}/buckets-{num_buckets or spark.conf.get('spark.sql.shuffle.partitions')}"
            )
        self.buckets = int(
            _GENERATION_PATTERN.fullmatch(self._generations()[-1].rpartition("/")[2])[1]
        )
        if num_buckets not in (None, self.buckets):
            raise InputError(
                f"the index in {folder} has {self.buckets} buckets, not {num_buckets}"
            )

    def entries(self) -> DataFrame:
        """Return the current index entries."""
        with self._as_table(self._generations()[-1]) as table:
            return self._spark.table(table)

    def unseen(self, fingerprints: DataFrame) -> DataFrame:
        """Return the entries that :meth:`add` would append, given the output of :func:`compute_fingerprints`."""
        sort_key = F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id")
        # Without the checkpoint, Spark may join before aggregating and send all duplicates of a text to one task.
        deduped = checkpoint(
            fingerprints.groupBy("digest").agg(
                F.min(sort_key)["doc_id"].alias("keep_id")
            )
        )
        return deduped.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "left_anti"
        )

    def add(self, fingerprints: DataFrame) -> None:
        """Append the digests that are not yet in the index.

        A text from an earlier batch keeps its canonical document. Within a batch, the longest original text is
        chosen, with ties broken by the smallest ``doc_id`` (nulls last). The operation is idempotent: replaying
        a batch, whether it succeeded or failed, appends only the missing entries.
        """
        self._write(self.unseen(fingerprints), self._generations()[-1])
        if (
            len(list_folder(self._generations()[-1]))
            > self._files_per_bucket * self.buckets
        ):
            self.compact()

    def compact(self) -> None:
        """Merge each bucket's files into one and commit the result atomically as a new generation."""
        version = int(
            _GENERATION_PATTERN.fullmatch(self._generations()[-1].rpartition("/")[2])[2]
            or 0
        )
        with draft_folder(self._spark, self._folder) as staging:
            # Grouping by the bucket key makes Spark read one bucket per task, without a shuffle.
            self._write(self.entries().groupBy("digest").agg(F.min("keep_id")), staging)
            rename_folder(
                self._spark,
                staging,
                f"{self._folder}/buckets-{self.buckets}-compacted-{version + 1:06}",
            )

    def superseded(self) -> list[str]:
        """Return the paths of generations replaced by compaction, which a retention job may delete."""
        return self._generations()[:-1]

    def resolve(self, fingerprints: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each already indexed row.

        ``group_size`` is the number of input rows with the same text. ``kept`` is true when ``doc_id`` equals
        ``keep_id``, so duplicate rows with the same ID get the same result. Empty input produces empty output.
        """
        group_sizes = fingerprints.groupBy("digest").agg(
            F.count("*").alias("group_size")
        )
        groups = checkpoint(
            group_sizes.join(self.entries().hint("merge"), "digest", "left")
        )
        joined = HotKeys.from_counts(groups, "digest", "group_size").join(
            fingerprints, groups, "doc_id"
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return joined.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Index a batch and return its canonical rows, one per text, preserving all columns regardless of name.

        Null text is treated as blank. Results are joined back to the input by ID. The few rows with a null or
        duplicate ID are disambiguated by their text instead.
        """
        fingerprints = compute_fingerprints(documents)
        self.add(fingerprints)
        grouped_by_id = self.resolve(fingerprints).groupBy(F.col("doc_id").alias("id"))
        agg_exprs = F.count("*").alias("rows"), F.bool_or("kept").alias("kept")
        flagged = checkpoint(
            grouped_by_id.agg(*agg_exprs).where("rows > 1 OR NOT kept")
        )
        rows = documents.select(F.struct("*").alias("row"))
        same_id = F.col("row.doc_id").eqNullSafe(F.col("id"))
        unambiguous = rows.join(
            broadcast_if_small(flagged), same_id, "left_anti"
        ).select("row.*")
        if flagged.where("kept").isEmpty():
            return unambiguous
        ambiguous = rows.join(
            broadcast_if_small(flagged.where("kept")), same_id
        ).withColumn("digest", _digest("row.text"))
        candidates = ambiguous.join(self.entries(), "digest").where(
            F.col("id").eqNullSafe(F.col("keep_id"))
        )
        longest_row = F.max_by(
            "row", F.struct(F.length(null_to_empty("row.text")), "row.text")
        )
        return unambiguous.union(
            candidates.groupBy("digest").agg(longest_row.alias("row")).select("row.*")
        )

    def _generations(self) -> list[str]:
        return [
            entry.path
            for entry in list_folder(self._folder)
            if _GENERATION_PATTERN.fullmatch(entry.name)
        ]

    def _write(self, entries: DataFrame, location: str) -> None:
        with self._as_table(location) as table:
            entries.write.insertInto(table)

    @contextmanager
    def _as_table(self, location: str) -> Iterator[str]:
        """Temporarily register ``location`` as a table, since Spark reads bucketing metadata only from its catalog.

        The table is external, so dropping it does not delete the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")
