"""Incrementally maintain a table of cleaned tickets.

A new contact name can cause blocks in earlier tickets to be reclassified as signatures. To avoid
a full refresh, each ticket is stored with hashes of its block heads (the opening text of each
block), and only tickets with a head that matches a new name are reprocessed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.operators.cleaning import Cleaner
from sortdesk.operators.names import NameList, head_hashes
from sortdesk.session import checkpoint, limit_partition_size
from sortdesk.sources.outputs import BatchTable, KeyedTable


class CleanTicketTable:
    """Table of all tickets loaded so far, cleaned using the contact names from every batch."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner) -> None:
        self._cleaner = cleaner
        self._tickets = KeyedTable(spark, f"{folder}/tickets", "row_id")
        self._names = BatchTable(spark, f"{folder}/names")

    def read(self) -> DataFrame:
        """Return the input columns, ``combined_text`` and a ``revised`` flag for text changed by a later batch."""
        revised = F.sha2("combined_text", 256) != F.col("first_digest")
        return (
            self._tickets.read()
            .withColumn("revised", revised)
            .drop("head_hashes", "first_digest")
        )

    def apply(self, batch: DataFrame, batch_name: str) -> None:
        """Upsert a batch by ``row_id``. Idempotent: a fully or partially applied batch is safe to replay.

        The name list is committed last, so an interrupted batch is reprocessed with its names still treated as new.
        """
        if self._names.has(batch_name):
            return
        new_names = self._cleaner.contact_names(batch)
        if self._names.exists():
            known_names = self._names.read()
            new_names = checkpoint(new_names.join(known_names, "name", "left_anti"))
            names = NameList(known_names.unionByName(new_names))
        else:
            names = None

        pending = batch.withColumn("first_digest", F.lit(None).cast("string"))
        if self._tickets.exists():
            pending = pending.unionByName(
                self._affected_by(new_names).join(
                    batch.select("row_id"), "row_id", "left_anti"
                )
            )
        # A batch covering one period of a larger table sits in only a few files, which would limit parallelism.
        cleaned = self._cleaner.with_text(
            limit_partition_size(pending), names, keep_raw=True, keep_heads=True
        )
        metadata_columns = {
            "head_hashes": head_hashes(F.col("heads")),
            "first_digest": F.coalesce("first_digest", F.sha2("combined_text", 256)),
        }
        self._tickets.merge(cleaned.withColumns(metadata_columns).drop("heads"))
        self._names.append(new_names, label=batch_name)

    def _affected_by(self, new_names: DataFrame) -> DataFrame:
        """Return stored tickets with a block that starts with one of ``new_names``. The lookup scans no text columns."""
        heads = self._tickets.all_versions().select(
            "row_id", F.explode("head_hashes").alias("head")
        )
        matches = heads.join(
            new_names.select(F.xxhash64("name").alias("head")), "head", "left_semi"
        )
        return checkpoint(
            self._tickets.read(matches).drop("combined_text", "head_hashes")
        )
