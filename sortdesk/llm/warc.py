"""A deterministic sharded WARC writer and the matching reader.

An archive is a folder of ``pages-<shard>-<serial>.warc.gz`` files and a ``manifest`` table. A task writes
each file under a hidden temporary name and renames it on completion. Retries are idempotent: they write
the same bytes under the same names. The manifest is committed last, and readers use only the files it lists.
"""

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.llm.support.batches import map_tuples
from sortdesk.llm.support.joins import HotKeys
from sortdesk.llm.support.ranges import KeyRanges
from sortdesk.llm.support.text import null_to_empty
from sortdesk.llm.warc_format import (
    RECORD_SCHEMA,
    ArchiveError,
    build_warcinfo_record,
    build_page_record,
    read_records,
)
from sortdesk.schema import InputError
from sortdesk.session import checkpoint
from sortdesk.sources.storage import (
    describe,
    resolve_filesystem,
    make_folder,
    open_file,
    qualify_path,
)

MANIFEST_SCHEMA = "file_name string, records bigint, bytes bigint, sha256 string"
_SORT_KEY = ["url", "page_id"]


class _ShardEntry(NamedTuple):
    """A page with its payload, or a revisit marker that references the original. Markers sort before their page."""

    shard: int
    url: str | None
    page_id: int | None
    content: bytes
    payload: bytes | None
    original_id: int | None
    original_url: str | None


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages sorted by URL and id, range-partitioned into at least ``min_shards`` shards of about ``shard_bytes``.

    A shard rolls over to a new file before exceeding ``file_bytes`` compressed, unless a single record is larger.
    Payloads of ``revisit_from_bytes`` or more are deduplicated: only the copy with the largest ``page_id`` is
    stored, and the others become revisit records. All records are dated ``captured_at``.
    """

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    file_bytes: int = 256 << 20
    shard_bytes: int = 1 << 30
    min_shards: int = 24
    revisit_from_bytes: int = 1000

    def write(self, pages: DataFrame, folder: str) -> DataFrame:
        """Write all rows of ``page_id``, ``url`` and ``html`` to a new archive in ``folder`` and return the manifest.

        The same rows produce byte-identical files regardless of input partitioning. The html is shuffled once
        and stored in full; null becomes an empty payload. A null id, and a null or empty URL, read back as null.
        A duplicate row gets its own record, which is a revisit of the first occurrence if it is large enough.
        Other columns are ignored. Invalid UTF-8 is preserved in payloads and replaced with U+FFFD in URLs.
        Empty input produces an archive with no WARC files. The folder must not already contain an archive.
        """
        spark, folder = pages.sparkSession, qualify_path(pages.sparkSession, folder)
        if _is_committed(folder):
            raise InputError(f"{folder} holds an archive already")
        payload = null_to_empty("html").cast("binary")
        content_hash = F.unhex(F.sha2(payload, 256)).alias("content")
        url = F.make_valid_utf8("url").alias("url")
        hashed_pages = pages.select(
            url, F.col("page_id").cast("bigint"), content_hash, payload.alias("payload")
        )
        metadata = checkpoint(
            hashed_pages.select(
                *_SORT_KEY, "content", F.length("payload").alias("bytes")
            )
        )
        row_count, total_bytes = metadata.agg(
            F.count("*"), F.zeroifnull(F.sum("bytes"))
        ).first()
        target_shards = max(self.min_shards, math.ceil(total_bytes / self.shard_bytes))
        shard_ranges = KeyRanges.sample(
            metadata.select(_SORT_KEY), row_count, target_shards
        )
        entries = hashed_pages.unionByName(
            self._revisit_notes(metadata), allowMissingColumns=True
        )
        sharded = entries.withColumn("shard", shard_ranges.number()).repartitionById(
            len(shard_ranges), "shard"
        )
        ordered = sharded.sortWithinPartitions(
            *_SORT_KEY, "content", F.isnotnull("payload")
        ).select(*_ShardEntry._fields)
        make_folder(folder)
        manifest = map_tuples(
            ordered,
            lambda rows: self._write_shards(map(_ShardEntry._make, rows), folder),
            MANIFEST_SCHEMA,
        )
        manifest.write.json(f"{folder}/manifest", mode="append")
        return read_manifest(spark, folder)

    def _revisit_notes(self, metadata: DataFrame) -> DataFrame:
        """Return revisit markers for duplicate payloads, compared by SHA-256 because SHA-1 collisions can be crafted."""
        page_key = F.struct("page_id", "url")
        candidates = metadata.where(F.col("bytes") >= self.revisit_from_bytes)
        groups = candidates.groupBy("content").agg(
            F.max(page_key).alias("original"), F.count("*").alias("n")
        )
        duplicate_groups = checkpoint(groups.where("n > 1"))
        duplicates = HotKeys.from_counts(duplicate_groups, "content", "n").join(
            candidates, duplicate_groups, "page_id"
        )
        original_cols = F.col("original.page_id").alias("original_id"), F.col(
            "original.url"
        ).alias("original_url")
        return duplicates.where(page_key != F.col("original")).select(
            *_SORT_KEY, "content", *original_cols
        )

    @property
    def _date(self) -> str:
        return self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def _write_shards(
        self, entries: Iterator[_ShardEntry], folder: str
    ) -> Iterator[tuple]:
        for shard, shard_entries in groupby(entries, lambda entry: entry.shard):
            records = self._records(shard_entries)
            file_index = 0
            record = next(records, None)
            while record:
                name = f"pages-{shard:05}-{file_index:04}.warc.gz"
                manifest_row, record = self._write_file(folder, name, record, records)
                file_index += 1
                yield manifest_row

    def _records(self, entries: Iterable[_ShardEntry]) -> Iterator[bytes]:
        date = self._date
        for (page_key, _), page_entries in groupby(
            entries, lambda entry: ((entry.page_id, entry.url), entry.content)
        ):
            original_key, occurrence = None, 0
            for entry in page_entries:
                if entry.payload is None:
                    original_key = entry.original_id, entry.original_url
                    continue
                yield build_page_record(
                    page_key, entry.payload, date, occurrence, original_key
                )
                occurrence += 1
                if len(entry.payload) >= self.revisit_from_bytes:
                    original_key = original_key or page_key

    def _write_file(
        self, folder: str, name: str, record: bytes, remaining: Iterator[bytes]
    ) -> tuple[tuple, bytes | None]:
        """Write ``record`` and as many of ``remaining`` as fit. Return the manifest row and the next unwritten record."""
        filesystem, path = resolve_filesystem(folder)
        temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.tmp"
        warcinfo = build_warcinfo_record(name, self._date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            file.write(warcinfo)
            while record and (count == 0 or size + len(record) <= self.file_bytes):
                file.write(record)
                checksum.update(record)
                size, count, record = (
                    size + len(record),
                    count + 1,
                    next(remaining, None),
                )
        filesystem.move(temp_path, f"{path}/{name}")
        return (name, count, size, checksum.hexdigest()), record


def _is_committed(folder: str) -> bool:
    return describe(f"{folder}/manifest/_SUCCESS") is not None


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file of a committed archive: ``file_name``, ``records``, ``bytes`` and ``sha256``."""
    if not _is_committed(qualify_path(spark, folder)):
        raise InputError(f"{folder} holds no committed archive")
    # Deduplicate, since rerunning an interrupted write may list a file twice.
    return spark.read.json(f"{folder}/manifest", MANIFEST_SCHEMA).distinct()


def read_archive(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Read an archive's responses and revisits, with the fields of :class:`~sortdesk.llm.warc_format.Record`.

    Files are streamed in parallel and every digest is verified; corruption raises an ``ArchiveError``. With
    ``payloads=False``, payloads are still verified but not returned.
    """
    folder = qualify_path(spark, folder)

    def read_files(manifest_rows: Iterator[tuple]) -> Iterator[tuple]:
        for name, _, size, _ in manifest_rows:
            with open_file(f"{folder}/{name}") as file, gzip.GzipFile(
                fileobj=file, mode="rb"
            ) as stream:
                if file.size() != size:
                    raise ArchiveError(
                        f"{name} has {file.size()} bytes, not the {size} in the manifest"
                    )
                for record in read_records(stream):
                    yield record if payloads else record._replace(payload=None)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Go through an RDD to drop size statistics, or Spark would size the records like the manifest and broadcast them.
    manifest = spark.createDataFrame(read_manifest(spark, folder).rdd, MANIFEST_SCHEMA)
    records = map_tuples(
        manifest.repartition(num_partitions), read_files, RECORD_SCHEMA
    )
    return records if payloads else records.drop("payload")


def list_archive(spark: SparkSession, folder: str) -> DataFrame:
    """List an archive's records without payloads, adding ``refers_to``: the ``page_id`` of a revisit's original."""
    records = checkpoint(read_archive(spark, folder, payloads=False))
    revisits = records.where("refers_to_record IS NOT NULL")
    responses = records.where("refers_to_record IS NULL")
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
    )
    resolved = HotKeys.count(revisits, "refers_to_record").join(
        revisits, originals, "record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
