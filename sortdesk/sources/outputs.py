"""Parquet tables that are appended to or updated atomically, one folder at a time.

Spark's overwrite mode deletes before it writes, and its append mode duplicates a replayed batch. Here
Spark writes to a hidden staging folder, which is then renamed atomically. There is no transaction log:
the folder listing defines the table. If two writers commit to the same name, the second fails.
"""

import json
import math
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortdesk.schema import InputError
from sortdesk.sources import storage

MERGED_FILE_BYTES = 128 << 20

# Cannot collide with a batch label, because a plus sign in a label is URL-encoded.
_MERGED_PREFIX = "batch=merged+"
_METADATA_FILE = "_contents.json"


def _write_atomically(
    rows: DataFrame,
    folder: str,
    name: str,
    sidecar_files: Mapping[str, bytes] | None = None,
) -> None:
    with storage.draft_folder(rows.sparkSession, folder) as staging_dir:
        rows.write.parquet(staging_dir)
        for sidecar in (sidecar_files or {}).items():
            storage.write_bytes(staging_dir, *sidecar)
        storage.rename_folder(rows.sparkSession, staging_dir, f"{folder}/{name}")


def _label_marker_name(label: str) -> str:
    return f"_label-{quote(label, safe='')}"


def _list_partition_dirs(folder: str, partition_column: str) -> list[str]:
    return [
        entry.path
        for entry in storage.list_folder(folder)
        if entry.name.startswith(f"{partition_column}=")
    ]


class _BatchMetadata(NamedTuple):
    """A folder's compaction level, the original batches it contains, and the folders it replaces."""

    level: int
    batches: Sequence[str]
    replaces: Sequence[str] = ()


class BatchTable:
    """An append-only table with one ``batch=<label>`` folder per write.

    Once ``fan_in`` folders share a compaction level, they are merged into one folder that records their labels.
    Both the folder count and the number of rewrites per row therefore grow logarithmically with the number of
    batches. Any Parquet reader can read the table, except between committing a merged folder and moving its
    inputs to backup; :meth:`read` is correct even then.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fan_in: int | None = 16
    ) -> None:
        if fan_in is not None and fan_in < 2:
            raise InputError("a merge takes at least two folders")
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self._fan_in = fan_in
        self._merged: dict[str, _BatchMetadata] = {}

    def exists(self) -> bool:
        return storage.has_glob_match(self.spark, self.folder, "batch=*")

    def has(self, label: str) -> bool:
        """Return whether a batch with this label has been written."""
        return any(
            f"batch={quote(label, safe='')}" in metadata.batches
            for metadata in self._folders().values()
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append ``rows`` unless ``label`` has already been written, which makes replays idempotent."""
        label = label or uuid.uuid4().hex
        if not self.has(label):
            _write_atomically(rows, self.folder, f"batch={quote(label, safe='')}")
        if self._fan_in:
            self._compact()

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later batches do not affect it, but it must be re-read after compaction."""
        if not (active_dirs := self._current()):
            raise InputError(f"nothing has been written to {self.folder}")
        return self._read(list(active_dirs))

    def superseded(self) -> list[str]:
        """Return the folders replaced by compaction, which a retention job may delete."""
        return storage.superseded(self.folder)

    def _read(self, names: Sequence[str]) -> DataFrame:
        paths = (storage.literally(f"{self.folder}/{name}") for name in names)
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)

    def _folders(self) -> dict[str, _BatchMetadata]:
        """Return the metadata of each batch folder. Merged folders are immutable, so their metadata is cached."""

        def read_metadata(name: str) -> _BatchMetadata:
            return _BatchMetadata(
                **json.loads(
                    storage.read_bytes(f"{self.folder}/{name}/{_METADATA_FILE}")
                )
            )

        names = [
            path.rpartition("/")[2]
            for path in _list_partition_dirs(self.folder, "batch")
        ]
        self._merged = {
            name: self._merged.get(name) or read_metadata(name)
            for name in names
            if name.startswith(_MERGED_PREFIX)
        }
        return {name: _BatchMetadata(0, [name]) for name in names} | self._merged

    def _current(self) -> dict[str, _BatchMetadata]:
        all_dirs = self._folders()
        replaced = {
            name for metadata in all_dirs.values() for name in metadata.replaces
        }
        return {
            name: metadata
            for name, metadata in all_dirs.items()
            if name not in replaced
        }

    def _compact(self) -> None:
        """Merge full levels. Each iteration first cleans up after the previous merge, even an interrupted one."""
        while True:
            all_dirs, active_dirs = self._folders(), self._current()
            for name in sorted(all_dirs.keys() - active_dirs.keys()):
                storage.move_to_backup(self.spark, self.folder, name)
            levels = [metadata.level for metadata in active_dirs.values()]
            fullest_level = max(levels, key=levels.count)
            if levels.count(fullest_level) < self._fan_in:
                return
            self._merge(
                {
                    name: metadata
                    for name, metadata in active_dirs.items()
                    if metadata.level == fullest_level
                },
                fullest_level + 1,
            )

    def _merge(self, inputs: dict[str, _BatchMetadata], level: int) -> None:
        merge_id = (
            max(
                (int(name.removeprefix(_MERGED_PREFIX)) for name in self._merged),
                default=0,
            )
            + 1
        )
        total_bytes = sum(
            file.size
            for name in inputs
            for file in storage.list_folder(f"{self.folder}/{name}")
        )
        merged_df = self._read(list(inputs)).coalesce(
            math.ceil(total_bytes / MERGED_FILE_BYTES)
        )
        metadata = _BatchMetadata(
            level,
            [batch for source in inputs.values() for batch in source.batches],
            list(inputs),
        )
        _write_atomically(
            merged_df,
            self.folder,
            f"{_MERGED_PREFIX}{merge_id:010}",
            {_METADATA_FILE: json.dumps(metadata._asdict()).encode()},
        )


class VersionedTable:
    """A table that is fully overwritten on each write. The highest ``version=<number>`` folder is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)

    def version(self) -> int:
        """Return the current version number, or 0 if nothing has been written."""
        return max(
            (
                int(path.rpartition("=")[2])
                for path in _list_partition_dirs(self.folder, "version")
            ),
            default=0,
        )

    def exists(self) -> bool:
        return storage.has_glob_match(
            self.spark, self.folder, "version=" + "[0-9]" * 10
        )

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Write ``rows`` as a new version, unless the current version was written with the same ``label``."""
        current_version = self.version()
        if label is None or not storage.describe(
            f"{self.folder}/version={current_version:010}/{_label_marker_name(label)}"
        ):
            _write_atomically(
                rows,
                self.folder,
                f"version={current_version + 1:010}",
                None if label is None else {_label_marker_name(label): b""},
            )

    def read(self) -> DataFrame:
        """Read the current version. Later versions do not affect the result."""
        if not (current_version := self.version()):
            raise InputError(f"nothing has been written to {self.folder}")
        return self.spark.read.parquet(
            storage.literally(f"{self.folder}/version={current_version:010}")
        )

    def superseded(self) -> list[str]:
        """Return the folders of earlier versions, which a retention job may delete."""
        return _list_partition_dirs(self.folder, "version")[:-1]


class KeyedTable:
    """A merge-on-read table with one row per ``key``: the latest by ``order_by``, with ties going to the last merge.

    A merge only appends its changes, so its cost scales with the batch size; reads deduplicate by key.
    Every ``compact_every`` merges, the table is compacted into a new base that later changes apply to.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        order_by: Sequence[str] = (),
        compact_every: int = 100,
    ) -> None:
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self._key = key
        self._newest_by = [*order_by, "_merge"]
        self._compact_every = compact_every
        self._base = VersionedTable(spark, f"{self.folder}/base")

    def exists(self) -> bool:
        return self._base.exists() or self._changes().exists()

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df``, which must have one row per key. Repeating the merge is idempotent."""
        changes_dir = self._changes().folder
        merge_id = len(_list_partition_dirs(changes_dir, "batch")) + 1
        _write_atomically(
            changes_df.withColumn("_merge", F.lit(merge_id)),
            changes_dir,
            f"batch={merge_id}",
        )
        if changes_dir != self._changes().folder:
            raise storage.ConcurrentWriteError(
                f"another writer compacted {self.folder} during this merge"
            )
        if merge_id >= self._compact_every:
            self._base.replace(self.read().withColumn("_merge", F.lit(0)))

    def all_versions(self) -> DataFrame:
        """Return every stored row, including superseded ones. This does not require a shuffle."""
        dfs = [
            table.read() for table in (self._base, self._changes()) if table.exists()
        ]
        if not dfs:
            raise InputError(f"nothing has been written to {self.folder}")
        return dfs[0].unionByName(dfs[1]) if len(dfs) == 2 else dfs[0]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally only for the keys in ``keys_df``. Unused columns are pruned."""
        versions_df = self.all_versions()
        filtered_df = (
            versions_df
            if keys_df is None
            else versions_df.join(keys_df, self._key, "left_semi")
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(self._key).orderBy(*map(F.desc, self._newest_by))
        )
        value_columns = [
            column
            for column in versions_df.columns
            if column not in (self._key, "_merge")
        ]
        return (
            filtered_df.withColumn("_age", recency_rank)
            .where("_age = 1")
            .select(self._key, *value_columns)
        )

    def superseded(self) -> list[str]:
        """Return the folders made obsolete by compaction, which a retention job may delete."""
        changes_dir = self._changes().folder
        return self._base.superseded() + [
            path
            for path in _list_partition_dirs(self.folder, "after")
            if path != changes_dir
        ]

    def _changes(self) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/after={self._base.version()}", fan_in=None
        )


def get_latest_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [column for column in rows.columns if column != key]
    latest_df = rows.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("newest")
    )
    return latest_df.select(key, "newest.*")
