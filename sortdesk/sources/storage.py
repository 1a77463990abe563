"""Small-file and metadata operations on the cluster's shared storage: model weights, histories and folder names.

Bulk data always goes through Spark's readers and writers. A writer only deletes its own staging and temporary data.
"""

import re
import shutil
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from sortdesk.models.arrays import to_lists

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*|)", re.DOTALL
)
_VERSIONED_FILE_PATTERN = re.compile(r"\d{10}\.\w+")
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
# A staging file this much older than the current writer's is treated as a stale lock from a crashed writer.
_STALE_LOCK_TIMEOUT = timedelta(minutes=1)


class ConcurrentWriteError(OSError):
    """Another writer claimed the same path or version first. No part of the failed write is visible."""


class _FileSystemCache(dict):
    """Remote file systems cached by URI, since connecting takes far longer than reading a small file."""

    def __reduce__(self) -> tuple:
        """Pickle as an empty dict, so each task opens its own connections with the executor's credentials."""
        return dict, ()


_FILESYSTEM_CACHE = _FileSystemCache()


class FileEntry(NamedTuple):
    """A file or folder. ``size`` is None for a folder."""

    name: str
    path: str
    size: int | None


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects that Spark uses for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to, so every process uses the same location."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def literally(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers do not treat it as a pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark's file sources skip a file because of its name or that of an ancestor folder."""
    segments = relative_path.split("/")
    return any(
        name[0] == "."
        or name[0] == "_"
        and "=" not in name
        or name.endswith("._COPYING_")
        for name in segments
    )


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in a folder matches a glob pattern."""
    hadoop_fs, hadoop_pattern = _get_hadoop_fs_and_path(
        spark, f"{literally(folder)}/{pattern}"
    )
    return bool(hadoop_fs.globStatus(hadoop_pattern))


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden staging path in ``parent``. Anything left there is deleted on exit."""
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, staging_dir)
        hadoop_fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a temporary folder that the caller has just created for deletion when the application exits."""
    hadoop_fs, hadoop_path = _get_hadoop_fs_and_path(spark, own_folder)
    hadoop_fs.deleteOnExit(hadoop_path)


def rename_folder(spark: SparkSession, draft: str, final: str) -> None:
    """Rename a folder, raising :class:`ConcurrentWriteError` if the target already exists."""
    (hadoop_fs, source), (_, target) = _get_hadoop_fs_and_path(
        spark, draft
    ), _get_hadoop_fs_and_path(spark, final)
    # If the target is created after the existence check, the rename nests the source inside it, where it stays hidden.
    _, nested_path = _get_hadoop_fs_and_path(spark, f"{final}/{source.getName()}")
    if (
        hadoop_fs.exists(target)
        or not hadoop_fs.rename(source, target)
        or hadoop_fs.exists(nested_path)
    ):
        raise ConcurrentWriteError(f"another writer has written {final}")


def move_to_backup(spark: SparkSession, folder: str, name: str) -> str:
    """Atomically move a superseded subfolder to a backup location hidden from readers, and return its new path."""
    make_folder(f"{folder}/_superseded")
    rename_folder(
        spark,
        f"{folder}/{name}",
        backup_path := f"{folder}/_superseded/{name}-{uuid.uuid4().hex[:12]}",
    )
    return backup_path


def superseded(folder: str) -> list[str]:
    """Return the paths of all backups that :func:`move_to_backup` has created for a folder."""
    return [entry.path for entry in list_folder(f"{folder}/_superseded")]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from :func:`qualify_path` to its PyArrow file system and the path within it."""
    scheme, host, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{host or ''}/"
    if root_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, root = _FILESYSTEM_CACHE[root_uri]
    return filesystem, root.rstrip("/") + path


def describe(uri: str) -> FileEntry | None:
    """Return the file or folder entry at ``uri``, or None if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    info = filesystem.get_file_info(path)
    return (
        None
        if info.type == fs.FileType.NotFound
        else FileEntry(info.base_name, uri, info.size)
    )


def list_folder(uri: str, *, hidden: bool = False) -> list[FileEntry]:
    """List a folder's entries, sorted by name. Hidden entries, which Spark also skips, require ``hidden=True``."""
    filesystem, path = resolve_filesystem(uri)
    infos = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    included = (
        info for info in infos if hidden or not info.base_name.startswith(("_", "."))
    )
    return sorted(
        FileEntry(info.base_name, f"{uri}/{info.base_name}", info.size)
        for info in included
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_bytes(uri: str, start: int = 0, length: int | None = None) -> bytes:
    """Read a file from offset ``start``, up to ``length`` bytes if given."""
    with open_file(uri) as file:
        file.seek(start)
        return file.read(length)


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)


def write_bytes(folder: str, name: str, content: bytes) -> None:
    """Write a file atomically, so readers never see partial content."""
    filesystem, path = resolve_filesystem(folder)
    staging_path = f"{path}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path) as file:
        file.write(content)
    filesystem.move(staging_path, f"{path}/{name}")


def compare_and_swap_bytes(uri: str, expected: bytes, content: bytes) -> None:
    """Replace a file only if its content still equals ``expected``. A missing file counts as empty.

    The hidden staging file acts as a lock. A later concurrent writer sees either that lock or the changed content.
    """
    make_folder(uri.rpartition("/")[0])
    filesystem, path = resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    lock_prefix = f".{name}.draft-"
    with filesystem.open_output_stream(
        staging_path := f"{folder}/{lock_prefix}{uuid.uuid4().hex}"
    ) as file:
        file.write(content)
    stale_cutoff = filesystem.get_file_info(staging_path).mtime - _STALE_LOCK_TIMEOUT
    lock_mtimes = [
        info.mtime
        for info in filesystem.get_file_info(fs.FileSelector(folder))
        if info.base_name.startswith(lock_prefix)
    ]
    if (
        sum(mtime > stale_cutoff for mtime in lock_mtimes) > 1
        or (read_bytes(uri) if describe(uri) else b"") != expected
    ):
        filesystem.delete_file(staging_path)
        raise ConcurrentWriteError(f"another writer is changing {uri}")
    filesystem.move(staging_path, path)


def copy_file(source: str, folder: str, name: str) -> str:
    """Stream a file into a folder, and return the copy's URI."""
    make_folder(folder)
    filesystem, path = resolve_filesystem(folder)
    with open_file(source) as source_file, filesystem.open_output_stream(
        f"{path}/{name}"
    ) as target_file:
        shutil.copyfileobj(source_file, target_file)
    return f"{folder}/{name}"


def _list_versioned_files(folder: str) -> list[FileEntry]:
    return [
        entry
        for entry in list_folder(folder)
        if _VERSIONED_FILE_PATTERN.fullmatch(entry.name)
    ]


def _claimed_numbers(folder: str) -> list[int]:
    """Return the version numbers of a folder's files, both committed and in progress."""
    filesystem, path = resolve_filesystem(folder)
    names = (
        info.base_name.removeprefix(".")
        for info in filesystem.get_file_info(fs.FileSelector(path))
    )
    return [int(name[:10]) for name in names if _VERSIONED_FILE_PATTERN.fullmatch(name)]


def _write_next_version(folder: str, extension: str, content: bytes) -> None:
    """Write the next versioned file in a folder, superseding earlier versions.

    The hidden staging file reserves the version number. A writer that then sees a second reservation for it aborts.
    """
    make_folder(folder)
    filesystem, path = resolve_filesystem(folder)
    version = max(_claimed_numbers(folder), default=0) + 1
    staging_path = f"{path}/.{version:010}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path) as file:
        file.write(content)
    if _claimed_numbers(folder).count(version) > 1:
        filesystem.delete_file(staging_path)
        raise ConcurrentWriteError(f"another writer is saving to {folder}")
    filesystem.move(staging_path, f"{path}/{version:010}.{extension}")


def write_record(folder: str, record: Mapping[str, Any]) -> None:
    """Write a record of scalars and arrays as the next version: a single-row Parquet file that Spark can also read."""
    table = pa.table(
        {name: to_lists(np.asarray(value)[None]) for name, value in record.items()}
    )
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, use_dictionary=False)
    _write_next_version(folder, "parquet", sink.getvalue())


def read_latest_record(folder: str) -> dict[str, Any] | None:
    """Return the latest record that :func:`write_record` wrote to a folder, or None if there is none."""
    files = _list_versioned_files(folder)
    return _read_parquet_record(files[-1]) if files else None


def read_records(folder: str, columns: list[str]) -> list[dict[str, Any]]:
    """Return the given columns of every record that :func:`write_record` wrote to a folder, oldest first."""
    return [
        _read_parquet_record(file, columns) for file in _list_versioned_files(folder)
    ]


def _read_parquet_record(
    file: FileEntry, columns: list[str] | None = None
) -> dict[str, Any]:
    return (
        pq.ParquetFile(pa.BufferReader(read_bytes(file.path)))
        .read(columns)
        .to_pylist()[0]
    )
