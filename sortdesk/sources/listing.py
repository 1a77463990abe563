"""Recursive file listing built on Spark's parallel file index."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortdesk.schema import InputError
from sortdesk.sources import storage

_SCHEME_AND_HOST = r"\A[^:]+:(//[^/]*)?"


def list_files(spark: SparkSession, path: str, *, hidden: bool = False) -> DataFrame:
    """Return ``file_name``, ``path`` and ``length`` for a file, or for all files under a folder, including empty ones.

    Spark skips names that start with a dot or an underscore. With ``hidden``, every folder in Spark's file index is
    also searched for such entries; a hidden folder is listed as a single entry.
    """
    entry = storage.describe(storage.qualify_path(spark, path))
    if entry is None:
        raise InputError(f"there is no file or folder {path}")
    if entry.size is not None:
        return spark.createDataFrame(
            pa.table([[value] for value in entry], ["file_name", "path", "length"])
        )
    folder = entry.path.rstrip("/")
    source_df = spark.read.load(
        storage.literally(entry.path), "binaryFile", recursiveFileLookup=True
    )
    non_empty_df = with_file_name(source_df, folder)
    indexed_df = _list_indexed_file_names(source_df, folder)
    # Empty files appear in the file index, but the scan skips them.
    unscanned_df = indexed_df.join(non_empty_df, "file_name", "left_anti")
    if hidden:
        unscanned_df = unscanned_df.union(_list_hidden_entries(indexed_df, folder))
    return non_empty_df.union(
        unscanned_df.select(
            "file_name", F.concat(F.lit(f"{folder}/"), "file_name"), F.lit(0)
        )
    )


def with_file_name(files_df: DataFrame, folder: str) -> DataFrame:
    """Select ``file_name`` (the path relative to ``folder``), ``path`` and ``length`` for each file."""
    relative_path = F.substr("path", F.lit(len(folder.rstrip("/")) + 2))
    return files_df.select(relative_path.alias("file_name"), "path", "length")


def _list_indexed_file_names(source_df: DataFrame, folder: str) -> DataFrame:
    uris_df = source_df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(source_df.inputFiles(), pa.string())})
    )
    path = F.url_decode(
        F.replace(
            F.regexp_replace("uri", _SCHEME_AND_HOST, ""), F.lit("+"), F.lit("%2B")
        )
    )
    relative_path = F.substr(
        path, F.length(F.regexp_replace(F.lit(folder), _SCHEME_AND_HOST, "")) + 2
    )
    return uris_df.select(relative_path.alias("file_name"))


def _list_hidden_entries(file_names_df: DataFrame, root: str) -> DataFrame:
    """List hidden entries in ``root`` and the given files' ancestor folders. Tasks list one folder at a time."""

    def find_hidden_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for subfolder in (
            folder for batch in batches for folder in batch.column(0).to_pylist()
        ):
            entries = storage.list_folder(
                f"{root}/{subfolder}".rstrip("/"), hidden=True
            )
            hidden_paths = [
                f"{subfolder}/{entry.name}".lstrip("/")
                for entry in entries
                if storage.is_hidden(entry.name)
            ]
            yield pa.record_batch({"file_name": pa.array(hidden_paths, pa.string())})

    segments = F.split("file_name", "/")
    ancestors = F.explode(
        F.transform(
            segments, lambda _, depth: F.array_join(F.slice(segments, 1, depth), "/")
        )
    )
    folders_df = (
        file_names_df.select(ancestors)
        .union(file_names_df.sparkSession.sql("SELECT ''"))
        .distinct()
    )
    return folders_df.repartition(
        file_names_df.sparkSession.sparkContext.defaultParallelism
    ).mapInArrow(find_hidden_entries, file_names_df.schema)
