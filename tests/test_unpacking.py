"""Tests for unpacking a DataFrame of synthetic files into a folder."""

from pyspark.sql import functions as F

from sortdesk.sources import exports


def test_unpacked_bytes_per_task_are_bounded(spark, tmp_path, monkeypatch):
    archive_df = spark.range(400).selectExpr(
        "id || '.csv' AS file_name", "binary(repeat('x', 100)) AS content"
    )
    bytes_per_task = []
    original_map_in_arrow = type(archive_df).mapInArrow

    def map_in_arrow_spy(files_df, *args):
        partition_sizes_df = files_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("content"))
        )
        bytes_per_task.extend(size for _, size in partition_sizes_df.collect())
        return original_map_in_arrow(files_df, *args)

    monkeypatch.setattr(type(archive_df), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(exports, "UNPACKED_BYTES_PER_TASK", 3_000)
    assert (
        exports.unpack_files(archive_df, str(tmp_path))
        == len(list(tmp_path.glob("*.csv")))
        == 400
    )
    assert max(bytes_per_task) < 6_000
