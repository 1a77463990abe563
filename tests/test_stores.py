"""Tests for output tables, the model store and CSV outputs."""

import os
import random
from contextlib import suppress
from dataclasses import replace
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from sortdesk.schema import InputError
from sortdesk.session import collect_small
from sortdesk.sources import storage
from sortdesk.sources.history import RunPredictions
from sortdesk.sources.outputs import BatchTable, KeyedTable, VersionedTable
from tests.support.compare import assert_same_rows


@pytest.fixture
def fail_at_rename(monkeypatch):
    """Return a function that makes the nth subsequent folder rename fail (zero-based)."""
    original_rename = storage.rename_folder

    def inject_failure(failure_index):
        call_counter = count()

        def failing_rename(*args):
            if next(call_counter) == failure_index:
                raise OSError("lost")
            original_rename(*args)

        monkeypatch.setattr(storage, "rename_folder", failing_rename)

    return inject_failure


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(InputError, match="nothing has been written"):
        table.read()
    table.replace(spark.range(3))
    failing_df = spark.range(8).select(
        F.when(F.col("id") < 7, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df)
    assert_same_rows(table.read(), spark.range(3))


def test_replace_keeps_existing_files_and_lists_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    previous_df = table.read()
    table.replace(spark.range(0))
    assert (table.read().count(), previous_df.count()) == (0, 3)
    assert [spark.read.parquet(path).count() for path in table.superseded()] == [3]
    assert (tmp_path / "notes.txt").exists()


def test_labelled_writes_are_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, f"{tmp_path}/batches")
    versioned_table = VersionedTable(spark, f"{tmp_path}/versions")
    for label in ("a", "b/..", "a", None, None):
        batch_table.append(spark.range(1), label)
    assert (
        batch_table.read().count()
        == spark.read.parquet(batch_table.folder).count()
        == 4
    )
    for num_rows, label in [(1, "a"), (2, "b"), (3, "b")]:
        versioned_table.replace(spark.range(num_rows), label)
    assert versioned_table.read().count() == 2


def test_compaction_bounds_folder_count_and_preserves_idempotency(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1, numPartitions=1)

    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(200):
        table.append(make_batch(batch_id), f"stream/{batch_id}")
        assert len(list(tmp_path.glob("batch=*"))) <= 30
    reopened_table = BatchTable(spark, str(tmp_path))
    paths_before = sorted(tmp_path.iterdir())
    for batch_id in range(200):
        reopened_table.append(make_batch(-1), f"stream/{batch_id}")
    assert (
        sorted(tmp_path.iterdir()) == paths_before
        and len(reopened_table.read().inputFiles()) == 20
    )
    assert_same_rows(reopened_table.read(), spark.range(200))
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("id"), spark.range(200))
    assert len(reopened_table.superseded()) == 192


@pytest.mark.parametrize("step", range(7))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, fail_at_rename, step
):
    table = BatchTable(spark, str(tmp_path), fan_in=2)
    df = spark.range(1, numPartitions=1)
    for label in "abc":
        table.append(df, label)
    fail_at_rename(step)
    with pytest.raises(OSError, match="lost"):
        table.append(df, "d")
    assert table.read().count() == 3 + table.has("d")
    table.append(df, "d")
    assert table.read().count() == 4 and len(list(tmp_path.glob("batch=*"))) == 1


def test_upserts_write_only_incoming_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    for batch_id in range(1, 21):
        table.merge(
            spark.range(batch_id * 5, batch_id * 5 + 10, numPartitions=1).withColumn(
                "value", F.lit(batch_id)
            )
        )
        assert (
            sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
            == batch_id * 10
        )
    assert_same_rows(table.read(), [(key, min(key // 5, 20)) for key in range(5, 110)])


def test_second_concurrent_table_write_fails(spark, tmp_path, monkeypatch):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    monkeypatch.setattr(second_writer, "version", lambda: 0)
    first_writer.replace(spark.range(1))
    with pytest.raises(storage.ConcurrentWriteError):
        second_writer.replace(spark.range(2))
    assert first_writer.read().count() == 1 and len(list(tmp_path.iterdir())) == 1


def test_second_concurrent_record_write_fails(tmp_path, monkeypatch):
    folder = f"file:{tmp_path}"
    original_claimed_numbers = storage._claimed_numbers

    def simulate_concurrent_write(_):
        monkeypatch.setattr(storage, "_claimed_numbers", original_claimed_numbers)
        storage.write_record(folder, {"writer": 1})
        return []

    monkeypatch.setattr(storage, "_claimed_numbers", simulate_concurrent_write)
    with pytest.raises(storage.ConcurrentWriteError):
        storage.write_record(folder, {"writer": 2})
    assert storage.read_latest_record(folder) == {"writer": 1}


def test_plain_csv_read_returns_each_prediction_once_after_overwrite(spark, tmp_path):
    def make_predictions(model_name, num_rows, num_files):
        return spark.range(num_rows, numPartitions=num_files).select(
            F.lit(model_name).alias("model_name"), "id"
        )

    output = RunPredictions(spark, str(tmp_path))
    output.write(
        make_predictions("redone", 9, num_files=3).union(
            make_predictions("other", 2, num_files=2)
        )
    )
    other_run_mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "run=other").iterdir()
    }
    output.write(make_predictions("redone", 3, num_files=1))
    csv_df = spark.read.csv(str(tmp_path), header=True).select("model_name", "id")
    assert_same_rows(
        csv_df,
        [
            ("other", "0"),
            ("other", "1"),
            ("redone", "0"),
            ("redone", "1"),
            ("redone", "2"),
        ],
    )
    assert other_run_mtimes == {
        file: file.stat().st_mtime_ns for file in (tmp_path / "run=other").iterdir()
    }
    assert len(list(tmp_path.glob("run=redone/*.csv"))) == 1
    assert [
        spark.read.csv(folder, header=True).count() for folder in output.superseded()
    ] == [9]


def test_interrupted_overwrite_never_mixes_versions_within_a_run(
    spark, tmp_path, fail_at_rename
):
    def make_runs(version, num_files):
        df = spark.range(200, numPartitions=num_files)
        return df.selectExpr("string(id % 2) AS model_name", f"'{version}' AS version")

    visible_versions = []
    for step in range(7):
        output = RunPredictions(spark, f"{tmp_path}/{step}")
        output.write(make_runs("old", num_files=4))
        fail_at_rename(step)
        with suppress(OSError):
            output.write(make_runs("new", num_files=3))
        version_counts = (
            spark.read.csv(output.folder, header=True)
            .groupBy("model_name", "version")
            .count()
            .collect()
        )
        assert all(row["count"] == 100 for row in version_counts)
        visible_versions.append(" ".join(row.version for row in sorted(version_counts)))
    assert visible_versions == [
        "old old",
        "old old",
        "old",
        "new old",
        "new old",
        "new",
        "new new",
    ]


def test_draft_file_blocks_other_writers_until_stale(tmp_path):
    (other_draft := tmp_path / ".history.csv.draft-of-another-writer").touch()
    with pytest.raises(storage.ConcurrentWriteError):
        storage.compare_and_swap_bytes(f"file:{tmp_path}/history.csv", b"", b"mine")
    os.utime(other_draft, (10**9, 10**9))
    storage.compare_and_swap_bytes(f"file:{tmp_path}/history.csv", b"", b"mine")
    assert (tmp_path / "history.csv").read_bytes() == b"mine" and other_draft.exists()


def assert_same_bundle(actual, expected):
    assert actual.to_record().keys() == expected.to_record().keys()
    assert all(
        np.array_equal(values, actual.to_record()[name])
        for name, values in expected.to_record().items()
    )


def test_records_round_trip_on_non_local_filesystem():
    """``mock:`` is PyArrow's in-memory filesystem."""
    for version in (1, 2):
        storage.write_record(
            "mock:/desk/a model", {"number": version, "weights": np.eye(2)}
        )
    assert storage.read_latest_record("mock:/desk/a model") == {
        "number": 2,
        "weights": [[1, 0], [0, 1]],
    }
    assert storage.list_folder("mock:/desk") == [
        ("a model", "mock:/desk/a model", None)
    ]
    unpickled_describe = cloudpickle.loads(cloudpickle.dumps(storage.describe))
    assert unpickled_describe("mock:/desk") is None


def test_collect_small_raises_instead_of_truncating(spark):
    assert collect_small(spark.range(5), 5, "the list").num_rows == 5
    with pytest.raises(InputError, match="the list has more than"):
        collect_small(spark.range(6), 5, "the list")
