"""Test that streams match batch results in any arrival order and recover from a crash between write and checkpoint."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from sortdesk.queries import streams
from sortdesk.sources.outputs import BatchTable
from sortdesk.streaming.ingest import ExportIngest
from sortdesk.streaming.runner import read_parquet_stream, start
from tests.support.compare import assert_same_rows
from tests.support.made_up import HEADER, make_csv_bytes
from tests.support.plain_desk import get_reference_pipeline


def expected_scored_messages(folder):
    return get_reference_pipeline(folder).scored("new_tickets", names_from="tickets")


def all_predictions(folder):
    return [
        (t["message_id"], t["ticketnbr"], *t["prediction"])
        for t in expected_scored_messages(folder)
    ]


def latest_predictions(folder):
    sorted_messages = sorted(
        expected_scored_messages(folder),
        key=lambda t: (t["received_at"], t["message_id"]),
    )
    latest_by_ticket = {t["ticketnbr"]: t for t in sorted_messages if t["ticketnbr"]}
    return [
        (ticket_number, t["message_id"], t["received_at"], *t["prediction"])
        for ticket_number, t in latest_by_ticket.items()
    ]


def daily_counts(folder):
    counts, high_impact_counts = Counter(), Counter()
    for t in {t["message_id"]: t for t in expected_scored_messages(folder)}.values():
        key = (
            t["date_entered"] and t["date_entered"].date(),
            t["board_predicted"],
            t["severity_predicted"],
        )
        counts[key] += 1
        high_impact_counts[key] += t["impact_predicted"] == 2
    return [(*key, count, high_impact_counts[key]) for key, count in counts.items()]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (streams.stream_predict, all_predictions),
        (streams.upsert_predictions, latest_predictions),
        (streams.stream_board_workload, daily_counts),
    ],
)
def test_replayed_sample_matches_batch_reference(spark, data_dir, query, expected):
    assert_same_rows(query(spark, data_dir), expected(data_dir))


def fail_once_after_write(job):
    """Make the second micro-batch fail once, after its output is committed but before it is checkpointed."""
    original_store_batch = job.store_batch

    def store_then_fail(batch_df, label):
        original_store_batch(batch_df, label)
        if label.endswith("batch-1"):
            job.store_batch = original_store_batch
            raise OSError("lost")

    job.store_batch = store_then_fail


def test_batches_from_new_checkpoint_are_not_treated_as_replays(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/inbox")
    table = BatchTable(spark, f"{tmp_path}/table")
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", "id bigint")
    for checkpoint in ("one", "one", "other"):
        start(stream_df, table.append, f"{tmp_path}/{checkpoint}").awaitTermination()
    assert table.read().count() == 6


def test_empty_inbox_produces_empty_tables(spark, tmp_path):
    job = ExportIngest(spark, str(tmp_path), f"{tmp_path}/_job")
    job.catch_up()
    assert (job.table.read().count(), job.rejected.read().count()) == (0, 0)


def test_each_file_is_loaded_or_rejected_exactly_once(spark, tmp_path):
    inbox = tmp_path / "in box"
    valid_csv = make_csv_bytes([HEADER, [1], [1]])
    inbox.mkdir()
    input_files = {
        "a 1.csv": valid_csv,
        "b%20.csv": valid_csv,
        "empty.csv": b"",
        "cut.xlsx": b"PK",
        "c.txt": valid_csv,
    }
    for name, content in input_files.items():
        (inbox / name).write_bytes(content)
    job = ExportIngest(spark, str(inbox), f"{tmp_path}/job")
    fail_once_after_write(job)
    with pytest.raises(StreamingQueryException, match="lost"):
        job.start(files_per_batch=2).awaitTermination()
    job.start(files_per_batch=2).awaitTermination()
    # Moving a file into the inbox preserves its modification time, which may be far in the past.
    (inbox / "old.csv").write_bytes(valid_csv)
    os.utime(inbox / "old.csv", (10**9, 10**9))
    job.start().awaitTermination()
    assert_same_rows(
        job.table.read().groupBy("file_name").count(),
        [("a 1.csv", 2), ("b%20.csv", 2), ("old.csv", 2)],
    )
    expected_rejected = [
        ("empty.csv", "unreadable"),
        ("cut.xlsx", "unreadable"),
        ("c.txt", "unknown_extension"),
    ]
    assert_same_rows(
        job.rejected.read().select("file_name", "status"), expected_rejected
    )
