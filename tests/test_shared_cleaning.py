"""Tests for cleaning and encoding shared across model fits, using synthetic tickets."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from sortdesk.operators import names
from sortdesk.operators.cleaning import Cleaner
from tests.support.compare import assert_same_rows


@pytest.fixture
def cleanings(monkeypatch):
    """Return a list that records one entry per call to ``Cleaner.with_text``."""
    calls, original_with_text = [], Cleaner.with_text
    monkeypatch.setattr(
        Cleaner,
        "with_text",
        lambda *args, **kwargs: calls.append(1) or original_with_text(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize(
    ("corrected", "broadcast_bytes"), [(False, names.MAX_BROADCAST_BYTES), (True, -1)]
)
def test_shared_cleaning_of_overlapping_batches_matches_per_batch_cleaning(
    spark, monkeypatch, corrected, broadcast_bytes
):
    monkeypatch.setattr(names, "MAX_BROADCAST_BYTES", broadcast_bytes)
    body_with_signatures = "printer jams\n\nbo lind, clerk\n\ncy moor, porter\n\nnan, nobody\n\nal kerr, owner"
    rows = [
        (1, "Al Kerr", body_with_signatures, ["x", "y", "z"]),
        *[(2, "Bo Lind", "screen flickers", ["y", "z"])] * 2,
        (3, "Cy Moor", None, ["z"]),
        (None, None, body_with_signatures, ["z"]),
    ]
    schema = "row_id int, contact_name string, initial_description string, sets array<string>"
    tickets_df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "'help' AS summary", "'firm' AS company_name"
    )
    cleaner = Cleaner(corrected=corrected)
    shared_rows = cleaner.with_text_by_batch(tickets_df, F.col("sets")).collect()
    assert len(shared_rows) == len(rows) + 2
    per_batch_df = cleaner.with_text(
        tickets_df.withColumn("batch", F.explode("sets")), within=["batch"]
    )
    expected = [
        (batch, row.row_id, row.combined_text)
        for row in shared_rows
        for batch in row[names.BATCHES_COLUMN]
    ]
    assert_same_rows(per_batch_df.select("batch", "row_id", "combined_text"), expected)
