"""Tests for partitioning and column pruning in the incrementally updated clean table, using synthetic tickets."""

import re
from functools import partial

import pyarrow.parquet as pq

from sortdesk import session
from sortdesk.operators import names
from sortdesk.operators.cleaning import RAW_BODY, Cleaner
from sortdesk.plans.incremental import CleanTicketTable
from sortdesk.schema import TEXT_COLUMNS


def test_load_is_partitioned_across_cores_and_read_prunes_raw_body(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(session, "ROWS_PER_PART", 40)
    monkeypatch.setattr(names, "spread", partial(session.spread, bytes_per_core=0))
    text_exprs = [f"'word' AS {column}" for column in TEXT_COLUMNS]
    tickets_df = spark.range(800, numPartitions=4).selectExpr(
        "id AS row_id", *text_exprs
    )
    table = CleanTicketTable(spark, str(tmp_path), Cleaner())
    table.apply(tickets_df.where("row_id < 200"), "first")
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "tickets").rglob("part-*.parquet")
    ]
    assert sum(row_counts) == 200 and max(row_counts) <= 100
    table.read().select("row_id", "combined_text").explain("formatted")
    (read_schema,) = re.findall("ReadSchema: .*", capsys.readouterr().out)
    assert RAW_BODY not in read_schema
