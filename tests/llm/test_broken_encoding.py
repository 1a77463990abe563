"""Tests for handling invalid UTF-8, as found in web crawls. The malformed input is synthetic."""

import pytest

from sortdesk.llm.page_diff import extract_main_text
from sortdesk.llm.queries import chat_digests
from sortdesk.llm.warc import WarcWriter, read_archive
from tests.llm import plain

BROKEN = b"caf\xe9 \xff"
MENDED = "caf\ufffd \ufffd"


@pytest.fixture
def broken(table):
    return table([(1, BROKEN)], "id bigint, text binary").selectExpr(
        "id", "CAST(text AS string) AS text"
    )


@pytest.fixture
def pages(broken):
    return broken.selectExpr(
        "id AS page_id", "'http://a.test/' || text AS url", "text AS html"
    )


def test_text_extraction_replaces_invalid_bytes(pages):
    assert extract_main_text(pages).collect() == [
        (1, f"http://a.test/{MENDED}", MENDED, None, 0)
    ]


def test_payloads_are_archived_unchanged(spark, pages, tmp_path):
    WarcWriter().write(pages, str(tmp_path))
    records_df = read_archive(spark, str(tmp_path)).select("url", "payload")
    assert records_df.collect() == [("http://a.test/caf%EF%BF%BD%20%EF%BF%BD", BROKEN)]


def test_chat_turns_round_trip(broken):
    [row] = chat_digests(
        broken.selectExpr("id AS conv_id", "0 AS turn", "'assistant' AS role", "text")
    ).collect()
    assert (row.loss_sha256, row.round_trip) == (plain.sha256(MENDED), True)
