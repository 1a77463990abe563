"""Test writing and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib
from collections import Counter

import pytest

from sortdesk.llm.queries import archived_pages
from sortdesk.llm.queries_sql import ARCHIVED_PAGES
from sortdesk.llm.warc import WarcWriter, list_archive, read_archive
from sortdesk.llm.warc_format import ArchiveError, build_page_record, read_records
from sortdesk.schema import InputError
from tests.llm import plain

PAGE_SCHEMA = "page_id bigint, url string, html string"
WRITER = WarcWriter(file_bytes=20_000, min_shards=3)


@pytest.fixture(scope="module")
def rows():
    """Return page rows: a third share one payload, and other duplicates are just below or at the revisit size threshold."""
    rng = random.Random(3)
    bodies = ["hot " * 300] * 300 + ["é" * 499 + "x", "é" * 500, None, ""] * 2
    bodies += [rng.randbytes(rng.randrange(900)).hex() for _ in range(600)]
    return [
        (page_id, f"http://h{rng.randrange(9)}.test/{rng.randrange(99)}", body)
        for page_id, body in enumerate(bodies)
    ]


def read_warc_files(directory):
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_record_layout():
    gzip_member = build_page_record(
        (7, "http://a.test/x y\r\nInjected: 1"),
        b"<p>hi</p>",
        "2020-01-01T00:00:00Z",
        0,
        None,
    )
    header, _, body = gzip.decompress(gzip_member).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1"
        and fields["WARC-Target-URI"] == "http://a.test/x%20y%0D%0AInjected:%201"
    )
    assert (
        body.endswith(b"\r\n\r\n<p>hi</p>\r\n\r\n")
        and int(fields["Content-Length"]) == len(body) - 4
    )
    for name, content in ("WARC-Block-Digest", body[:-4]), (
        "WARC-Payload-Digest",
        b"<p>hi</p>",
    ):
        assert (
            fields[name]
            == "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
        )


@pytest.mark.parametrize(
    "damage", [lambda data: data.replace(b"hello", b"jello"), lambda data: data[:-6]]
)
def test_detects_corrupt_records(damage):
    # The record is corrupted on purpose.
    record = gzip.decompress(
        build_page_record((1, None), b"hello", "2020-01-01T00:00:00Z", 0, None)
    )
    with pytest.raises(ArchiveError):
        list(read_records(io.BytesIO(damage(record))))


def test_files_are_sorted_size_limited_deterministic_and_in_manifest(
    spark, table, rows, tmp_path
):
    manifest = WRITER.write(table(rows, PAGE_SCHEMA), str(tmp_path / "one")).collect()
    WRITER.write(table(rows[::-1], PAGE_SCHEMA).repartition(7), str(tmp_path / "two"))
    files = read_warc_files(tmp_path / "one")
    assert files == read_warc_files(tmp_path / "two")
    assert len(files) > 10 and max(map(len, files.values())) <= WRITER.file_bytes
    assert sorted((row.file_name, row.bytes, row.sha256) for row in manifest) == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    ]
    assert all(
        b"WARC-Type: warcinfo" in zlib.decompressobj(31).decompress(content)
        for content in files.values()
    )
    records = list(read_records(io.BytesIO(gzip.decompress(b"".join(files.values())))))
    assert [(record.url, record.page_id) for record in records] == sorted(
        (url, page_id) for page_id, url, _ in rows
    )
    payloads_by_id = {
        row.page_id: row.payload
        for row in read_archive(spark, str(tmp_path / "one")).collect()
    }
    assert {
        page_id for page_id, payload in payloads_by_id.items() if payload is None
    } == {*range(299), 301}
    assert all(
        payloads_by_id[page_id] in (None, (body or "").encode())
        for page_id, _, body in rows
    )


def test_rejects_reading_uncommitted_or_overwriting_committed_archive(
    spark, table, tmp_path
):
    (tmp_path / "pages-00000-0000.warc.gz").write_bytes(b"left by an interrupted write")
    (tmp_path / "pages-00009-0000.warc.gz").write_bytes(b"left by an interrupted write")
    pages_df = table([(1, "http://a.test/", "text")], PAGE_SCHEMA)
    with pytest.raises(InputError):
        read_archive(spark, str(tmp_path))
    WRITER.write(pages_df, str(tmp_path))
    assert [row.payload for row in read_archive(spark, str(tmp_path)).collect()] == [
        b"text"
    ]
    with pytest.raises(InputError):
        WRITER.write(pages_df, str(tmp_path))


def test_handles_edge_case_rows(spark, table, tmp_path):
    large_body = random.Random(1).randbytes(1_000_000).hex() + "\r\n\r\nWARC/1.1\r\n"
    rows = [
        (None, None, None, 0),
        (1, "", "x", 0),
        (1, "", "x", 0),
        *[(2, "http://a.test/", large_body, 0)] * 2,
    ]
    pages_df = table(rows, PAGE_SCHEMA + ", payload int")
    WRITER.write(pages_df, str(tmp_path / "odd"))
    records_df = list_archive(spark, str(tmp_path / "odd"))
    assert Counter(
        records_df.select(
            "page_id", "url", "record_type", "payload_bytes", "refers_to"
        ).collect()
    ) == {
        (None, None, "response", 0, None): 1,
        (1, None, "response", 1, None): 2,
        (2, "http://a.test/", "response", len(large_body), None): 1,
        (2, "http://a.test/", "revisit", len(large_body), 2): 1,
    }
    assert records_df.select("record_id").distinct().count() == len(rows)
    assert WRITER.write(pages_df.limit(0), str(tmp_path / "empty")).collect() == []
    assert list_archive(spark, str(tmp_path / "empty")).collect() == []


def test_archived_pages_match_sql_and_python_reference(
    spark, table, rows, run_sql, tmp_path
):
    table(rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    actual = sorted(archived_pages(spark, str(tmp_path)).collect())
    assert (
        actual
        == run_sql(ARCHIVED_PAGES, tmp_path, "pages")
        == list(plain.expected_warc_records(row[::2] for row in rows))
    )
