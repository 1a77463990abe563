"""Tests for splitting CSV text into records, using synthetic and deliberately malformed files."""

import csv
import io
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortdesk.sources import csv_records

ROWS = st.lists(
    st.lists(st.text('a,"\r\n é\ufffd', max_size=6), min_size=3, max_size=3), max_size=6
)
JUNK_BYTES = st.lists(
    st.sampled_from([b'"', b",", b"x", b" ", b"\xff", b"\xc3"]), min_size=1
)


def read(content, chunk_size=5):
    with mock.patch.object(csv_records, "READ_CHARS", chunk_size):
        return list(csv_records.CsvSplit().records(io.BytesIO(content)))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    rows=ROWS,
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    size=st.integers(1, 9),
)
def test_valid_csv_round_trips_without_errors(rows, quoting, size):
    csv.writer(buffer := io.StringIO(newline=""), quoting=quoting).writerows(rows)
    assert read(buffer.getvalue().encode(), size) == [(row, None) for row in rows]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(junk=JUNK_BYTES, quote=st.sampled_from(['"', ""]))
def test_malformed_line_does_not_affect_other_records(junk, quote):
    valid_record = f'{quote}1{quote},"two\nlines",{quote}3{quote}\n'.encode()
    records = read(valid_record * 2 + b"".join(junk) + b"\n" + valid_record * 2)
    assert records[:2] + records[3:] == [(["1", "two\nlines", "3"], None)] * 4


@pytest.mark.parametrize(
    ("record", "cells", "fault"),
    [
        (b'"a" b "c",d', ['a b "c"', "d"], "stray_quote"),
        (b'1,27" screen,"x,y"', ["1", '27" screen', "x,y"], "stray_quote"),
        (b'1,2,"one\r\ntwo" more', ["1", "2", "one\r\ntwo more"], "stray_quote"),
        (b'"" \xff', [" \ufffd"], "stray_quote"),
        (b'"\xe9","\xef\xbf\xbd"', ["\ufffd", "\ufffd"], "bad_byte"),
        (b"\xef\xbf\xbd,\x00", ["\ufffd", "\x00"], None),
        (b'1,"2"\xff,3,', [], "extra_fields"),
        (b'1,2,"one\ntwo, three', [], "unclosed_quote"),
        (b'1,"""', [], "unclosed_quote"),
    ],
)
@pytest.mark.parametrize("following", [0, 2])
def test_reports_parse_errors_mid_file_and_at_eof(record, cells, fault, following):
    valid = ["a", "b", "c"], None
    assert read(b"a,b,c\r\n" + record + b"\r\na,b,c" * following) == [
        valid,
        (cells, fault),
        *[valid] * following,
    ]
