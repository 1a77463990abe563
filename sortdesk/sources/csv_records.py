"""Single-pass CSV parser that runs inside a task. A parse error affects only the record that contains it."""

import csv
import math
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

# Recoverable errors: text after a closing quote is appended to the value, a quote in an unquoted field is kept,
# and an invalid UTF-8 byte is replaced with U+FFFD.
STRAY_QUOTE, BAD_BYTE = "stray_quote", "bad_byte"
# Unrecoverable errors: the values cannot be mapped to columns.
EXTRA_FIELDS, UNCLOSED_QUOTE = BEYOND_REPAIR = ("extra_fields", "unclosed_quote")

READ_CHARS = 1 << 20
# Maximum number of bytes to scan for a record boundary from a mid-file offset.
MAX_LOOKAHEAD = 1 << 18

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_VALID_FIELD = rf'(?:{_QUOTED_FIELD}|[^",\r\n]*+)'
_LENIENT_FIELD = rf'(?:{_QUOTED_FIELD}|(?!"))[^,\r\n]*+'
_VALID_RECORD = re.compile(rf"(?:{_VALID_FIELD},)*+{_VALID_FIELD}[\r\n]")
_LENIENT_RECORD = re.compile(rf"(?:{_LENIENT_FIELD},)*+{_LENIENT_FIELD}[\r\n]")
_SINGLE_LINE_FIELD = r'(?:"(?:[^"\r\n]++|"")*+"|(?!"))[^,\r\n]*+'
# Captures the quoted text of the first field in a record that is malformed and does not end on the same line.
_UNCLOSED_QUOTE = re.compile(
    rf'(?:{_VALID_FIELD},|{_SINGLE_LINE_FIELD},)*+"((?:[^"]++|"")*+)(?!"[\r\n])'
)
_LINE_END = re.compile(r"[\r\n]+")
_BLANK_LINES = re.compile(r"[\r\n]*")
# The surrogateescape handler decodes each invalid byte to one of these code points, which never occur in valid text.
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")


class Record(NamedTuple):
    """A record's values and its most severe parse error, if any. An unrecoverable record has no values."""

    cells: Sequence[str | None]
    fault: str | None = None


@dataclass
class CsvSplit:
    """A split of a CSV file from approximately byte ``begin`` to byte ``end``. Defaults to the whole file.

    ``start`` is the offset of the first record and is guessed unless given. After reading, ``stop`` is the offset of
    the next record. Adjacent splits make the same guess at their boundary, so they align unless that guess was wrong.
    """

    begin: int = 0
    end: int | None = None
    start: int | None = None
    stop: int | None = None

    def records(self, file: BinaryIO) -> Iterator[Record]:
        """Yield the file's header followed by the split's records, skipping blank lines."""
        csv.field_size_limit((1 << 31) - 1)
        buffer = _ReadBuffer(
            file, len(BOM_UTF8) if file.read(len(BOM_UTF8)) == BOM_UTF8 else 0
        )
        if not buffer.has_more():
            return
        yield (header := buffer.take_record(None))
        if not (num_columns := len(header.cells)):
            return
        if self.begin:
            self.start = self.start or _guess_record_start(
                file, self.begin, num_columns
            )
            buffer = _ReadBuffer(file, self.start)
        end_offset = (
            math.inf
            if self.end is None
            else _guess_record_start(file, self.end, num_columns)
        )
        while buffer.has_more() and buffer.position < end_offset:
            yield buffer.take_record(num_columns)
        self.stop = buffer.position


def _read(file: BinaryIO, start: int, length: int) -> str:
    """Read a byte range as Latin-1, so that character offsets match byte offsets."""
    file.seek(start)
    return file.read(length).decode("latin-1")


def _guess_record_start(file: BinaryIO, offset: int, num_columns: int) -> int:
    """Return the offset of the first line after ``offset`` that starts two valid records of ``num_columns`` fields.

    Falls back to the start of the next line, or to ``offset`` itself if no line break is found.
    """
    text = _read(file, offset, MAX_LOOKAHEAD)
    record_pattern = rf"(?:{_VALID_FIELD},){{{num_columns - 1}}}{_VALID_FIELD}[\r\n]++"
    match = re.search(
        rf"[\r\n](?![\r\n])(?={record_pattern * 2})", text
    ) or _LINE_END.search(text)
    return offset + match.end() if match else offset


def _parse_record(raw: str, fault: str | None, num_columns: int | None) -> Record:
    if fault == UNCLOSED_QUOTE:
        return Record([], fault)
    text, invalid_byte_count = raw, 0
    if not raw.isascii():
        text, invalid_byte_count = _ESCAPED_BYTE.subn(
            "\ufffd", raw.encode("latin-1").decode(errors="surrogateescape")
        )
    cells = next(csv.reader([text]))
    if num_columns and len(cells) > num_columns:
        return Record([], EXTRA_FIELDS)
    return Record(cells, fault or (BAD_BYTE if invalid_byte_count else None))


class _ReadBuffer:
    """A sliding read buffer over a file. It only grows while a quote is open."""

    def __init__(self, file: BinaryIO, start: int) -> None:
        self._file, self._offset = file, start
        self._text = ""
        self._at = 0
        self._is_complete = False

    @property
    def position(self) -> int:
        """The current byte offset in the file, excluding the newline appended at EOF."""
        return self._offset + min(self._at, len(self._text) - self._is_complete)

    def has_more(self) -> bool:
        """Advance to the first byte of the next record and return whether there is one."""
        while True:
            if self._at >= max(READ_CHARS, len(self._text) // 2):
                self._offset, self._text, self._at = (
                    self._offset + self._at,
                    self._text[self._at :],
                    0,
                )
            self._at = _BLANK_LINES.match(self._text, self._at).end()
            if self._at < len(self._text):
                return True
            if not self._read_on():
                return False

    def take_record(self, num_columns: int | None) -> Record:
        """Consume the next record. The result depends only on the header's ``num_columns`` and the remaining bytes."""
        start, (end, fault) = self._at, self._record_at(self._at)
        if (
            fault
            and num_columns
            and (resync_offset := self._swallowed_record(start, num_columns))
        ):
            end, fault = resync_offset, UNCLOSED_QUOTE
        self._at = end
        return _parse_record(self._text[start:end], fault, num_columns)

    def _record_at(self, start: int) -> tuple[int, str | None]:
        while True:
            if match := _VALID_RECORD.match(self._text, start):
                return match.end(), None
            if match := _LENIENT_RECORD.match(self._text, start):
                return match.end(), STRAY_QUOTE
            if not self._read_on():
                return len(self._text), UNCLOSED_QUOTE

    def _swallowed_record(self, start: int, num_columns: int) -> int | None:
        """Return the buffer offset at which to resume after an unclosed quote that extends into later records, if any.
        This is the first line inside the malformed field that starts a valid record of ``num_columns`` fields.
        """
        unclosed_match = _UNCLOSED_QUOTE.match(self._text, start)
        for line_end in (
            _LINE_END.finditer(self._text, *unclosed_match.span(1))
            if unclosed_match
            else ()
        ):
            end, fault = self._record_at(line_end.end())
            if (
                not fault
                and len(next(csv.reader([self._text[line_end.end() : end]])))
                == num_columns
            ):
                return line_end.end()
        return None

    def _read_on(self) -> bool:
        """Read the next chunk into the buffer, appending a newline at EOF. Return False if already at EOF."""
        if self._is_complete:
            return False
        chunk = _read(
            self._file,
            self._offset + len(self._text),
            max(READ_CHARS, len(self._text) - self._at),
        )
        self._text, self._is_complete = self._text + (chunk or "\n"), not chunk
        return True
