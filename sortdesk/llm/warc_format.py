"""Serialization and parsing of WARC 1.1 records, each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# WARC requires a target URI, so this placeholder is written when the URL is missing.
_MISSING_URL_PLACEHOLDER = "urn:x-unknown"
_GZIP_WBITS = 31


class ArchiveError(OSError):
    """An archive file is corrupt or does not match its manifest entry."""


class Record(NamedTuple):
    """A response or revisit read from an archive. A revisit has the payload's size and digest, but no payload."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str | None
    refers_to_record: str | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
    }
    fields |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_gzip_member(
        fields, b"software: sortdesk\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    page_key: tuple[int | None, str | None],
    payload: bytes,
    date: str,
    occurrence: int,
    original_key: tuple | None,
) -> bytes:
    """Build a response for ``page_key`` (id, URL), or a revisit if ``original_key`` names a page with the same payload.

    Record ids are derived from the content, so a revisit can reference a response written by another task.
    ``occurrence`` is the number of earlier records with the same id, URL and payload.
    """
    (page_id, url), digest = page_key, _sha1_digest(payload)
    fields = {
        "WARC-Type": REVISIT if original_key else RESPONSE,
        "WARC-Record-ID": _record_id(*page_key, digest, date, occurrence),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if original_key:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(*original_key, digest, date, 0)
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original_key[1])
        fields["WARC-Refers-To-Date"] = date
    return _build_gzip_member(
        fields,
        _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original_key else payload),
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the responses and revisits in a decompressed WARC stream, verifying their SHA-1 digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ArchiveError(f"a record starts with {version[:40]!r}")
        fields = _parse_fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ArchiveError("a record is cut off, or not as long as it says")
        _verify_sha1(block, fields.get("warc-block-digest"))
        if fields.get("warc-type") in (RESPONSE, REVISIT):
            yield _to_record(fields, block)


def _to_record(fields: dict[str, str], block: bytes) -> Record:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] == RESPONSE:
        payload_fields = (
            len(payload),
            _verify_sha1(payload, fields.get("warc-payload-digest")),
            payload,
        )
    else:
        size = _parse_fields(http_header.split(b"\r\n")).get("content-length")
        payload_fields = (
            size and int(size),
            _parse_sha1_field(fields.get("warc-payload-digest")),
            None,
        )
    page_id = fields.get("page-id")
    url = fields.get("warc-target-uri")
    ids = fields.get("warc-record-id"), fields.get("warc-refers-to")
    return Record(
        page_id and int(page_id),
        None if url == _MISSING_URL_PLACEHOLDER else url,
        fields["warc-type"],
        *ids,
        *payload_fields,
    )


def _build_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "WARC/1.1\r\n" + "".join(
        f"{name}: {value}\r\n" for name, value in fields.items()
    )
    return zlib.compress(
        b"%b\r\n%b\r\n\r\n" % (header.encode(), block), wbits=_GZIP_WBITS
    )


def _parse_fields(lines: Iterator[bytes] | list[bytes]) -> dict[str, str]:
    split_lines = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in split_lines}


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters to prevent header injection."""
    return quote(url, safe=punctuation) if url else _MISSING_URL_PLACEHOLDER


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _parse_sha1_field(digest_field: str | None) -> str | None:
    algorithm, _, value = (digest_field or "").partition(":")
    return (
        None
        if algorithm != "sha1"
        else value.lower() if len(value) == 40 else base64.b32decode(value).hex()
    )


def _verify_sha1(content: bytes, digest_field: str | None) -> str:
    actual = hashlib.sha1(content).hexdigest()
    if _parse_sha1_field(digest_field) not in (None, actual):
        raise ArchiveError("a record does not match its digest")
    return actual
