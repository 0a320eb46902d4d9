"""Serialize and parse WARC 1.1 records (ISO 28500), one page or one file at a time."""

import base64
import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.struct(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
DAMAGED = "damaged"
"""Record type of the placeholder row emitted for corrupt or truncated data."""
CAPTURE_TYPES = ("response", "revisit", "resource")

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
_HOST_AND_PATH_PATTERN = re.compile(r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)")
_HEADER_FIELD_PATTERN = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def serialize_capture(page: Mapping, warc_date: str, compression_level: int) -> bytes:
    """Serialize a page's request, response or revisit, and metadata, one gzip member per record."""
    uri = _encode_uri(page["url"])
    response_id = _record_id(page["capture"], 0)
    host, path = _HOST_AND_PATH_PATTERN.match(uri).groups("")
    payload = page["payload"]
    original = page["original"]
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers = f"{http_headers}Content-Length: {len(payload)}\r\n\r\n".encode()

    def serialize_record(
        record_type: str, index: int, fields: str, block: bytes
    ) -> bytes:
        header = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\n"
            f"WARC-Record-ID: {_record_id(page['capture'], index)}\r\nWARC-Date: {warc_date}\r\n"
            f"WARC-Target-URI: {uri}\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n"
        )
        return zlib.compress(
            header.encode() + block + b"\r\n\r\n", compression_level, wbits=31
        )

    content_type_prefix = "Content-Type: application/http;msgtype="
    concurrent_to = f"WARC-Concurrent-To: {response_id}\r\n"
    fields = (
        f"WARC-Payload-Digest: sha1:{_digest(payload)}\r\n{content_type_prefix}response"
    )
    if original:
        fields += (
            f"\r\nWARC-Profile: {_IDENTICAL_PAYLOAD_PROFILE}"
            f"\r\nWARC-Refers-To: {_record_id(original['capture'], 0)}"
            f"\r\nWARC-Refers-To-Target-URI: {_encode_uri(original['url'])}\r\nWARC-Refers-To-Date: {warc_date}"
        )
        response_record = serialize_record("revisit", 0, fields, http_headers)
    else:
        response_record = serialize_record(
            "response", 0, fields, http_headers + payload
        )
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    metadata = json.dumps({"page_id": page["page_id"], "url": page["url"]}).encode()
    return (
        serialize_record(
            "request", 1, f"{concurrent_to}{content_type_prefix}request", request
        )
        + response_record
        + serialize_record(
            "metadata", 2, f"{concurrent_to}Content-Type: application/json", metadata
        )
    )


def parse_records(file_name: str, content: bytes, bodies: bool) -> Iterator[tuple]:
    """Lazily parse a plain or gzipped WARC file into rows matching `RECORD_SCHEMA`.

    Each run of malformed bytes yields one `DAMAGED` row, and parsing resumes at the next record.
    If the file is truncated or decompression fails, the last row is a `DAMAGED` row.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    error_count, in_damaged_region = 0, False

    def make_damaged_row() -> tuple:
        return (f"{file_name}#{error_count}", DAMAGED, file_name, None, [], *[None] * 6)

    try:
        for line in stream:
            if line.isspace():
                continue
            record = _read_record(stream, bodies) if line.startswith(b"WARC/") else None
            if record:
                yield record
            elif not in_damaged_region:
                yield make_damaged_row()
                error_count += 1
            in_damaged_region = not record
    except (EOFError, OSError, zlib.error):
        yield make_damaged_row()


def _read_record(stream: io.IOBase, bodies: bool) -> tuple | None:
    """Read the record after a version line. Return None if it is malformed or truncated."""
    lines = []
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    header = b"".join(lines).decode(errors="replace").replace("\r", "")
    field_pairs = [
        (name.lower(), value.strip())
        for name, value in _HEADER_FIELD_PATTERN.findall(header)
    ]
    fields = dict(field_pairs)
    length = fields.get("content-length", "")
    record_type = fields.get("warc-type", "").lower()
    if not (
        length.isdecimal() and int(length) < 1 << 31 and "warc-record-id" in fields
    ):
        return None
    payload = stream.read(int(length))
    http_headers = None
    if len(payload) < int(length):
        return None
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, payload = [*_BLANK_LINE_PATTERN.split(payload, maxsplit=1), b""][
            :2
        ]
    return (
        fields["warc-record-id"],
        record_type,
        fields.get("warc-target-uri", "").strip("<>") or None,
        fields.get("warc-date"),
        [value for name, value in field_pairs if name == "warc-concurrent-to"],
        fields.get("warc-refers-to"),
        fields.get("warc-payload-digest"),
        http_headers and http_headers.decode("latin-1"),
        payload if bodies or record_type not in CAPTURE_TYPES else None,
        len(payload),
        _digest(payload) if record_type in CAPTURE_TYPES else None,
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_SAFE_CHARS)


def _record_id(capture_hash: str, index: int) -> str:
    """Build a UUIDv8 URN from a capture's hex hash and the record's index within the capture."""
    groups = (
        capture_hash[:8],
        capture_hash[8:12],
        f"8{capture_hash[12:15]}",
        f"8{index}{capture_hash[15:17]}",
    )
    return f"<urn:uuid:{'-'.join(groups)}-{capture_hash[17:29]}>"
