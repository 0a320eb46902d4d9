"""Decode archived HTTP response bodies, which crawlers store in wire format, to text."""

import codecs
import re
import zlib

MAX_UNPACKED_BYTES = 256 << 20
"""Maximum decompressed body size. Anything larger is treated as a decompression bomb."""

# Byte order marks, and the labels that browsers read as Windows-1252 (WHATWG Encoding Standard).
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_WINDOWS_1252_ALIASES = frozenset({"ascii", "iso-8859-1", "latin1", "us-ascii"})

_CHARSET_PATTERN = r"""charset\s*=\s*["']?([\w.:-]+)"""
_HEADER_CHARSET = re.compile(rf"^content-type:.*?{_CHARSET_PATTERN}", re.MULTILINE)
_META_CHARSET = re.compile(rf"<meta\s[^>]*?{_CHARSET_PATTERN}")
_META_PRESCAN_BYTES = (
    1_024  # HTML requires a page to declare its encoding within this many bytes.
)
_CHUNKED = re.compile(r"^transfer-encoding:.*chunked", re.MULTILINE)
_CONTENT_CODING = re.compile(r"^content-encoding:[ \t]*(?:x-)?(\w+)", re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


def decode_http_body(headers: str | None, payload: bytes | None) -> str | None:
    """Dechunk, decompress and decode a payload according to its HTTP `headers`.

    Returns None if the payload is None, is a decompression bomb, or uses compression other than
    gzip or deflate. A truncated body yields partial text. Some crawlers store a decoded body with
    its original headers, so a body that does not start in the declared format is used as is.
    """
    headers = (headers or "").lower()
    if payload and _CHUNKED.search(headers):
        payload = _dechunk(payload)
    if payload and (encoding_match := _CONTENT_CODING.search(headers)):
        payload = _decompress_payload(payload, encoding_match[1])
    return None if payload is None else _decode_text(headers, payload)


def _dechunk(payload: bytes) -> bytes:
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(payload, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress_payload(payload: bytes, content_encoding: str) -> bytes | None:
    if content_encoding in ("br", "compress", "zstd"):
        return None
    # Servers send "deflate" both with and without its zlib wrapper.
    for window_bits in {"gzip": [31], "deflate": [15, -15]}.get(content_encoding, []):
        try:
            body = zlib.decompressobj(window_bits).decompress(
                payload, MAX_UNPACKED_BYTES + 1
            )
        except zlib.error:
            continue
        return body if len(body) <= MAX_UNPACKED_BYTES else None
    return payload


def _decode_text(headers: str, body: bytes) -> str:
    """Decode with the first usable BOM, header or meta tag charset, else UTF-8 or Windows-1252."""
    charsets = [
        charset for bom, charset in _BOM_ENCODINGS.items() if body.startswith(bom)
    ]
    charsets += _HEADER_CHARSET.findall(headers)
    charsets += _META_CHARSET.findall(
        body[:_META_PRESCAN_BYTES].decode("latin-1").lower()
    )
    for charset in charsets:
        try:
            text = body.decode(
                "cp1252" if charset in _WINDOWS_1252_ALIASES else charset, "replace"
            )
        except (LookupError, ValueError):
            continue
        # Some codecs can produce lone surrogates, which are invalid in UTF-8.
        return text.encode(errors="replace").decode()
    try:
        return body.decode()
    except UnicodeDecodeError:
        return body.decode("cp1252", "replace")
