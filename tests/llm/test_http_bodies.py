"""Test HTTP body decoding on synthetic responses, some deliberately mislabelled or corrupted."""

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.http_bodies import decode_http_body

PAGE = "<p>Café “au lait”</p>"
CHUNKED = "Transfer-Encoding: chunked"
GZIP = "Content-Encoding: gzip"
DEFLATE = "Content-Encoding: deflate"
CASES = {
    "no label, UTF-8": (None, PAGE.encode(), PAGE),
    "no label, not UTF-8": ("", PAGE.encode("cp1252"), PAGE),
    "Latin-1 label": (
        'Content-Type: text/html; charset="ISO-8859-1"',
        PAGE.encode("cp1252"),
        PAGE,
    ),
    "mark before header": (
        "Content-Type: a/b; charset=koi8-r",
        PAGE.encode("utf-16"),
        PAGE,
    ),
    "meta after unusable header": (
        "Content-Type: text/html; charset=hex",
        "<META charset=Shift_JIS>東京".encode("shift_jis"),
        "<META charset=Shift_JIS>東京",
    ),
    "lone surrogate": ("Content-Type: text/html; charset=utf-7", b"a+2AA-", "a?"),
    "chunks": (
        CHUNKED,
        b"2;note\r\nab\r\nA\r\n0\r\n3456789\r\n0\r\nX: y\r\n",
        "ab0\r\n3456789",
    ),
    "cut chunk": (CHUNKED, b"2\r\nab\r\nFFFF\r\ncd", "abcd"),
    "wrapped deflate": (DEFLATE, zlib.compress(PAGE.encode()), PAGE),
    "bare deflate": (DEFLATE, zlib.compress(PAGE.encode(), wbits=-15), PAGE),
    "cut gzip": (GZIP, gzip.compress(PAGE.encode())[:-8], PAGE),
    "decoded by the crawler": (f"{CHUNKED}\r\n{GZIP}", PAGE.encode(), PAGE),
    "another method": ("Content-Encoding: br", b"\x0b\x02\x80", None),
    "empty": (GZIP, b"", ""),
    "null": (GZIP, None, None),
}


@pytest.mark.parametrize(("head", "payload", "text"), CASES.values(), ids=list(CASES))
def test_decodes_body_to_expected_text(head, payload, text):
    assert decode_http_body(head, payload) == text


def test_decompression_bomb_returns_none(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.http_bodies.MAX_UNPACKED_BYTES", 100)
    assert decode_http_body(GZIP, gzip.compress(b"a" * 100)) == "a" * 100
    assert decode_http_body(GZIP, gzip.compress(b"a" * 101)) is None


@settings(database=None, deadline=None)
@given(head=st.sampled_from(["", CHUNKED, GZIP, DEFLATE]), payload=st.binary())
def test_arbitrary_bytes_decode_to_valid_unicode(head, payload):
    text = decode_http_body(head, payload)
    assert text.encode().decode() == text
