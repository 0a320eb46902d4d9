"""All pages and records here are synthetic, and some are deliberately malformed."""

import gzip
import zlib
from datetime import UTC, datetime

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.results import collect_sorted_rows
from tillhouse.llm.warc import assemble_captures, read_pages, read_records, write_warc
from tillhouse.llm.warc_records import parse_records
from tillhouse.storage.frames import create_small_df

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


def make_pages(spark, rows):
    df = create_small_df(
        spark, {"page_id": "bigint", "url": "string", "html": "string"}, rows
    )
    return with_conflicting_columns(df.coalesce(2), "payload", "original")


def make_warc_record(record_type, record_id, *links, block=b"body"):
    lines = ["WARC/1.0", f"warc-type: {record_type}", f"WARC-Record-ID: <{record_id}>"]
    lines += [
        *(f"WARC-Concurrent-To: <{link}>" for link in links),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    tricky_html = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = {
        (1, "http://a.example/1", tricky_html): ("revisit", 3),
        (2, "http://a.example/ü 2\r\nWARC-Type: x", tricky_html): ("revisit", 3),
        (3, None, tricky_html): ("response", None),
        (None, "", tricky_html): ("revisit", 3),
        (4, "http://a.example/4", None): ("revisit", 5),
        (5, "http://[broken", ""): ("response", None),
        (6, "http://a.example/6", "long " * 4_000_000): ("response", None),
    }
    archive_dir = str(tmp_path / "archive [1]")
    write_warc(make_pages(spark, [*rows, *list(rows)[:3]]), archive_dir, NOON)
    columns = ("page_id", "url", "html", "payload_bytes", "record_type", "refers_to")
    expected = [
        (page_id, url, html or "", len((html or "").encode()), *record_fields)
        for (page_id, url, html), record_fields in rows.items()
    ]
    actual = collect_sorted_rows(read_pages(spark, archive_dir), *columns)
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_writes_one_gzip_member_per_record_and_no_revisits_for_small_payloads(
    spark, tmp_path
):
    rows = [(page_id, "http://a.example/p?q=1#top", "same") for page_id in (1, 2)]
    write_warc(
        make_pages(spark, rows), str(tmp_path / "archive"), NOON, min_revisit_bytes=5
    )
    data = b"".join(path.read_bytes() for path in tmp_path.glob("*/*.warc.gz"))
    members = []
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    record_types = [
        member.split(b"\r\n")[1].removeprefix(b"WARC-Type: ") for member in members
    ]
    assert record_types == [b"request", b"response", b"metadata"] * 2
    assert b"GET /p?q=1 HTTP/1.1\r\nHost: a.example\r\n" in members[0]
    assert b"WARC-Date: 2025-01-01T12:00:00Z" in members[1]
    assert members[1].endswith(b"\r\n\r\nsame\r\n\r\n")


def test_assembles_captures_across_files_regardless_of_link_direction(spark, tmp_path):
    first = [
        make_warc_record("warcinfo", "info"),
        make_warc_record("response", "a"),
        make_warc_record("response", "b", "b-get"),
    ]
    second = [
        make_warc_record("request", "a-get", "a"),
        make_warc_record("request", "a-get", "a"),
        make_warc_record("request", "b-get"),
        make_warc_record("metadata", "b-note", "b-get"),
        make_warc_record("metadata", "both", "a", "b"),
        make_warc_record("request", "lost", "nowhere"),
        make_warc_record("resource", "c"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(second)))
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    columns = (
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id AS m",
    )
    assert collect_sorted_rows(captures_df, *columns) == [
        ("<a>", b"body", ["<a-get>"], ["<both>"]),
        ("<b>", b"body", ["<b-get>"], ["<b-note>", "<both>"]),
        ("<c>", b"body", [], []),
        ("<lost>", None, ["<lost>"], []),
    ]


def test_decodes_chunked_gzip_response_with_declared_charset(spark, tmp_path):
    compressed = gzip.compress("<p>Привет</p>".encode("koi8-r"))
    payload = b"%x\r\n%s\r\n0\r\n\r\n" % (len(compressed), compressed)
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=KOI8-R\r\n"
        b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    )
    response = make_warc_record(
        "response\r\nContent-Type: application/http", "a", block=headers + payload
    )
    (tmp_path / "wire.warc").write_bytes(response)
    actual = collect_sorted_rows(
        read_pages(spark, str(tmp_path)), "page_id", "html", "payload_bytes"
    )
    assert actual == [(None, "<p>Привет</p>", len(payload))]


def test_capture_with_many_linked_records_is_split_across_rows(spark, tmp_path):
    metadata_records = [
        make_warc_record("metadata", f"note{i}", "hot") for i in range(500)
    ]
    (tmp_path / "hot.warc").write_bytes(
        b"".join([make_warc_record("response", "hot"), *metadata_records])
    )
    captures_df = assemble_captures(
        read_records(spark, str(tmp_path)), companions_per_row=50
    )
    aggregates = (
        "count(*)",
        "count(response)",
        "sum(size(metadata))",
        "max(size(metadata)) < 100",
    )
    assert collect_sorted_rows(captures_df, *aggregates) == [(10, 1, 500, True)]


@pytest.mark.parametrize(
    ("content", "kinds"),
    [
        (b"", []),
        (
            make_warc_record("request", "a")
            + b"junk\r\nmore\r\n"
            + make_warc_record("request", "b"),
            [1, 0, 1],
        ),
        (
            make_warc_record("request", "a") + make_warc_record("request", "b")[:-6],
            [1, 0],
        ),
        (
            make_warc_record("request", "a").replace(b": 4", b": -4")
            + make_warc_record("request", "b"),
            [0, 1],
        ),
        ((gzip.compress(make_warc_record("request", "a")) * 2)[:-50], [1, 0]),
    ],
    ids=["empty", "stray lines", "cut off", "bad length", "cut gzip"],
)
def test_reports_corruption_without_losing_intact_records(content, kinds):
    actual = [row[1] for row in parse_records("file", content, bodies=True)]
    assert actual == ["request" if is_intact else "damaged" for is_intact in kinds]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(make_pages(spark, []), str(tmp_path / "archive"), NOON)
    assert collect_sorted_rows(read_pages(spark, str(tmp_path / "archive"))) == []
