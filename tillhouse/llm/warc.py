"""Write pages as WARC (web archive) files, and read them back as one nested row per capture."""

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.functions import exprs
from tillhouse.llm.frames import staged
from tillhouse.llm.http_bodies import decode_http_body
from tillhouse.llm.warc_records import (
    CAPTURE_TYPES,
    RECORD_SCHEMA,
    serialize_capture,
    parse_records,
)
from tillhouse.operators.joins import hot_keys, salted_join, skew_join
from tillhouse.storage.files import HadoopFileSystem, literal_path

PAGES_PER_FILE = 10_000
COMPANIONS_PER_ROW = 1_000
"""A capture with more request and metadata records than this is split across multiple rows."""

_BATCH_SIZE = 500
_IS_CAPTURE = f"record_type IN {CAPTURE_TYPES}"
_IS_COMPANION = "record_type IN ('request', 'metadata')"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    gzip_level: int = 1,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) as `.warc.gz` files in a new directory.

    Each record is a separate gzip member, so that other tools can seek to it.

    Each page produces a request, a response and a metadata record; the metadata holds its id and
    exact URL. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with
    the highest `page_id` gets the response, and the others get a revisit record that refers to it.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and null ids sort
    first. Record ids are derived from row values, so duplicate rows are read back as one capture.
    Other columns are ignored.
    """
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.selectExpr(
        "cast(page_id AS bigint) AS page_id",
        "make_valid_utf8(cast(url AS string)) AS url",
        "coalesce(cast(cast(html AS string) AS binary), x'') AS payload",
    ).selectExpr("*", "sha1(payload) AS digest")
    captures = captures.selectExpr(
        "*", f"md5(to_json(struct(page_id, url, digest, '{date}'))) AS capture"
    )
    revisits = _find_revisits(
        captures.where(f"length(payload) >= {min_revisit_bytes}").drop("payload")
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                chunk = batch.slice(start, _BATCH_SIZE).to_pylist()
                lines = [
                    _encode_as_line(serialize_capture(page, date, gzip_level))
                    for page in chunk
                ]
                yield pa.record_batch({"value": lines})

    lines = captures.join(revisits, "capture", "left").mapInArrow(
        serialize_pages, "value binary"
    )
    writer = lines.selectExpr("cast(value AS string)").write
    writer.option("maxRecordsPerFile", PAGES_PER_FILE).text(
        output_dir, "none", lineSep="\0"
    )
    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    for name in fs.find(output_dir, "part-*.txt"):
        fs.move(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def read_records(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` as one row per record.

    See `warc_records.RECORD_SCHEMA` for the schema. Sizes and digests are computed from the bytes
    read. If `bodies` is false, capture payloads are measured and then discarded. Malformed or
    truncated records produce rows of type 'damaged'. Each task holds one file at a time in its
    stored (compressed) form, which Spark limits to 2 GB.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                records = parse_records(file_path.as_py(), content.as_py(), bodies)
                while len(chunk := pa.array(records, RECORD_SCHEMA, size=_BATCH_SIZE)):
                    yield pa.RecordBatch.from_struct_array(chunk)

    files = spark.read.load(literal_path(path), "binaryFile", recursiveFileLookup=True)
    return files.select("path", "content").mapInArrow(
        parse_files, from_arrow_type(RECORD_SCHEMA)
    )


def assemble_captures(
    records: DataFrame, companions_per_row: int = COMPANIONS_PER_ROW
) -> DataFrame:
    """Join the records of each capture on their WARC-Concurrent-To ids, across all files.

    Returns `capture_id`, the `response` (or revisit or resource) and the arrays `requests` and
    `metadata`. Links are undirected and may pass through one intermediate request or metadata
    record. A record linked to several captures appears in each, and an orphan record gets its own
    row with a null response. Duplicate records and other record types are dropped. `part` is 0
    except in the overflow rows of a capture with more than `companions_per_row` linked records.
    """
    records = staged(records.where(f"{_IS_CAPTURE} OR {_IS_COMPANION}"))
    capture_ids = staged(_resolve_capture_ids(records))
    oversized = (
        capture_ids.groupBy("capture_id").count().where(f"count > {companions_per_row}")
    )
    part = f"int(pmod(xxhash64(record_id), ceil(count / {companions_per_row})))"
    capture_ids = skew_join(capture_ids, staged(oversized), ["capture_id"], "left")
    nested = records.selectExpr("record_id", "record_type", "struct(*) AS record")

    def build_collect_expr(record_type: str) -> str:
        return f"array_sort(collect_set(record) FILTER (WHERE record_type = '{record_type}'))"

    return (
        skew_join(nested, capture_ids, ["record_id"], "left")
        .groupBy(
            *exprs(
                capture_id="coalesce(capture_id, record_id)",
                part=f"coalesce({part}, 0)",
            )
        )
        .agg(
            *exprs(
                response=f"min(record) FILTER (WHERE {_IS_CAPTURE})",
                requests=build_collect_expr("request"),
                metadata=build_collect_expr("metadata"),
            )
        )
    )


def read_pages(spark: SparkSession, path: str, bodies: bool = True) -> DataFrame:
    """Read one row per capture, resolving each revisit to the payload of its original response.

    Returns `page_id`, `url`, `html` (null if `bodies` is false), `payload_bytes`, `payload_digest`,
    `record_type` and `refers_to`, the original response's `page_id`. Ids are null in archives
    written by other tools. Payload columns are null if a revisit's original response is missing.

    `html` is decoded by `http_bodies.decode_http_body`; size and digest describe the stored payload.
    """

    @arrow_udf("string")
    def decode_bodies(http_heads: pa.Array, payloads: pa.Array) -> pa.Array:
        pairs = zip(http_heads, payloads, strict=True)
        return pa.array(
            (decode_http_body(head.as_py(), raw.as_py()) for head, raw in pairs),
            pa.string(),
        )

    html = decode_bodies("http_head", "payload") if bodies else lit(None).cast("string")
    page_metadata = (
        "from_json(string(get(metadata, 0).payload), 'page_id bigint, url string')"
    )
    captures = staged(
        assemble_captures(read_records(spark, path, bodies))
        .where("response IS NOT NULL")
        .selectExpr("response.*", f"{page_metadata} AS facts")
        .withColumn("html", html)
        .selectExpr(
            "record_id",
            "record_type",
            "refers_to",
            "facts.page_id",
            "coalesce(facts.url, nullif(target_uri, 'about:blank')) AS url",
            "struct(html, payload_bytes, payload_digest) AS body",
        )
    )
    responses = captures.where("record_type <> 'revisit'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original_id", "body"
    )
    revisits = captures.where("record_type = 'revisit'").drop("body")
    return (
        skew_join(revisits, originals, ["refers_to"], "left")
        .unionByName(responses, allowMissingColumns=True)
        .select(
            "page_id",
            "url",
            "body.*",
            "record_type",
            col("original_id").alias("refers_to"),
        )
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Map each `capture` with a duplicate payload to its `original`."""
    captures = staged(captures)
    originals = (
        captures.groupBy("digest")
        .agg(*exprs(original="max(struct(page_id, capture, url))", copies="count(*)"))
        .where("copies > 1")
    )
    duplicates = salted_join(
        captures, originals, "digest", hot_keys(captures, "digest"), "capture"
    )
    revisits = duplicates.where("capture <> original.capture")
    return staged(revisits.select("capture", "original").distinct())


def _encode_as_line(members: bytes) -> bytes:
    """Strip the final zero byte from gzip members; the writer restores it as the line separator.

    This lets Spark's text writer store them, with its commit protocol and on any file system. A
    member ends with its uncompressed size, whose last byte is zero below 16 MB. If the last byte is
    not zero, an empty member is appended first.
    """
    return (members + gzip.compress(b"", mtime=0) if members[-1] else members)[:-1]


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each request and metadata `record_id` to the `capture_id` of every linked capture."""
    directed_links = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    links = directed_links.selectExpr(
        "stack(2, record_id, other, other, record_id) AS (record_id, other)"
    )
    companions = records.where(_IS_COMPANION).select("record_id")
    captures = records.where(_IS_CAPTURE).selectExpr(
        "record_id AS other", "other AS capture_id"
    )
    links = skew_join(links, companions, ["record_id"], "left_semi")
    links = staged(skew_join(links, captures.distinct(), ["other"], "left").distinct())
    direct = links.where("capture_id IS NOT NULL").drop("other")
    unresolved = links.where("capture_id IS NULL").drop("capture_id")
    indirect = skew_join(
        unresolved, direct.withColumnRenamed("record_id", "other"), ["other"]
    )
    return direct.unionByName(indirect.drop("other"))
