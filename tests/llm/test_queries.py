"""Check queries on the full sample tables against reference SQL or plain Python."""

import zlib
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from tests.support.results import assert_same_rows, collect_sorted_rows, run_duckdb
from tillhouse.expected_sql import expected_sql
from tillhouse.llm import queries
from tillhouse.llm.bpe import SPLIT_PATTERN

EXPECTED_SCHEMAS = {
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint"
    ),
    queries.near_duplicate_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint",
    queries.repeated_passage_removal: (
        "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string"
    ),
    queries.embedding_neighbours: "query_id:bigint,rank:int,vec_id:bigint,score:double",
}


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result = query(spark, sample_dir)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert_same_rows(
        result.toArrow(), run_duckdb(sample_dir, expected_sql(query.__name__))
    )


def test_token_digests_match_tiktoken(spark, sample_dir, texts):
    ranks = queries.load_production_ranks()
    expected = []
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc_id, text in texts.items():
        ids = encoding.encode_ordinary(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(queries.token_round_trip(spark, sample_dir)) == expected


def test_shards_are_balanced(spark, sample_dir, texts):
    rows = collect_sorted_rows(queries.document_shards(spark, sample_dir))
    shard_totals = Counter()
    for doc_id, size, crc, strategy, shard, _, resized_shard in rows:
        content = texts[doc_id].encode()
        assert (size, crc, strategy, resized_shard) == (
            len(content) + 8,
            zlib.crc32(content),
            "bytes",
            None,
        )
        shard_totals[shard] += size
    assert (len(rows), sorted(shard_totals)) == (len(texts), list(range(24)))
    assert max(shard_totals.values()) < 1.001 * min(shard_totals.values())


def test_detects_every_declared_licence(spark, sample_dir, texts):
    licences_by_doc = dict(
        collect_sorted_rows(
            queries.document_licences(spark, sample_dir), "doc_id", "licences"
        )
    )
    for licence, phrase in {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
    }.items():
        expected_ids = {doc_id for doc_id, text in texts.items() if phrase in text}
        assert expected_ids and expected_ids == {
            doc_id for doc_id in licences_by_doc if licence in licences_by_doc[doc_id]
        }


def test_flags_every_document_containing_a_benchmark_item(spark, sample_dir, texts):
    items = [
        item.text
        for item in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = queries.benchmark_contamination(spark, sample_dir).filter("contaminated")
    flagged = {doc_id for (doc_id,) in collect_sorted_rows(flagged, "doc_id")}
    assert exact_match_ids and exact_match_ids <= flagged
    assert len(flagged) < 0.1 * len(texts)
