"""Run the corpus operators with production settings on a folder of Parquet tables."""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.jaccard import find_near_duplicate_groups
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.sharding import TEXT_GROUP_EXPR, TEXT_SIZE_EXPR, assign_shards
from tillhouse.llm.substrings import remove_duplicate_substrings
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.llm.warc import read_pages, write_warc
from tillhouse.storage.files import literal_path
from tillhouse.storage.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
"""Documents scoring at or above this threshold are classified as toxic."""
IS_HOLDOUT = "crc32(cast(doc_id AS string)) % 4 = 2"
"""Selects the holdout set, whose labels are excluded from training and reserved for evaluation."""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `folder`."""
    return spark.read.parquet(literal_path(f"{folder.rstrip('/')}/{name}.parquet"))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` using the folder's labels, excluding the holdout set."""
    labels = read_table(spark, folder, "labels")
    return fit_toxicity(docs, labels.filter(f"NOT ({IS_HOLDOUT})"))


def load_production_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual vocabulary from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return bpe.load_ranks(os.path.join(folder, VOCABULARY_FILE))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files to shared scratch storage and read back the record metadata."""
    archive_path = new_scratch_path(spark, "archive")
    write_warc(read_table(spark, folder, "pages"), archive_path, datetime.now(UTC))
    return read_pages(spark, archive_path, bodies=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share 80% or more of their five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document and summarise the remaining text."""
    words_expr = r"regexp_extract_all(coalesce(text, ''), r'[^\x20\x09-\x0D]+', 0)"
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(array_join({words_expr}, ' '), 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, with the supporting labelled examples as evidence."""
    docs = read_table(spark, folder, "documents")
    scored = train_toxicity_model(spark, docs, folder).score(docs)
    prediction_expr = f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{IS_HOLDOUT} AS held_out", "score", prediction_expr, "evidence"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings, k=20
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = scan_licences(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "licence", "dice", "passage", "licences")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents sharing a 13-word window with a benchmark item, allowing two changed words."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "longest_overlap")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    ranks = load_production_ranks(tokenizer_dir)
    encoded = bpe.encode(read_table(spark, folder, "documents"), ranks)
    return bpe.decode(encoded, ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        f"{TEXT_SIZE_EXPR} AS size",
        f"{TEXT_GROUP_EXPR} AS text_md5",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(docs, shards=24, size="size", group="text_md5").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
