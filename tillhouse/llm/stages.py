"""Pipeline stages that transform raw documents into token ids.

Each stage takes a SparkSession, the output of the previous stage, and the folder of input tables.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.frames import staged, unpack_row_struct, pack_row_struct
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    load_production_ranks,
    read_table,
    train_toxicity_model,
)
from tillhouse.llm.substrings import remove_duplicate_substrings


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, or all if there are no labels."""
    scored = train_toxicity_model(spark, docs, folder).score(
        _isolate_input_columns(docs)
    )
    return unpack_row_struct(scored.filter(col("score") < TOXICITY_THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents that lose every word.

    If there is an `n_chars` column, it is recomputed for the modified texts.
    """
    deduped = remove_duplicate_substrings(_isolate_input_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updates = {"text": "text"}
    if dtype := dict(docs.dtypes).get("n_chars"):
        updates["n_chars"] = (
            f"if(n_removed > 0, cast(length(text) AS {dtype}), row.n_chars)"
        )
    return unpack_row_struct(deduped, **updates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that overlap any item of the benchmark table in `folder`."""
    flagged = flag_contamination(
        _isolate_input_columns(docs), read_table(spark, folder, "benchmark")
    )
    return unpack_row_struct(flagged.filter("NOT contaminated"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and the SHA-256 digest of the decoded tokens."""
    ranks = load_production_ranks()
    # Materialise between encoding and decoding so each task needs one Python worker instead of two.
    return bpe.decode(staged(bpe.encode(docs, ranks)), ranks).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _isolate_input_columns(docs: DataFrame) -> DataFrame:
    """Expose only `doc_id` and `text`, so an operator's output cannot overwrite other columns."""
    return pack_row_struct(docs, col("doc_id"), col("text"))
