"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, struct

from tillhouse.storage.scratch import materialize, working_copies

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_STAGING_CONF = {SHUFFLE_CLEANUP_KEY: "true", ARROW_BATCH_BYTES_KEY: "6m"}

TEXT_EXPR = "make_valid_utf8(coalesce(cast(text AS string), ''))"
"""Normalised document text: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""

ROW_KEY_EXPR = f"xxhash64(cast(doc_id AS bigint), {TEXT_EXPR})"
"""Key for joining results back to input rows, even if `doc_id` is null or not unique."""


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `row_key` and a non-null `text`."""
    return docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id",
        f"{ROW_KEY_EXPR} AS row_key",
        f"{TEXT_EXPR} AS text",
    )


def pack_row_struct(rows: DataFrame, *temp_cols: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with `temp_cols`."""
    return rows.select(struct("*").alias("row"), *temp_cols)


def unpack_row_struct(rows: DataFrame, **results: str) -> DataFrame:
    """Unpack the `row` struct and add result columns, overwriting any of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns.update({name: expr(value).alias(name) for name, value in results.items()})
    return rows.select(*columns.values())


def evaluate_once(column: Column) -> Column:
    """Wrap a column so Spark does not recompute it in a second worker for a downstream filter."""
    return explode(array(column))


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Pack `docs` into a struct and left-join `results` (one row per `doc_id` and `row_key`)."""
    keys = [
        expr("cast(doc_id AS bigint) AS own_id"),
        expr(f"{ROW_KEY_EXPR} AS own_key"),
    ]
    join_condition = expr("own_id <=> doc_id AND own_key = row_key")
    return pack_row_struct(docs, *keys).join(results, join_condition, "left")


def staged(rows: DataFrame) -> DataFrame:
    """Materialize rows to shared storage and immediately clean up the upstream shuffle files.

    Arrow batches for Python workers are kept small, since several copies of each are held outside
    the executor's heap.
    """
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STAGING_CONF}
    for name, value in _STAGING_CONF.items():
        conf.set(name, value)
    try:
        return materialize(rows)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def stage_and_clean_up(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `step` and clean up any intermediate data it staged."""
    outer_context = copy_context()
    with working_copies(spark):
        return outer_context.run(staged, step())


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_array(start: str, stop: str) -> str:
    """Build a SQL expression for the possibly empty array of integers in [`start`, `stop`)."""
    return f"if(({start}) < ({stop}), sequence({start}, ({stop}) - 1), array())"
