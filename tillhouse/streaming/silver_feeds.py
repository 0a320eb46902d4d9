"""Streaming ingestion into silver tables, using the same rules as the scheduled jobs.

Batches must arrive complete and in date order. Multiple pending batches are still treated as
separate loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.silver import merge_batches
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import CUSTOMERS, REVIEWS
from tillhouse.plans.warehouse import Lake
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.review_files import read_review_files, watch_review_files
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.streaming.sinks import start_loads


def start_merges(
    lake: Lake, entity: Entity, stream_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of source rows into a silver table in batch date order."""

    def merge_micro_batch(batch_df: DataFrame, label: str) -> None:
        merge_batches(lake, entity, batch_df, f"{label}-")

    return start_loads(lake, entity.name, stream_df, merge_micro_batch, interval)


def start_reviews(lake: Lake, interval: str | None = None) -> StreamingQuery:
    """Append new reviews from the landing folder, with a single write for all pending files."""

    def insert_reviews(files_df: DataFrame, label: str) -> None:
        reviews_df = read_review_files(
            lake.spark, *(file.path for file in files_df.collect())
        )
        REVIEWS.merge_several(lake.silver_table(REVIEWS), reviews_df, label)

    HadoopFileSystem(lake.spark, lake.root).make_folder(lake.review_landing())
    file_stream_df = watch_review_files(lake.spark, lake.review_landing())
    return start_loads(lake, REVIEWS.name, file_stream_df, insert_reviews, interval)


def stream_customer_history(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process both stores' change feeds and return the updated customer history."""
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    start_merges(
        lake, CUSTOMERS, folder.stream_common(CUSTOMERS.sources)
    ).awaitTermination()
    return lake.silver_table(CUSTOMERS).read()


def stream_landed_reviews(spark: SparkSession, lake_root: str) -> DataFrame:
    """Validate and ingest new review files from the landing folder, then return all reviews."""
    lake = Lake(spark, lake_root)
    start_reviews(lake).awaitTermination()
    return lake.silver_table(REVIEWS).read()
