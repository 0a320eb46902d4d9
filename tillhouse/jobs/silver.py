"""Jobs that merge source loads into the silver tables."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.dates import date_literal
from tillhouse.jobs.publishing import publish
from tillhouse.operators.columns import union_all
from tillhouse.parallel import JobPool, parallel_map
from tillhouse.plans import silver
from tillhouse.plans.entity import Entity
from tillhouse.plans.warehouse import Lake
from tillhouse.retries import Retries
from tillhouse.sources.folder import SourceFolder, get_batch_dates, standardize_rows
from tillhouse.storage.extract import Extract
from tillhouse.storage.scratch import materialize, working_copies

MAX_SOURCE_SCANS = 8
"""Above this many pending batches, the source is partitioned by batch once to avoid rescans."""

# A table is loaded after the tables that its foreign keys reference.
JOB_DEPENDENCIES = {
    silver.ORDERS: (silver.CUSTOMERS,),
    silver.REVIEWS: (silver.PRODUCTS,),
    silver.ORDER_ITEMS: (silver.ORDERS, silver.PRODUCTS),
}


class JobSkipped(RuntimeError):
    """Raised when a job is skipped because an upstream job failed."""


def register_entity(lake: Lake, entity: Entity) -> None:
    """Register a silver table in the catalog."""
    comment = f"Both stores' {entity.name}, expired and quarantined rows included"
    publish(lake, "silver", entity.name, lake.silver_table(entity), comment)


def merge_load(lake: Lake, entity: Entity, source_df: DataFrame, label: str) -> None:
    """Merge source rows as a single load, unless a load with this label is already committed."""
    table = lake.silver_table(entity)
    if not table.holds(label):
        entity.merge(table, source_df, label)


def merge_batches(
    lake: Lake, entity: Entity, source_df: DataFrame, label_prefix: str = ""
) -> None:
    """Merge each batch date in the source as a separate load, oldest first.

    Streaming jobs pass a `label_prefix` and also skip dates already merged by scheduled jobs.
    """
    table = lake.silver_table(entity)
    if "batch_date" not in source_df.columns:
        entity.merge(table, source_df, label_prefix)
        return
    prefixes = {"", label_prefix}
    pending_dates = [
        d
        for d in get_batch_dates(source_df)
        if not any(table.holds(f"{p}{d}") for p in prefixes)
    ]
    if len(pending_dates) > MAX_SOURCE_SCANS:
        source_df = materialize(
            source_df.filter(f"batch_date >= {date_literal(pending_dates[0])}"),
            "batch_date",
        )
    for batch_date in pending_dates:
        batch_df = source_df.filter(f"batch_date = {date_literal(batch_date)}")
        with working_copies(lake.spark):
            entity.merge(table, batch_df, f"{label_prefix}{batch_date}")
    if not table.loads():
        table.append_rows([])


def run_in_dependency_order(
    spark: SparkSession,
    job: Callable[[Entity], None],
    entities: Sequence[Entity] = silver.SILVER_TABLES,
    retries: Retries = Retries(),
) -> None:
    """Run a job for each silver table as soon as its upstream jobs finish.

    If a job exhausts its retries, its downstream jobs are skipped, independent jobs still
    finish, and all failures are raised as an exception group.
    """

    def run_job(entity: Entity, dependencies: list[Future]) -> None:
        if any(future.exception() for future in dependencies):
            raise JobSkipped(entity.name)
        retries.run(f"the silver job for {entity.name}", lambda: job(entity))

    futures: dict[Entity, Future] = {}
    with JobPool(spark, len(entities)) as pool:
        for entity in entities:
            upstream_futures = [
                futures[upstream] for upstream in JOB_DEPENDENCIES.get(entity, ())
            ]
            futures[entity] = pool.submit(run_job, entity, upstream_futures)
    if errors := [
        error for future in futures.values() if (error := future.exception())
    ]:
        raise BaseExceptionGroup("silver jobs failed", errors)


def rebuild_table(
    lake: Lake, entity: Entity, source_df: DataFrame, end_date: date | None
) -> None:
    """Overwrite a table by replaying all its loads. `end_date` is the date of the last load.

    This takes one write for any number of loads, and readers see the old table until it commits.
    """
    lake.silver_table(entity).replace(entity.replay(source_df), str(end_date or ""))


def bootstrap_missing_tables(
    lake: Lake, source_dir: str, entities: Iterable[Entity]
) -> None:
    """Backfill each missing table from all batches in a source folder, in a single write."""
    folder = SourceFolder(lake.spark, source_dir)

    def bootstrap_table(entity: Entity) -> None:
        source_df = folder.read_common(entity.sources)
        batch_dates = (
            get_batch_dates(source_df) if "batch_date" in source_df.columns else []
        )
        rebuild_table(lake, entity, source_df, max(batch_dates, default=None))

    parallel_map(
        lake.spark,
        bootstrap_table,
        [e for e in entities if not lake.silver_table(e).loads()],
    )


def rebuild_from_archive(
    lake: Lake, entity: Entity, store_folders: Mapping[str | None, str]
) -> DataFrame:
    """Rebuild a table from the extracts retained in each store's bronze folder, and return it.

    Extracts with the same run day form one load. `store_folders` is keyed by datasource, or
    by None for the review files, which are not tied to a store.
    """
    source_dfs, run_days = [], []
    for source in (
        source for source in entity.sources if source.datasource in store_folders
    ):
        schema = {**source.schema, "datasource": "string"}
        extract = Extract(
            lake.spark, store_folders[source.datasource], source.name, schema
        )
        if not extract.is_whole():
            raise FileNotFoundError(f"old extracts of {source.name} have expired")
        datasource = coalesce("datasource", lit(source.datasource))
        extract_df = extract.read_stored().withColumns(
            {"batch_date": col("run_day"), "datasource": datasource}
        )
        source_dfs.append(standardize_rows(source, extract_df))
        run_days += [stored.run_day for stored in extract.stored()]
    if not source_dfs or (not run_days and lake.silver_table(entity).loads()):
        raise FileNotFoundError(
            f"no extracts to rebuild {entity.name} from in {store_folders}"
        )
    rebuild_table(lake, entity, union_all(source_dfs), max(run_days, default=None))
    return lake.silver(entity)


def get_row_counts(lake: Lake) -> DataFrame:
    """Return the row count of each silver table."""
    return union_all(
        lake.silver(entity).selectExpr(
            f"'{entity.name}' AS table_name", "count(*) AS row_count"
        )
        for entity in silver.SILVER_TABLES
    )


def silver_layer_run(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally load all six silver tables from a source folder and return their row counts."""
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    run_in_dependency_order(
        spark, lambda e: merge_batches(lake, e, folder.read_common(e.sources))
    )
    return get_row_counts(lake)


def silver_backfill(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill a new lake's silver tables with one write per table and return their row counts.

    Produces the same tables as `silver_layer_run`, but years of daily batches cost no more than one
    batch of the same total size. Later batches can be merged incrementally.
    """
    lake = Lake(spark, lake_root)
    bootstrap_missing_tables(lake, source_dir, silver.SILVER_TABLES)
    return get_row_counts(lake)


def load_entity(
    spark: SparkSession, source_dir: str, entity: Entity, lake_root: str | None = None
) -> DataFrame:
    """Merge a source folder's unprocessed batches into one silver table and return the table."""
    lake = Lake(spark, lake_root)
    merge_batches(
        lake, entity, SourceFolder(spark, source_dir).read_common(entity.sources)
    )
    return lake.silver(entity)


def silver_customers(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load both stores' customers as SCD Type 2, tracking name and contact changes."""
    return load_entity(spark, source_dir, silver.CUSTOMERS, lake_root)


def customer_history_null_safe(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load customers with null-safe comparison, so changes to or from null also add a version."""
    return load_entity(spark, source_dir, silver.NULL_SAFE_CUSTOMERS, lake_root)


def silver_products(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load both stores' products as SCD Type 2, tracking price, stock and listing changes."""
    return load_entity(spark, source_dir, silver.PRODUCTS, lake_root)


def silver_orders(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load both stores' order headers insert-only. Later updates to an order are ignored."""
    return load_entity(spark, source_dir, silver.ORDERS, lake_root)


def orders_upsert(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert order headers into a latest-state table that reflects status changes."""
    return load_entity(spark, source_dir, silver.LATEST_ORDERS, lake_root)


def silver_order_items(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load both stores' order items with discounts as fractions. Redelivered items are ignored."""
    return load_entity(spark, source_dir, silver.ORDER_ITEMS, lake_root)


def silver_product_categories(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the categories table with both stores' current snapshots."""
    return load_entity(spark, source_dir, silver.CATEGORIES, lake_root)


def silver_product_reviews(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load reviews with typed ratings and dates. Later updates to a review are ignored."""
    return load_entity(spark, source_dir, silver.REVIEWS, lake_root)
