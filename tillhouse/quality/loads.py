"""Load metrics for source rows skipped during extraction or merging."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillhouse.functions import exprs
from tillhouse.functions.dates import date_literal, to_utc_date
from tillhouse.functions.text import format_column_list
from tillhouse.jobs.load_logs import FIRST_WATERMARK
from tillhouse.operators.columns import add_composite_keys, union_all
from tillhouse.operators.joins import sparse_join
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.plans.warehouse import ReplayWarehouse
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.schemas import BATCHED_STORE_TABLES, SourceTable
from tillhouse.storage.scratch import materialize


def merge_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source rows by merge outcome, per table and load.

    Each row is dropped as a duplicate within the load, inserted, or ignored because it matched an
    existing key and changed nothing. `expired_rows` counts the versions that the load expired.
    """
    warehouse = ReplayWarehouse(spark, source_dir)
    count_columns = ("source_rows", "duplicate_rows", "inserted_rows", "expired_rows")
    return (
        union_all(
            _merge_metric_counts(warehouse, entity)
            for entity in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
        )
        .groupBy("table_name", "batch_date")
        .agg(*exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns)))
        .selectExpr(
            "* EXCEPT (expired_rows)",
            "source_rows - duplicate_rows - inserted_rows AS ignored_rows",
            "expired_rows",
        )
    )


def _merge_metric_counts(warehouse: ReplayWarehouse, entity: Entity) -> DataFrame:
    """Return an entity's partial counts for `merge_metrics` to aggregate."""
    source_df = add_composite_keys(warehouse.source_rows(entity), entity.composed_keys)
    if entity.recency:
        count_exprs = exprs(source_rows="count(*)", duplicate_rows="count(*) - 1")
        source_counts = (
            source_df.groupBy(entity.key, "batch_date")
            .agg(*count_exprs)
            .drop(entity.key)
        )
    else:
        source_counts = source_df.selectExpr(
            "batch_date", "1L AS source_rows", "0L AS duplicate_rows"
        )
    version_counts_expr = (
        f"stack(2, {to_utc_date('inserted_date')}, 1L, 0L,"
        f" {to_utc_date('modified_date')}, 0L, if(is_current, 0L, 1L))"
        " AS (batch_date, inserted_rows, expired_rows)"
    )
    silver_df = warehouse.silver(entity, "inserted_date", "modified_date", "is_current")
    counts = source_counts.unionByName(
        silver_df.selectExpr(version_counts_expr), allowMissingColumns=True
    )
    return counts.withColumn("table_name", lit(entity.name))


def watermark_missed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late-arriving rows skipped by the load date watermark, per table and batch.

    A skipped row is lost unless the same content also arrived on time in another batch.
    """
    folder = SourceFolder(spark, source_dir)
    watermarks = ", ".join(
        date_literal(day) for run in _get_run_watermarks(folder) for day in run
    )
    source_df = _union_batched_tables(folder).selectExpr(
        "*", f"changed_on < map({watermarks})[batch_date] AS is_skipped"
    )
    join_keys = ["table_name", "fingerprint", "content"]
    # Skipped rows are rare, so compare full content only for them and rows with a matching hash.
    if_skipped = {
        name: f"if(is_skipped, {name}, NULL)" for name in ("fingerprint", "content")
    }
    group_keys = exprs("table_name", "batch_date", "is_skipped", **if_skipped)
    counts = materialize(source_df.groupBy(*group_keys).count())
    skipped_df = counts.filter("is_skipped")
    fingerprints = skipped_df.select("fingerprint")
    on_time_df = sparse_join(
        source_df.filter("NOT is_skipped"), fingerprints, ["fingerprint"], "left_semi"
    )
    lost_df = skipped_df.join(
        on_time_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return (
        counts.selectExpr(
            "table_name", "batch_date", "is_skipped", "count", "0L AS lost"
        )
        .union(lost_df.selectExpr("table_name", "batch_date", "false", "0L", "count"))
        .groupBy("table_name", "batch_date")
        .agg(
            *exprs(
                arrived_rows="sum(count)",
                skipped_rows="sum(if(is_skipped, count, 0))",
                lost_rows="sum(lost)",
            )
        )
    )


def watermark_lookback_options(
    spark: SparkSession, source_dir: str, lookbacks: Sequence[int] = (0, 7, 30, 90, 180)
) -> DataFrame:
    """Compare the coverage and cost of watermark lookback windows for incremental extraction.

    Per table and `lookback_days`, `skipped_rows` counts rows that would still never be extracted,
    `copies` counts row extractions across all runs, and `source_rows` is the source row count.
    """
    folder = SourceFolder(spark, source_dir)
    run_structs = ", ".join(
        f"struct({date_literal(run_date)} AS day, {date_literal(watermark)} AS watermark)"
        for run_date, watermark in _get_run_watermarks(folder)
    )
    is_extracted = (
        "run.day >= batch_date AND changed_on >= run.watermark - lookback_days"
    )
    return (
        _union_batched_tables(folder)
        .groupBy("table_name", "batch_date", "changed_on")
        .count()
        .withColumn("lookback_days", explode(lit(list(lookbacks))))
        .selectExpr(
            "*", f"size(filter(array({run_structs}), run -> {is_extracted})) AS times"
        )
        .groupBy("table_name", "lookback_days")
        .agg(
            *exprs(
                source_rows="sum(count)",
                skipped_rows="sum(if(times = 0, count, 0))",
                copies="sum(count * times)",
            )
        )
    )


def _get_run_watermarks(folder: SourceFolder) -> list[tuple[date, date]]:
    """Pair each run date with its watermark (the previous run date). The result is never empty."""
    run_dates = folder.run_days() or [FIRST_WATERMARK]
    return list(zip(run_dates, [FIRST_WATERMARK, *run_dates], strict=False))


def _union_batched_tables(folder: SourceFolder) -> DataFrame:
    """Union all batched store tables into a common schema."""

    def read_normalized(table: SourceTable) -> DataFrame:
        source_names = {common: source for source, common in table.renames.items()}
        columns = [name for name in table.schema if name != "batch_date"]
        string_casts = ", ".join(f"string({name})" for name in columns)
        return folder.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "batch_date",
            f"{source_names.get('modified_date') or source_names['insert_date']} AS changed_on",
            f"xxhash64({format_column_list(columns)}) AS fingerprint",
            f"array({string_casts}) AS content",
        )

    return union_all(map(read_normalized, BATCHED_STORE_TABLES))
