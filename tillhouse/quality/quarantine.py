"""Reports on quarantined rows and the validation rules they failed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.dates import to_utc_date
from tillhouse.operators.columns import add_composite_keys, union_all
from tillhouse.operators.joins import skew_join
from tillhouse.operators.rules import failed_columns, meets_all
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import CUSTOMERS, ORDER_ITEMS, ORDERS, SILVER_TABLES
from tillhouse.plans.warehouse import ReplayWarehouse, open_warehouse

_WORKLIST_SCHEMA = {
    "table_name": "string",
    "record_key": "string",
    "datasource": "string",
    "failed_columns": "string",
}


def silver_flag_counts(
    spark: SparkSession, location: str, entity: Entity = CUSTOMERS
) -> DataFrame:
    """Count a silver table's rows for each value of `is_quarantined` and of `is_current`."""
    flags = "stack(2, 'is_quarantined', is_quarantined, 'is_current', is_current)"
    return (
        open_warehouse(spark, location)
        .silver(entity, "is_quarantined", "is_current")
        .selectExpr(f"{flags} AS (flag, flag_value)")
        .groupBy("flag", "flag_value")
        .agg(*exprs(cnt="count(*)"))
    )


def quarantine_worklist(
    spark: SparkSession, location: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return all current quarantined silver rows with the columns that failed validation."""
    warehouse = open_warehouse(spark, location)
    quarantined_df = union_all(
        warehouse.current(entity, *_validation_columns(entity))
        .filter("is_quarantined")
        .selectExpr(
            f"'{entity.name}' AS table_name",
            f"{entity.key} AS record_key",
            "datasource",
            f"{failed_columns(entity.rules)} AS failed_columns",
        )
        for entity in SILVER_TABLES
    )
    worklist = warehouse.result_lake(lake_root).table(
        "audit/quarantine_worklist", _WORKLIST_SCHEMA
    )
    worklist.replace(quarantined_df)
    return worklist.read()


def _validation_columns(entity: Entity) -> list[str]:
    return sorted({entity.key, "datasource", "is_quarantined", *entity.rules})


def quarantine_blocked_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders and lines that remain quarantined despite a valid row in a later batch.

    The insert-only merge ignores such corrections until `quarantine_release` applies them.
    """
    warehouse = ReplayWarehouse(spark, source_dir)
    return union_all(
        _find_blocked_corrections(warehouse, entity) for entity in (ORDERS, ORDER_ITEMS)
    )


def _find_blocked_corrections(warehouse: ReplayWarehouse, entity: Entity) -> DataFrame:
    source_df = add_composite_keys(warehouse.source_rows(entity), entity.composed_keys)
    is_valid = meets_all(entity.rules.values())
    group_keys = exprs(table_name=f"'{entity.name}'", record_key=entity.key)
    if entity.recency is None:
        # All rows in a key's first batch are stored, so the key is blocked only if none is valid.
        batch_exprs = exprs(
            stored_batch="min(batch_date)",
            first_valid_batch=f"min(if({is_valid}, batch_date, NULL))",
        )
        return (
            source_df.groupBy(*group_keys)
            .agg(*batch_exprs)
            .filter("first_valid_batch > stored_batch")
        )
    quarantined_df = (
        warehouse.silver(entity, entity.key, "is_quarantined", "inserted_date")
        .filter("is_quarantined")
        .selectExpr(entity.key, f"{to_utc_date('inserted_date')} AS stored_batch")
    )
    return (
        skew_join(
            source_df.filter(is_valid),
            quarantined_df,
            [entity.key],
            condition="batch_date > stored_batch",
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                stored_batch="min(stored_batch)", first_valid_batch="min(batch_date)"
            )
        )
    )
