"""Temporary views over the warehouse tables, for ad hoc SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.daily import attempt_log, run_summaries
from tillhouse.jobs.gold import expectation_log
from tillhouse.jobs.load_logs import AuditLog
from tillhouse.jobs.notices import failure_notices
from tillhouse.jobs.upkeep import get_removable_folders_table
from tillhouse.plans.silver import OPTIONAL_TABLES, SILVER_TABLES
from tillhouse.plans.star import GOLD_TABLES
from tillhouse.plans.warehouse import Lake, Warehouse, open_warehouse

_ENTITIES = (*SILVER_TABLES, *OPTIONAL_TABLES)


def register_views(spark: SparkSession, location: str) -> list[str]:
    """Register a temporary view of each table's current snapshot and return the view names.

    Silver views are prefixed, as in `silver_customers`; gold views use the table name. For a lake,
    only tables that have been loaded are registered, along with the log tables.
    """
    warehouse = open_warehouse(spark, location)
    views = (
        _read_stored_tables(warehouse)
        if isinstance(warehouse, Lake)
        else _derive_tables(warehouse)
    )
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def _derive_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    silver_dfs = {
        f"silver_{entity.name}": warehouse.silver(entity) for entity in _ENTITIES
    }
    return silver_dfs | {table.name: warehouse.gold(table) for table in GOLD_TABLES}


def _read_stored_tables(lake: Lake) -> dict[str, DataFrame]:
    tables = {
        f"silver_{entity.name}": lake.silver_table(entity) for entity in _ENTITIES
    }
    tables |= {table.name: lake.gold_table(table) for table in GOLD_TABLES}
    log_tables = {
        "audit_log": AuditLog(lake).table,
        "expectation_log": expectation_log(lake),
        "run_summaries": run_summaries(lake),
        "failure_notices": failure_notices(lake),
        "stage_attempts": attempt_log(lake),
        "removable_folders": get_removable_folders_table(lake),
    }
    loaded_tables = {name: table for name, table in tables.items() if table.loads()}
    return {name: table.read() for name, table in (loaded_tables | log_tables).items()}
