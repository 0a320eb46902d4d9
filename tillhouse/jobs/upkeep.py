"""Lake maintenance jobs. Run them only while no load is in progress and no report is reading.

The library deletes only folders written by the current process. Other obsolete folders are recorded
in `audit/removable_folders` for an authorized operator to delete.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tillhouse.jobs import gold, silver
from tillhouse.jobs.bronze import review_extract
from tillhouse.jobs.daily import (
    attempt_log,
    publish_audit_log,
    run_summaries,
    standard_tables,
)
from tillhouse.operators.columns import union_all
from tillhouse.parallel import parallel_map
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import OPTIONAL_TABLES, SILVER_TABLES
from tillhouse.plans.star import GOLD_TABLES
from tillhouse.plans.warehouse import Lake
from tillhouse.sources.load_config import LoadEntry
from tillhouse.sources.schemas import STORE_TABLES
from tillhouse.storage.extract import Extract
from tillhouse.storage.files import HadoopFileSystem, literal_path
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.table import Table

logger = logging.getLogger(__name__)

_METRIC_COLUMNS = (
    "rows_before",
    "rows_after",
    "rows_on_disk",
    "files_before",
    "files_after",
)


def restore_table(
    lake: Lake, entries: Iterable[LoadEntry], entity: Entity
) -> DataFrame:
    """Rebuild a lost silver table from the bronze target folders of the load entries."""
    folders = {
        entry.table.datasource: lake.extract(
            entry.target_path, entry.table
        ).store_folder
        for entry in entries
        if entry.table in entity.sources
    }
    folders[None] = review_extract(lake).store_folder
    return silver.rebuild_from_archive(lake, entity, folders)


def get_removable_folders_table(lake: Lake) -> Table:
    """Return the audit table of obsolete folders written by earlier processes."""
    return lake.table("audit/removable_folders", {"folder": "string"})


def clean_up_folders(lake: Lake, folders: Iterable[str]) -> list[str]:
    """Delete the given folders this process wrote. Record and return all still pending deletion."""
    fs = HadoopFileSystem(lake.spark, lake.root)
    audit_table = get_removable_folders_table(lake)
    recorded = {folder for (folder,) in audit_table.read().collect()}
    pending = {fs.absolute(folder) for folder in folders if not fs.discard(folder)}
    pending |= set(filter(fs.exists, recorded))
    if pending != recorded:
        audit_table.replace(
            create_small_df(
                lake.spark, audit_table.schema, [(folder,) for folder in pending]
            )
        )
    if pending:
        logger.warning(
            "%d folders wait to be removed; see %s", len(pending), audit_table.path
        )
    return sorted(pending)


def maintain_lake(lake: Lake, run_day: date, retention_days: int = 180) -> DataFrame:
    """Compact the scheduled run's tables and clean up superseded files and expired bronze archives.

    Table contents are unchanged. An archive expires once its folder date is more than
    `retention_days` before `run_day`, after which silver can no longer be rebuilt from bronze.
    Returns before and after row and file counts for each standard table and for the stores' live
    and archived extracts.
    """
    if retention_days < 0:
        raise ValueError("the retention period cannot be negative")
    tables_by_name = standard_tables(lake)
    extracts = lake.stored_extracts()
    log_tables = [gold.expectation_log(lake), run_summaries(lake), attempt_log(lake)]
    tables = [
        *tables_by_name.values(),
        *map(lake.silver_table, OPTIONAL_TABLES),
        *log_tables,
    ]
    rows_before, _, files_before = _collect_storage_metrics(
        lake, tables_by_name, extracts
    )

    parallel_map(lake.spark, Table.compact, tables)
    register_all_tables(lake)
    unused = [folder for table in tables for folder in table.unused_folders()]
    for extract in extracts:
        unused += extract.unused_folders() + extract.expire(
            run_day - timedelta(days=retention_days)
        )
    clean_up_folders(lake, unused)

    rows_after, rows_on_disk, files_after = _collect_storage_metrics(
        lake, tables_by_name, extracts
    )
    metrics = (rows_before, rows_after, rows_on_disk, files_before, files_after)
    rows = [
        (name, *(metric.get(name, 0) for metric in metrics)) for name in files_after
    ]
    schema = {"object_name": "string", **dict.fromkeys(_METRIC_COLUMNS, "bigint")}
    return create_small_df(lake.spark, schema, rows)


def register_all_tables(lake: Lake) -> None:
    """Register the current version of every loaded table in the catalog."""
    for entity in (*SILVER_TABLES, *OPTIONAL_TABLES):
        if lake.silver_table(entity).loads():
            silver.register_entity(lake, entity)
    for table in GOLD_TABLES:
        if lake.gold_table(table).loads():
            gold.publish_table(lake, table)
    publish_audit_log(lake)


def _collect_storage_metrics(
    lake: Lake, tables: Mapping[str, Table], extracts: Sequence[Extract]
) -> tuple[dict[str, int], ...]:
    """Return visible row counts, on-disk row counts and data file counts, keyed by object name."""

    def scan_folders(folders: Iterable[str]) -> DataFrame:
        reader = lake.spark.read.schema("unused int").option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*map(literal_path, folders))

    def count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
        names_df = union_all(
            df.selectExpr(f"'{name}' AS name") for name, df in dfs.items()
        )
        return dict(names_df.groupBy("name").count().collect())

    live_paths = []
    archive_paths = []
    unused_paths = []
    for extract in (extract for extract in extracts if extract.name in STORE_TABLES):
        unused_paths += extract.unused_folders()
        for folder, _ in extract.stored():
            paths = live_paths if folder == extract.name else archive_paths
            paths.append(f"{extract.store_folder}/{folder}")
    visible_dfs = {name: table.read() for name, table in tables.items()}
    visible_dfs |= {
        "bronze_live": scan_folders(live_paths),
        "bronze_archive": scan_folders(archive_paths),
    }
    on_disk_dfs = {
        name: scan_folders(t.folders() + t.unused_folders())
        for name, t in tables.items()
    }
    on_disk_dfs |= {
        "bronze_live": scan_folders(live_paths + unused_paths),
        "bronze_archive": visible_dfs["bronze_archive"],
    }
    file_counts = {name: len(df.inputFiles()) for name, df in on_disk_dfs.items()}
    return (
        *parallel_map(lake.spark, count_rows, [visible_dfs, on_disk_dfs]),
        file_counts,
    )
