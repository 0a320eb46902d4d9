"""Load and query the retail warehouse."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import QUERY_GROUPS, QUERIES
from tillhouse.jobs.daily import RunSettings, run_day
from tillhouse.jobs.erasure import find_dormant_customers, erase_customers
from tillhouse.jobs.notices import webhook
from tillhouse.jobs.upkeep import (
    maintain_lake,
    register_all_tables,
    get_removable_folders_table,
    restore_table,
)
from tillhouse.plans.silver import (
    CATEGORIES,
    LATEST_ORDERS,
    OPTIONAL_TABLES,
    SILVER_TABLES,
)
from tillhouse.plans.warehouse import Lake
from tillhouse.reports.views import register_views
from tillhouse.session import build_session
from tillhouse.sources.database import Database
from tillhouse.sources.load_config import active_entries, read_load_config

_OPTIONAL_ENTITIES = {entity.name: entity for entity in OPTIONAL_TABLES}
# Categories are fully reloaded on every run, so they never need rebuilding.
_REBUILDABLE_ENTITIES = {
    e.name: e for e in SILVER_TABLES if e is not CATEGORIES
} | _OPTIONAL_ENTITIES


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a SparkSession if none is provided."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _print_catalog()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def read_connections(path: str) -> dict[str, Database]:
    """Read a JSON file that maps database names to `Database` fields.

    `$NAME` in a property expands to that environment variable, keeping secrets out of the file.
    """
    databases = {}
    for name, fields in json.loads(Path(path).read_text("utf-8")).items():
        properties = {
            k: os.path.expandvars(v) for k, v in fields.get("properties", {}).items()
        }
        databases[name] = Database(**{**fields, "properties": properties})
    return databases


def _print_catalog() -> None:
    for group, queries in QUERY_GROUPS.items():
        print(group)
        for query in queries:
            print(f"  {query.__name__:34}{inspect.getdoc(query).splitlines()[0]}")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.lake, options.schema_prefix)
    settings = RunSettings(
        databases=(
            read_connections(options.connections) if options.connections else None
        ),
        schemas=(
            json.loads(Path(options.schemas).read_text("utf-8"))
            if options.schemas
            else {}
        ),
        further_tables=[
            _OPTIONAL_ENTITIES[name]
            for name in sorted({LATEST_ORDERS.name, *options.also})
        ],
        on_failure=webhook(options.alert_url) if options.alert_url else None,
    )
    for run_date in sorted(options.day or [datetime.now(UTC).date()]):
        run_day(lake, options.source, run_date, settings).orderBy("table_name").show(
            truncate=False
        )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    if options.lake is None:
        result_df = query(spark, options.location)
    elif "lake_root" in list(inspect.signature(query).parameters)[2:]:
        result_df = query(spark, options.location, lake_root=options.lake)
    else:
        raise SystemExit(f"{options.name} takes no --lake")
    _write_or_show(result_df, options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_views(spark, options.location)
    _write_or_show(spark.sql(options.statement), options)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    entries = active_entries(read_load_config(spark, options.source))
    lake = Lake(spark, options.lake)
    restored_df = restore_table(lake, entries, _REBUILDABLE_ENTITIES[options.table])
    register_all_tables(lake)
    print(f"{options.table}: {restored_df.count()} rows")


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.lake)
    run_date = options.day or datetime.now(UTC).date()
    maintain_lake(lake, run_date, options.retention_days).show(truncate=False)
    _print_removable_folders(lake, "These folders are no longer needed:")


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = Lake(spark, options.lake)
    report_df = erase_customers(
        lake, find_dormant_customers(lake, options.dormant_since)
    )
    report_df.groupBy("place").sum().show(truncate=False)
    if _print_removable_folders(
        lake, "The erasure is not complete until these folders are removed:"
    ):
        raise SystemExit(1)


def _print_removable_folders(lake: Lake, heading: str) -> bool:
    folders = sorted(
        folder for (folder,) in get_removable_folders_table(lake).read().collect()
    )
    if folders:
        print(heading, *folders, sep="\n")
    return bool(folders)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the jobs and queries").set_defaults(
        command=None
    )

    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument(
        "source", help="folder with the load configuration and source tables"
    )
    path_args.add_argument("lake", help="root folder of the lake")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=40, help="else print this many rows"
    )

    run = subparsers.add_parser(
        "run", parents=[path_args], help="do or resume a scheduled run"
    )
    run.add_argument(
        "--day", type=date.fromisoformat, nargs="+", help="default: today in UTC"
    )
    run.add_argument(
        "--schema-prefix", help="goes before silver, gold and audit in the catalog"
    )
    run.add_argument(
        "--schemas", help="JSON file with the columns of further source tables"
    )
    run.add_argument(
        "--connections", help="JSON file that says how to reach the stores over JDBC"
    )
    run.add_argument(
        "--also",
        nargs="+",
        default=[],
        choices=_OPTIONAL_ENTITIES,
        help="more silver tables",
    )
    run.add_argument("--alert-url", help="webhook that is told about a failure")
    run.set_defaults(command=_run)

    query = subparsers.add_parser(
        "query", parents=[output_args], help="start a job or query by name"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("location", help="a lake or a folder of source tables")
    query.add_argument("--lake", help="the lake in which a job stores its tables")
    query.set_defaults(command=_query)

    sql = subparsers.add_parser(
        "sql", parents=[output_args], help="run Spark SQL on the tables"
    )
    sql.add_argument("location", help="a lake or a folder of source tables")
    sql.add_argument("statement")
    sql.set_defaults(command=_sql)

    rebuild = subparsers.add_parser(
        "rebuild",
        parents=[path_args],
        help="rebuild a silver table from the bronze archive",
    )
    rebuild.add_argument("table", choices=_REBUILDABLE_ENTITIES)
    rebuild.set_defaults(command=_rebuild)

    maintain = subparsers.add_parser(
        "maintain", help="compact tables and list unneeded folders"
    )
    maintain.add_argument("lake")
    maintain.add_argument(
        "--day", type=date.fromisoformat, help="default: today in UTC"
    )
    maintain.add_argument(
        "--retention-days", type=int, default=180, help="for the bronze archive"
    )
    maintain.set_defaults(command=_maintain)

    erase = subparsers.add_parser(
        "erase", help="erase the personal details of dormant customers"
    )
    erase.add_argument("lake")
    erase.add_argument("--dormant-since", type=date.fromisoformat, required=True)
    erase.set_defaults(command=_erase)
    return parser
