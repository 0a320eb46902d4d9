"""Erase customer PII from every layer while preserving keys and sales data."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.functions.dates import date_literal
from tillhouse.functions.text import compose_key
from tillhouse.jobs import gold
from tillhouse.jobs.release import get_replaced_rows_table
from tillhouse.jobs.upkeep import clean_up_folders, register_all_tables
from tillhouse.operators.columns import derive_columns, union_all
from tillhouse.operators.joins import sparse_join
from tillhouse.parallel import JobPool
from tillhouse.plans.silver import CUSTOMERS, LATEST_ORDERS, NULL_SAFE_CUSTOMERS, ORDERS
from tillhouse.plans.star import DIM_CUSTOMER
from tillhouse.plans.warehouse import Lake
from tillhouse.sources.schemas import STORE_TABLES
from tillhouse.storage.extract import Extract
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table

ERASED_PLACEHOLDER = "erased"
PII_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "shipping_address",
)
MAX_PARALLEL_REWRITES = 8


class _PiiSpec(NamedTuple):
    """The customer key expression and PII columns of a dataset."""

    key: str
    columns: Sequence[str]

    def of(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        keyed_df = df.selectExpr("*", f"{self.key} AS _customer")
        erasure_keys = keys.selectExpr(
            "customer_key AS _customer", "true AS _is_listed"
        )
        # Hint a sort-merge join: the keys compress so well that Spark would treat millions of
        # them as small enough to broadcast.
        return sparse_join(keyed_df, erasure_keys.hint("merge"), ["_customer"], how)

    def are_left(self, df: DataFrame, keys: DataFrame) -> bool:
        has_pii = " OR ".join(
            f"{name} <> '{ERASED_PLACEHOLDER}'" for name in self.columns
        )
        return not self.of(df.filter(has_pii), keys, "left_semi").isEmpty()

    def erased(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        mask_exprs = {
            c: f"if(_is_listed AND {c} IS NOT NULL, '{ERASED_PLACEHOLDER}', {c})"
            for c in self.columns
        }
        return derive_columns(self.of(df, keys, "left"), mask_exprs).select(df.columns)


def get_erasure_table(lake: Lake) -> Table:
    """Return the audit table of customer keys marked for erasure."""
    return lake.table("audit/erased_customers", {"customer_key": "string"})


def find_dormant_customers(lake: Lake, since: date) -> DataFrame:
    """Return the `customer_key` of each customer with no updates or orders on or after `since`."""
    customers = lake.silver_table(CUSTOMERS).read()
    cutoff = date_literal(since)
    last_modified = customers.groupBy("customer_key").agg(
        *exprs(changed="max(src_modified_date)")
    )
    recent_orders = lake.silver_table(ORDERS).read().filter(f"order_date >= {cutoff}")
    recent_buyers = recent_orders.selectExpr(
        "fk_customer_key AS customer_key"
    ).distinct()
    unchanged = last_modified.filter(f"changed IS NULL OR changed < {cutoff}").select(
        "customer_key"
    )
    return unchanged.join(recent_buyers, "customer_key", "left_anti")


def erase_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    """Add the `customer_key` values to the erasure table and erase PII for every customer in it.

    Names, contact details and addresses are replaced with 'erased' in live and archived extracts,
    every silver version and the customer dimension. Nulls and other columns are unchanged. Each
    folder is rewritten atomically and only when needed, so a rerun completes an interrupted
    erasure and also erases re-ingested PII. Returns the `row_count` and `erased_values` found in
    storage for each customer and location.

    Superseded copies written by an earlier process are listed rather than deleted (see `upkeep`).
    Erasure is complete only once none of the folders in `upkeep.get_removable_folders_table` exist.
    """
    erasure_table = get_erasure_table(lake)
    new_keys = customers.select("customer_key").dropna().subtract(erasure_table.read())
    if not (new_keys := materialize(new_keys)).isEmpty():
        erasure_table.append(new_keys)
    keys = erasure_table.read()
    extracts = _get_pii_extracts(lake)
    tables = _tables(lake)

    def erase_pii(
        df: DataFrame, spec: _PiiSpec, write: Callable[[DataFrame], None]
    ) -> None:
        if spec.are_left(df, keys):
            write(spec.erased(df, keys))

    with JobPool(lake.spark, MAX_PARALLEL_REWRITES) as pool:
        futures = [
            pool.submit(erase_pii, *args)
            for args in _iter_pii_locations(extracts, tables)
        ]
    for future in futures:
        future.result()
    dimension = lake.gold_table(DIM_CUSTOMER)
    if _get_table_pii_spec(dimension).are_left(dimension.read(), keys):
        gold.refresh(lake, lake, (DIM_CUSTOMER,))
    register_all_tables(lake)
    datasets = (*extracts, *tables, dimension)
    clean_up_folders(
        lake, [folder for dataset in datasets for folder in dataset.unused_folders()]
    )
    return _scan_for_pii(lake, extracts, keys)


def _get_pii_extracts(lake: Lake) -> list[Extract]:
    source_names = {
        source.name for entity in (CUSTOMERS, ORDERS) for source in entity.sources
    }
    return [
        extract for extract in lake.stored_extracts() if extract.name in source_names
    ]


def _tables(lake: Lake) -> list[Table]:
    entities = (CUSTOMERS, NULL_SAFE_CUSTOMERS, ORDERS, LATEST_ORDERS)
    return [*map(lake.silver_table, entities), get_replaced_rows_table(lake, ORDERS)]


def _get_extract_pii_spec(extract: Extract) -> _PiiSpec:
    source_cols = {
        target: source for source, target in STORE_TABLES[extract.name].renames.items()
    }
    pii_cols = [source_cols[name] for name in PII_COLUMNS if name in source_cols]
    return _PiiSpec(compose_key(source_cols["customer_id"], "datasource"), pii_cols)


def _get_table_pii_spec(table: Table) -> _PiiSpec:
    key = "customer_key" if "customer_key" in table.schema else "fk_customer_key"
    return _PiiSpec(key, [name for name in PII_COLUMNS if name in table.schema])


def _iter_pii_locations(
    extracts: Sequence[Extract], tables: Sequence[Table]
) -> Iterator[tuple]:
    """Yield a (DataFrame, PII spec, writer) tuple for each table or extract folder with PII."""
    for table in tables:
        yield table.read(), _get_table_pii_spec(table), table.correct
    for extract in extracts:
        for folder, _ in extract.stored():
            df = extract.read_folders([folder])
            yield df, _get_extract_pii_spec(extract), partial(extract.correct, folder)


def _scan_for_pii(
    lake: Lake, extracts: Sequence[Extract], keys: DataFrame
) -> DataFrame:
    def count_erased(location: str, df: DataFrame, spec: _PiiSpec) -> DataFrame:
        erased_count = " + ".join(
            f"int({name} <=> '{ERASED_PLACEHOLDER}')" for name in spec.columns
        )
        return spec.of(df, keys, "left_semi").selectExpr(
            "_customer AS customer_key",
            f"'{location}' AS place",
            f"{erased_count} AS erased",
        )

    tables = {entity.name: lake.silver_table(entity) for entity in (CUSTOMERS, ORDERS)}
    tables[DIM_CUSTOMER.name] = lake.gold_table(DIM_CUSTOMER)
    count_dfs = [
        count_erased(name, table.read(), _get_table_pii_spec(table))
        for name, table in tables.items()
    ]
    for extract in extracts:
        entity = (
            CUSTOMERS if STORE_TABLES[extract.name] in CUSTOMERS.sources else ORDERS
        )
        spec = _get_extract_pii_spec(extract)
        count_dfs.append(
            count_erased(f"bronze_{entity.name}", extract.read_stored(), spec)
        )
    agg_exprs = exprs(row_count="count(*)", erased_values="sum(erased)")
    return union_all(count_dfs).groupBy("customer_key", "place").agg(*agg_exprs)
