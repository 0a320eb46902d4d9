"""Access to silver and gold, whether they are stored in a lake or derived from source tables."""

import hashlib
import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.dates import (
    DateRange,
    to_date_key,
    date_literal,
    from_date_key,
    is_within,
)
from tillhouse.operators.joins import HotKeyObserver, skew_join
from tillhouse.operators.rules import drop_violations
from tillhouse.parallel import run_parallel
from tillhouse.plans import star
from tillhouse.plans.entity import Entity, HistoryEntity
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS
from tillhouse.plans.star import FACT_ORDERS, GoldTable
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.schemas import STORE_TABLES, SourceTable, declare_table
from tillhouse.storage.extract import RUN_MARKER, Extract
from tillhouse.storage.files import HadoopFileSystem
from tillhouse.storage.frames import Schema
from tillhouse.storage.layouts import MonthlyTable
from tillhouse.storage.scratch import new_scratch_path
from tillhouse.storage.table import Table

MAX_BRONZE_DEPTH = 12
"""Archived extracts are five levels below their target path, which may itself be nested."""

_PREFIX_LOCK = Lock()
# Captures the target path and the table name from an attempt, live or archive directory.
_EXTRACT_FOLDER = re.compile(
    r"(.*?)/(?:_attempts/(.+)-\w{32}(?:-replaced)?|(?:archive/[\d/]{11})?([^/]+))"
)
_LINE_VIEW = (
    "order_item_key",
    "fk_product_key AS product_key",
    "quantity",
    "unit_price",
    "discount",
    "line_total",
)
_ORDER_VIEW = (
    "order_key",
    "fk_customer_key AS customer_key",
    "datasource",
    "order_date",
)
_ORDER_AGGREGATES = ("count(*) AS lines", "sum(line_total) AS revenue")


class Warehouse(ABC):
    """Read interface for reports and models. Omitting `columns` selects all columns."""

    spark: SparkSession

    @abstractmethod
    def silver(self, entity: Entity, *columns: str) -> DataFrame:
        """Return all rows of a silver table, including expired and quarantined rows."""

    @abstractmethod
    def current(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the rows of a silver table, excluding expired versions."""

    def clean(self, entity: Entity, *columns: str) -> DataFrame:
        """Return current, non-quarantined silver rows without the `is_quarantined` column."""
        columns = [
            name for name in columns or entity.schema if name != "is_quarantined"
        ]
        df = self.current(entity, *columns, "is_quarantined")
        return df.filter("NOT is_quarantined").drop("is_quarantined")

    @abstractmethod
    def clean_lines(self) -> tuple[DataFrame, list[str]]:
        """Return valid order lines for the fact table and their hot (skewed) order keys."""

    @abstractmethod
    def gold(self, table: GoldTable) -> DataFrame:
        """Return the rows of a gold table."""

    @abstractmethod
    def sales(self, period: DateRange | None = None) -> DataFrame:
        """Return a reporting view of the fact table, optionally filtered by order date.

        Keys use their dimension column names and `order_date` replaces the date key. The order's
        total, payment method and status are omitted.
        """

    @abstractmethod
    def lines_and_orders(
        self, period: DateRange | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the lines and unique orders that produce `sales` when joined on `order_key`.

        Enriching or aggregating one side before the join avoids shuffling the other with it.
        """

    @abstractmethod
    def order_sales(
        self, *extra_columns: str, period: DateRange | None = None
    ) -> DataFrame:
        """Return one row per order in the fact table: keys, store, date, `lines` and `revenue`.

        `extra_columns` may include `total_amount`, `payment_method` and `order_status`.
        """

    def daily_sales(self, period: DateRange | None = None) -> DataFrame:
        """Return `orders` and `revenue` per store and order date. Both are additive across days."""
        grouped = self.order_sales(period=period).groupBy("datasource", "order_date")
        return grouped.agg(*exprs(orders="count(*)", revenue="sum(revenue)"))

    def product_sales(
        self, *columns: str, period: DateRange | None = None
    ) -> DataFrame:
        """Return sales inner joined to the product dimension, adding the given columns."""
        return self.with_products(self.sales(period), *columns)

    def with_products(self, lines: DataFrame, *columns: str) -> DataFrame:
        """Inner join order lines to the product dimension, adding the given columns."""
        products = self.gold(star.DIM_PRODUCT).selectExpr("product_key", *columns)
        return skew_join(lines, products, ["product_key"])

    def result_lake(self, root: str | None = None) -> "Lake":
        """Return the output lake: the one at `root` if given, else this lake, else a new one."""
        return (
            self if root is None and isinstance(self, Lake) else Lake(self.spark, root)
        )


class ReplayWarehouse(Warehouse):
    """Derives each table from all batches in a source folder, as if they were loaded in order."""

    def __init__(self, spark: SparkSession, source_dir: str) -> None:
        self.spark = spark
        self.folder = SourceFolder(spark, source_dir)

    def source_rows(self, entity: Entity) -> DataFrame:
        """Return an entity's raw source rows, mapped to the common data model."""
        return self.folder.read_common(entity.sources)

    def silver(self, entity: Entity, *columns: str) -> DataFrame:
        return entity.replay(self.source_rows(entity), columns)

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        return entity.replay_current(self.source_rows(entity), columns)

    def clean_lines(self) -> tuple[DataFrame, list[str]]:
        observer = HotKeyObserver(ORDER_ITEMS.uneven_key)
        lines = ORDER_ITEMS.replay(self.source_rows(ORDER_ITEMS), watch=observer)
        return (
            lines.filter("NOT is_quarantined").select(*star.LINE_COLUMNS),
            observer.hot_keys(),
        )

    def gold(self, table: GoldTable) -> DataFrame:
        return drop_violations(table.candidates(self), table.expectations)

    def sales(self, period: DateRange | None = None) -> DataFrame:
        df = _filter_qualifying_orders(
            star.get_valid_sales(self, star.ORDER_KEY_COLUMNS), period
        )
        return df.selectExpr(*_ORDER_VIEW, *_LINE_VIEW)

    def lines_and_orders(
        self, period: DateRange | None = None
    ) -> tuple[DataFrame, DataFrame]:
        lines, orders = run_parallel(
            self.spark,
            lambda: self.clean(ORDER_ITEMS, *star.LINE_COLUMNS),
            lambda: self.clean(ORDERS, *star.ORDER_KEY_COLUMNS),
        )
        lines = lines.selectExpr("fk_order_key AS order_key", *_LINE_VIEW)
        return lines, _filter_qualifying_orders(orders, period).selectExpr(*_ORDER_VIEW)

    def order_sales(
        self, *extra_columns: str, period: DateRange | None = None
    ) -> DataFrame:
        lines, orders = run_parallel(
            self.spark,
            lambda: self.clean(ORDER_ITEMS, "fk_order_key", "line_total"),
            lambda: self.clean(ORDERS, *star.ORDER_KEY_COLUMNS, *extra_columns),
        )
        # Pre-aggregate the lines so the join is one-to-one and reuses their partitioning.
        order_totals = lines.groupBy(*exprs(order_key="fk_order_key")).agg(
            *exprs(*_ORDER_AGGREGATES)
        )
        orders = _filter_qualifying_orders(orders, period).selectExpr(
            *_ORDER_VIEW, *extra_columns
        )
        return orders.join(order_totals, "order_key")


class Lake(Warehouse):
    """The stored layers under one root: `landing`, `bronze`, `silver`, `gold` and `audit`.

    The root defaults to a new directory in the cluster's shared scratch space. The catalog schemas
    are `silver`, `gold` and `audit`, prefixed with `schema_prefix`. The default prefix is derived
    from the root, so a test run cannot overwrite another lake's catalog entries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        schema_prefix: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "lake")).rstrip("/")
        self._schema_prefix = schema_prefix

    def schema_name(self, layer: str) -> str:
        """Return a layer's catalog schema name. The first explicit prefix is stored permanently."""
        fs = HadoopFileSystem(self.spark, self.root)
        prefix_path = f"{self.root}/audit/_schema_prefix"
        with _PREFIX_LOCK:
            if fs.exists(prefix_path):
                prefix = fs.read_text(prefix_path)
            elif (prefix := self._schema_prefix) is not None:
                fs.write_text(prefix_path, prefix)
            else:
                digest = hashlib.sha256(fs.absolute(self.root).encode()).hexdigest()
                prefix = f"lake_{digest[:12]}_"
        if self._schema_prefix not in (None, prefix):
            raise ValueError(
                f"{self.root} is already published under the prefix {prefix!r}"
            )
        return prefix + layer

    def review_landing(self, run_date: date | None = None) -> str:
        """Return the landing directory for review files, or its subdirectory for a run date."""
        landing_dir = f"{self.root}/landing/product_reviews"
        return f"{landing_dir}/{run_date}" if run_date else landing_dir

    def extract(self, target_path: str, source: SourceTable) -> Extract:
        """Return the bronze extract of a source table, with an added `datasource` column."""
        schema = {**source.schema, "datasource": "string"}
        return Extract(
            self.spark, f"{self.root}/bronze/{target_path}", source.name, schema
        )

    def stored_extracts(self) -> list[Extract]:
        """List all bronze extracts, completing any interrupted corrections."""
        fs = HadoopFileSystem(self.spark, self.root)
        locations = set()
        extracts = []
        for depth in range(2, MAX_BRONZE_DEPTH + 1):
            for marker in fs.find(
                f"{self.root}/bronze", f"{'*/' * depth}{RUN_MARKER}*"
            ):
                match = _EXTRACT_FOLDER.fullmatch(marker.rpartition("/")[0])
                locations.add((match[1], match[2] or match[3]))
        for target_path, name in sorted(locations):
            source = STORE_TABLES.get(name, declare_table(name, {}))
            extracts.append(self.extract(target_path, source))
            extracts[-1].finish_corrections()
        return extracts

    def table(self, path: str, schema: Schema, key: Sequence[str] = ()) -> Table:
        """Return the table at a path relative to the lake root."""
        return Table(self.spark, f"{self.root}/{path}", schema, key)

    def silver_table(self, entity: Entity) -> Table:
        """Return the storage table for a silver entity."""
        return entity.table(self.spark, f"{self.root}/silver/{entity.name}")

    def gold_table(self, table: GoldTable) -> Table:
        """Return the storage table for a gold table definition."""
        table_cls = MonthlyTable if table.by_month else Table
        return table_cls(
            self.spark, f"{self.root}/gold/{table.name}", table.stored_schema
        )

    def silver(self, entity: Entity, *columns: str) -> DataFrame:
        return (
            _require_loaded(self.silver_table(entity))
            .read()
            .selectExpr(*(columns or ["*"]))
        )

    def current(self, entity: Entity, *columns: str) -> DataFrame:
        if not isinstance(entity, HistoryEntity):
            return self.silver(entity, *columns)
        return (
            _require_loaded(self.silver_table(entity))
            .read_current()
            .selectExpr(*(columns or ["*"]))
        )

    def clean_lines(self) -> tuple[DataFrame, list[str]]:
        lines = self.clean(ORDER_ITEMS, *star.LINE_COLUMNS)
        return lines, self.silver_table(ORDER_ITEMS).hot_keys()

    def gold(self, table: GoldTable) -> DataFrame:
        return _require_loaded(self.gold_table(table)).read().drop("refreshed_at")

    def sales(self, period: DateRange | None = None) -> DataFrame:
        return self._facts(period).selectExpr(*_ORDER_VIEW, *_LINE_VIEW)

    def lines_and_orders(
        self, period: DateRange | None = None
    ) -> tuple[DataFrame, DataFrame]:
        facts = self._facts(period)
        return (
            facts.selectExpr("order_key", *_LINE_VIEW),
            facts.selectExpr(*_ORDER_VIEW).distinct(),
        )

    def order_sales(
        self, *extra_columns: str, period: DateRange | None = None
    ) -> DataFrame:
        return (
            self._facts(period)
            .groupBy(*exprs(*_ORDER_VIEW, *extra_columns))
            .agg(*exprs(*_ORDER_AGGREGATES))
        )

    def daily_sales(self, period: DateRange | None = None) -> DataFrame:
        # Aggregating directly lets Spark skip the shuffle by order when only revenue is selected.
        grouped = self._facts(period).groupBy("datasource", "order_date")
        return grouped.agg(
            *exprs(orders="count(DISTINCT order_key)", revenue="sum(line_total)")
        )

    def _facts(self, period: DateRange | None) -> DataFrame:
        if period:
            months = range(int(f"{period.first:%Y%m}"), int(f"{period.last:%Y%m}") + 1)
            start_key, end_key = (to_date_key(date_literal(day)) for day in period)
            facts = _require_loaded(self.gold_table(FACT_ORDERS)).read_months(months)
            facts = facts.filter(f"fk_date_key BETWEEN {start_key} AND {end_key}")
        else:
            facts = self.gold(FACT_ORDERS)
        order_date = f"{from_date_key('fk_date_key')} AS order_date"
        return facts.selectExpr("*", order_date, "order_total_amount AS total_amount")


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a lake by its root, or else treat the location as a folder of source tables."""
    if HadoopFileSystem(spark, location).exists(f"{location}/silver"):
        return Lake(spark, location)
    return ReplayWarehouse(spark, location)


def _filter_qualifying_orders(df: DataFrame, period: DateRange | None) -> DataFrame:
    """Apply the fact table's expectations and the optional order date filter."""
    df = drop_violations(df, FACT_ORDERS.expectations)
    return df.filter(is_within("order_date", *period)) if period else df


def _require_loaded(table: Table) -> Table:
    """Raise if the table was never loaded, so missing data is not reported as zero activity."""
    if not table.loads():
        raise LookupError(f"{table.path} has not been loaded yet")
    return table
