"""The gold star schema: four dimensions and a fact table with one row per order line."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import to_date_key
from tillhouse.operators.joins import salted_join
from tillhouse.operators.rules import Expectation
from tillhouse.parallel import run_parallel
from tillhouse.plans.calendar import build_calendar
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import CATEGORIES, CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.storage.frames import Schema


class Silver(Protocol):
    """Read interface to the silver layer, used to build gold tables."""

    spark: SparkSession

    def clean(self, entity: Entity, *columns: str) -> DataFrame:
        """Return the entity's current, non-quarantined rows."""

    def clean_lines(self) -> tuple[DataFrame, list[str]]:
        """Return the `LINE_COLUMNS` of valid order lines and their hot (skewed) order keys."""


@dataclass(frozen=True, kw_only=True, eq=False)
class GoldTable:
    """A star schema table, fully rebuilt from silver."""

    name: str
    comment: str
    schema: Schema
    candidates: Callable[[Silver], DataFrame]
    """Builds the table's rows before expectations are applied."""
    expectations: tuple[Expectation, ...] = ()
    is_stamped: bool = False
    """Whether stored rows include a `refreshed_at` timestamp."""
    by_month: bool = False
    """Whether the table is partitioned by month, so date range queries can prune partitions."""

    @property
    def stored_schema(self) -> Schema:
        return (
            {**self.schema, "refreshed_at": "timestamp"}
            if self.is_stamped
            else self.schema
        )


def _define_dimension(
    name: str,
    comment: str,
    entity: Entity,
    attributes: Sequence[str],
    *expectations: Expectation,
) -> GoldTable:
    """Define a dimension from an entity's key, source ID, attributes and `datasource`."""
    (source_id_column,) = entity.composed_keys[entity.key]
    columns = (entity.key, source_id_column, *attributes, "datasource")
    schema = {
        f"src_{c}" if c == source_id_column else c: entity.schema[c] for c in columns
    }
    return GoldTable(
        name=name,
        comment=comment,
        schema=schema,
        candidates=lambda silver: silver.clean(entity, *columns).toDF(*schema),
        expectations=(
            Expectation("valid_key", f"{entity.key} IS NOT NULL"),
            *expectations,
        ),
    )


DIM_CUSTOMER = _define_dimension(
    "dim_customer",
    "Each customer account as it stands now, unless it is quarantined",
    CUSTOMERS,
    CUSTOMERS.tracked,
    Expectation("valid_email", "email IS NOT NULL"),
)
DIM_PRODUCT = _define_dimension(
    "dim_product",
    "Each product with its present price and stock, unless it is quarantined",
    PRODUCTS,
    PRODUCTS.tracked,
    Expectation("positive_price", "price > 0"),
)
DIM_CATEGORY = _define_dimension(
    "dim_product_category",
    "The category trees of both stores",
    CATEGORIES,
    ("category_name", "parent_category"),
)
DIM_DATE = GoldTable(
    name="dim_date",
    comment="One row per day of the reporting calendar",
    schema={
        "full_date": "date",
        "date_key": "int",
        "day_of_week": "int",
        "day_name": "string",
        "month_number": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "is_weekend": "boolean",
        "fiscal_quarter": "string",
        "fiscal_year": "int",
    },
    candidates=lambda silver: build_calendar(silver.spark),
)

FACT_SCHEMA = {
    "order_item_key": "string",
    "order_key": "string",
    "fk_customer_key": "string",
    "fk_product_key": "string",
    "fk_date_key": "int",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "discount": "decimal(10,6)",
    "line_total": "decimal(12,2)",
    "order_total_amount": "decimal(12,2)",
    "payment_method": "string",
    "order_status": "string",
    "datasource": "string",
}
LINE_COLUMNS = (
    "order_item_key",
    "fk_order_key",
    "fk_product_key",
    "quantity",
    "unit_price",
    "discount",
    "line_total",
)
ORDER_KEY_COLUMNS = ("order_key", "fk_customer_key", "order_date", "datasource")
ORDER_COLUMNS = (*ORDER_KEY_COLUMNS, "total_amount", "payment_method", "order_status")


def join_lines_to_orders(
    lines: DataFrame, orders: DataFrame, hot_keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join silver order lines to their orders, salting the hot keys."""
    lines = lines.withColumnRenamed("fk_order_key", "order_key")
    return salted_join(lines, orders, "order_key", hot_keys, spread_by="order_item_key")


def get_valid_sales(silver: Silver, order_columns: Sequence[str]) -> DataFrame:
    """Return valid order lines joined to the `order_columns` of valid orders."""
    (lines, hot_keys), orders = run_parallel(
        silver.spark, silver.clean_lines, lambda: silver.clean(ORDERS, *order_columns)
    )
    return join_lines_to_orders(lines, orders, hot_keys)


def to_fact_rows(sales: DataFrame) -> DataFrame:
    """Project joined lines and orders onto the fact table schema."""
    derived = {
        "fk_date_key": to_date_key("order_date"),
        "order_total_amount": "total_amount",
    }
    return sales.selectExpr(
        *(f"{derived.get(name, name)} AS {name}" for name in FACT_SCHEMA)
    )


FACT_ORDERS = GoldTable(
    name="fact_orders",
    comment="Sales, with one row for each clean line of a clean order",
    schema=FACT_SCHEMA,
    candidates=lambda silver: to_fact_rows(get_valid_sales(silver, ORDER_COLUMNS)),
    expectations=(
        Expectation("valid_order", "order_key IS NOT NULL"),
        Expectation("valid_customer", "fk_customer_key IS NOT NULL"),
        Expectation("positive_amount", "line_total > 0", "warn"),
    ),
    is_stamped=True,
    by_month=True,
)

GOLD_TABLES = (DIM_CUSTOMER, DIM_PRODUCT, DIM_CATEGORY, DIM_DATE, FACT_ORDERS)
