"""Reports on the SCD Type 2 history of customers and products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import date_literal, midnight_utc, to_utc_date
from tillhouse.operators.joins import skew_join
from tillhouse.plans.entity import HistoryEntity
from tillhouse.plans.silver import CUSTOMERS, PRODUCTS
from tillhouse.plans.star import DIM_PRODUCT
from tillhouse.plans.warehouse import Warehouse, open_warehouse


def customer_history_lookup(
    spark: SparkSession, location: str, key_start: str = "C000000"
) -> DataFrame:
    """Return all versions of the customers whose key starts with `key_start`, oldest first."""
    return (
        open_warehouse(spark, location)
        .silver(
            CUSTOMERS,
            "customer_key",
            "city",
            "is_current",
            "inserted_date",
            "modified_date",
        )
        .filter(col("customer_key").startswith(key_start))
        .orderBy("inserted_date", "customer_key")
    )


def customer_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per attribute that changed between consecutive versions of a customer."""
    tracked_struct = f"struct({', '.join(CUSTOMERS.tracked)})"
    comparisons = ", ".join(
        f"struct('{name}' AS column_name, old.{name} AS old_value, new.{name} AS new_value)"
        for name in CUSTOMERS.tracked
    )
    return (
        open_warehouse(spark, location)
        .silver(CUSTOMERS)
        .selectExpr(
            "customer_key",
            "inserted_date AS changed_at",
            f"{tracked_struct} AS new",
            f"lag({tracked_struct}) OVER (PARTITION BY customer_key ORDER BY inserted_date) AS old",
        )
        .filter("old IS NOT NULL")
        .selectExpr("customer_key", "changed_at", f"inline(array({comparisons}))")
        .filter("old_value IS DISTINCT FROM new_value")
    )


def products_as_of(
    spark: SparkSession, location: str, day: date = date(2025, 8, 15)
) -> DataFrame:
    """Return a snapshot of the product dimension as of the start of `day` (UTC)."""
    as_of_ts = midnight_utc(date_literal(day))
    return (
        open_warehouse(spark, location)
        .silver(PRODUCTS)
        .filter(
            f"inserted_date <= {as_of_ts} AND (is_current OR modified_date > {as_of_ts})"
        )
        .filter("NOT is_quarantined")
        .withColumnRenamed("product_id", "src_product_id")
        .selectExpr(*DIM_PRODUCT.schema)
    )


def fact_point_in_time(spark: SparkSession, location: str) -> DataFrame:
    """Return each sale with the list price, category and customer state as of its order date.

    A sale that predates a key's first version falls back to that version.
    """
    warehouse = open_warehouse(spark, location)
    sales_df = _join_point_in_time(
        warehouse.sales(),
        warehouse,
        PRODUCTS,
        "product_version",
        "price AS list_price",
        "category",
    )
    return _join_point_in_time(
        sales_df, warehouse, CUSTOMERS, "customer_version", "state_code"
    ).selectExpr(
        "order_item_key",
        "product_key AS fk_product_key",
        "customer_key AS fk_customer_key",
        "order_date",
        "line_total",
        "product_version",
        "list_price",
        "category",
        "customer_version",
        "state_code",
    )


def _join_point_in_time(
    sales_df: DataFrame,
    warehouse: Warehouse,
    entity: HistoryEntity,
    version_col: str,
    *columns: str,
) -> DataFrame:
    """Left join each sale to the entity version in effect on its order date.

    A key's validity intervals have no gaps or overlaps, so each sale matches at most one version.
    """
    valid_from = to_utc_date("inserted_date")
    versions_df = warehouse.silver(entity).selectExpr(
        entity.key,
        *columns,
        f"{valid_from} AS {version_col}",
        f"inserted_date = min(inserted_date) OVER (PARTITION BY {entity.key}) AS _is_first",
        f"if(is_current, NULL, {to_utc_date('modified_date')}) AS _closed",
    )
    condition = f"(_is_first OR {version_col} <= order_date) AND (_closed IS NULL OR order_date < _closed)"
    return skew_join(sales_df, versions_df, [entity.key], "left", condition).drop(
        "_is_first", "_closed"
    )
