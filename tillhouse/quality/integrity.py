"""Referential integrity, version history and reconciliation checks."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.money import cast_to_total_type, total, total_or_zero
from tillhouse.functions.text import compose_key
from tillhouse.operators.columns import union_all
from tillhouse.operators.joins import skew_join
from tillhouse.plans.calendar import in_calendar
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, REVIEWS
from tillhouse.plans.star import DIM_CUSTOMER, DIM_PRODUCT, FACT_ORDERS
from tillhouse.plans.warehouse import ReplayWarehouse, Warehouse, open_warehouse

# For each child table, the column that holds each parent's source ID.
FOREIGN_IDS = {
    ORDER_ITEMS: {ORDERS: "order_id", PRODUCTS: "product_id"},
    ORDERS: {CUSTOMERS: "customer_id"},
    REVIEWS: {PRODUCTS: "product_id", CUSTOMERS: "customer_id"},
}


def gold_fact_preview(spark: SparkSession, location: str, rows: int = 10) -> DataFrame:
    """Return a few arbitrary fact rows to spot-check a load."""
    return open_warehouse(spark, location).gold(FACT_ORDERS).limit(rows)


def orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the foreign keys of valid silver rows whose parent is missing or quarantined."""
    warehouse = open_warehouse(spark, location)
    referenced_keys = (
        union_all(_foreign_keys(warehouse, child) for child in FOREIGN_IDS)
        .groupBy("child_table", "parent_table", "parent_key")
        .agg(*exprs(child_rows="count(*)"))
    )
    parents = union_all(
        warehouse.current(parent, parent.key, "is_quarantined").selectExpr(
            f"'{parent.name}' AS parent_table",
            f"{parent.key} AS parent_key",
            "is_quarantined",
        )
        for parent in (ORDERS, PRODUCTS, CUSTOMERS)
    )
    return (
        referenced_keys.join(parents, ["parent_key", "parent_table"], "left")
        .filter("is_quarantined IS NOT false")
        .selectExpr(
            "child_table",
            "parent_table",
            "parent_key",
            "if(is_quarantined, 'quarantined', 'missing') AS problem",
            "child_rows",
        )
    )


def _foreign_keys(warehouse: Warehouse, child: Entity) -> DataFrame:
    id_columns = FOREIGN_IDS[child]
    stack_args = ", ".join(
        f"'{parent.name}', {compose_key(column, 'datasource')}"
        for parent, column in id_columns.items()
    )
    return warehouse.clean(child, "datasource", *id_columns.values()).selectExpr(
        f"'{child.name}' AS child_table",
        f"stack({len(id_columns)}, {stack_args}) AS (parent_table, parent_key)",
    )


def history_integrity(spark: SparkSession, location: str) -> DataFrame:
    """Count keys with an inconsistent version history, per SCD Type 2 table and store.

    Point-in-time reports require exactly one current version per key, with each expired version
    ending where the next begins. `broken_keys` should be zero after every load and every repair.
    """
    warehouse = open_warehouse(spark, location)
    return union_all(
        summarize_version_chains(warehouse.silver(entity), entity.key).selectExpr(
            f"'{entity.name}' AS table_name", "*"
        )
        for entity in (CUSTOMERS, PRODUCTS)
    )


def summarize_version_chains(history: DataFrame, key: str) -> DataFrame:
    """Return `keys`, `versions`, `most_versions` (maximum per key) and `broken_keys` by store."""
    next_inserted_date = (
        f"lead(inserted_date) OVER (PARTITION BY {key} ORDER BY inserted_date)"
    )
    is_consistent = "if(successor IS NULL, is_current, NOT is_current AND modified_date = successor)"
    return (
        history.selectExpr("*", f"{next_inserted_date} AS successor")
        .groupBy(key, "datasource")
        .agg(*exprs(versions="count(*)", is_sound=f"every({is_consistent} <=> true)"))
        .groupBy("datasource")
        .agg(
            *exprs(
                keys="count(*)",
                versions="sum(versions)",
                most_versions="max(versions)",
                broken_keys="count_if(NOT is_sound)",
            )
        )
    )


def order_total_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Return valid orders whose total differs from the sum of their valid lines."""
    warehouse = open_warehouse(spark, location)
    line_aggregates = (
        warehouse.clean(ORDER_ITEMS, "fk_order_key", "line_total")
        .groupBy(*exprs(order_key="fk_order_key"))
        .agg(*exprs(line_count="count(*)", lines_total="sum(line_total)"))
    )
    lines_total = total_or_zero("lines_total")
    return (
        warehouse.clean(ORDERS, "order_key", "total_amount")
        .join(line_aggregates, "order_key", "left")
        .selectExpr(
            "order_key",
            "total_amount",
            "coalesce(line_count, 0) AS line_count",
            f"{lines_total} AS lines_total",
            f"{cast_to_total_type(f'total_amount - {lines_total}')} AS difference",
        )
        .filter("difference <> 0")
    )


def line_total_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Return valid lines whose total differs from quantity * discounted price by over a cent."""
    columns = ("order_item_key", "quantity", "unit_price", "discount", "line_total")
    expected = cast_to_total_type(
        "round(quantity * unit_price * (1 - coalesce(discount, 0)), 2)"
    )
    return (
        open_warehouse(spark, location)
        .clean(ORDER_ITEMS, *columns)
        .selectExpr("*", f"{expected} AS expected_total")
        .filter("abs(line_total - expected_total) > 0.01")
    )


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each store's raw order lines by outcome: reported, or first exclusion reason."""
    warehouse = ReplayWarehouse(spark, source_dir)
    orders = warehouse.silver(
        ORDERS, "order_key", "fk_customer_key", "order_date", "is_quarantined"
    )
    lookups = {
        "fk_order_key": orders.withColumnsRenamed(
            {"order_key": "fk_order_key", "is_quarantined": "is_bad_order"}
        ),
        "fk_product_key": warehouse.gold(DIM_PRODUCT).selectExpr(
            "product_key AS fk_product_key", "true AS has_product"
        ),
        "fk_customer_key": warehouse.gold(DIM_CUSTOMER).selectExpr(
            "customer_key AS fk_customer_key", "true AS has_customer"
        ),
    }
    lines = warehouse.silver(
        ORDER_ITEMS,
        "datasource",
        "fk_order_key",
        "fk_product_key",
        "line_total",
        "is_quarantined",
    )
    for join_key, lookup in lookups.items():
        lines = skew_join(lines, lookup, [join_key], "left")
    outcome = f"""CASE
        WHEN is_quarantined THEN 'line_quarantined'
        WHEN is_bad_order IS NULL THEN 'order_missing'
        WHEN is_bad_order THEN 'order_quarantined'
        WHEN NOT {in_calendar("order_date")} THEN 'outside_calendar'
        WHEN has_product IS NULL THEN 'no_product'
        WHEN has_customer IS NULL THEN 'no_customer'
        ELSE 'reported' END"""
    # Count all raw lines as ignored, then subtract each stored line and add it to its outcome.
    raw_lines = warehouse.source_rows(ORDER_ITEMS).selectExpr(
        "datasource", "'ignored' AS outcome", "1 AS line_rows", "line_total"
    )
    adjustments = lines.selectExpr(
        "datasource", f"stack(2, 'ignored', -1, -line_total, {outcome}, 1, line_total)"
    )
    return (
        raw_lines.union(adjustments)
        .groupBy("datasource", "outcome")
        .agg(*exprs(line_rows="sum(line_rows)", revenue=total("line_total")))
        .filter("line_rows > 0")
    )
