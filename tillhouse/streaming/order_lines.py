"""Streaming jobs that deduplicate order lines and maintain running product totals.

A duplicate may arrive any time after the original, so a watermark could never safely evict
deduplication state. Incoming rows are deduplicated against the stored output instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import exprs
from tillhouse.functions.dates import date_literal
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.operators.columns import FRACTION_TYPE, add_composite_keys
from tillhouse.operators.rules import meets_all
from tillhouse.plans.silver import ORDER_ITEMS
from tillhouse.plans.warehouse import Lake
from tillhouse.sources.folder import SourceFolder
from tillhouse.storage.table import Table
from tillhouse.streaming.sinks import start_loads

_LINE_SCHEMA = {
    "order_item_id": "string",
    "order_id": "string",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "discount": FRACTION_TYPE,
    "line_total": "decimal(12,2)",
    "insert_date": "date",
    "datasource": "string",
}
_TOTALS_SCHEMA = {
    "product_key": "string",
    "insert_date": "date",
    "line_count": "bigint",
    "units": "bigint",
    "revenue": TOTAL_TYPE,
}


def distinct_line_table(lake: Lake) -> Table:
    """Return the table of deduplicated order lines."""
    return lake.table("bronze/distinct_order_items", _LINE_SCHEMA)


def start_deduplication(
    lake: Lake, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and store order lines, ignoring batch date and treating nulls as equal."""
    append_batch = partial(_append_new_rows, distinct_line_table(lake))
    return start_loads(lake, "distinct_order_items", lines_df, append_batch, interval)


def stream_order_items_dedup(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Deduplicate and store the available order lines, then return all stored lines."""
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    stream_df = folder.stream_common(ORDER_ITEMS.sources, in_portions=True)
    start_deduplication(lake, stream_df).awaitTermination()
    return distinct_line_table(lake).read()


def product_day_table(lake: Lake) -> Table:
    """Return the table of line counts, units and revenue per product and insert date."""
    return lake.table(
        "gold/daily_product_revenue", _TOTALS_SCHEMA, ["product_key", "insert_date"]
    )


def start_product_totals(
    lake: Lake, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Aggregate distinct valid lines by product and insert date, however late they arrive."""
    counted_table = lake.table("bronze/counted_order_items", _LINE_SCHEMA)
    totals_table = product_day_table(lake)

    def update_totals(batch_df: DataFrame, label: str) -> None:
        _append_new_rows(counted_table, batch_df, label)
        delta_df = add_composite_keys(
            counted_table.read_load(label), {"product_key": ["product_id"]}
        ).selectExpr(
            *totals_table.key,
            "1L AS line_count",
            "quantity AS units",
            "line_total AS revenue",
        )
        totals_table.append(compute_updated_totals(totals_table, delta_df), label)

    valid_df = lines_df.filter(meets_all(ORDER_ITEMS.rules.values()))
    return start_loads(lake, "daily_product_revenue", valid_df, update_totals, interval)


def compute_updated_totals(table: Table, delta_df: DataFrame) -> DataFrame:
    """Return updated totals for the keys in `delta_df`. Date-sorted files allow data skipping."""
    existing_df = table.read_matching(
        delta_df.selectExpr(*table.key).distinct(), _insert_date_predicate(delta_df)
    )
    sum_exprs = exprs(
        *(f"sum({name}) AS {name}" for name in ("line_count", "units", "revenue"))
    )
    updated_df = delta_df.unionByName(existing_df).groupBy(*table.key).agg(*sum_exprs)
    return updated_df.sortWithinPartitions("insert_date")


def stream_daily_product_revenue(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process all available order lines and return the updated daily product totals."""
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    stream_df = folder.stream_common(ORDER_ITEMS.sources, in_portions=True)
    start_product_totals(lake, stream_df).awaitTermination()
    return product_day_table(lake).read()


def _insert_date_predicate(rows: DataFrame) -> str:
    dates = [
        date_literal(day) for (day,) in rows.select("insert_date").distinct().collect()
    ]
    return f"insert_date IN ({', '.join(dates) or 'NULL'})"


def _append_new_rows(table: Table, rows: DataFrame, label: str) -> None:
    """Append the distinct rows that are not already in the table.

    Duplicates share an `insert_date`, so only the dates in the batch are checked. Files are sorted
    by that column, which lets the scan skip other dates using Parquet statistics.
    """
    new_df = rows.selectExpr(*table.schema).distinct()
    if table.loads():
        existing_df = table.read().filter(_insert_date_predicate(rows))
        new_df = (
            rows.selectExpr(*table.schema, "true AS is_new")
            .union(existing_df.selectExpr("*", "false"))
            .groupBy(*table.schema)
            .agg(*exprs(is_new="every(is_new)"))
            .filter("is_new")
        )
    table.append(new_df.sortWithinPartitions("insert_date"), label)
