"""Approximate dashboard metrics. Tasks shuffle fixed-size sketches instead of raw keys."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.money import total
from tillhouse.functions.sketches import distinct_estimate, distinct_sketch
from tillhouse.functions.text import is_filled
from tillhouse.plans.calendar import CALENDAR, in_calendar
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS
from tillhouse.plans.warehouse import ReplayWarehouse, open_warehouse

PERCENTILES = (25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2_000
"""A quantile's rank error is at most the row count divided by this value."""

FREQUENT_ITEM_THRESHOLD = 0.0015
MAX_TRACKED_PRODUCTS = 10_000
"""Number of sketch counters. Keeps each product's count error below 0.03% of all order lines."""

_DAILY_BUYERS_SCHEMA = {"datasource": "string", "full_date": "date", "buyers": "binary"}


def approx_monthly_buyers(spark: SparkSession, location: str) -> DataFrame:
    """Return exact revenue and approximate order and buyer counts per category and month."""
    return (
        open_warehouse(spark, location)
        .product_sales("category", period=CALENDAR)
        .selectExpr(
            "*", "year(order_date) AS year", "month(order_date) AS month_number"
        )
        .groupBy("category", "year", "month_number")
        .agg(
            *exprs(
                revenue=total("line_total"),
                orders_estimate=distinct_estimate("order_key"),
                buyers_estimate=distinct_estimate("customer_key"),
            )
        )
    )


def approx_rolling_active_customers(
    spark: SparkSession, location: str, lake_root: str | None = None
) -> DataFrame:
    """Write daily HLL buyer sketches per store and estimate rolling 30- and 90-day buyer counts."""
    warehouse = open_warehouse(spark, location)
    daily_sketches = (
        warehouse.clean(ORDERS, "datasource", "fk_customer_key", "order_date")
        .filter(in_calendar("order_date"))
        .groupBy(*exprs("order_date AS full_date", "datasource"))
        .agg(*exprs(buyers=distinct_sketch("fk_customer_key")))
    )
    lake = warehouse.result_lake(lake_root)
    sketch_table = lake.table("gold/daily_buyer_sketches", _DAILY_BUYERS_SCHEMA)
    sketch_table.replace(daily_sketches)
    return estimate_rolling_buyers(sketch_table.read(), (30, 90))


def estimate_rolling_buyers(
    daily_sketches: DataFrame, window_days: tuple[int, ...]
) -> DataFrame:
    """Estimate distinct buyers per rolling window for every day in each store's date range."""
    store_window = "PARTITION BY datasource ORDER BY full_date"
    gap_end_expr = f"coalesce(lead(full_date) OVER ({store_window}) - 1, full_date)"
    estimate_columns = [
        f"hll_sketch_estimate(hll_union_agg(buyers) OVER ({store_window} ROWS {days - 1} PRECEDING))"
        f" AS active_{days}d"
        for days in window_days
    ]
    return (
        daily_sketches.selectExpr("*", f"{gap_end_expr} AS gap_end")
        .selectExpr("*", "explode(sequence(full_date, gap_end)) AS day")
        .selectExpr(
            "datasource",
            "day AS full_date",
            "if(day = full_date, buyers, NULL) AS buyers",
        )
        .selectExpr("datasource", "full_date", *estimate_columns)
    )


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate order value percentiles per store and payment method."""
    fractions = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    quantiles_expr = (
        f"percentile_approx(total_amount, array({fractions}), {QUANTILE_ACCURACY})"
    )
    percentile_columns = [
        f"{quantiles_expr}[{i}] AS p{percentile}"
        for i, percentile in enumerate(PERCENTILES)
    ]
    return (
        open_warehouse(spark, location)
        .clean(ORDERS, "datasource", "payment_method", "total_amount")
        .groupBy("datasource", "payment_method")
        .agg(*exprs("count(*) AS orders", *percentile_columns))
    )


def approx_frequent_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find hot join keys: products on roughly 0.15% or more of a store's raw order lines.

    Products at or above 0.2% are always reported; those below 0.1% never are.
    """
    top_k_expr = f"approx_top_k(product_id, {MAX_TRACKED_PRODUCTS // 10}, {MAX_TRACKED_PRODUCTS})"
    return (
        ReplayWarehouse(spark, source_dir)
        .source_rows(ORDER_ITEMS)
        .filter(is_filled("product_id"))
        .groupBy("datasource")
        .agg(*exprs(top=top_k_expr, store_lines="count(*)"))
        .selectExpr(
            "datasource", "inline(top) AS (product_id, lines_estimate)", "store_lines"
        )
        .filter(f"lines_estimate >= {FREQUENT_ITEM_THRESHOLD} * store_lines")
    )
