"""The seven standard reports on the star schema.

Facts are pre-aggregated by dimension key before the join, so that a best-selling product or a
walk-in account does not cause skew. Facts without a matching dimension row are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

from tillhouse.functions import exprs
from tillhouse.functions.money import rounded_mean, total
from tillhouse.plans.star import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT
from tillhouse.plans.warehouse import Warehouse, open_warehouse


def report_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return order count and revenue for each month with sales, in chronological order."""
    return (
        _daily_sales(open_warehouse(spark, location))
        .groupBy("year", "month_number", "month_name")
        .agg(*exprs(total_orders="sum(orders)", total_revenue=total("revenue")))
        .orderBy("year", "month_number")
        .drop("month_number")
    )


def report_top_products(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return the top products by revenue, grouped by product name and category."""
    warehouse = open_warehouse(spark, location)
    return (
        warehouse.sales()
        .groupBy("product_key")
        .agg(*exprs(units="sum(quantity)", revenue="sum(line_total)"))
        .join(warehouse.gold(DIM_PRODUCT), "product_key")
        .groupBy("product_name", "category")
        .agg(*exprs(qty_sold="sum(units)", revenue=total("revenue")))
        .orderBy(desc("revenue"), "product_name", "category")
        .limit(top)
    )


def report_customer_value(
    spark: SparkSession, location: str, top: int = 20
) -> DataFrame:
    """Return the top customers by customer lifetime value (`clv`)."""
    warehouse = open_warehouse(spark, location)
    full_name_expr = "concat(first_name, ' ', last_name) AS name"
    return (
        warehouse.order_sales()
        .groupBy("customer_key")
        .agg(*exprs(orders="count(*)", clv=total("revenue")))
        .join(warehouse.gold(DIM_CUSTOMER), "customer_key")
        .selectExpr("customer_key", full_name_expr, "state_code", "orders", "clv")
        .orderBy(desc("clv"), "customer_key")
        .limit(top)
    )


def report_category_quarter(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue by current product category and fiscal quarter."""
    warehouse = open_warehouse(spark, location)
    return (
        _with_calendar(warehouse, warehouse.sales())
        .groupBy("product_key", "year", "fiscal_quarter")
        .agg(*exprs(revenue="sum(line_total)"))
        .join(warehouse.gold(DIM_PRODUCT), "product_key")
        .groupBy("category", "year", "fiscal_quarter")
        .agg(*exprs(revenue=total("revenue")))
        .orderBy("year", "fiscal_quarter", "category")
    )


def report_payment_methods(spark: SparkSession, location: str) -> DataFrame:
    """Return order count and average order value by payment method, as labeled by each store.

    The average is taken over fact rows, so each order is weighted by its number of line items.
    `order_value_by_payment` weights all orders equally.
    """
    avg_value_expr = rounded_mean(total("total_amount * lines"), "sum(lines)")
    return (
        open_warehouse(spark, location)
        .order_sales("total_amount", "payment_method")
        .groupBy("payment_method")
        .agg(*exprs(orders="count(*)", avg_order_value=avg_value_expr))
        .orderBy(desc("orders"), "payment_method")
    )


def report_store_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue by store and calendar year."""
    return (
        _daily_sales(open_warehouse(spark, location))
        .groupBy("datasource", "year")
        .agg(*exprs(revenue=total("revenue")))
        .orderBy("year", "datasource")
    )


def report_weekend_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return order count and revenue for weekends versus weekdays."""
    return (
        _daily_sales(open_warehouse(spark, location))
        .groupBy(*exprs(day_type="if(is_weekend, 'Weekend', 'Weekday')"))
        .agg(*exprs(orders="sum(orders)", revenue=total("revenue")))
    )


def _daily_sales(warehouse: Warehouse) -> DataFrame:
    return _with_calendar(warehouse, warehouse.daily_sales())


def _with_calendar(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Join the date dimension, which has only one row per day and so is safe to broadcast."""
    return df.join(broadcast(warehouse.gold(DIM_DATE)), expr("order_date = full_date"))
