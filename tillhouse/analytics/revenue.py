"""Revenue over time and across dimensions."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.money import (
    TOTAL_TYPE,
    cast_to_total_type,
    total,
    total_or_zero,
)
from tillhouse.jobs.publishing import publish
from tillhouse.operators.joins import skew_join
from tillhouse.plans.calendar import CALENDAR, fiscal_year
from tillhouse.plans.silver import LATEST_ORDERS
from tillhouse.plans.star import DIM_CUSTOMER, DIM_DATE
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.sources.schemas import STORE_A, STORE_B

_CUBE_SCHEMA = {
    "datasource": "string",
    "year": "int",
    "category": "string",
    "state_code": "string",
    "orders": "bigint",
    "units": "bigint",
    "revenue": TOTAL_TYPE,
}


def fiscal_revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue per store, with fiscal YTD revenue and year-over-year growth."""
    ytd_window = "PARTITION BY datasource, fiscal_year ORDER BY year, month_number"
    prior_year_window = (
        "PARTITION BY datasource ORDER BY year * 12 + month_number"
        " RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    return (
        open_warehouse(spark, location)
        .daily_sales(CALENDAR)
        .groupBy(
            *exprs(
                "datasource",
                year="year(order_date)",
                month_number="month(order_date)",
                fiscal_year=fiscal_year("order_date"),
            )
        )
        .agg(*exprs(revenue=total("revenue")))
        .selectExpr("*", f"max(revenue) OVER ({prior_year_window}) AS prior")
        .selectExpr(
            "* EXCEPT (prior)",
            f"{cast_to_total_type(f'sum(revenue) OVER ({ytd_window})')} AS fiscal_ytd_revenue",
            "prior AS prior_year_revenue",
            "if(prior > 0, double(revenue - prior) / double(prior), NULL) AS growth",
        )
    )


def daily_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return orders and revenue per store and calendar day, with rolling 7- and 28-day revenue."""
    warehouse = open_warehouse(spark, location)
    daily_sales = warehouse.daily_sales().selectExpr(
        "datasource", "order_date AS full_date", "orders", "revenue AS amount"
    )
    stores_expr = f"explode(array('{STORE_A}', '{STORE_B}')) AS datasource"

    def rolling_revenue(days: int) -> str:
        window = f"PARTITION BY datasource ORDER BY full_date ROWS {days - 1} PRECEDING"
        return f"{total_or_zero(f'sum(amount) OVER ({window})')} AS revenue_{days}d"

    return (
        warehouse.gold(DIM_DATE)
        .selectExpr(stores_expr, "full_date")
        .join(daily_sales, ["datasource", "full_date"], "left")
        .selectExpr(
            "datasource",
            "full_date",
            "coalesce(orders, 0) AS orders",
            f"{total_or_zero('amount')} AS revenue",
            rolling_revenue(7),
            rolling_revenue(28),
        )
    )


def net_revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue per store, net of refunded and voided orders.

    The fact table records each order as first loaded, so the standard reports overstate net
    revenue. This query uses each order's latest status and attributes it to the order month.
    """
    warehouse = open_warehouse(spark, location)
    statuses = warehouse.silver(LATEST_ORDERS, "order_key", "order_status")

    def sum_revenue_for_status(status: str) -> str:
        return total(f"if(lower(order_status) = '{status}', revenue, 0)")

    net_revenue = cast_to_total_type(
        "gross_revenue - refunded_revenue - voided_revenue"
    )
    return (
        warehouse.order_sales(period=CALENDAR)
        .join(statuses, "order_key", "left")
        .groupBy(*exprs("datasource", order_month="trunc(order_date, 'month')"))
        .agg(
            *exprs(
                gross_revenue=total("revenue"),
                refunded_revenue=sum_revenue_for_status("refunded"),
                voided_revenue=sum_revenue_for_status("voided"),
            )
        )
        .selectExpr("*", f"{net_revenue} AS net_revenue")
    )


def revenue_cube(
    spark: SparkSession, location: str, lake_root: str | None = None
) -> DataFrame:
    """Write and return a cube of orders, units and revenue by store, year, category and state.

    Rolled-up dimensions are null. An order has one store, year and state, but can span several
    categories. Counting it once per category and once overall makes every measure additive, so
    the cube expands a few thousand pre-aggregated rows instead of the fact table.
    """
    warehouse = open_warehouse(spark, location)
    customer_states = warehouse.gold(DIM_CUSTOMER).select("customer_key", "state_code")
    lines, orders = warehouse.lines_and_orders(CALENDAR)
    orders = orders.selectExpr("* EXCEPT (order_date)", "year(order_date) AS year")
    # Aggregating by category reduces even a huge order to a few rows, so later steps can
    # partition by order key without skew.
    category_totals = (
        warehouse.with_products(lines, "category")
        .groupBy("order_key", "category")
        .agg(*exprs(units="sum(quantity)", revenue="sum(line_total)"))
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY order_key ORDER BY category) AS place"
        )
    )
    category_struct = "struct(category, bigint(category IS NOT NULL) AS orders)"
    overall_struct = "struct(string(NULL) AS category, bigint(place = 1) AS orders)"
    sum_exprs = exprs(units="sum(units)", revenue="sum(revenue)")
    dimensions = ("datasource", "year", "category", "state_code")
    cube_df = (
        category_totals.join(
            skew_join(orders, customer_states, ["customer_key"]), "order_key"
        )
        .selectExpr(
            "* EXCEPT (category)", f"inline(array({category_struct}, {overall_struct}))"
        )
        .groupBy(*dimensions)
        .agg(*exprs(orders="sum(orders)"), *sum_exprs)
        .cube(*dimensions)
        .agg(
            *exprs(orders="sum(orders)", over_categories="grouping(category)"),
            *sum_exprs,
        )
        .filter("over_categories = 0")
    )
    lake = warehouse.result_lake(lake_root)
    cube_table = lake.table("gold/revenue_cube", _CUBE_SCHEMA)
    cube_table.replace(cube_df)
    comment = "Sales and subtotals by store, year, category and state"
    publish(lake, "gold", "revenue_cube", cube_table, comment)
    return cube_table.read()
