"""Product analytics: sales performance, stock cover, and the impact of prices and discounts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.dates import DateRange, date_literal, to_utc_date
from tillhouse.functions.money import cast_to_total_type, total, total_or_zero
from tillhouse.operators.running import running_total
from tillhouse.plans.calendar import CALENDAR
from tillhouse.plans.silver import ORDERS, PRODUCTS, REVIEWS
from tillhouse.plans.star import DIM_PRODUCT
from tillhouse.plans.warehouse import open_warehouse

CLASS_A_SHARE, CLASS_B_SHARE = "0.80", "0.95"


def top_products_per_category(
    spark: SparkSession, location: str, top: int = 5
) -> DataFrame:
    """Return the top products by revenue per category and year, across both stores.

    Spark limits each input partition to `top` rows per group before the shuffle.
    """
    rank_expr = "row_number() OVER (PARTITION BY category, year ORDER BY revenue DESC, product_key)"
    warehouse = open_warehouse(spark, location)
    return (
        warehouse.sales(CALENDAR)
        .groupBy(*exprs("product_key", year="year(order_date)"))
        .agg(*exprs(revenue=total("line_total")))
        .join(warehouse.gold(DIM_PRODUCT), "product_key")
        .selectExpr(
            "category",
            "year",
            f"{rank_expr} AS revenue_rank",
            "product_key",
            "product_name",
            "revenue",
        )
        .filter(f"revenue_rank <= {top}")
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Classify each store's products by cumulative revenue: A (first 80%), B (next 15%), C (rest).

    A product that crosses a threshold stays in the higher class.
    """
    warehouse = open_warehouse(spark, location)
    product_revenue = (
        warehouse.sales().groupBy("product_key").agg(*exprs(revenue="sum(line_total)"))
    )
    products = (
        warehouse.gold(DIM_PRODUCT)
        .join(product_revenue, "product_key", "left")
        .selectExpr(
            "product_key", "datasource", f"{total_or_zero('revenue')} AS revenue"
        )
    )
    ranked_products = running_total(
        products, ["datasource"], ["-revenue", "product_key"], "greatest(revenue, 0)"
    )
    return ranked_products.selectExpr(
        "product_key",
        "datasource",
        "revenue",
        f"{cast_to_total_type('if(revenue > 0, running_total, NULL)')} AS cumulative_revenue",
        f"""CASE WHEN revenue <= 0 THEN 'C'
                 WHEN running_total - revenue < group_total * {CLASS_A_SHARE} THEN 'A'
                 WHEN running_total - revenue < group_total * {CLASS_B_SHARE} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def stock_cover(
    spark: SparkSession, location: str, day: date = date(2025, 12, 31)
) -> DataFrame:
    """Compute each product's days of cover from its sales rate over the 90 days ending on `day`."""
    warehouse = open_warehouse(spark, location)
    units_sold = (
        warehouse.sales(DateRange(day - timedelta(days=89), day))
        .groupBy("product_key")
        .agg(*exprs(units="sum(quantity)"))
    )
    return (
        warehouse.gold(DIM_PRODUCT)
        .join(units_sold, "product_key", "left")
        .selectExpr(
            "product_key",
            "supplier_name",
            "stock_qty",
            "coalesce(units, 0) AS units_90d",
            "greatest(stock_qty, 0) * 90L / units AS days_of_cover",
        )
    )


def price_change_impact(
    spark: SparkSession, location: str, days: int = 28
) -> DataFrame:
    """Return each list price change with units sold in windows of `days` days before and after it.

    A change is a non-quarantined product version whose price differs from the previous version,
    ordered by source modification date rather than arrival. `changed_on` is the effective date and
    the first day of the after window; `loaded_on` is the load date. `days_before` and `days_after`
    count the days of each window between the earliest source insert date and the latest load date
    of orders. If the two counts differ, compare units per day.
    """
    warehouse = open_warehouse(spark, location)
    orders = warehouse.silver(ORDERS, "src_insert_date", "inserted_date")
    date_bounds = orders.selectExpr(
        "min(src_insert_date)", to_utc_date("max(inserted_date)")
    ).first()
    first_date, last_date = map(
        date_literal, (date_bounds[0] or date.max, date_bounds[1] or date.min)
    )

    def build_observed_days_expr(start_offset: int, end_offset: int) -> str:
        lower_bound = f"greatest({start_offset}, datediff({first_date}, changed_on))"
        return f"greatest(least({end_offset}, datediff({last_date}, changed_on)) - {lower_bound} + 1, 0)"

    version_window = (
        "PARTITION BY product_key ORDER BY src_modified_date, inserted_date"
    )
    price_changes = (
        warehouse.silver(PRODUCTS)
        .filter("NOT is_quarantined")
        .selectExpr(
            "product_key",
            f"{to_utc_date('inserted_date')} AS loaded_on",
            "src_modified_date AS changed_on",
            f"lag(price) OVER ({version_window}) AS old_price",
            "price AS new_price",
        )
        .filter("old_price <> new_price")
    )
    # Pre-aggregate by day to limit join skew: even a best-seller has only a few hundred rows a year.
    sales = warehouse.sales().filter(f"order_date BETWEEN {first_date} AND {last_date}")
    sales_by_day = sales.groupBy(*exprs("order_date", sold_key="product_key"))
    offset_expr = "datediff(order_date, changed_on)"
    join_condition = expr(
        f"sold_key = product_key AND {offset_expr} BETWEEN -{days} AND {days - 1}"
    )
    return (
        price_changes.join(
            sales_by_day.agg(*exprs(units="sum(quantity)")), join_condition, "left"
        )
        .groupBy(*price_changes.columns)
        .agg(
            *exprs(
                units_before=f"sum(if({offset_expr} < 0, units, 0))",
                units_after=f"sum(if({offset_expr} >= 0, units, 0))",
                days_before=build_observed_days_expr(-days, -1),
                days_after=build_observed_days_expr(0, days - 1),
            )
        )
    )


def supplier_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Summarise product and out-of-stock counts, sales and ratings per supplier across stores."""
    warehouse = open_warehouse(spark, location)
    sales_totals = (
        warehouse.sales()
        .groupBy("product_key")
        .agg(*exprs(units="sum(quantity)", revenue="sum(line_total)"))
    )
    review_totals = (
        warehouse.clean(REVIEWS, "product_id", "datasource", "rating")
        .groupBy(*exprs("datasource", src_product_id="product_id"))
        .agg(*exprs(reviews="count(*)", stars="sum(rating)"))
    )
    return (
        warehouse.gold(DIM_PRODUCT)
        .join(sales_totals, "product_key", "left")
        .join(review_totals, ["src_product_id", "datasource"], "left")
        .groupBy("supplier_name")
        .agg(
            *exprs(
                products="count(*)",
                out_of_stock="count_if(stock_qty <= 0)",
                units="coalesce(sum(units), 0)",
                revenue=total_or_zero("sum(revenue)"),
                reviews="coalesce(sum(reviews), 0)",
                avg_rating="sum(stars) / sum(reviews)",
            )
        )
    )


def discount_response(spark: SparkSession, location: str) -> DataFrame:
    """Fit a least-squares regression of order line quantity on discount per store and category.

    Discounts outside [0, 1) are excluded as data entry errors.
    """
    discounts_vary = "min(x) < max(x)"
    units_vary = "min(y) < max(y)"
    return (
        open_warehouse(spark, location)
        .product_sales("category")
        .selectExpr(
            "datasource",
            "category",
            "double(coalesce(discount, 0)) AS x",
            "quantity AS y",
        )
        .filter("x >= 0 AND x < 1")
        .groupBy("datasource", "category")
        .agg(
            *exprs(
                line_count="count(*)",
                slope=f"if({discounts_vary}, regr_slope(y, x), NULL)",
                intercept=f"if({discounts_vary}, regr_intercept(y, x), NULL)",
                r_squared=f"if({discounts_vary} AND {units_vary}, regr_r2(y, x), NULL)",
            )
        )
    )
