"""Daily demand forecasting per store and sub-category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.dates import DateRange, date_literal
from tillhouse.operators.joins import skew_join
from tillhouse.plans.calendar import FIRST_DAY
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize

LEVEL_DAYS = 84
SEASON_DAYS = 364
"""Seasonal period of exactly 52 weeks, so year-over-year comparisons align by weekday."""
SHARE_HALF_LIFE_DAYS = 120


def demand_forecast(
    spark: SparkSession, location: str, cutoff: date = date(2025, 10, 1), weeks: int = 4
) -> DataFrame:
    """Return forecast and actual daily units per sub-category, starting at the cutoff."""
    period = DateRange(FIRST_DAY, cutoff + timedelta(weeks=weeks, days=-1))
    daily_sales = (
        open_warehouse(spark, location)
        .product_sales("sub_category", period=period)
        .groupBy("datasource", "sub_category", "order_date")
        .agg(*exprs(units="sum(quantity)"))
    )
    return forecast_units(materialize(daily_sales), cutoff, weeks)


def forecast_units(daily_sales: DataFrame, cutoff: date, weeks: int) -> DataFrame:
    """Forecast units from the `(datasource, sub_category, order_date, units)` rows before `cutoff`.

    Individual series are too noisy to estimate seasonality, so the forecast is top-down. A store's
    weekly level is its trailing twelve-week average, scaled by the change over the same period last
    year. It is allocated to weekdays and sub-categories by exponentially weighted historical shares.
    """
    start = date_literal(cutoff)
    horizon_days = 7 * weeks
    history = (
        daily_sales.selectExpr("*", f"datediff({start}, order_date) AS age")
        .filter("age > 0")
        .selectExpr("*", f"units * pow(0.5D, age / {SHARE_HALF_LIFE_DAYS}) AS weight")
    )

    def build_weekly_avg(max_age: int, days: int) -> str:
        return f"sum(if(age BETWEEN {max_age - days + 1} AND {max_age}, units, 0)) * 7 / {days}"

    lookback_days = SEASON_DAYS + LEVEL_DAYS
    prior_year_ratio = f"try_divide({build_weekly_avg(SEASON_DAYS, horizon_days)}, {build_weekly_avg(lookback_days, LEVEL_DAYS)})"
    seasonal_factor = f"if(max(age) >= {lookback_days}, {prior_year_ratio}, 1)"
    weekday_sums = ", ".join(
        f"sum(if(weekday(order_date) = {day}, weight, 0))" for day in range(7)
    )
    store_stats = history.groupBy("datasource").agg(
        *exprs(
            weekly_units=f"{build_weekly_avg(LEVEL_DAYS, LEVEL_DAYS)} * coalesce({seasonal_factor}, 1)",
            store_weight="sum(weight)",
            weekday_weights=f"array({weekday_sums})",
        )
    )
    series_weights = history.groupBy("datasource", "sub_category").agg(
        *exprs(weight="sum(weight)")
    )
    share_expr = (
        "weight / store_weight * weekday_weights[weekday(order_date)] / store_weight"
    )
    return (
        skew_join(series_weights, store_stats, ["datasource"])
        .selectExpr(
            "*",
            f"explode(sequence({start}, {start} + {horizon_days - 1})) AS order_date",
        )
        .join(daily_sales, ["datasource", "sub_category", "order_date"], "left")
        .selectExpr(
            "datasource",
            "sub_category",
            "order_date AS forecast_date",
            "coalesce(units, 0) AS actual_units",
            f"weekly_units * {share_expr} AS forecast_units",
        )
    )
