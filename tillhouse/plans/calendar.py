"""Calendar generation for the date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import DateRange, to_date_key, date_literal, is_within

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2026, 12, 31)
CALENDAR = DateRange(FIRST_DAY, LAST_DAY)
FISCAL_YEAR_START_MONTH = 4


def in_calendar(date_expr: str) -> str:
    """Build a predicate for dates in the date dimension. Date-based reports exclude all others."""
    return is_within(date_expr, FIRST_DAY, LAST_DAY)


def fiscal_year(date_expr: str) -> str:
    """Build an expression for the fiscal year, which starts in April and is named by end year."""
    return f"(year({date_expr}) + int(month({date_expr}) >= {FISCAL_YEAR_START_MONTH}))"


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build a calendar with one row per day from `start_date` to `end_date`, inclusive.

    Days of the week are numbered from Sunday = 1. `fiscal_quarter` labels the calendar quarter, as
    the existing reports expect, although the fiscal year starts in April.
    """
    return (
        spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
        .selectExpr(f"date_add({date_literal(start_date)}, int(id)) AS full_date")
        .selectExpr(
            "full_date",
            f"{to_date_key('full_date')} AS date_key",
            "dayofweek(full_date) AS day_of_week",
            "date_format(full_date, 'EEEE') AS day_name",
            "month(full_date) AS month_number",
            "date_format(full_date, 'MMMM') AS month_name",
            "quarter(full_date) AS quarter",
            "year(full_date) AS year",
            "dayofweek(full_date) IN (1, 7) AS is_weekend",
            "concat('FQ', quarter(full_date)) AS fiscal_quarter",
            f"{fiscal_year('full_date')} AS fiscal_year",
        )
    )
