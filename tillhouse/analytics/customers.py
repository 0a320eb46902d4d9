"""Customer cohort retention and RFM (recency, frequency, monetary) analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.dates import DateRange, date_literal
from tillhouse.functions.money import cast_to_total_type, total
from tillhouse.operators.running import cumulative_counts
from tillhouse.plans.calendar import FIRST_DAY, in_calendar
from tillhouse.plans.silver import ORDERS
from tillhouse.plans.star import DIM_CUSTOMER
from tillhouse.plans.warehouse import Warehouse, open_warehouse
from tillhouse.storage.scratch import materialize

SCORING_DAY = date(2025, 12, 31)
MAX_RFM_SCORE = 5
# Ranking expression for each score. Recency is negated so that higher is always better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Each customer's order months are collected into a set whose size is bounded by the calendar.
    """
    cohort_window = "PARTITION BY datasource, cohort_month"
    return (
        open_warehouse(spark, location)
        .clean(ORDERS, "datasource", "fk_customer_key", "order_date")
        .filter(in_calendar("order_date"))
        .groupBy("fk_customer_key", "datasource")
        .agg(*exprs(months="collect_set(trunc(order_date, 'month'))"))
        .selectExpr(
            "datasource",
            "array_min(months) AS cohort_month",
            "explode(months) AS month",
        )
        .groupBy(
            *exprs(
                "datasource",
                "cohort_month",
                months_since="int(months_between(month, cohort_month))",
            )
        )
        .agg(*exprs(active_customers="count(*)"))
        .selectExpr(
            "*",
            f"min_by(active_customers, months_since) OVER ({cohort_window}) AS cohort_size",
        )
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )


def compute_rfm_metrics(warehouse: Warehouse, day: date) -> DataFrame:
    """Return days since last order, order count and spend per known customer, as of `day`."""
    return (
        warehouse.order_sales(period=DateRange(FIRST_DAY, day))
        .groupBy("customer_key")
        .agg(
            *exprs(
                recency_days=f"datediff({date_literal(day)}, max(order_date))",
                frequency="count(*)",
                monetary=total("revenue"),
            )
        )
        .join(warehouse.gold(DIM_CUSTOMER).select("customer_key"), "customer_key")
    )


def customer_rfm(
    spark: SparkSession, location: str, day: date = SCORING_DAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles based on the fraction of customers ranked strictly lower, so ties get the
    same score. The exact lower bound of each score is collected first (at most 15 values). Scoring
    is then a per-row comparison, which avoids ranking all customers in a single task.
    """
    rfm_metrics = materialize(compute_rfm_metrics(open_warehouse(spark, location), day))
    stack_args = ", ".join(
        f"'{name}', {cast_to_total_type(metric)}"
        for name, metric in _RFM_METRICS.items()
    )
    unpivoted_metrics = rfm_metrics.selectExpr(
        f"stack({len(_RFM_METRICS)}, {stack_args}) AS (name, merit)"
    )
    score_expr = f"1 + {MAX_RFM_SCORE} * (running_total - count) DIV group_total"
    thresholds = (
        cumulative_counts(unpivoted_metrics, ["name"], "merit")
        .groupBy(*exprs("name", score=score_expr))
        .agg(*exprs(least="min(merit)"))
        .collect()
    )
    score_columns = []
    for name, metric in _RFM_METRICS.items():
        threshold_exprs = [
            f"if({metric} >= {row.least}, {row.score}, 1)"
            for row in thresholds
            if row.name == name
        ]
        score_columns.append(
            f"array_max(array({', '.join(['1', *threshold_exprs])})) AS {name}"
        )
    return rfm_metrics.selectExpr("*", *score_columns)
