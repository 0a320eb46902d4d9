"""Propensity models for repeat purchases and refunds."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.dates import date_literal, is_within
from tillhouse.models.learners import predict_probability
from tillhouse.operators.joins import skew_join
from tillhouse.plans.silver import LATEST_ORDERS, ORDERS
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize

PRIOR_ORDERS = 20
"""Prior weight, in orders, for smoothing a payment method's refund rate towards the overall rate."""


def repeat_purchase_model(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2025, 10, 1),
    horizon_days: int = 92,
) -> DataFrame:
    """Predict the probability that each existing customer orders again within the horizon.

    Only customers with an order before the cutoff are scored. The model trains on a snapshot taken
    one horizon earlier, whose labels are known by the cutoff. A single aggregation computes the
    features for both snapshots.
    """
    snapshot_dates = [
        date_literal(cutoff - timedelta(days=horizon_days)),
        date_literal(cutoff),
    ]
    customers = materialize(
        open_warehouse(spark, location)
        .clean(ORDERS, "fk_customer_key", "order_date")
        .selectExpr("*", f"explode(array({', '.join(snapshot_dates)})) AS as_of")
        .selectExpr("*", "datediff(as_of, order_date) AS age")
        .groupBy(*exprs("as_of", customer_key="fk_customer_key"))
        .agg(
            *exprs(
                past_orders="count_if(age > 0)",
                last_quarter="count_if(age BETWEEN 1 AND 91)",
                last_three_quarters="count_if(age BETWEEN 1 AND 273)",
                days_since_last="min(if(age > 0, age, NULL))",
                days_since_first="max(if(age > 0, age, NULL))",
                ordered_again=f"some(age <= 0 AND age > -{horizon_days})",
            )
        )
        .filter("past_orders > 0")
    )
    features = [
        "ln(past_orders)",
        "log1p(last_quarter)",
        "log1p(last_three_quarters)",
        "sqrt(days_since_last)",
        "ln(days_since_first + 30)",
        "log1p(past_orders * days_since_last / (days_since_first + 30))",
    ]
    training_df, scoring_df = (
        customers.filter(f"as_of = {day}") for day in snapshot_dates
    )
    predictions = predict_probability(
        training_df, scoring_df, features, "ordered_again"
    )
    return predictions.select(
        "customer_key", "past_orders", "ordered_again", "probability"
    )


def refund_risk_model(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2025, 7, 1),
    last_day: date = date(2025, 9, 30),
) -> DataFrame:
    """Predict the refund probability of each order from the cutoff through `last_day`.

    Uses only features available when the order is placed: its amount and payment method.
    """
    columns = ("order_key", "order_date", "payment_method", "total_amount")
    orders = materialize(
        open_warehouse(spark, location)
        .clean(LATEST_ORDERS, *columns, "order_status")
        .filter(f"order_date <= {date_literal(last_day)}")
        .selectExpr(*columns, "lower(order_status) = 'refunded' AS refunded")
    )
    history = orders.filter(f"order_date < {date_literal(cutoff)}")
    (overall_rate,) = history.selectExpr(
        "(count_if(refunded) + 1) / (count(*) + 2)"
    ).first()
    smoothed_rate = f"(count_if(refunded) + {PRIOR_ORDERS * overall_rate}D) / (count(*) + {PRIOR_ORDERS})"
    method_rates = history.groupBy("payment_method").agg(
        *exprs(method_rate=smoothed_rate)
    )
    training_df, scoring_df = (
        skew_join(split_df, method_rates, ["payment_method"], "left")
        for split_df in (
            history,
            orders.filter(is_within("order_date", cutoff, last_day)),
        )
    )
    features = [
        f"ln(coalesce(method_rate, {overall_rate}D))",
        "log1p(greatest(total_amount, 0))",
    ]
    predictions = predict_probability(training_df, scoring_df, features, "refunded")
    return predictions.select("order_key", "refunded", "probability")
