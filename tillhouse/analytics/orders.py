"""Order value, lifecycle and shipping analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.money import rounded_mean, total
from tillhouse.functions.text import is_filled
from tillhouse.operators.columns import add_composite_keys
from tillhouse.operators.dedup import keep_earliest
from tillhouse.operators.running import cumulative_counts
from tillhouse.plans.calendar import in_calendar
from tillhouse.plans.silver import LATEST_ORDERS, ORDERS
from tillhouse.plans.warehouse import ReplayWarehouse, open_warehouse
from tillhouse.sources.schemas import A_ORDERS, STORE_B

# Maps store B's payment codes to store A's labels.
PAYMENT_METHOD_LABELS = {
    "CRD": "Card",
    "BNK": "Bank Transfer",
    "VCH": "Gift Voucher",
    "INV": "Invoice",
    "DOOR": "Pay At Door",
}


def order_value_by_payment(spark: SparkSession, location: str) -> DataFrame:
    """Return order count and total, mean and exact median value per payment method across stores."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in PAYMENT_METHOD_LABELS.items()
    )
    label_expr = f"CASE payment_method {when_clauses} ELSE payment_method END"
    orders = (
        open_warehouse(spark, location)
        .clean(ORDERS, "datasource", "payment_method", "total_amount")
        .selectExpr(
            f"if(datasource = '{STORE_B}', {label_expr}, payment_method) AS payment_method",
            "total_amount",
        )
    )
    return (
        cumulative_counts(orders, ["payment_method"], "total_amount")
        .groupBy("payment_method")
        .agg(
            *exprs(
                orders="sum(count)",
                total_value=total("total_amount * count"),
                median="min(if(2 * running_total >= group_total, total_amount, NULL))",
            )
        )
        .selectExpr(
            "* EXCEPT (median)",
            f"{rounded_mean('total_value', 'orders')} AS avg_order_value",
            "median AS median_order_value",
        )
    )


def earliest_order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's earliest raw version as a change baseline, regardless of arrival time."""
    raw_orders = add_composite_keys(
        ReplayWarehouse(spark, source_dir).source_rows(ORDERS), ORDERS.composed_keys
    )
    columns = A_ORDERS.common_names
    earliest_versions = keep_earliest(
        raw_orders, ["order_key"], list(dict.fromkeys(["modified_date", *columns]))
    )
    return earliest_versions.selectExpr("order_key", *columns, "datasource")


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order count and average duration in days for each direct status transition."""
    status_window = "PARTITION BY order_id, datasource ORDER BY reached, order_status"
    return (
        ReplayWarehouse(spark, source_dir)
        .source_rows(ORDERS)
        .filter(is_filled("order_id"))
        .groupBy("datasource", "order_id", "order_status")
        .agg(*exprs(reached="min(modified_date)"))
        .selectExpr(
            "datasource",
            "order_status AS from_status",
            f"lead(order_status) OVER ({status_window}) AS to_status",
            f"datediff(lead(reached) OVER ({status_window}), reached) AS days",
        )
        .filter("days IS NOT NULL")
        .groupBy("datasource", "from_status", "to_status")
        .agg(*exprs(orders="count(*)", avg_days="avg(days)"))
    )


def shipping_lead_times(spark: SparkSession, location: str) -> DataFrame:
    """Summarise days to shipment per store and order month, using each order's latest version.

    Orders with a ship date before the order date count as invalid. Percentiles are exact;
    Spark computes them with one counter per distinct lead time.
    """
    lead_time_expr = "if(days >= 0, days, NULL)"
    return (
        open_warehouse(spark, location)
        .clean(LATEST_ORDERS, "datasource", "order_date", "ship_date")
        .filter(in_calendar("order_date"))
        .selectExpr("*", "datediff(ship_date, order_date) AS days")
        .groupBy(*exprs("datasource", order_month="trunc(order_date, 'month')"))
        .agg(
            *exprs(
                shipped="count_if(days >= 0)",
                unshipped="count_if(days IS NULL)",
                invalid="count_if(days < 0)",
                avg_days=f"avg({lead_time_expr})",
                p50_days=f"int(percentile_disc(0.5) WITHIN GROUP (ORDER BY {lead_time_expr}))",
                p90_days=f"int(percentile_disc(0.9) WITHIN GROUP (ORDER BY {lead_time_expr}))",
            )
        )
    )


def order_audit_sample(
    spark: SparkSession,
    location: str,
    clean_rate: float = 0.05,
    quarantined_rate: float = 0.5,
    seed: int = 1,
) -> DataFrame:
    """Return a stratified sample of silver orders for manual audit, oversampling quarantined ones.

    Sampling hashes the order key, so it is deterministic across runs, retries and clusters.
    `sample_weight` is the number of orders each sampled row represents.
    """
    columns = (
        "order_key",
        "datasource",
        "is_quarantined",
        "order_date",
        "total_amount",
    )
    rate_expr = f"if(is_quarantined, {quarantined_rate}D, {clean_rate}D)"
    uniform_hash_expr = f"shiftrightunsigned(xxhash64(order_key, {seed}), 11) / {2**53}"
    return (
        open_warehouse(spark, location)
        .silver(ORDERS, *columns)
        .filter(f"{uniform_hash_expr} < {rate_expr}")
        .selectExpr("*", f"1 / {rate_expr} AS sample_weight")
    )
