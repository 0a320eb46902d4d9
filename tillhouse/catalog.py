"""Registry of jobs and queries that can be run by name. Each takes a SparkSession and a path."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.analytics import (
    baskets,
    categories,
    customers,
    estimates,
    identity,
    matching,
    orders,
    products,
    revenue,
    reviews,
)
from tillhouse.jobs import bronze, daily, export, gold, incremental, release, silver
from tillhouse.models import (
    demand,
    propensity,
    recommendations,
    segments,
    texts,
    topics,
)
from tillhouse.quality import integrity, loads, profile, quarantine
from tillhouse.reports import business, history
from tillhouse.streaming import live_orders, order_lines, silver_feeds

Query = Callable[..., DataFrame]

QUERY_GROUPS: dict[str, tuple[Query, ...]] = {
    "All layers": (daily.catch_up,),
    "Bronze": (
        bronze.bronze_source_load,
        bronze.bronze_incremental_extract,
        bronze.bronze_observed_watermark_load,
        bronze.bronze_archive_inventory,
    ),
    "Silver": (
        silver.silver_layer_run,
        silver.silver_backfill,
        silver.silver_customers,
        silver.silver_products,
        silver.silver_orders,
        silver.silver_order_items,
        silver.silver_product_categories,
        silver.silver_product_reviews,
        silver.customer_history_null_safe,
        silver.orders_upsert,
        export.customer_export_without_contacts,
    ),
    "Gold": (
        gold.gold_layer_run,
        gold.gold_dim_customer,
        gold.gold_dim_product,
        gold.gold_dim_product_category,
        gold.gold_fact_orders,
        incremental.monthly_revenue_incremental,
    ),
    "Reports": (
        business.report_monthly_revenue,
        business.report_top_products,
        business.report_customer_value,
        business.report_category_quarter,
        business.report_payment_methods,
        business.report_store_comparison,
        business.report_weekend_revenue,
        history.customer_history_lookup,
        history.customer_change_log,
        history.products_as_of,
        history.fact_point_in_time,
    ),
    "Data quality": (
        quarantine.silver_flag_counts,
        quarantine.quarantine_worklist,
        quarantine.quarantine_blocked_corrections,
        release.quarantine_release,
        integrity.gold_fact_preview,
        integrity.orphan_keys,
        integrity.history_integrity,
        integrity.order_total_mismatches,
        integrity.line_total_mismatches,
        integrity.revenue_reconciliation,
        loads.merge_metrics,
        loads.watermark_missed_rows,
        loads.watermark_lookback_options,
        profile.source_column_profile,
    ),
    "Analyses": (
        revenue.fiscal_revenue_growth,
        revenue.daily_revenue_trend,
        revenue.net_revenue_by_month,
        revenue.revenue_cube,
        customers.customer_cohort_retention,
        customers.customer_rfm,
        identity.customer_identity_groups,
        identity.customer_fuzzy_linkage,
        products.top_products_per_category,
        products.product_abc_classes,
        products.stock_cover,
        products.price_change_impact,
        products.supplier_scorecard,
        products.discount_response,
        matching.cross_store_product_matches,
        categories.category_hierarchy,
        categories.category_subtree_revenue,
        baskets.basket_pairs,
        baskets.product_copurchase_rank,
        orders.order_value_by_payment,
        orders.earliest_order_versions,
        orders.order_status_transitions,
        orders.shipping_lead_times,
        orders.order_audit_sample,
        reviews.product_rating_summary,
        reviews.verified_purchase_reviews,
        estimates.approx_monthly_buyers,
        estimates.approx_rolling_active_customers,
        estimates.approx_order_value_quantiles,
        estimates.approx_frequent_products,
    ),
    "Models": (
        propensity.repeat_purchase_model,
        propensity.refund_risk_model,
        demand.demand_forecast,
        recommendations.product_recommendations,
        segments.customer_segments,
        texts.review_rating_model,
        texts.product_category_model,
        topics.review_complaint_topics,
    ),
    "Streams": (
        silver_feeds.stream_customer_history,
        silver_feeds.stream_landed_reviews,
        order_lines.stream_order_items_dedup,
        order_lines.stream_daily_product_revenue,
        live_orders.stream_order_status,
        live_orders.stream_fact_orders,
        live_orders.stream_quarantine_rates,
    ),
}

QUERIES = {
    query.__name__: query for queries in QUERY_GROUPS.values() for query in queries
}
