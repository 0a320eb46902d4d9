"""Tests that evaluate each model against a simple baseline on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support.results import collect_sorted_rows, collect_sql_rows
from tillhouse.models.demand import demand_forecast
from tillhouse.models.propensity import refund_risk_model, repeat_purchase_model
from tillhouse.models.recommendations import product_recommendations
from tillhouse.models.segments import customer_segments
from tillhouse.models.texts import product_category_model, review_rating_model
from tillhouse.models.topics import review_complaint_topics


def assert_auc_and_calibration(rows, least_area, greatest_bias):
    """Check ROC AUC and mean prediction bias for rows ending in `(label, probability)`."""
    labels, probabilities = (
        pd.Series([row[column] for row in rows]) for column in (-2, -1)
    )
    positives = labels.sum()
    negatives = (~labels).sum()
    auc = (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
    assert probabilities.between(0, 1).all()
    assert auc >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= greatest_bias


def test_repeat_purchases(spark, sample_dir):
    rows = collect_sorted_rows(repeat_purchase_model(spark, sample_dir))
    assert [row[:3] for row in rows] == collect_sql_rows(
        sample_dir,
        """SELECT fk_customer_key, count(*) FILTER (order_date < '2025-10-01') AS past_orders,
                  bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-31')
           FROM silver_orders WHERE NOT is_quarantined GROUP BY ALL HAVING past_orders > 0""",
    )
    assert_auc_and_calibration(rows, least_area=0.75, greatest_bias=0.08)


def test_refund_risk(spark, sample_dir):
    rows = collect_sorted_rows(refund_risk_model(spark, sample_dir))
    assert [row[:2] for row in rows] == collect_sql_rows(
        sample_dir,
        """SELECT order_key, order_status ILIKE 'refunded' FROM orders_upsert
           WHERE NOT is_quarantined AND order_date BETWEEN '2025-07-01' AND '2025-09-30'""",
    )
    assert_auc_and_calibration(rows, least_area=0.68, greatest_bias=0.04)


def test_review_rating_model_beats_mean_baseline(spark, sample_dir):
    reviews = collect_sql_rows(
        sample_dir,
        """SELECT review_date < '2025-07-01', review_id, rating FROM silver_product_reviews
           WHERE NOT is_quarantined AND review_date IS NOT NULL AND trim(review_text, ' ') <> ''""",
    )
    train_mean = np.mean([rating for is_train, _, rating in reviews if is_train])
    rows = collect_sorted_rows(review_rating_model(spark, sample_dir))
    assert [row[:2] for row in rows] == [row[1:] for row in reviews if not row[0]]
    assert all(1 <= predicted <= 5 for _, _, predicted in rows)
    total_abs_error = sum(abs(rating - predicted) for _, rating, predicted in rows)
    assert total_abs_error <= 0.75 * sum(
        abs(rating - train_mean) for _, rating, _ in rows
    )


def test_product_category_model_meets_accuracy_threshold(spark, sample_dir):
    rows = collect_sorted_rows(product_category_model(spark, sample_dir))
    assert [row[:2] for row in rows] == collect_sql_rows(
        sample_dir,
        """SELECT product_key, category FROM silver_products
           WHERE is_current AND NOT is_quarantined
             AND (category = '' OR src_created_date >= '2024-01-01')""",
    )
    assert (
        np.mean([label == predicted for _, label, predicted in rows if label]) >= 0.75
    )


def test_demand_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily_sales = collect_sql_rows(
        sample_dir,
        """SELECT f.datasource, sub_category, full_date, sum(quantity)::BIGINT
           FROM dated_facts f JOIN gold_dim_product ON fk_product_key = product_key GROUP BY ALL""",
    )
    units = Counter({row[:3]: row[3] for row in daily_sales})
    start = date(2025, 10, 1)
    series_keys = sorted({key[:2] for key in units if key[2] < start})
    forecast_keys = [
        (*key, start + timedelta(days=n)) for key in series_keys for n in range(28)
    ]
    baseline = [
        units[*key, start + timedelta(days=n % 7 - 7)]
        for key in series_keys
        for n in range(28)
    ]
    rows = collect_sorted_rows(demand_forecast(spark, sample_dir))
    assert [row[:4] for row in rows] == [(*key, units[key]) for key in forecast_keys]
    actual, forecast = np.array([row[3:] for row in rows]).T
    assert (forecast >= 0).all()
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    store_by_item = dict(
        collect_sql_rows(
            sample_dir, "SELECT product_key, datasource FROM gold_dim_product"
        )
    )
    purchases = collect_sql_rows(
        sample_dir,
        """SELECT customer_key, product_key, min(fk_date_key) < 20251001
           FROM gold_fact_orders
           JOIN gold_dim_customer ON fk_customer_key = customer_key
           JOIN gold_dim_product ON fk_product_key = product_key
           GROUP BY ALL""",
    )
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    recommendations = defaultdict(dict)
    for buyer, item, is_train in purchases:
        (train_items if is_train else test_items)[buyer].add(item)
    for buyer, rank, item in collect_sorted_rows(
        product_recommendations(spark, sample_dir)
    ):
        recommendations[buyer][rank] = item
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(store_by_item, key=lambda item: (-buyer_counts[item], item))

    assert recommendations.keys() == train_items.keys()
    hits = baseline_hits = 0
    for buyer, items_by_rank in recommendations.items():
        items = set(items_by_rank.values())
        assert (
            list(items_by_rank) == list(range(1, 11))
            and len(items - train_items[buyer]) == 10
        )
        assert all(buyer.endswith(store_by_item[item]) for item in items)
        eligible = (
            i
            for i in best_sellers
            if buyer.endswith(store_by_item[i]) and i not in train_items[buyer]
        )
        hits += len(items & test_items[buyer])
        baseline_hits += len(test_items[buyer].intersection(islice(eligible, 10)))
    assert hits > baseline_hits


def test_segments_form_compact_clusters(spark, sample_dir):
    rows = collect_sorted_rows(customer_segments(spark, sample_dir))
    rfm_query = (
        "SELECT customer_key, recency_days, frequency, monetary FROM customer_rfm"
    )
    assert [row[:4] for row in rows] == collect_sql_rows(sample_dir, rfm_query)
    features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    features = (features - features.mean(0)) / features.std(0)
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroid == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.36 * (features**2).sum()


def test_topic_weights_sum_to_one_per_category(spark, sample_dir):
    topics = review_complaint_topics(spark, sample_dir).toPandas()
    assert topics.top_terms.nunique() == 8
    assert np.allclose(topics.groupby("category").weight.sum(), 1)
