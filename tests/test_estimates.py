"""Tests that compare approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.results import collect_sorted_rows, collect_sql_rows
from tests.support.sources import DAY_1, DAY_2, make_order, write_sources
from tillhouse.analytics import estimates
from tillhouse.analytics.orders import order_audit_sample
from tillhouse.quality.profile import source_column_profile
from tillhouse.sources.schemas import BATCHED_STORE_TABLES, REVIEW_FILE


@pytest.fixture(params=["rough_dir", "sample_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_buyers(spark, source):
    exact = collect_sql_rows(
        source,
        """SELECT category, year, month_number, sum(line_total), count(DISTINCT order_key),
                  count(DISTINCT fk_customer_key)
           FROM dated_facts JOIN gold_dim_product ON fk_product_key = product_key
           GROUP BY ALL""",
    )
    assert collect_sorted_rows(estimates.approx_monthly_buyers(spark, source)) == [
        (*group, approx_count(orders), approx_count(buyers))
        for *group, orders, buyers in exact
    ]


def test_rolling_active_customers(spark, source):
    exact = collect_sql_rows(
        source,
        """WITH clean AS (
               SELECT * FROM silver_orders
               WHERE NOT is_quarantined AND year(order_date) BETWEEN 2023 AND 2026
           ), days AS (
               SELECT datasource,
                      unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))
                          ::DATE AS day
               FROM clean
               GROUP BY datasource
           )
           SELECT d.datasource, day,
                  count(DISTINCT fk_customer_key) FILTER (order_date > day - 30),
                  count(DISTINCT fk_customer_key)
           FROM days d
           LEFT JOIN clean c ON c.datasource = d.datasource AND order_date BETWEEN day - 89 AND day
           GROUP BY ALL""",
    )
    assert collect_sorted_rows(
        estimates.approx_rolling_active_customers(spark, source)
    ) == [
        (store, day, approx_count(active_30d), approx_count(active_90d))
        for store, day, active_30d, active_90d in exact
    ]


def test_window_without_orders_has_no_active_customers(spark, tmp_path):
    sparse_source = write_sources(
        tmp_path, a_orders=[make_order("S1", DAY_1), make_order("S2", DAY_2)]
    )
    counts = [
        row[2:]
        for row in collect_sorted_rows(
            estimates.approx_rolling_active_customers(spark, sparse_source)
        )
    ]
    assert counts == [(1, 1)] * 30 + [(0, 1)] * 60 + [(0, 0), (1, 1)]


def test_order_value_quantiles(spark, source):
    exact = collect_sql_rows(
        source,
        """SELECT datasource, payment_method, list(total_amount ORDER BY total_amount)
           FROM silver_orders WHERE NOT is_quarantined GROUP BY ALL""",
    )
    rows = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, source))
    assert [row[:3] for row in rows] == [
        (store, method, len(v)) for store, method, v in exact
    ]
    for row, (*_, values) in zip(rows, exact, strict=True):
        tolerance = 0.005 * len(values) + 1
        for percentile, value in zip(estimates.PERCENTILES, row[3:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_frequent_products(spark, source):
    query = "SELECT datasource, product_id FROM raw_order_items WHERE trim(product_id) <> ''"
    line_counts = Counter(collect_sql_rows(source, query))
    store_totals = Counter(store for store, _ in line_counts.elements())
    rows = collect_sorted_rows(estimates.approx_frequent_products(spark, source))
    heavy_hitters = {
        key
        for key, count in line_counts.items()
        if count >= 0.002 * store_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in rows}
    for store, product_id, estimate, store_lines in rows:
        assert store_lines == store_totals[store]
        assert line_counts[store, product_id] >= 0.001 * store_lines
        assert estimate == pytest.approx(
            line_counts[store, product_id], abs=0.001 * store_lines
        )


def test_audit_sample_is_stratified_and_deterministic(spark, source):
    columns = "order_key, datasource, is_quarantined, order_date, total_amount"
    orders = collect_sql_rows(source, f"SELECT {columns} FROM silver_orders")
    sample = collect_sorted_rows(order_audit_sample(spark, source))
    assert sample == collect_sorted_rows(order_audit_sample(spark, source))
    assert Counter(row[:-1] for row in sample) <= Counter(orders)
    assert {(row[2], row[-1]) for row in sample} == {(True, 2.0), (False, 20.0)}
    sample_counts = Counter(row[1:3] for row in sample)
    for stratum, size in Counter(row[1:3] for row in orders).items():
        rate = 0.5 if stratum[1] else 0.05
        assert (
            abs(sample_counts[stratum] - size * rate)
            <= 5 * sqrt(size * rate * (1 - rate)) + 1
        )


def test_column_profile(spark, source):
    expected = []
    for name in sorted(table.name for table in (*BATCHED_STORE_TABLES, REVIEW_FILE)):
        columns = pq.read_table(Path(source, f"{name}.parquet")).to_pydict()
        for column, values in sorted(columns.items()):
            strings = [value for value in values if isinstance(value, str)]
            counts = (
                len(values),
                values.count(None),
                sum(not text.strip(" ") for text in strings),
            )
            max_length = max(map(len, strings), default=None)
            expected.append(
                (
                    name,
                    column,
                    *counts,
                    max_length,
                    approx_count(len(set(values) - {None})),
                )
            )
    assert collect_sorted_rows(source_column_profile(spark, source)) == expected
