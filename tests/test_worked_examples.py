"""Tests of analytics queries and data quality checks against hand-calculated results."""

from datetime import date, timedelta

import pytest

from tests.support.results import collect_sorted_rows
from tests.support.sources import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_customer,
    make_order_item,
    make_order,
    make_product,
    make_review,
    write_sources,
)
from tillhouse.catalog import QUERIES

DAY_4 = date(2025, 12, 31)
MARCH_24 = date(2024, 3, 10)
MARCH = date(2025, 3, 10)
APRIL = date(2025, 4, 5)
OCTOBER = date(2025, 10, 3)
A = "store-a"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return a query runner for a single-store dataset in which four orders yield five fact rows.

    order  customer  placed      lines
    S1     C1        2024-03-10  2 P1 for 20
    S2     C1        2025-03-10  1 P1 for 10, 4 P2 for 20; later refunded
    S3     C2        2025-04-05  1 P9 (unknown product) for 7
    S4     C2        2025-10-03  3 P1 for 36
    """
    source_dir = write_sources(
        tmp_path_factory.mktemp("shop"),
        a_customers=[
            make_customer("C1"),
            make_customer("C2"),
            make_customer("C2", DAY_2, state_code="SO2"),
        ],
        a_products=[
            make_product("P1"),
            make_product("P1", DAY_3, price=12, stock_qty=6),
            make_product("P2", category="Garden", price=5, stock_qty=-1),
            make_product("P3", price=0, supplier_name="Oske"),
        ],
        a_orders=[
            make_order("S1", order_date=MARCH_24, ship_date=date(2024, 3, 13)),
            make_order("S1", order_date=MARCH_24, ship_date=date(2024, 3, 13)),
            make_order("S2", order_date=MARCH),
            make_order(
                "S2", DAY_2, order_date=MARCH, order_status="Refunded", ship_date=DAY_1
            ),
            make_order(
                "S3", DAY_2, customer_id="C2", order_date=APRIL, ship_date=DAY_1
            ),
            make_order("S4", DAY_4, customer_id="C2", order_date=OCTOBER),
            make_order("S5", customer_id=None),
        ],
        a_order_items=[
            make_order_item(
                "L1", "S1", quantity=2, line_total=20, insert_date=MARCH_24
            ),
            make_order_item(
                "L1", "S1", DAY_2, quantity=2, line_total=20, insert_date=MARCH_24
            ),
            make_order_item("L2", "S2"),
            make_order_item(
                "L3",
                "S2",
                DAY_2,
                product_id="P2",
                quantity=4,
                line_total=20,
                insert_date=MARCH,
            ),
            make_order_item("L4", "S3", DAY_2, product_id="P9", line_total=7),
            make_order_item("L5", "S4", DAY_4, quantity=3, line_total=36),
            make_order_item("L6", "S5", line_total=1),
            make_order_item("L7", "S9", product_id="P3", line_total=2),
            make_order_item("L8", "S1", quantity=0, line_total=3),
        ],
        product_reviews=[
            make_review("R1", rating="5", review_date="2025-03-09"),
            make_review("R2", rating="2", review_date="2025-03-10"),
            make_review("R3", customer_id="C7", rating="2"),
        ],
    )
    return lambda query_name: QUERIES[query_name](spark, source_dir)


def test_customer_rfm_metrics_and_scores(shop):
    assert collect_sorted_rows(shop("customer_rfm")) == [
        ("C1-store-a", 296, 2, 50, 1, 1, 3),
        ("C2-store-a", 89, 2, 43, 3, 1, 1),
    ]


def test_customer_cohort_retention(shop):
    assert collect_sorted_rows(shop("customer_cohort_retention")) == [
        (A, date(2024, 3, 1), 0, 1, 1, 1),
        (A, date(2024, 3, 1), 12, 1, 1, 1),
        (A, date(2025, 4, 1), 0, 1, 1, 1),
        (A, date(2025, 4, 1), 6, 1, 1, 1),
    ]


def test_fiscal_year_starts_in_april(shop):
    assert collect_sorted_rows(shop("fiscal_revenue_growth")) == [
        (A, 2024, 3, 2024, 20, 20, None, None),
        (A, 2025, 3, 2025, 30, 30, 20, 0.5),
        (A, 2025, 4, 2026, 7, 7, None, None),
        (A, 2025, 10, 2026, 36, 43, None, None),
    ]


def test_rolling_revenue_uses_7_and_28_day_windows(shop):
    boundary_dates = (
        "'2025-03-10', '2025-03-16', '2025-03-17', '2025-04-06', '2025-04-07'"
    )
    trend = shop("daily_revenue_trend").filter(
        f"datasource = '{A}' AND full_date IN ({boundary_dates})"
    )
    assert [row[2:] for row in collect_sorted_rows(trend)] == [
        (1, 30, 30, 30),
        (0, 0, 30, 30),
        (0, 0, 0, 30),
        (0, 0, 7, 37),
        (0, 0, 7, 7),
    ]


def test_revenue_cube_counts_distinct_orders_per_cell(shop):
    cells = shop("revenue_cube").filter("datasource IS NULL AND state_code IS NULL")
    assert collect_sorted_rows(cells.drop("datasource", "state_code")) == [
        (None, None, 3, 10, 86),
        (None, "Garden", 1, 4, 20),
        (None, "Home", 3, 6, 66),
        (2024, None, 1, 2, 20),
        (2024, "Home", 1, 2, 20),
        (2025, None, 2, 8, 66),
        (2025, "Garden", 1, 4, 20),
        (2025, "Home", 2, 4, 46),
    ]


def test_stock_cover(shop):
    assert collect_sorted_rows(shop("stock_cover")) == [
        ("P1-store-a", "Brell Works", 6, 3, 180),
        ("P2-store-a", "Brell Works", -1, 0, None),
    ]


def test_lead_times_use_latest_order_version(shop):
    assert collect_sorted_rows(shop("shipping_lead_times")) == [
        (A, date(2024, 3, 1), 1, 0, 0, 3, 3, 3),
        (A, date(2025, 3, 1), 1, 0, 0, 21, 21, 21),
        (A, date(2025, 4, 1), 0, 0, 1, None, None, None),
        (A, date(2025, 10, 1), 0, 1, 0, None, None, None),
    ]


def test_facts_join_dimension_versions_as_of_order_date(shop):
    columns = (
        "order_item_key",
        "product_version",
        "list_price",
        "customer_version",
        "state_code",
    )
    assert collect_sorted_rows(shop("fact_point_in_time"), *columns) == [
        ("L1-store-a", DAY_1, 10, DAY_1, "NO1"),
        ("L2-store-a", DAY_1, 10, DAY_1, "NO1"),
        ("L3-store-a", DAY_1, 5, DAY_1, "NO1"),
        ("L4-store-a", None, None, DAY_1, "NO1"),
        ("L5-store-a", DAY_3, 12, DAY_2, "SO2"),
    ]


def test_products_as_of_returns_august_snapshot(shop):
    assert collect_sorted_rows(shop("products_as_of"), "src_product_id", "price") == [
        ("P1", 10),
        ("P2", 5),
    ]


def test_orphan_keys(shop):
    assert collect_sorted_rows(shop("orphan_keys")) == [
        ("order_items", "orders", "S5-store-a", "quarantined", 1),
        ("order_items", "orders", "S9-store-a", "missing", 1),
        ("order_items", "products", "P3-store-a", "quarantined", 1),
        ("order_items", "products", "P9-store-a", "missing", 1),
        ("product_reviews", "customers", "C7-store-a", "missing", 1),
    ]


def test_merge_metrics(shop):
    assert collect_sorted_rows(
        shop("merge_metrics").filter(f"batch_date < '{DAY_3}'")
    ) == [
        ("customers", DAY_1, 2, 0, 2, 0, 0),
        ("customers", DAY_2, 1, 0, 1, 0, 1),
        ("order_items", DAY_1, 5, 0, 5, 0, 0),
        ("order_items", DAY_2, 3, 0, 2, 1, 0),
        ("orders", DAY_1, 4, 1, 3, 0, 0),
        ("orders", DAY_2, 2, 0, 1, 1, 0),
        ("products", DAY_1, 3, 0, 3, 0, 0),
    ]


def test_reconciliation_assigns_one_outcome_per_raw_line(shop):
    assert collect_sorted_rows(shop("revenue_reconciliation")) == [
        (A, "ignored", 1, 20),
        (A, "line_quarantined", 1, 3),
        (A, "no_product", 1, 7),
        (A, "order_missing", 1, 2),
        (A, "order_quarantined", 1, 1),
        (A, "reported", 4, 86),
    ]


def test_late_arriving_rows_count_as_lost_unless_redelivered(shop):
    missed_rows = shop("watermark_missed_rows").filter("skipped_rows > 0")
    assert collect_sorted_rows(missed_rows) == [("a_order_items", DAY_2, 3, 2, 1)]


def test_watermark_lookback_recovers_late_rows_but_adds_duplicates(shop):
    options = shop("watermark_lookback_options").filter("lookback_days IN (0, 30)")
    assert collect_sorted_rows(
        options.filter("table_name = 'a_order_items'").drop("table_name")
    ) == [
        (0, 9, 2, 12),
        (30, 9, 1, 13),
    ]


def test_same_day_purchase_verifies_review(shop):
    assert collect_sorted_rows(shop("verified_purchase_reviews")) == [
        ("R1", 5, True, MARCH_24, 364),
        ("R2", 2, True, MARCH, 0),
        ("R3", 2, False, None, None),
    ]


def test_later_refund_reduces_net_revenue_in_order_month(shop):
    assert collect_sorted_rows(
        shop("net_revenue_by_month").filter("month(order_month) = 3")
    ) == [
        (A, date(2024, 3, 1), 20, 0, 0, 20),
        (A, date(2025, 3, 1), 30, 30, 0, 0),
    ]


def test_supplier_scorecard(shop):
    assert collect_sorted_rows(shop("supplier_scorecard")) == [
        ("Brell Works", 2, 1, 10, 86, 3, 3)
    ]


def test_price_change_impact_uses_source_dates_and_counts_observed_days(
    spark, tmp_path
):
    change_date = date(2025, 3, 1)
    recent_change_date = DAY_3 - timedelta(days=9)
    units_by_offset = {-29: 1, -28: 10, -1: 100, 0: 1_000, 27: 10_000, 28: 100_000}
    order_dates = {
        offset: change_date + timedelta(days=offset) for offset in units_by_offset
    }
    source_dir = write_sources(
        tmp_path,
        a_products=[
            make_product("P1", DAY_1, price=8, modified_date=change_date),
            make_product("P1", DAY_2, price=9, modified_date=date(2025, 1, 1)),
            make_product("P1", DAY_3, price=7, modified_date=recent_change_date),
        ],
        a_orders=[
            *(
                make_order(f"S{n}", order_date=day, insert_date=day)
                for n, day in order_dates.items()
            ),
            make_order("last", DAY_3),
        ],
        a_order_items=[
            make_order_item(f"L{n}", f"S{n}", quantity=units)
            for n, units in units_by_offset.items()
        ],
    )
    assert collect_sorted_rows(QUERIES["price_change_impact"](spark, source_dir)) == [
        ("P1-store-a", DAY_1, change_date, 9, 8, 110, 11_000, 28, 28),
        ("P1-store-a", DAY_3, recent_change_date, 8, 7, 0, 0, 28, 10),
    ]
