"""Tests that jobs shuffle and broadcast only the required rows. All names and addresses are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.support.exchanges import ExchangeMetrics, traffic_of_writes
from tests.support.results import collect_sorted_rows, settings
from tests.support.sources import (
    DAY_1,
    DAY_2,
    append_sources,
    make_customer,
    make_order_item,
    make_order,
    make_product,
    make_review,
    write_sources,
)
from tillhouse.analytics.identity import customer_fuzzy_linkage
from tillhouse.analytics.revenue import revenue_cube
from tillhouse.jobs.erasure import erase_customers
from tillhouse.jobs.incremental import monthly_revenue_incremental
from tillhouse.jobs.silver import (
    load_entity,
    orders_upsert,
    silver_customers,
    silver_layer_run,
)
from tillhouse.models.recommendations import recommend
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import split_by_bloom_filter, skew_join
from tillhouse.operators.merges import get_new_rows
from tillhouse.plans.silver import CUSTOMERS, LATEST_ORDERS, ORDERS, REVIEWS
from tillhouse.plans.warehouse import ReplayWarehouse
from tillhouse.quality.loads import watermark_missed_rows
from tillhouse.reports.history import fact_point_in_time
from tillhouse.streaming.live_orders import stream_fact_orders

NUM_ROWS = 300


@pytest.fixture
def large(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def large_loads(large, monkeypatch):
    """Force the merge strategy used for loads that are too large for a full shuffle."""
    monkeypatch.setattr("tillhouse.plans.entity.LARGE_LOAD_ROWS", 0, raising=False)


@pytest.fixture
def shop(tmp_path):
    """Write sources for one order with many items, plus one resent item and one orphan item."""
    order_items = [make_order_item(f"L{n}", "S1") for n in range(NUM_ROWS)]
    return write_sources(
        tmp_path / "source",
        a_customers=[make_customer("C1")],
        a_products=[make_product("P1")],
        a_orders=[make_order("S1")],
        a_order_items=[
            *order_items,
            make_order_item("L0", "S1", DAY_2, line_total=99),
            make_order_item("stray", "S2"),
        ],
    )


def test_fuzzy_linkage_does_not_broadcast_text_columns(spark, tmp_path):
    typo = make_customer("B", last_name="Vall")
    same_email = make_customer("C", email="A@shop.example")
    source = write_sources(tmp_path, a_customers=[make_customer("A"), typo, same_email])
    with traffic_of_writes() as metrics:
        metrics.run(links_df := customer_fuzzy_linkage(spark, source))
    assert collect_sorted_rows(links_df, "customer_key", "linked_key") == [
        ("B-store-a", "A-store-a")
    ]
    assert not any(
        map(metrics.broadcast, ["variant", "street", "contact", "own", "linked"])
    )


def test_overloaded_bloom_filter_stays_bounded_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.joins.SIEVE_WORDS", 4)
    df = spark.range(1_000).selectExpr("nullif(id, 1) AS key", "id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("key % 10 = 0"), ["key"]
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert unmatched_df.filter("key % 10 = 0").count() == 0 < unmatched_df.count() < 900
    assert ExchangeMetrics().run(candidates_df).broadcast() == 4


def test_skew_join_shuffles_only_input_columns_and_returns_rows_in_key_order(
    spark, large
):
    joined_df = skew_join(
        spark.range(NUM_ROWS).toDF("key"), spark.range(1, NUM_ROWS).toDF("key"), ["key"]
    )
    assert [
        len(columns) for _, columns, _ in ExchangeMetrics().run(joined_df).exchanges
    ] == [1, 1]
    assert [row.key for row in joined_df.collect()] == list(range(1, NUM_ROWS))


def test_stored_table_is_under_half_the_size_of_snappy_parquet(spark, lake, tmp_path):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "concat('S', id, '-store-a') AS key"
    )
    df.write.parquet(str(tmp_path / "snappy"), compression="snappy")
    lake.table("silver/keys", {"key": "string"}).append(df)
    lake_file, snappy_file = (
        next((tmp_path / name).rglob("*.parquet")) for name in ("lake", "snappy")
    )
    assert lake_file.stat().st_size < snappy_file.stat().st_size / 2


def test_erasure_shuffles_only_requested_customers(spark, lake, tmp_path, large):
    source = write_sources(
        tmp_path, a_customers=[make_customer(f"C{n}") for n in range(NUM_ROWS)]
    )
    requested_df = silver_customers(spark, source, lake.root).filter(
        "customer_id = 'C7'"
    )
    with traffic_of_writes() as metrics:
        report_df = erase_customers(lake, requested_df)
    assert collect_sorted_rows(report_df) == [("C7-store-a", "customers", 1, 4)]
    assert lake.silver(CUSTOMERS).filter("email <> 'erased'").count() == NUM_ROWS - 1
    assert metrics.shuffled("email") == 1


def test_watermark_check_shuffles_only_candidate_matches_for_skipped_rows(
    spark, tmp_path, large
):
    late_items = [
        make_order_item(name, "S1", DAY_2, insert_date=date(2025, 1, 1))
        for name in ("resent", "lost")
    ]
    on_time_items = [
        late_items[0] | {"batch_date": DAY_1},
        *(make_order_item(f"L{n}", "S1") for n in range(NUM_ROWS)),
    ]
    missed_df = watermark_missed_rows(
        spark, write_sources(tmp_path, a_order_items=on_time_items + late_items)
    )
    assert ExchangeMetrics().run(missed_df).shuffled("content") < 10
    assert [row[1:] for row in collect_sorted_rows(missed_df)] == [
        (DAY_1, NUM_ROWS + 1, 0, 0),
        (DAY_2, 2, 2, 1),
    ]


def test_large_load_shuffles_only_resent_rows(spark, large):
    existing_df = spark.range(NUM_ROWS).toDF("key")
    incoming_df = spark.range(NUM_ROWS - 2, 2 * NUM_ROWS).selectExpr(
        f"nullif(id, {NUM_ROWS}) AS key", "id AS value"
    )
    new_df = get_new_rows(existing_df, incoming_df, "key")
    assert ExchangeMetrics().run(new_df).shuffled("value") == 2
    assert collect_sorted_rows(new_df, "value") == [
        (n,) for n in range(NUM_ROWS, 2 * NUM_ROWS)
    ]


def test_scd2_merge_shuffles_only_versions_of_incoming_keys(
    spark, lake, tmp_path, large
):
    source = write_sources(
        tmp_path, a_customers=[make_customer(f"C{n}") for n in range(NUM_ROWS)]
    )
    silver_customers(spark, source, lake.root)
    append_sources(source, a_customers=[make_customer("C7", DAY_2, city="Newtown")])
    with traffic_of_writes() as metrics:
        history_df = silver_customers(spark, source, lake.root)
    assert collect_sorted_rows(history_df.groupBy("city", "is_current").count()) == [
        ("Newtown", True, 1),
        ("Oldtown", False, 1),
        ("Oldtown", True, NUM_ROWS - 1),
    ]
    assert metrics.shuffled() < 10


def test_finding_pending_items_does_not_shuffle_matched_items(spark, shop, large):
    with traffic_of_writes() as metrics:
        totals_df = monthly_revenue_incremental(spark, shop)
    assert collect_sorted_rows(totals_df) == [
        (day, 2025, 3, 1, 10 * NUM_ROWS) for day in (DAY_1, DAY_2)
    ]
    # One shuffle to join with orders and one to partition by month.
    assert metrics.shuffled("unit_price") // NUM_ROWS == 2


def test_recommend_shuffles_candidates_only_for_most_active_customers(spark):
    products_df = spark.range(NUM_ROWS).selectExpr(
        "id product_key", "'a' datasource", "'Home' category"
    )
    typical_buyers_df = spark.range(NUM_ROWS).selectExpr(
        "id AS customer_key", "0L AS product_key"
    )
    heavy_buyer_df = spark.range(200).selectExpr("-1L", "id")
    recommendations_df = recommend(
        typical_buyers_df.union(heavy_buyer_df), products_df, top=2
    )
    assert ExchangeMetrics().run(recommendations_df).shuffled("score") < 10
    expected = [(buyer, rank, rank) for buyer in range(NUM_ROWS) for rank in (1, 2)]
    assert collect_sorted_rows(recommendations_df) == [
        (-1, 1, 200),
        (-1, 2, 201),
        *expected,
    ]


def test_page_rank_does_not_shuffle_edges_per_iteration(spark, large, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.baskets.PIECE_SIZE", 16, raising=False)
    edges_df = spark.range(NUM_ROWS).selectExpr(
        "'a' AS store", "id DIV 2 AS basket", "id % 4 AS item"
    )
    baskets = Baskets(edges_df)
    with traffic_of_writes() as metrics:
        ranks_df = baskets.page_rank(iterations=2, damping=0.85)
    assert [
        score for (score,) in collect_sorted_rows(ranks_df, "score")
    ] == pytest.approx([0.25] * 4)
    assert metrics.shuffled("basket_id", "item_id") == 0


def test_silver_layer_writes_new_order_items_without_shuffling_them(
    spark, tmp_path, large
):
    order_items = [
        make_order_item("L0", "S1"),
        *(make_order_item(f"L{n}", "S1", DAY_2) for n in range(NUM_ROWS)),
    ]
    source = write_sources(tmp_path, a_order_items=order_items)
    with traffic_of_writes() as metrics:
        counts_df = silver_layer_run(spark, source)
    assert dict(collect_sorted_rows(counts_df))["order_items"] == NUM_ROWS
    assert metrics.shuffled("line_total") == 1


def test_deduplication_does_not_shuffle_unique_order_items(spark, shop, large):
    sales_df = fact_point_in_time(spark, shop)
    # One shuffle per join: orders, products and customers.
    assert ExchangeMetrics().run(sales_df).shuffled("line_total") // NUM_ROWS == 3
    assert (
        collect_sorted_rows(sales_df, "line_total", "category", "state_code")
        == [(10, "Home", "NO1")] * NUM_ROWS
    )


def test_stream_shuffles_items_only_for_order_join_and_month_partitioning(
    spark, shop, large
):
    with traffic_of_writes() as metrics:
        facts_df = stream_fact_orders(spark, shop)
    assert collect_sorted_rows(facts_df, "line_total") == [(10,)] * NUM_ROWS
    assert metrics.shuffled("line_total") // NUM_ROWS == 1


def test_cube_shuffles_items_only_for_order_and_dimension_joins(spark, shop, large):
    with traffic_of_writes() as metrics:
        cube_df = revenue_cube(spark, shop)
    assert (
        collect_sorted_rows(cube_df, "orders", "units", "revenue")
        == [(1, NUM_ROWS, 10 * NUM_ROWS)] * 16
    )
    assert metrics.shuffled("line_total") // NUM_ROWS == 1


def test_bloom_filter_scales_with_key_count_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.joins.SIEVE_WORDS", 4)
    df = spark.range(2_000).selectExpr("nullif(id, 0) AS key", "id")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("id % 10 = 0"), ["key"], size=200
    )
    assert collect_sorted_rows(
        candidates_df.union(unmatched_df)
    ) == collect_sorted_rows(df)
    assert (
        candidates_df.filter("id % 10 = 0").count()
        == 200
        <= candidates_df.count()
        < 250
    )


def test_large_load_prunes_unmatched_existing_keys_before_shuffle(spark, large):
    existing_df = spark.range(10 * NUM_ROWS)
    incoming_df = spark.range(10 * NUM_ROWS - 2, 11 * NUM_ROWS)
    new_df = get_new_rows(
        existing_df.selectExpr("string(id) key"),
        incoming_df.selectExpr("string(id) key"),
        "key",
    )
    assert ExchangeMetrics().run(new_df).shuffled("key") < 3 * NUM_ROWS
    assert collect_sorted_rows(new_df, "int(key)") == [
        (n,) for n in range(10 * NUM_ROWS, 11 * NUM_ROWS)
    ]


def test_silver_layer_shuffles_only_rows_with_duplicate_keys(
    spark, lake, tmp_path, large_loads
):
    source = write_sources(
        tmp_path / "source",
        a_customers=[
            *(make_customer(f"C{n}") for n in range(NUM_ROWS)),
            make_customer("C7", city="Uptown"),
        ],
        a_orders=[
            *(make_order(f"S{n}") for n in range(NUM_ROWS)),
            make_order("S7", total_amount=9_999),
        ],
        product_reviews=[
            *(make_review(f"R{n}") for n in range(NUM_ROWS)),
            make_review(None),
            make_review(None),
        ],
    )
    with traffic_of_writes() as metrics:
        silver_layer_run(spark, source, lake.root)
    assert collect_sorted_rows(
        lake.silver(CUSTOMERS), "count(*)", "count_if(city = 'Uptown')"
    ) == [(NUM_ROWS, 1)]
    assert collect_sorted_rows(
        lake.silver(ORDERS), "count(*)", "max(total_amount)"
    ) == [(NUM_ROWS, 9_999)]
    assert collect_sorted_rows(
        lake.silver(REVIEWS), "count(*)", "count(review_id)"
    ) == [(NUM_ROWS + 1, NUM_ROWS)]
    assert list(
        map(metrics.shuffled, ["email", "shipping_address", "review_text"])
    ) == [1, 1, 1]


@pytest.mark.parametrize("entity", [CUSTOMERS, ORDERS, REVIEWS, LATEST_ORDERS])
def test_large_load_merge_matches_replay(spark, rough_dir, large_loads, entity):
    merged_df = load_entity(spark, rough_dir, entity)
    assert Counter(merged_df.collect()) == Counter(
        ReplayWarehouse(spark, rough_dir).silver(entity).collect()
    )


def test_upsert_shuffles_only_updated_orders(spark, tmp_path, large_loads):
    second_batch = [make_order(f"S{n}", DAY_2, total_amount=5) for n in range(NUM_ROWS)]
    source = write_sources(tmp_path, a_orders=[make_order("S7"), *second_batch])
    with traffic_of_writes() as metrics:
        latest_df = orders_upsert(spark, source)
    agg_exprs = (
        "count(*)",
        "sum(total_amount)",
        "count_if(inserted_date < modified_date)",
    )
    assert collect_sorted_rows(latest_df, *agg_exprs) == [(NUM_ROWS, 5 * NUM_ROWS, 1)]
    assert metrics.shuffled("shipping_address") == 1


def test_stream_shuffles_full_rows_only_for_duplicate_orders(
    spark, tmp_path, large_loads
):
    orders = [
        *(make_order(f"S{n}", total_amount=5) for n in range(NUM_ROWS)),
        make_order("S7", DAY_2),
    ]
    source = write_sources(
        tmp_path, a_orders=orders, a_order_items=[make_order_item("L1", "S7")]
    )
    with traffic_of_writes() as metrics:
        facts_df = stream_fact_orders(spark, source)
    assert collect_sorted_rows(facts_df, "order_key", "order_total_amount") == [
        ("S7-store-a", 5)
    ]
    assert metrics.shuffled("shipping_address") == 1
