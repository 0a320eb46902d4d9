"""End-to-end tests of two scheduled runs, followed by queries and rebuilds on the lake.

On the second day a customer moves, a price changes, and a new customer places an order.
"""

import inspect
import json
from io import BytesIO

import pytest

from tests.support.results import collect_sorted_rows
from tests.support.sources import (
    DAY_1,
    DAY_2,
    make_category,
    make_customer,
    make_order_item,
    midnight,
    make_order,
    make_product,
    make_review,
    write_review_file,
    write_sources,
)
from tillhouse import cli
from tillhouse.catalog import QUERIES
from tillhouse.parallel import JobPool
from tillhouse.plans.silver import (
    CUSTOMERS,
    LATEST_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
)
from tillhouse.plans.warehouse import Lake
from tillhouse.quality.published import get_published_table_stats
from tillhouse.storage.table import FULL, Table

TABLE_COUNTS_AFTER_DAY_2 = [
    ("audit_log", 20, 0, None),
    ("customers", 4, 1, None),
    ("dim_customer", 2, 0, None),
    ("dim_date", 1461, 0, None),
    ("dim_product", 1, 0, None),
    ("dim_product_category", 1, 0, None),
    ("fact_orders", 2, 0, 35),
    ("order_items", 2, 0, 35),
    ("orders", 2, 0, None),
    ("product_categories", 1, 0, None),
    ("product_reviews", 1, 0, None),
    ("products", 2, 0, None),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("source"),
        a_customers=[
            make_customer("C1"),
            make_customer("C1", DAY_2, city="Newtown"),
            make_customer("C2", DAY_2),
        ],
        b_customer_info=[make_customer("C1", email=None)],
        a_products=[make_product("P1"), make_product("P1", DAY_2, price=25)],
        a_product_categories=[make_category("K1", "Home")],
        a_orders=[
            make_order("S1"),
            make_order("S1", DAY_2, order_status="Sent"),
            make_order("S2", DAY_2, customer_id="C2"),
        ],
        a_order_items=[
            make_order_item("L1", "S1"),
            make_order_item("L2", "S2", DAY_2, line_total=25),
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    write_review_file(lake.review_landing(DAY_1), [make_review("R1")])
    day_args = ["--day", str(DAY_1), str(DAY_2)]
    cli.main(["run", source, lake.root, *day_args, "--schema-prefix", "daily_"], spark)
    return lake


def test_customer_city_change_creates_new_scd2_version(loaded):
    history_df = loaded.silver(CUSTOMERS).filter("customer_key = 'C1-store-a'")
    assert collect_sorted_rows(
        history_df, "inserted_date", "modified_date", "city", "is_current"
    ) == [
        (midnight(DAY_1), midnight(DAY_2), "Oldtown", False),
        (midnight(DAY_2), midnight(DAY_2), "Newtown", True),
    ]


def test_status_change_updates_only_latest_orders_table(loaded):
    columns = ("order_id", "order_status")
    assert ("S1", "Placed") in collect_sorted_rows(loaded.silver(ORDERS, *columns))
    assert ("S1", "Sent") in collect_sorted_rows(loaded.silver(LATEST_ORDERS, *columns))


def test_new_session_reads_every_table_by_catalog_name(spark, loaded):
    stats = {
        row[1]: row
        for row in collect_sorted_rows(
            get_published_table_stats(spark.newSession(), "daily_")
        )
    }
    expected_counts = {
        name.replace("audit_log", "load_logs"): count
        for name, count, *_ in TABLE_COUNTS_AFTER_DAY_2
    }
    assert {name: row[2] for name, row in stats.items()} == expected_counts
    assert stats["customers"] == ("silver", "customers", 4, 3, midnight(DAY_2))
    assert stats["load_logs"] == ("audit", "load_logs", 20, None, midnight(DAY_2))
    latest_df = spark.table("daily_silver.orders_latest")
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        loaded.silver(LATEST_ORDERS)
    )
    assert loaded.schema_name("gold") == "daily_gold"


def test_all_lake_queries_run_on_default_lake(spark, loaded):
    lake_queries = [
        q for q in QUERIES.values() if "location" in inspect.signature(q).parameters
    ]
    with JobPool(spark, 6) as pool:
        counts = list(
            pool.map(lambda query: query(spark, loaded.root).count(), lake_queries)
        )
    assert len(counts) > 50


@pytest.mark.parametrize(
    "entity", [PRODUCTS, ORDER_ITEMS, REVIEWS], ids=lambda entity: entity.name
)
def test_rebuild_from_archive_matches_incremental_merge(spark, source, loaded, entity):
    merged_rows = collect_sorted_rows(loaded.silver(entity))
    cli.main(["rebuild", source, loaded.root, entity.name], spark)
    assert [load.kind for load in loaded.silver_table(entity).loads()] == [FULL]
    assert collect_sorted_rows(loaded.silver(entity)) == merged_rows


@pytest.mark.parametrize("stored", [True, False], ids=["lake", "source tables"])
def test_sql_command_reads_tables_by_name(spark, source, loaded, tmp_path, stored):
    statement = """
        SELECT city, month_name, sum(line_total) AS revenue
        FROM fact_orders
        JOIN dim_date ON fk_date_key = date_key
        JOIN silver_customers ON fk_customer_key = customer_key AND is_current
        GROUP BY ALL"""
    output = str(tmp_path / "result")
    cli.main(
        ["sql", loaded.root if stored else source, statement, "--output", output], spark
    )
    revenues = collect_sorted_rows(spark.read.parquet(output))
    assert revenues == [("Newtown", "March", 10), ("Oldtown", "June", 25)]


def test_query_command_prints_named_report(spark, loaded, capsys):
    cli.main(["query", "report_store_comparison", loaded.root], spark)
    assert "|store-a   |2025|35.00  |" in capsys.readouterr().out


def test_list_command_prints_all_queries(capsys):
    cli.main(["list"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_connections_read_secrets_from_environment(tmp_path, monkeypatch):
    # The URL and password are dummy test values.
    monkeypatch.setenv("NORTH_PASSWORD", "not-a-secret")
    north_config = {
        "url": "jdbc:example:north",
        "properties": {"password": "$NORTH_PASSWORD"},
    }
    (tmp_path / "stores.json").write_text(json.dumps({"north": north_config}))
    database = cli.read_connections(str(tmp_path / "stores.json"))["north"]
    assert database.properties == {"password": "not-a-secret"}
    assert "not-a-secret" not in repr(database)
