"""Tests for the silver merge rules, which apply to both incremental loads and a full replay."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.results import collect_sorted_rows
from tests.support.sources import (
    DAY_1,
    DAY_2,
    DAY_3,
    append_sources,
    make_category,
    make_customer,
    make_order_item,
    midnight,
    make_order,
    make_product,
    make_review,
    write_sources,
)
from tillhouse.jobs.silver import (
    MAX_SOURCE_SCANS,
    JobSkipped,
    load_entity,
    rebuild_from_archive,
    run_in_dependency_order,
    silver_backfill,
)
from tillhouse.plans import silver
from tillhouse.plans.warehouse import ReplayWarehouse

T1, T2, T3 = map(midnight, (DAY_1, DAY_2, DAY_3))
LONG_AGO = date(2024, 1, 1)
UNCHANGED_HISTORY = [(T1, T1, True)]
CHANGED_ON_DAY_2 = [(T1, T2, False), (T2, T2, True)]
CHANGED_TWICE = [(T1, T2, False), (T2, T3, False), (T3, T3, True)]

# Maps each customer ID to (per-batch overrides of the default row, expected versions, expected
# versions under null-safe comparison, where a transition to or from null counts as a change).
HISTORY_CASES = {
    "absent later": ({DAY_1: {}}, UNCHANGED_HISTORY, UNCHANGED_HISTORY),
    "new later": ({DAY_2: {}}, [(T2, T2, True)], [(T2, T2, True)]),
    "only dates differ": (
        {DAY_1: {}, DAY_2: {"created_date": LONG_AGO}},
        UNCHANGED_HISTORY,
        UNCHANGED_HISTORY,
    ),
    "only case differs": (
        {DAY_1: {}, DAY_2: {"city": " OLDTOWN "}},
        UNCHANGED_HISTORY,
        UNCHANGED_HISTORY,
    ),
    "moved": (
        {DAY_1: {}, DAY_2: {"city": "Newtown"}},
        CHANGED_ON_DAY_2,
        CHANGED_ON_DAY_2,
    ),
    "moved back": (
        {DAY_1: {}, DAY_2: {"city": "Elm"}, DAY_3: {}},
        CHANGED_TWICE,
        CHANGED_TWICE,
    ),
    "older row": (
        {DAY_1: {}, DAY_2: {"city": "Newtown", "modified_date": LONG_AGO}},
        CHANGED_ON_DAY_2,
        CHANGED_ON_DAY_2,
    ),
    "quarantined row": (
        {DAY_1: {}, DAY_2: {"email": ""}},
        CHANGED_ON_DAY_2,
        CHANGED_ON_DAY_2,
    ),
    "phone added": (
        {DAY_1: {}, DAY_2: {"phone": "1"}},
        UNCHANGED_HISTORY,
        CHANGED_ON_DAY_2,
    ),
    "phone changed across a null": (
        {DAY_1: {"phone": "1"}, DAY_2: {}, DAY_3: {"phone": "2"}},
        [(T1, T3, False), (T3, T3, True)],
        CHANGED_TWICE,
    ),
}


def load_and_verify(spark, source, entity, *columns):
    """Load the entity, assert that it matches a full replay, and return the selected columns."""
    stored_df = load_entity(spark, source, entity)
    replay = ReplayWarehouse(spark, source)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(replay.silver(entity))
    rows = collect_sorted_rows(stored_df, *columns)
    assert rows == collect_sorted_rows(replay.silver(entity, *columns))
    return rows


@pytest.mark.parametrize(
    "entity",
    [silver.CUSTOMERS, silver.NULL_SAFE_CUSTOMERS],
    ids=lambda entity: entity.name,
)
def test_scd2_creates_version_for_each_tracked_change(spark, tmp_path, entity):
    rows, expected = [], {}
    for case, (batches, versions, null_safe_versions) in HISTORY_CASES.items():
        rows += [
            make_customer(case, day, **overrides) for day, overrides in batches.items()
        ]
        expected[case] = null_safe_versions if entity.null_safe else versions
    source = write_sources(tmp_path, a_customers=rows)
    columns = ("customer_id", "inserted_date", "modified_date", "is_current")
    history = load_and_verify(spark, source, entity, *columns)
    assert {
        case: [row[1:] for row in history if row[0] == case] for case in expected
    } == expected
    current_rows = collect_sorted_rows(
        ReplayWarehouse(spark, source).current(entity, *columns)
    )
    assert current_rows == [row for row in history if row[-1]]


def test_load_keeps_latest_row_per_key_and_store(spark, tmp_path):
    source = write_sources(
        tmp_path,
        a_products=[
            make_product("P1", price=30, modified_date=LONG_AGO),
            make_product("P1", price=10),
            make_product("P1", price=20),
            make_product(None, price=1),
            make_product(None, price=2),
        ],
        b_product_catalog=[make_product("P1", price=0)],
    )
    assert load_and_verify(
        spark, source, silver.PRODUCTS, "product_key", "price", "is_quarantined"
    ) == [
        ("P1-store-a", 20, False),
        ("P1-store-b", 0, True),
        ("store-a", 2, True),
    ]


@pytest.fixture(scope="module")
def changing_orders(tmp_path_factory):
    rows = [
        make_order("S1", DAY_1, customer_id=" "),
        make_order("S1", DAY_2, order_status="Sent"),
        make_order("S1", DAY_3, order_status="Packed", modified_date=DAY_1),
        make_order("S2", DAY_2, order_status="Sent"),
        make_order("S2", DAY_3, order_status="Received", modified_date=DAY_2),
    ]
    return write_sources(tmp_path_factory.mktemp("orders"), a_orders=rows)


@pytest.mark.parametrize(
    ("entity", "expected"),
    [
        (
            silver.ORDERS,
            [("S1", "Placed", True, T1, T1), ("S2", "Sent", False, T2, T2)],
        ),
        (
            silver.LATEST_ORDERS,
            [("S1", "Sent", False, T1, T2), ("S2", "Received", False, T2, T3)],
        ),
    ],
    ids=["the first load wins", "the newest row wins"],
)
def test_order_updates_follow_merge_strategy(spark, changing_orders, entity, expected):
    columns = (
        "order_id",
        "order_status",
        "is_quarantined",
        "inserted_date",
        "modified_date",
    )
    assert load_and_verify(spark, changing_orders, entity, *columns) == expected


def test_order_items_keep_first_load_duplicates_and_normalize_discounts(
    spark, tmp_path
):
    source = write_sources(
        tmp_path,
        a_order_items=[
            make_order_item("L1", "S1", discount="0.15"),
            make_order_item("L1", "S1", discount="0.15"),
            make_order_item("L1", "S1", DAY_2, quantity=7),
        ],
        b_order_details=[
            make_order_item("L1", "S1", DAY_2, quantity=0, discount="12.5")
        ],
    )
    columns = ("order_item_key", "quantity", "discount", "is_quarantined")
    assert load_and_verify(spark, source, silver.ORDER_ITEMS, *columns) == [
        ("L1-store-a", 1, Decimal("0.15"), False),
        ("L1-store-a", 1, Decimal("0.15"), False),
        ("L1-store-b", 0, Decimal("0.125"), True),
    ]


def test_reviews_cast_types_and_keep_one_null_id_per_load(spark, tmp_path):
    reviews = [
        make_review(None, DAY_1),
        make_review(None, DAY_1),
        make_review(None, DAY_2),
        make_review("R1", rating=" 5 "),
        make_review("R1", rating="1", review_date="yesterday"),
        make_review("R1", DAY_2, rating="2"),
        make_review("R2", rating="4.5", review_date="2025-02-30"),
        make_review("R3", rating="6"),
    ]
    source = write_sources(tmp_path, product_reviews=reviews)
    columns = ("review_id", "rating", "review_date", "is_quarantined")
    assert load_and_verify(spark, source, silver.REVIEWS, *columns) == [
        (None, 4, DAY_1, True),
        (None, 4, DAY_2, True),
        ("R1", 5, DAY_1, False),
        ("R2", None, None, True),
        ("R3", 6, DAY_1, True),
    ]


def test_category_load_overwrites_previous_snapshot(spark, lake, tmp_path):
    for name in ("old", "new"):
        source = write_sources(
            tmp_path / name, a_product_categories=[make_category(name, " Home ")]
        )
        stored_df = load_entity(spark, source, silver.CATEGORIES, lake.root)
    assert collect_sorted_rows(stored_df, "category_key", "category_name") == [
        ("new-store-a", " Home ")
    ]


def test_incremental_load_merges_only_new_batches(spark, lake, tmp_path):
    source = write_sources(tmp_path / "source", a_customers=[make_customer("C1")])
    load_entity(spark, source, silver.CUSTOMERS, lake.root)
    append_sources(source, a_customers=[make_customer("C1", DAY_2, city="Newtown")])
    history_df = load_entity(spark, source, silver.CUSTOMERS, lake.root)
    assert collect_sorted_rows(history_df, "city", "is_current") == [
        ("Newtown", True),
        ("Oldtown", False),
    ]
    assert len(lake.silver_table(silver.CUSTOMERS).loads()) == 2


def test_large_backlog_is_merged_batch_by_batch(spark, tmp_path):
    days = [DAY_1 + timedelta(days=n) for n in range(MAX_SOURCE_SCANS + 1)]
    source = write_sources(
        tmp_path, a_products=[make_product("P1", d, price=d.day) for d in days]
    )
    history = load_and_verify(
        spark, source, silver.PRODUCTS, "inserted_date", "price", "is_current"
    )
    assert history == [(midnight(day), day.day, day == days[-1]) for day in days]


def test_new_batches_are_merged_after_backfill(spark, lake, tmp_path):
    city_changes = [
        make_customer("C1", DAY_1),
        make_customer("C1", DAY_2, city="Elm"),
        make_customer("C1", DAY_3),
    ]
    source = write_sources(tmp_path / "source", a_customers=city_changes[:2])
    silver_backfill(spark, source, lake.root)
    append_sources(source, a_customers=city_changes[2:])
    history_df = load_entity(spark, source, silver.CUSTOMERS, lake.root)
    assert (
        collect_sorted_rows(history_df, "inserted_date", "modified_date", "is_current")
        == CHANGED_TWICE
    )
    assert len(lake.silver_table(silver.CUSTOMERS).loads()) == 2


def test_rebuild_from_empty_archive_fails_and_preserves_table(spark, lake, tmp_path):
    source = write_sources(tmp_path / "source", a_products=[make_product("P1")])
    load_entity(spark, source, silver.PRODUCTS, lake.root)
    with pytest.raises(FileNotFoundError):
        rebuild_from_archive(
            lake, silver.PRODUCTS, {"store-a": str(tmp_path / "nowhere")}
        )
    assert lake.silver(silver.PRODUCTS).count() == 1


def test_jobs_run_in_dependency_order_and_retry_once(spark):
    attempts = []

    def job(entity):
        attempts.append(entity.name)
        if entity is silver.CUSTOMERS and attempts.count("customers") == 1:
            raise OSError("a passing fault")

    run_in_dependency_order(spark, job)
    last_attempt = {name: position for position, name in enumerate(attempts)}
    assert (len(attempts), len(last_attempt)) == (7, 6)
    assert (
        last_attempt["customers"] < last_attempt["orders"] < last_attempt["order_items"]
    )
    assert last_attempt["products"] < min(
        last_attempt["product_reviews"], last_attempt["order_items"]
    )


def test_failed_retry_skips_only_downstream_jobs(spark):
    attempts = []

    def job(entity):
        attempts.append(entity.name)
        if entity is silver.PRODUCTS:
            raise OSError("a lasting fault")

    with pytest.raises(ExceptionGroup) as exc_info:
        run_in_dependency_order(spark, job)
    assert sorted(attempts) == [
        "customers",
        "orders",
        "product_categories",
        "products",
        "products",
    ]
    assert [type(error) for error in exc_info.value.exceptions] == [
        OSError,
        JobSkipped,
        JobSkipped,
    ]
