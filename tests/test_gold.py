import os
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from tests.support.results import collect_sorted_rows, collect_sql_rows
from tests.support.sources import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_order_item,
    make_order,
    write_sources,
)
from tillhouse.jobs.incremental import (
    IncrementalFactTable,
    find_previously_loaded_orders,
    monthly_revenue_incremental,
)
from tillhouse.jobs.release import quarantine_release, get_replaced_rows_table
from tillhouse.jobs.silver import silver_backfill, silver_layer_run
from tillhouse.plans.silver import ORDER_ITEMS
from tillhouse.plans.star import FACT_ORDERS
from tillhouse.quality.integrity import gold_fact_preview
from tillhouse.storage.table import Table
from tillhouse.streaming.live_orders import stream_fact_orders


def test_reading_unloaded_table_raises(lake):
    with pytest.raises(LookupError, match="fact_orders has not been loaded"):
        lake.sales()


def test_preview_returns_ten_rows_from_fact_table(spark, rough_dir):
    preview = Counter(collect_sorted_rows(gold_fact_preview(spark, rough_dir)))
    assert preview.total() == 10
    assert preview <= Counter(
        collect_sql_rows(rough_dir, "SELECT * FROM gold_fact_orders")
    )


def test_monthly_totals_include_late_arriving_rows_and_recover_from_failure(
    spark, lake, tmp_path, monkeypatch
):
    source = write_sources(
        tmp_path / "source",
        a_orders=[make_order("S1", DAY_1), make_order("S2", DAY_3, order_date=DAY_1)],
        a_order_items=[
            make_order_item("L1", "S1", DAY_1),
            make_order_item("after its order", "S1", DAY_2),
            make_order_item("before its order", "S2", DAY_1),
            make_order_item("without an order", "S3", DAY_2),
        ],
    )
    original_commit = Table._commit

    def fail_before_last_totals_commit(table, name):
        if table.path.endswith("monthly_revenue") and name.endswith(str(DAY_3)):
            raise InterruptedError
        original_commit(table, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_before_last_totals_commit)
        monthly_revenue_incremental(spark, source, lake.root)
    assert collect_sorted_rows(
        monthly_revenue_incremental(spark, source, lake.root)
    ) == [
        (DAY_1, 2025, 3, 1, 10),
        (DAY_2, 2025, 3, 1, 20),
        (DAY_3, 2025, 3, 2, 30),
    ]
    fact_table = IncrementalFactTable(lake, "monthly")
    assert collect_sorted_rows(fact_table.waiting.read(), "fk_order_key") == [
        ("S3-store-a",)
    ]


@pytest.mark.parametrize("fill_silver", [silver_backfill, silver_layer_run])
def test_incremental_jobs_include_rows_written_by_other_jobs(
    spark, lake, tmp_path, fill_silver
):
    source = write_sources(
        tmp_path / "source",
        a_orders=[
            make_order("S1"),
            make_order("S2", order_date=date(2025, 1, 5)),
            make_order("S3", DAY_2),
        ],
        a_order_items=[
            *(make_order_item(f"L{n}", f"S{n}") for n in (1, 2, 3)),
            make_order_item("L4", "S1", DAY_2),
        ],
    )
    fill_silver(spark, source, lake.root)
    assert collect_sorted_rows(
        stream_fact_orders(spark, source, lake.root)
    ) == collect_sql_rows(source, "SELECT * FROM gold_fact_orders")
    assert collect_sorted_rows(
        monthly_revenue_incremental(spark, source, lake.root)
    ) == [
        (DAY_1, 2025, 1, 1, 10),
        (DAY_1, 2025, 3, 1, 10),
        (DAY_2, 2025, 1, 1, 10),
        (DAY_2, 2025, 3, 1, 20),
        (DAY_2, 2025, 6, 1, 10),
    ]
    input_files = find_previously_loaded_orders(
        IncrementalFactTable(lake, "monthly").facts, str(DAY_2)
    ).inputFiles()
    assert {file.split("/")[-2] for file in input_files if f"_{DAY_1}/" in file} == {
        "month=202503"
    }


def test_quarantine_release_is_idempotent_after_failure(
    spark, lake, tmp_path, monkeypatch
):
    source = write_sources(
        tmp_path / "source",
        a_orders=[
            make_order("S1"),
            make_order("S2", customer_id=None),
            make_order("S2", DAY_2, order_status="Packed", modified_date=DAY_1),
            make_order("S2", DAY_2, order_status="Sent", order_date=None),
            make_order("S2", DAY_3, order_status="Received"),
        ],
        a_order_items=[
            make_order_item("sound", "S1"),
            make_order_item("order", "S2"),
            *(
                make_order_item(*ids, quantity=0)
                for ids in [("line", "S1"), ("both", "S2"), ("stuck", "S1")]
            ),
            *(
                make_order_item(*ids, DAY_2)
                for ids in [("line", "S1"), ("line", "S1"), ("both", "S2")]
            ),
        ],
    )
    assert stream_fact_orders(spark, source, lake.root).count() == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "correct", lambda table, df: 1 / 0)
        quarantine_release(spark, source, lake.root)
    expected = [
        ("both", "Packed"),
        ("line", "Placed"),
        ("line", "Placed"),
        ("order", "Packed"),
    ]
    file_listings = []
    for _ in range(2):
        facts_df = quarantine_release(spark, source, lake.root)
        assert collect_sorted_rows(facts_df, "released", "order_status") == expected
        file_listings.append(set(Path(lake.root).rglob("*")))
    assert file_listings[0] == file_listings[1]
    replaced_df = get_replaced_rows_table(lake, ORDER_ITEMS).read()
    assert collect_sorted_rows(replaced_df, "order_item_id") == [("both",), ("line",)]
    assert collect_sorted_rows(
        stream_fact_orders(spark, source, lake.root)
    ) == collect_sorted_rows(lake.gold(FACT_ORDERS))
    assert lake.gold(FACT_ORDERS).count() == 5
