"""Streaming tests with input in two batches and a failure between the sink and checkpoint commits."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.results import assert_same_rows, collect_sorted_rows, run_duckdb
from tests.support.sources import (
    DAY_1,
    DAY_2,
    DAY_3,
    REVIEW_FILE_HEADER,
    append_sources,
    make_customer,
    make_order_item,
    midnight,
    make_order,
    make_review,
    write_review_file,
    write_sources,
)
from tillhouse.catalog import QUERIES
from tillhouse.expected_sql import expected_sql
from tillhouse.plans.silver import ORDERS
from tillhouse.sources.folder import SourceFolder
from tillhouse.sources.schemas import BATCHED_STORE_TABLES
from tillhouse.storage.scratch import materialize, get_shared_folder
from tillhouse.storage.table import Table
from tillhouse.streaming.live_orders import order_status_table, start_order_status
from tillhouse.streaming.order_lines import (
    distinct_line_table,
    stream_order_items_dedup,
)
from tillhouse.streaming.silver_feeds import stream_landed_reviews
from tillhouse.streaming.sinks import start_loads


def in_date_order(row):
    return row["batch_date"] <= DAY_2


def newest_first(row):
    return row["batch_date"] > DAY_2


def lines_ahead(row):
    return row["batch_date"] <= (DAY_3 if "order_item_id" in row else DAY_1)


def orders_ahead(row):
    return row["batch_date"] <= (DAY_1 if "order_item_id" in row else DAY_3)


def append_due_batches(source, target, predicate):
    for table in BATCHED_STORE_TABLES:
        arrow_table = pq.read_table(Path(source, f"{table.name}.parquet"))
        rows = arrow_table.rename_columns(table.common_names).to_pylist()
        append_sources(target, **{table.name: list(filter(predicate, rows))})


@pytest.fixture
def stop_after_a_write(monkeypatch):
    """Return a runner that fails a stream after a table commit but before Spark's checkpoint commit."""
    original_commit = Table._commit

    def commit_and_fail(table, name):
        original_commit(table, name)
        raise InterruptedError("stopped for the test")

    def run_with_failure(run_stream):
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_stream()

    return run_with_failure


@pytest.mark.parametrize(
    ("name", "comes_first"),
    [
        ("stream_customer_history", in_date_order),
        ("stream_order_items_dedup", newest_first),
        ("stream_order_status", newest_first),
        ("stream_daily_product_revenue", newest_first),
        ("stream_quarantine_rates", newest_first),
        ("stream_fact_orders", lines_ahead),
        ("stream_fact_orders", orders_ahead),
    ],
)
def test_restarted_stream_writes_rows_exactly_once(
    spark, rough_dir, lake, tmp_path, stop_after_a_write, name, comes_first
):
    input_dir = tmp_path / "feed"

    def run_stream():
        return QUERIES[name](spark, str(input_dir), lake.root)

    append_due_batches(rough_dir, input_dir, comes_first)
    run_stream()
    append_due_batches(rough_dir, input_dir, lambda row: not comes_first(row))
    stop_after_a_write(run_stream)
    assert_same_rows(run_stream().toArrow(), run_duckdb(rough_dir, expected_sql(name)))


def test_stream_extends_batch_history_and_blocks_later_batch_loads(
    spark, lake, tmp_path
):
    city_changes = [
        make_customer("C1", day, city=f"Town {day.month}")
        for day in (DAY_1, DAY_2, DAY_3)
    ]
    source = write_sources(tmp_path / "feed", a_customers=city_changes[:2])
    QUERIES["silver_customers"](spark, source, lake.root)
    append_sources(source, a_customers=city_changes[2:])
    history_df = QUERIES["stream_customer_history"](spark, source, lake.root)
    assert collect_sorted_rows(history_df, "city", "is_current") == [
        ("Town 3", False),
        ("Town 6", False),
        ("Town 9", True),
    ]
    with pytest.raises(ValueError, match="a stream feeds"):
        QUERIES["silver_customers"](spark, source, lake.root)


def test_backlog_is_deduplicated_across_micro_batches(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.folder.PORTION_BYTES", 1)
    source = str(tmp_path / "feed")
    order_item = make_order_item("L1", "S1", discount=None)
    append_sources(source, a_order_items=[order_item], b_order_details=[])
    append_sources(
        source,
        a_order_items=[
            order_item | {"batch_date": DAY_3},
            order_item | {"quantity": 2},
        ],
    )
    assert collect_sorted_rows(
        stream_order_items_dedup(spark, source, lake.root), "quantity"
    ) == [(1,), (2,)]
    assert len(distinct_line_table(lake).loads()) == 2


def test_landed_reviews_are_appended_once_keeping_earliest_batch(
    spark, lake, stop_after_a_write
):
    def run_stream():
        return stream_landed_reviews(spark, lake.root)

    assert collect_sorted_rows(run_stream()) == []
    first_batch = [make_review("R1", DAY_1, rating="1"), make_review(None)]
    write_review_file(
        lake.review_landing(DAY_1), first_batch, "\r\n", REVIEW_FILE_HEADER
    )
    write_review_file(
        lake.review_landing(DAY_2), [make_review("R1", DAY_2), make_review(None, DAY_2)]
    )
    run_stream()
    late_review = make_review("R2", DAY_3, rating="N/A", review_date="2020-01-01")
    write_review_file(
        lake.review_landing(DAY_3), [make_review("R1", DAY_3), late_review]
    )
    stop_after_a_write(run_stream)
    assert collect_sorted_rows(
        run_stream(), "review_id", "inserted_date", "rating", "is_quarantined"
    ) == [
        (None, midnight(DAY_1), 4, True),
        (None, midnight(DAY_2), 4, True),
        ("R1", midnight(DAY_1), 1, False),
        ("R2", midnight(DAY_3), None, True),
    ]


def test_micro_batches_are_compacted_and_working_copies_cleaned_up(
    spark, lake, tmp_path, stop_after_a_write
):
    input_dir = tmp_path / "feed"
    table = lake.table("numbers", {"value": "int"})
    input_dir.mkdir()
    for number in range(40):
        (input_dir / f"{number}.txt").write_text(str(number))

    def run_stream():
        stream_df = spark.readStream.option("maxFilesPerTrigger", 1).text(
            str(input_dir)
        )
        start_loads(
            lake,
            "numbers",
            stream_df,
            lambda batch_df, label: table.append(materialize(batch_df), label),
        ).awaitTermination()

    initial_copies = set(Path(get_shared_folder(spark)).glob("rows-*"))
    stop_after_a_write(run_stream)
    run_stream()
    assert collect_sorted_rows(table.read()) == [(number,) for number in range(40)]
    assert len(table.loads()) <= table.compact_after
    assert set(Path(get_shared_folder(spark)).glob("rows-*")) == initial_copies


def test_stream_with_processing_time_trigger_keeps_running(spark, lake, tmp_path):
    source = write_sources(tmp_path / "feed", a_orders=[make_order("S1", DAY_1)])
    stream_df = SourceFolder(spark, source).stream_common(ORDERS.sources)
    query = start_order_status(lake, stream_df, "1 second")
    try:
        query.processAllAvailable()
        append_sources(source, a_orders=[make_order("S1", DAY_2, order_status="Sent")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        order_status_table(lake).read(), "order_status", "rows_seen"
    ) == [("Sent", 2)]
