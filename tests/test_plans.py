"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support.results import executed_plan, collect_sorted_rows, settings
from tests.support.sources import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_customer,
    make_order_item,
    make_order,
    write_sources,
)
from tillhouse.jobs.silver import silver_customers, silver_order_items
from tillhouse.operators.dedup import keep_latest
from tillhouse.operators.joins import hot_keys, salted_join, skew_join
from tillhouse.operators.merges import get_new_rows
from tillhouse.plans.silver import CUSTOMERS
from tillhouse.plans.warehouse import ReplayWarehouse
from tillhouse.reports.business import report_store_comparison
from tillhouse.reports.history import customer_history_lookup
from tillhouse.storage.frames import create_small_df
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.order_lines import product_day_table, compute_updated_totals

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which one third of the rows have key 0."""
    df = spark.range(0, 90_000, numPartitions=8)
    return df.selectExpr("if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS payload")


def shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def largest_task_share(df):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(df.sparkSession, NO_BROADCAST_CONF | no_coalesce_conf):
        partition_sizes = Counter(collect_sorted_rows(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, skewed):
    joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg({"count": "sum", "payload": "max"})
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        assert "skew=true" in executed_plan(result_df)
        assert collect_sorted_rows(result_df, "max(`sum(count)`)", "count(*)") == [
            (30_000**2, 60_001)
        ]


def test_salted_join_balances_partitions_and_preserves_rows(spark, skewed):
    skewed_keys = hot_keys(skewed, "key")
    assert skewed_keys == [0]
    joined_df = salted_join(
        skewed, spark.range(90_000).toDF("key"), "key", skewed_keys, spread_by="payload"
    )
    assert largest_task_share(joined_df) < 0.16
    assert collect_sorted_rows(joined_df, "count(*)", "count(DISTINCT payload)") == [
        (90_000, 90_000)
    ]


def test_large_order_join_is_distributed_across_tasks(spark, lake, tmp_path):
    order_items = [make_order_item(f"L{number}", "S1") for number in range(4_000)]
    source = write_sources(
        tmp_path, a_orders=[make_order("S1")], a_order_items=order_items
    )
    sales_df = ReplayWarehouse(spark, source).sales()
    assert largest_task_share(sales_df) < 0.2
    assert sales_df.count() == len(order_items)
    silver_order_items(spark, source, lake.root)
    assert lake.clean_lines()[1] == ["S1-store-a"]


def test_scd2_merge_skips_files_with_expired_versions(spark, lake, tmp_path):
    city_changes = [
        make_customer("C1", day, city=f"Town {day.month}")
        for day in (DAY_1, DAY_2, DAY_3)
    ]
    source = write_sources(
        tmp_path / "source", a_customers=[*city_changes, make_customer("C2")]
    )
    assert silver_customers(spark, source, lake.root).count() == 4
    table = lake.silver_table(CUSTOMERS)
    incoming_df = ReplayWarehouse(spark, source).source_rows(CUSTOMERS)
    with settings(spark, NO_BROADCAST_CONF):
        scanned_files = [
            f
            for f in CUSTOMERS.next_versions(table, incoming_df).inputFiles()
            if "/silver/" in f
        ]
        assert "Exchange" not in executed_plan(table.read())
    assert len(table.loads()) == 3
    assert collect_sorted_rows(spark.read.parquet(*scanned_files), "city") == [
        ("Oldtown",),
        ("Town 9",),
    ]


def test_keep_latest_deduplicates_within_partitions_before_shuffle(skewed):
    plan = executed_plan(keep_latest(skewed, ["key"], ["payload"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_small_load_prefilters_stored_keys_with_broadcast_semi_join(spark, skewed):
    stored_df = materialize(skewed)
    incoming_df = materialize(spark.range(4).toDF("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        new_df = get_new_rows(stored_df, incoming_df, "key")
        plan = executed_plan(new_df)
    assert collect_sorted_rows(new_df) == [(3,)]
    assert re.search("BroadcastHashJoin.*LeftSemi", plan)
    assert "SortMergeJoin" not in plan and "payload" not in plan


def test_order_totals_join_orders_without_extra_shuffle(spark, rough_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(ReplayWarehouse(spark, rough_dir).order_sales())
    assert sorted(key for key in shuffle_keys(plan) if "order_key" in key) == [
        "fk_order_key",
        "order_key",
    ]
    assert "shipping_address" not in plan


def test_totals_update_pushes_down_date_filter(spark, lake):
    totals_table = product_day_table(lake)
    totals_table.append_rows(
        [("P1", day, 1, 2, Decimal("3.00")) for day in (DAY_1, DAY_2, DAY_3)]
    )
    increments_df = create_small_df(
        spark, totals_table.schema, [("P1", DAY_2, 1, 5, Decimal("0.50"))]
    )
    updated_df = compute_updated_totals(totals_table, increments_df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(updated_df)
    assert re.search(rf"PushedFilters: \[[^\]]*EqualTo\(insert_date,{DAY_2}\)", plan)
    assert collect_sorted_rows(updated_df) == [("P1", DAY_2, 2, 7, Decimal("3.50"))]
