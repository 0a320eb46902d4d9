"""Streaming jobs for order status, order facts and quarantine rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions import exprs
from tillhouse.functions.text import is_filled
from tillhouse.jobs.incremental import IncrementalFactTable
from tillhouse.operators.columns import add_composite_keys, union_all
from tillhouse.operators.rules import flag_invalid_rows
from tillhouse.parallel import run_parallel
from tillhouse.plans.entity import Entity
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS
from tillhouse.plans.star import FACT_SCHEMA
from tillhouse.plans.warehouse import Lake
from tillhouse.sources.folder import SourceFolder
from tillhouse.storage.scratch import working_copies
from tillhouse.storage.table import Table
from tillhouse.streaming.sinks import (
    ROCKSDB_STATE_SETTINGS,
    default_settings,
    start_loads,
    start_upserts,
)

_STATUS_SCHEMA = {
    "order_key": "string",
    "order_status": "string",
    "ship_date": "date",
    "total_amount": "decimal(12,2)",
    "src_modified_date": "date",
    "rows_seen": "bigint",
}
_RATE_SCHEMA = {
    "table_name": "string",
    "datasource": "string",
    "week_start": "date",
    "total_rows": "bigint",
    "bad_rows": "bigint",
    "bad_share": "double",
}


def order_status_table(lake: Lake) -> Table:
    """Return the table of each order's latest status."""
    return lake.table("gold/order_status", _STATUS_SCHEMA, ["order_key"])


def start_order_status(
    lake: Lake, orders_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Track the latest header for each order, even when records arrive out of order.

    The max aggregation needs no watermark: a late, older row never replaces a newer one. The state
    is one small row per order and is kept on disk.
    """
    fields = "modified_date AS src_modified_date, batch_date, order_status, ship_date, total_amount"
    latest_df = (
        add_composite_keys(
            orders_df.filter(is_filled("order_id")), ORDERS.composed_keys
        )
        .groupBy("order_key")
        .agg(*exprs(latest=f"max(struct({fields}))", rows_seen="count(*)"))
        .selectExpr("order_key", "latest.*", "rows_seen")
    )
    with default_settings(orders_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return start_upserts(
            lake, "order_status", latest_df, order_status_table(lake), interval
        )


def stream_order_status(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process all available orders and return the updated order status table."""
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    stream_df = folder.stream_common(ORDERS.sources, in_portions=True)
    start_order_status(lake, stream_df).awaitTermination()
    return order_status_table(lake).read()


def live_fact_table(lake: Lake) -> IncrementalFactTable:
    """Return the streaming fact table, which tracks matched facts and pending order lines."""
    return IncrementalFactTable(lake, "live", layout=Table)


def start_facts(
    lake: Lake, orders_df: DataFrame, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a fact as soon as a valid order line and its valid order have both arrived.

    Within each stream, batches must arrive complete and in date order; either stream may run ahead.
    A stream-stream join would need unbounded state, since a line may wait indefinitely for its
    order. The stored tables serve as the state instead, including rows written by other jobs.
    """
    fact_table = live_fact_table(lake)
    combined_df = orders_df.selectExpr("*", "true AS is_order").unionByName(
        lines_df.selectExpr("*", "false AS is_order"), allowMissingColumns=True
    )

    def update_facts(batch_df: DataFrame, label: str) -> None:
        new_orders_df = batch_df.filter("is_order").selectExpr(*orders_df.columns)
        new_lines_df = batch_df.filter("NOT is_order").selectExpr(*lines_df.columns)
        run_parallel(
            lake.spark,
            lambda: ORDERS.merge_several(fact_table.orders, new_orders_df, label),
            lambda: ORDER_ITEMS.merge_several(fact_table.lines, new_lines_df, label),
        )
        fact_table.catch_up()

    with working_copies(lake.spark):
        fact_table.catch_up()
    return start_loads(lake, "fact_orders", combined_df, update_facts, interval)


def stream_fact_orders(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process all available orders and order lines and return the updated fact table."""
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    streams = folder.stream_common(ORDERS.sources), folder.stream_common(
        ORDER_ITEMS.sources
    )
    start_facts(lake, *streams).awaitTermination()
    return live_fact_table(lake).facts.read().select(*FACT_SCHEMA)


def quarantine_rate_table(lake: Lake) -> Table:
    """Return the table of quarantine rates per source table, store and week."""
    key_columns = ["table_name", "datasource", "week_start"]
    return lake.table("audit/quarantine_rates", _RATE_SCHEMA, key_columns)


def start_quarantine_rates(
    lake: Lake, streams: Mapping[Entity, DataFrame], interval: str | None = None
) -> StreamingQuery:
    """Count total and invalid rows by the week of their `insert_date`.

    The state is only two counters per table, store and week, so late data is never dropped.
    """
    table = quarantine_rate_table(lake)
    flagged_df = union_all(
        flag_invalid_rows(stream_df, entity.rules).selectExpr(
            f"'{entity.name}' AS table_name",
            "datasource",
            "trunc(insert_date, 'week') AS week_start",
            "is_quarantined",
        )
        for entity, stream_df in streams.items()
    )
    rates_df = (
        flagged_df.groupBy(*table.key)
        .agg(*exprs(total_rows="count(*)", bad_rows="count_if(is_quarantined)"))
        .selectExpr("*", "bad_rows / total_rows AS bad_share")
    )
    return start_upserts(lake, "quarantine_rates", rates_df, table, interval)


def stream_quarantine_rates(
    spark: SparkSession, source_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Process all available orders and order lines and return their weekly quarantine rates."""
    lake = Lake(spark, lake_root)
    folder = SourceFolder(spark, source_dir)
    streams = {
        e: folder.stream_common(e.sources, in_portions=True)
        for e in (ORDERS, ORDER_ITEMS)
    }
    start_quarantine_rates(lake, streams).awaitTermination()
    return quarantine_rate_table(lake).read()
