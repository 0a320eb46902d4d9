"""Streaming sinks that write to the lake with exactly-once semantics."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.warehouse import Lake
from tillhouse.storage.scratch import working_copies
from tillhouse.storage.table import Table

# Keep state that grows with the data on disk in RocksDB, and checkpoint only its changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_loads(
    lake: Lake,
    checkpoint_name: str,
    stream_df: DataFrame,
    load_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call `load_batch` on each micro-batch, with a label that is stable across retries.

    With a trigger `interval` such as "1 minute", the query keeps running. Without one, it stops
    after processing all available data. Working copies are cleaned up after each micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_copies(lake.spark):
            load_batch(batch_df, f"stream.{batch_id:09d}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{lake.root}/checkpoints/{checkpoint_name}")
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def start_upserts(
    lake: Lake,
    checkpoint_name: str,
    agg_df: DataFrame,
    table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation into a keyed table."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.holds(label):
            # This replayed batch is already committed, but must be evaluated to advance the state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, label)

    return start_loads(lake, checkpoint_name, agg_df, upsert_batch, interval)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. Streams started in the context retain them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
