"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import HadoopFileSystem, literal_path
from tillhouse.storage.frames import write_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def working_copies(spark: SparkSession) -> Iterator[None]:
    """Delete what `materialize` writes in this block on block exit instead of process exit."""
    token = _copies.set(scratch_folders := [])
    try:
        yield
    finally:
        _copies.reset(token)
        for folder in scratch_folders:
            HadoopFileSystem(spark, folder).discard(folder)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, in a way that survives executor loss.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives Spark accurate size
    statistics for join planning. The copy is written to a new scratch folder, which is deleted on
    process exit. With `partition_by`, filters on that column benefit from partition pruning.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    fs = HadoopFileSystem(spark, folder)
    if (scratch_folders := _copies.get()) is not None:
        scratch_folders.append(folder)
    write_parquet(rows, fs.claim(folder), partition_by)
    fs.remove_at_exit(folder)
    return spark.read.schema(rows.schema).parquet(literal_path(folder))
