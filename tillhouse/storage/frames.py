"""Helpers for schemas, Parquet writes and the small DataFrames of control rows that jobs log."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.functions.text import quote_name

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in column order."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(
        f"{quote_name(name)} {data_type}" for name, data_type in schema.items()
    )


def get_observed_metrics(observation: Observation) -> dict:
    """Return a completed action's metrics, or {} if Spark pruned the observed node as empty."""
    return observation.get if observation._jo.getRow().length() else {}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def write_parquet(
    df: DataFrame,
    folder: str,
    partition_by: str | None = None,
    compression: str = "snappy",
) -> None:
    """Write Parquet to a new folder, omitting _SUCCESS because callers mark success themselves."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder, partitionBy=partition_by, compression=compression)


def create_small_df(
    spark: SparkSession, schema: Schema, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from tuples, using Arrow to avoid a Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
