"""Deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.text import format_column_list


def keep_first(
    df: DataFrame, keys: Sequence[str], sort_exprs: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by `sort_exprs`. Null keys are grouped together.

    Spark applies the one-row group limit within each input partition before the shuffle, so even a
    heavily skewed key shuffles only one row per partition.
    """
    row_number = f"row_number() OVER (PARTITION BY {format_column_list(keys)} ORDER BY {', '.join(sort_exprs)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by `order_by`. Later columns break ties; nulls sort lowest."""
    return keep_first(df, keys, [f"{column} DESC NULLS LAST" for column in order_by])


def keep_earliest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the earliest row per key by `order_by`. Later columns break ties; nulls sort lowest."""
    return keep_first(df, keys, [f"{column} ASC NULLS FIRST" for column in order_by])
