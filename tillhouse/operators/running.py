"""Running totals over groups too large for one task.

A plain window sorts a whole group in one task. Here each group is split into ordered range buckets.
Each bucket is summed independently and then offset by the total of the preceding buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.functions.text import format_column_list
from tillhouse.storage.scratch import materialize

BUCKETS_PER_DOUBLING = 64


def running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], amount: str
) -> DataFrame:
    """Add `running_total`, the sum of `amount` up to and including each row, and `group_total`.

    `order_by` must list ascending sort expressions with no ties, and the `group_by` columns must
    not contain nulls. The buckets are range partitions. Their boundaries are sampled, so they are
    materialized before reuse.
    """
    partitioned_df = df.repartitionByRange(*exprs(*group_by, *order_by))
    bucketed_df = materialize(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _band")
    )
    return _bucketed_running_total(bucketed_df, group_by, order_by, amount)


def cumulative_counts(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct numeric `column` value, for exact ranks and quantiles.

    `count` is the number of rows with that value, `running_total` the number at or below it, and
    `group_total` the number in the group. Nulls are excluded. Log-scale buckets cover values within
    about 1% of each other, which needs no sampling and yields at most a few thousand buckets.
    """
    bucket = f"int(sign({column}) * floor(log2(1 + abs(double({column}))) * {BUCKETS_PER_DOUBLING}))"
    counts_df = df.filter(f"{column} IS NOT NULL").groupBy(*group_by, column).count()
    return _bucketed_running_total(
        counts_df.selectExpr("*", f"{bucket} AS _band"), group_by, [column], "count"
    )


def _bucketed_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], amount: str
) -> DataFrame:
    group_window = f"PARTITION BY {format_column_list(group_by)}"
    offsets_df = (
        df.groupBy(*group_by, "_band")
        .agg(*exprs(_sum=f"sum({amount})"))
        .selectExpr(
            *group_by,
            "_band",
            f"sum(_sum) OVER ({group_window} ORDER BY _band) - _sum AS _before",
            f"sum(_sum) OVER ({group_window}) AS group_total",
        )
    )
    bucket_window = (
        f"{group_window}, _band ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    return (
        df.join(offsets_df, [*group_by, "_band"])
        .selectExpr(
            "*", f"_before + sum({amount}) OVER ({bucket_window}) AS running_total"
        )
        .drop("_band", "_before")
    )
