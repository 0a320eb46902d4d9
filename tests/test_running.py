import random
from collections import Counter

from tests.support.results import collect_sorted_rows, settings
from tillhouse.operators.running import cumulative_counts, running_total
from tillhouse.storage.frames import create_small_df

SCHEMA = {"id": "int", "part": "string", "amount": "int"}
_chance = random.Random(1)
ROWS = [
    (
        row_id,
        _chance.choice("aab"),
        _chance.choice([0, 7, _chance.randint(-5000, 5000)]),
    )
    for row_id in range(600)
]


def test_running_totals_accumulate_across_range_buckets(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_total(
            create_small_df(spark, SCHEMA, ROWS), ["part"], ["-id"], "amount"
        )
    assert collect_sorted_rows(totals_df, "id", "running_total", "group_total") == [
        (
            row_id,
            sum(
                amount
                for other_id, key, amount in ROWS
                if key == group_key and other_id >= row_id
            ),
            sum(amount for _, key, amount in ROWS if key == group_key),
        )
        for row_id, group_key, _ in ROWS
    ]


def test_cumulative_counts_are_exact_and_exclude_nulls(spark):
    df = create_small_df(spark, SCHEMA, [*ROWS, (-1, "a", None)])
    counts_df = cumulative_counts(df, ["part"], "amount")
    assert collect_sorted_rows(
        counts_df, "part", "amount", "count", "running_total"
    ) == sorted(
        (
            group_key,
            amount,
            count,
            sum(key == group_key and value <= amount for _, key, value in ROWS),
        )
        for (group_key, amount), count in Counter(row[1:] for row in ROWS).items()
    )
