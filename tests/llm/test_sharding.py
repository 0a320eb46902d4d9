import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import make_documents
from tests.support.results import collect_sorted_rows
from tillhouse.llm.sharding import assign_shards, largest_differencing, write_shards


def partition_spread(sizes, num_partitions):
    return np.ptp(
        np.bincount(largest_differencing(sizes, num_partitions), sizes, num_partitions)
    )


def reference_differencing_spread(sizes, num_partitions):
    """Compute the spread with the published Karmarkar-Karp method, using full tuples of sums."""
    tuples = [[size] + [0] * (num_partitions - 1) for size in sizes]
    while len(tuples) > 1:
        tuples.sort(key=lambda sums: max(sums) - min(sums))
        first, second = sorted(tuples.pop()), sorted(tuples.pop(), reverse=True)
        tuples.append([a + b for a, b in zip(first, second, strict=True)])
    return max(tuples[0]) - min(tuples[0])


@pytest.mark.parametrize("parts", [1, 2, 5, 24])
def test_differencing_spread_matches_reference_implementation(parts):
    sizes = random.Random(parts).sample(range(10**12), 200)
    assert partition_spread(sizes, parts) == reference_differencing_spread(sizes, parts)


def test_differencing_outperforms_greedy_partitioning():
    assert partition_spread([8, 7, 6, 5, 4], 2) == 2


def test_multi_pass_assignment_balances_shards_with_hot_key(spark):
    rng = random.Random(1)
    texts = [f"{n} " + "é" * int(rng.lognormvariate(4, 1)) for n in range(2_000)]
    texts += ["hot"] * 1_000
    docs = make_documents(spark, enumerate(texts))
    rows = collect_sorted_rows(assign_shards(docs, shards=8, chunk_items=100))
    sizes_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for doc_id, text, size, shard, slot in rows:
        assert (size, slot) == (
            len(texts[doc_id].encode()) + 8,
            len(sizes_by_shard[shard]),
        )
        sizes_by_shard[shard].append(size)
        shards_by_text[text].add(shard)
    shard_totals = [sum(sizes_by_shard[shard]) for shard in range(8)]
    assert len(rows) == len(texts)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert max(shard_totals) - min(shard_totals) < 0.002 * max(shard_totals)
    assert (
        collect_sorted_rows(
            assign_shards(docs.orderBy("text"), shards=8, chunk_items=100)
        )
        == rows
    )


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    rows = [(None, None), (1, ""), (1, ""), (2, "x" * 1_000_000), (3, "a")]
    assigned = assign_shards(make_documents(spark, rows, "shard", "item"), shards=5)
    write_shards(assigned, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written, "shard", "slot", "doc_id", "size", "item") == [
        (0, 0, 2, 1_000_008, "mine"),
        (1, 0, None, 8, "mine"),
        (1, 1, 1, 8, "mine"),
        (1, 2, 1, 8, "mine"),
        (2, 0, 3, 9, "mine"),
    ]


def test_empty_table_returns_no_rows(spark):
    assert collect_sorted_rows(assign_shards(make_documents(spark, []))) == []
