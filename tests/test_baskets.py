"""Compare basket operators with brute force. Small block sizes exercise the large-basket path."""

import random
from collections import Counter
from itertools import permutations

import pytest

from tests.support.results import collect_sorted_rows
from tillhouse.operators.baskets import Baskets
from tillhouse.storage.frames import create_small_df

_rng = random.Random(1)
BASKETS = [
    [f"{store}{item:02d}" for item in _rng.sample(range(40), size)]
    for store in "ab"
    for size in (
        30,
        25,
        18,
        12,
        9,
        8,
        7,
        7,
        6,
        6,
        5,
        *(_rng.randint(1, 4) for _ in range(25)),
    )
]
PAIR_COUNTS = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        (basket_id, item, item[0])
        for basket_id, basket in enumerate(BASKETS)
        for item in basket
    ]
    schema = {"basket": "int", "item": "string", "store": "string"}
    return create_small_df(spark, schema, rows + rows[:40])


@pytest.mark.parametrize(("min_baskets", "block_size"), [(1, 4), (3, 4), (3, 100)])
def test_frequent_pairs(members, min_baskets, block_size):
    basket_counts = Counter(item for basket in BASKETS for item in basket)
    pairs_df = Baskets(members, block_size).frequent_pairs(min_baskets)
    assert collect_sorted_rows(
        pairs_df, "item_a", "item_b", "together", "baskets_a", "baskets_b"
    ) == sorted(
        (a, b, n, basket_counts[a], basket_counts[b])
        for (a, b), n in PAIR_COUNTS.items()
        if a < b and n >= min_baskets
    )


def test_neighbour_counts(members):
    expected = Counter(item for item, _ in PAIR_COUNTS)
    assert collect_sorted_rows(
        Baskets(members, block_size=4).neighbour_counts()
    ) == sorted(expected.items())


def test_page_rank(members):
    weights = Counter(item for item, _ in PAIR_COUNTS.elements())
    store_sizes = Counter(item[0] for item in weights)
    scores = initial_scores = {item: 1 / store_sizes[item[0]] for item in weights}
    for _ in range(3):
        contributions = Counter()
        for (src, dst), weight in PAIR_COUNTS.items():
            contributions[dst] += scores[src] * weight / weights[src]
        scores = {
            item: 0.15 * initial_scores[item] + 0.85 * contributions[item]
            for item in weights
        }
    ranks_df = Baskets(members).page_rank(iterations=3, damping=0.85)
    assert dict(collect_sorted_rows(ranks_df, "item", "score")) == pytest.approx(scores)


def test_large_baskets_avoid_pair_explosion(spark):
    # Enumerating all ten billion pairs would keep this test from finishing.
    first_df = spark.range(100_000).selectExpr(
        "0L AS basket", "id AS item", "'a' AS store"
    )
    second_df = spark.range(50_000, 150_000).selectExpr("1L", "id", "'a'")
    small_df = spark.range(50_000, 50_002).selectExpr("2L", "id", "'a'")
    baskets = Baskets(first_df.union(second_df).union(small_df))
    pairs = collect_sorted_rows(
        baskets.frequent_pairs(3), "item_a", "item_b", "together"
    )
    assert pairs == [(50_000, 50_001, 3)]
    neighbours = collect_sorted_rows(
        baskets.neighbour_counts().groupBy("neighbours").count()
    )
    assert neighbours == [(99_999, 100_000), (149_999, 50_000)]


def test_many_mostly_disjoint_large_baskets_avoid_pair_explosion(spark):
    unique_items_df = spark.range(400_000).selectExpr(
        "id DIV 20000 AS basket", "id AS item", "'a' AS store"
    )
    shared_items_df = spark.range(20 * 3).selectExpr("id DIV 3", "-1 - id % 3", "'a'")
    baskets = Baskets(unique_items_df.union(shared_items_df))
    pairs = collect_sorted_rows(
        baskets.frequent_pairs(3), "item_a", "item_b", "together"
    )
    assert pairs == [(-3, -2, 20), (-3, -1, 20), (-2, -1, 20)]
    neighbours = collect_sorted_rows(
        baskets.neighbour_counts().groupBy("neighbours").count()
    )
    assert neighbours == [(20_002, 400_000), (400_002, 3)]
