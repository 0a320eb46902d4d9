import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.results import collect_sorted_rows
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.storage.frames import create_small_df


def vectors(spark, rows):
    df = create_small_df(
        spark, {"vec_id": "bigint", "embedding": "array<double>"}, list(rows)
    )
    return with_conflicting_columns(df, "part", "score")


def brute_force_neighbours(matrix, query_stride, k):
    neighbours = []
    for query_id in range(0, len(matrix), query_stride):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        top_k = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if i != query_id
        ][:k]
        neighbours += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


@pytest.mark.parametrize(
    "block_values", [500, 1 << 19], ids=["waves of two merges", "one merge"]
)
def test_full_recall_despite_8_bit_quantisation_collisions(spark, block_values):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(600, 16)) * rng.lognormal(0, 1, (600, 1))
    matrix[100:200] = 9 * matrix[0] + rng.normal(size=(100, 16)) * 1e-5
    matrix[200:400] = 9 * matrix[20]
    matrix[400:450, 0] *= 1_000
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    neighbours = find_nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, block_values
    )
    assert collect_sorted_rows(neighbours) == brute_force_neighbours(matrix, 20, 10)


@pytest.mark.parametrize(
    "decades", [0, 100], ids=["whole numbers that tie", "any magnitude"]
)
def test_tiled_search_matches_brute_force_on_large_input(spark, decades):
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 9, (40_000, 6)) * 10 ** rng.uniform(
        -decades, 0, (40_000, 1)
    )
    # This query has only negative inner products with the others, so the smallest vectors rank first.
    matrix[0] *= -1
    vectors_df = vectors(spark, enumerate(matrix.tolist()))
    neighbours = find_nearest_neighbours(
        vectors_df.filter("vec_id % 200 = 0"), vectors_df, 5
    )
    assert collect_sorted_rows(neighbours) == brute_force_neighbours(matrix, 200, 5)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors_df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    )
    assert collect_sorted_rows(find_nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 3, 0.0),
        (1, 2, 2, -2.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, -2.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 0.0),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert (
        collect_sorted_rows(find_nearest_neighbours(single_row_df, empty_df))
        == collect_sorted_rows(find_nearest_neighbours(empty_df, single_row_df))
        == []
    )
