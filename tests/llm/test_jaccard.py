import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import make_documents, replace_words, random_text
from tests.support.results import collect_sorted_rows
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(texts, threshold, width):
    """Compare all pairs and return the shared shingle count of those meeting the threshold."""
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    return {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    }


def make_corpus():
    """Build clusters of near-duplicates with pairwise similarities above and below the threshold."""
    rng, texts = random.Random(1), []
    for cluster_id, (num_copies, num_words) in enumerate(
        [(70, 120), (25, 60), (6, 300), *[(2, 90)] * 10]
    ):
        base_text = random_text(cluster_id, num_words, vocabulary=40)
        for _ in range(num_copies):
            positions = rng.sample(range(num_words), rng.choice([0, 1, 1, 2, 2, 3]))
            variant = replace_words(base_text, positions, rng.choice("xyz"))
            texts.append(variant.split(" ", rng.choice([0, 0, 4, 12]))[-1])
    texts += [random_text(seed, 30, vocabulary=2) for seed in range(20)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("threshold", "width", "chunk_shingles"), [(0.8, 5, 2_000), (0.5, 3, 1_000_000)]
)
def test_finds_each_similar_pair_of_distinct_shingle_sets_once(
    spark, small_blocks, threshold, width, chunk_shingles
):
    texts, canonical_ids = make_corpus(), {}
    for doc_id, text in texts.items():
        canonical_ids.setdefault(shingles(text, width), doc_id)
    expected_pairs = brute_force_similar_pairs(
        {i: texts[i] for i in canonical_ids.values()}, threshold, width
    )
    pairs, members = jaccard_join(
        make_documents(spark, texts.items()), threshold, width, chunk_shingles
    )
    assert len(expected_pairs) > 200
    assert collect_sorted_rows(pairs.drop("jaccard")) == sorted(
        (*pair, n) for pair, n in expected_pairs.items()
    )
    assert collect_sorted_rows(members) == [
        (i, len(shingles(text, width)), canonical_ids[shingles(text, width)])
        for i, text in texts.items()
    ]


def test_groups_are_connected_components_of_similar_pairs(spark, small_blocks):
    texts = make_corpus()
    component_ids = {doc_id: doc_id for doc_id in texts}
    for pair in brute_force_similar_pairs(texts, 0.8, 5):
        low, high = sorted(component_ids[doc_id] for doc_id in pair)
        component_ids = {
            i: low if old == high else old for i, old in component_ids.items()
        }
    groups = find_near_duplicate_groups(
        make_documents(spark, texts.items()), chunk_shingles=2_000
    )
    assert dict(collect_sorted_rows(groups, "doc_id", "component_id")) == component_ids


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = random_text(1, 60_000)
    words = random_text(2, 15).split()
    cases = {
        (1, None): (0, 1),
        (2, ""): (0, 2),
        (3, " \t\n"): (0, 3),
        (4, "Two Words"): (1, 4),
        (5, "\ftwo\r\nwords "): (1, 4),
        (None, "two words"): (1, None),
        (6, "ÉTÉ"): (1, 6),
        (7, "été"): (1, 7),
        (8, "two words"): (1, 8),
        (10, long_text): (59_996, -11),
        (-11, replace_words(long_text, {50_000})): (59_996, -11),
        (20, " ".join(words[:14])): (10, 20),
        (21, " ".join(words[:12])): (8, 20),
        (22, " ".join(words[3:14])): (7, 22),
    }
    docs = make_documents(spark, [*cases, (5, "\ftwo\r\nwords ")], "size", "cell")
    groups = find_near_duplicate_groups(docs)
    expected = [(doc_id, *result) for (doc_id, _), result in cases.items()] + [
        (5, 1, 4)
    ]
    assert sorted(collect_sorted_rows(groups), key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    rows = [
        (2, "same text"),
        (1, "same text"),
        (None, "same text"),
        (3, None),
        (4, None),
    ]
    deduplicated = drop_near_duplicates(
        make_documents(spark, rows, "row", "component_id")
    )
    assert collect_sorted_rows(deduplicated) == [
        (*rows[i], "mine", "mine") for i in (2, 1, 3, 4)
    ]


def test_empty_table_has_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents(spark, []))) == []
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents(spark, []), threshold=0)
