import random

import pytest

from tests.llm.support import make_documents, replace_words, random_text
from tests.support.results import collect_sorted_rows
from tillhouse.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    flag_contamination,
)


def make_benchmark(spark, rows):
    return make_documents(spark, rows, "seed").withColumnRenamed("doc_id", "item_id")


def brute_force_alignments(texts, items):
    """Return each (doc_id, item_id, offset) where a 13-word window has at most two mismatches."""
    alignments = set()
    for doc_id, doc_words in enumerate(map(str.split, texts)):
        for item_id, item_words in enumerate(map(str.split, items)):
            for doc_start in range(len(doc_words) - 12):
                for item_start in range(len(item_words) - 12):
                    if (
                        sum(
                            doc_words[doc_start + i] != item_words[item_start + i]
                            for i in range(13)
                        )
                        <= 2
                    ):
                        alignments.add((doc_id, item_id, doc_start - item_start))
    return sorted(alignments)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000], ids=["shuffled", "broadcast"])
def test_overlaps_match_brute_force(spark, broadcast_limit):
    rng = random.Random(3)
    items = [random_text(seed, 24) for seed in range(4)]
    texts = []
    for seed in range(150):
        excerpt = replace_words(
            rng.choice(items), rng.sample(range(24), rng.randrange(8))
        )
        words = excerpt.split()[rng.randrange(8) :][: rng.randrange(10, 25)]
        texts.append(
            " ".join(
                [
                    random_text(100 + seed, seed % 5),
                    *words,
                    random_text(300 + seed, seed % 3),
                ]
            )
        )
    overlaps = find_benchmark_overlaps(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, enumerate(items)),
        max_broadcast_tokens=broadcast_limit,
    )
    expected = brute_force_alignments(texts, items)
    assert 50 < len(expected) < 140
    assert (
        collect_sorted_rows(overlaps, "doc_id", "item_id", "doc_start - item_start")
        == expected
    )


def test_handles_edge_case_rows_and_short_items(spark):
    item = random_text(1, 30)
    short_item = random_text(2, 8)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, short_item),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    cases = {
        (1, f"{random_text(9, 50_000)} {item.upper().replace(' ', ', ')}!"): (
            True,
            2,
            30,
        ),
        (2, replace_words(item, {5, 15, 25})): (True, 2, 30),
        (2, "the same id, too short"): (True, 1, 2),
        (2, "the same id, too long"): (False, 0, 0),
        (None, f"a {short_item} b"): (True, 1, 8),
        (4, replace_words(short_item, {7})): (False, 0, 0),
        (5, None): (False, 0, 0),
        (6, ""): (False, 0, 0),
    }
    docs = make_documents(spark, [*cases, *cases], "contaminated", "items")
    flagged = flag_contamination(docs, make_benchmark(spark, items))
    result_columns = ("contaminated", "n_items", "longest_overlap")
    actual = collect_sorted_rows(flagged, "doc_id", "text", *result_columns, "items")
    expected = [(*row, *result, "mine") for row, result in cases.items()] * 2
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("broadcast_limit", [0, 1_000], ids=["shuffled", "broadcast"])
def test_items_shorter_than_every_mask_require_exact_match(spark, broadcast_limit):
    items = [(size, random_text(size, size)) for size in range(1, 8)]
    rows = [(size, f"a b {item}") for size, item in items]
    rows += [(-size, replace_words(item, {size // 2})) for size, item in items]
    overlaps = find_benchmark_overlaps(
        make_documents(spark, rows),
        make_benchmark(spark, items),
        max_broadcast_tokens=broadcast_limit,
    )
    actual = collect_sorted_rows(overlaps, "doc_id", "item_id", "doc_start", "n_tokens")
    assert actual == [(size, size, 2, size) for size, _ in items]


def test_scripts_without_spaces_are_compared_by_character(spark):
    # The benchmark questions are synthetic.
    chinese = "小明有五个苹果，吃了两个以后还剩几个"
    japanese = "これは何のコーヒー"
    thai = "แมวมีกี่ขา"
    texts = [
        f"请问{chinese}呢",
        chinese.replace("两", "三"),
        f"Q{japanese}2",
        f"ถาม{thai}นะ",
        "小明有",
    ]
    items = make_benchmark(spark, enumerate([chinese, japanese, thai]))
    flagged = flag_contamination(make_documents(spark, enumerate(texts)), items)
    assert collect_sorted_rows(flagged, "doc_id", "longest_overlap") == list(
        enumerate([17, 17, 9, 7, 0])
    )


def test_empty_tables_have_no_overlaps(spark):
    rows = [(1, random_text(1, 20))]
    assert (
        collect_sorted_rows(
            flag_contamination(make_documents(spark, []), make_benchmark(spark, rows))
        )
        == []
    )
    result = flag_contamination(make_documents(spark, rows), make_benchmark(spark, []))
    assert collect_sorted_rows(result, "contaminated") == [(False,)]


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(masks=["11010011"])
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=["11111"])
