import json
import random
from collections import defaultdict

import pytest

from tests.llm.support import (
    split_ascii_words,
    make_documents,
    replace_words,
    random_text,
)
from tests.support.results import collect_sorted_rows
from tillhouse.llm.substrings import maximal_repeats, remove_duplicate_substrings


def brute_force_dedup(texts, window):
    """Return each document's words after removing every window seen in a document with a lower id."""
    first_doc_ids, remaining_words = {}, {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = split_ascii_words(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                duplicate_positions.update(range(start, start + window))
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return remaining_words


def make_corpus():
    """Build a corpus of near-duplicates, overlapping excerpts, a shared prefix and periodic texts."""
    rng = random.Random(2)
    passage = random_text(0, 200).split()
    texts = [
        replace_words(random_text(1, 150), rng.sample(range(150), 3)) for _ in range(25)
    ]
    for seed in range(25):
        start = rng.randrange(150)
        excerpt = passage[start : start + rng.randrange(10, 90)]
        texts.append(
            " ".join([random_text(100 + seed, 9), *excerpt, random_text(200 + seed, 5)])
        )
    texts += [
        f"{random_text(3, 15)} {random_text(300 + seed // 2, 14)}" for seed in range(40)
    ]
    texts += [random_text(3, 15), "a " * 70, "a " * 20, "a b " * 40, "b a " * 9]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(
    ("texts", "window", "reach", "subtree_bytes"),
    [
        (make_corpus(), 13, 32, 4_000),
        (
            {seed: random_text(seed, 40, vocabulary=3) for seed in range(40)},
            6,
            1,
            30_000,
        ),
    ],
    ids=["long repeats", "three words"],
)
def test_substring_deduplication_matches_brute_force(
    spark, small_blocks, texts, window, reach, subtree_bytes
):
    deduplicated = remove_duplicate_substrings(
        make_documents(spark, texts.items()), window, reach, subtree_bytes
    )
    rows = collect_sorted_rows(deduplicated, "doc_id", "text", "n_words", "n_removed")
    expected = brute_force_dedup(texts, window)
    assert {doc_id: split_ascii_words(text) for doc_id, text, *_ in rows} == expected
    for doc_id, _, n_words, n_removed in rows:
        assert (
            n_words
            == len(split_ascii_words(texts[doc_id]))
            == n_removed + len(expected[doc_id])
        )


def test_maximal_repeats_match_brute_force(spark):
    prefix = random_text(1, 6)
    shared_words = random_text(2, 9).split()
    texts = [f"{prefix} {random_text(10 + seed // 2, 5)}" for seed in range(12)]
    texts += [
        " ".join([f"u{n}", *shared_words[n : 9 - n // 2], f"v{n}"]) for n in range(4)
    ]
    occurrences_by_passage = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = [f"start{doc_id}", *text.split(), f"end{doc_id}"]
        for start in range(1, len(words)):
            for stop in range(start + 4, len(words)):
                occurrences_by_passage[" ".join(words[start:stop])].append(
                    (doc_id, words[start - 1], words[stop])
                )
    expected = [
        (passage, len(passage.split()), len(occurrences), occurrences[0][0])
        for passage, occurrences in occurrences_by_passage.items()
        if all(len(set(column)) > 1 for column in zip(*occurrences, strict=True))
    ]
    repeats = maximal_repeats(
        make_documents(spark, enumerate(texts)), window=4, subtree_bytes=1_200
    )
    assert (prefix, 6, 12, 0) in expected
    assert collect_sorted_rows(repeats) == sorted(expected)


def test_preserves_columns_and_whitespace_for_edge_case_rows(spark):
    passage = random_text(1, 13)
    long_text = random_text(2, 80_000)
    cases = {
        (None, f"a {passage}"): (f"a {passage}", []),
        (1, f"{passage} {passage}"): (f"{passage} {passage}", []),
        (1, passage): (passage, []),
        (2, f" Ünï\t{passage}\n\nends\n here "): (
            " Ünï\tends\n here ",
            [{"start": 1, "stop": 14}],
        ),
        (3, passage.upper()): (passage.upper(), []),
        (4, passage.rpartition(" ")[0]): (passage.rpartition(" ")[0], []),
        (5, None): (None, []),
        (6, ""): ("", []),
        (7, long_text): (long_text, []),
        (8, long_text): ("", [{"start": 0, "stop": 80_000}]),
    }
    deduplicated = remove_duplicate_substrings(
        make_documents(spark, [*cases, (8, long_text)], "spans", "row_key", "N_WORDS")
    )
    assert (
        deduplicated.columns
        == "doc_id text spans row_key n_words n_removed removed_spans".split()
    )
    expected = [(i, *cases[i, text], "mine") for i, text in [*cases, (8, long_text)]]
    actual = collect_sorted_rows(
        deduplicated, "doc_id", "text", "to_json(removed_spans)", "spans"
    )
    assert sorted(
        (
            (i, text, json.loads(spans_json), marker)
            for i, text, spans_json, marker in actual
        ),
        key=repr,
    ) == sorted(expected, key=repr)


def test_empty_table_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_duplicate_substrings(make_documents(spark, [])))
        == []
    )
