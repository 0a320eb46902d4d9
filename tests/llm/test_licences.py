import random
import re
import textwrap
from itertools import combinations_with_replacement, pairwise

import pytest

from tests.llm.support import make_documents, replace_words, random_text
from tests.support.results import collect_sorted_rows
from tillhouse.llm.licence_templates import BSD_TEXT, BSD_THIRD_CLAUSE, MIT_TEXT
from tillhouse.llm.licences import find_licence_matches, scan_licences
from tillhouse.storage.frames import create_small_df

TEMPLATE_SCHEMA = {"licence": "string", "text": "string"}


def dice_coefficient(text_a, text_b):
    a = set(pairwise(text_a.split()))
    b = set(pairwise(text_b.split()))
    return 2 * len(a & b) / (len(a) + len(b))


def test_pruning_keeps_templates_that_meet_threshold(spark):
    rng = random.Random(4)
    templates = [
        (f"L{size}", random_text(size % 3, size))
        for size in (6, 11, 20, 24, 31, 60, 66)
    ]
    texts = []
    for seed in range(150):
        words = replace_words(
            rng.choice(templates)[1], rng.sample(range(60), 3)
        ).split()
        texts.append(
            " ".join(
                [*words[rng.randrange(len(words) // 2) :], random_text(seed, seed % 9)]
            )
        )
    expected = []
    for doc_id, text in enumerate(texts):
        neg_dice, name = min(
            (-dice_coefficient(text, template), name) for name, template in templates
        )
        if -neg_dice >= 0.7:
            expected.append((doc_id, name, pytest.approx(-neg_dice)))
    edge_cases = [(None, texts[0]), ("blank", None), ("one word", "w1"), templates[0]]
    templates_df = create_small_df(spark, TEMPLATE_SCHEMA, templates + edge_cases)
    matches = find_licence_matches(
        make_documents(spark, enumerate(texts)), templates_df, threshold=0.7
    )
    assert 40 < len(expected) < 140
    assert collect_sorted_rows(matches, "doc_id", "licence", "dice") == expected


def test_detects_notices_and_full_licence_texts_at_any_position(spark):
    # The copyright holder is fictional.
    header = textwrap.indent(
        f"Copyright (c) 2020 Ada Vell\n\n{MIT_TEXT}\n", " * ", lambda _: True
    )
    cases = {
        (1, f"/*\n{header} */\n{random_text(1, 2_000)}"): ["MIT"],
        (2, f"{random_text(2, 50_000)}\nLICENCED under the Apache Licence v2"): [
            "Apache-2.0"
        ],
        (3, "Some news. Licensed under CC BY-NC 4.0. More news."): ["CC-BY-NC-4.0"],
        (3, "Licensed under CC BY 4.0"): ["CC-BY-4.0"],
        (4, "Released under the MIT License.\nDistributed under the ISC License."): [
            "ISC",
            "MIT",
        ],
        (None, "Licensed under the GNU General Public License, version 3."): [
            "GPL-3.0"
        ],
        (8, f"// SPDX-License-Identifier: GPL-2.0-only\n{random_text(8, 99)}"): [
            "GPL-2.0"
        ],
        (9, "# SPDX-License-Identifier: Zlib"): [],
        (10, "This work is licensed under CC BY-SA 3.0."): ["CC-BY-SA-3.0"],
        (5, "She studied at MIT and got a driving license under the bridge."): [],
        (6, None): [],
        (7, ""): [],
    }
    scanned = scan_licences(make_documents(spark, [*cases, *cases], "best", "dice"))
    expected = [(*row, names, "mine") for row, names in cases.items()] * 2
    actual = collect_sorted_rows(scanned, "doc_id", "text", "licences", "best")
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_returns_closest_licence_and_matching_passage(spark):
    texts = [BSD_TEXT.format(third_clause=clause) for clause in ("", BSD_THIRD_CLAUSE)]
    scanned = scan_licences(
        make_documents(spark, enumerate([*texts, "no licence here"]))
    )
    assert collect_sorted_rows(scanned, "doc_id", "licence", "dice", "passage") == [
        (0, "BSD-2-Clause", 1.0, texts[0]),
        (1, "BSD-3-Clause", 1.0, texts[1]),
        (2, None, None, None),
    ]


def spaced_bsd(third_clause):
    return re.sub(r"\s(?=\d\. )", "\n\n", BSD_TEXT.format(third_clause=third_clause))


def test_detects_multi_paragraph_licence_in_long_file(spark):
    # The company name is fictional.
    bsd_2, bsd_3 = map(
        spaced_bsd, ["", BSD_THIRD_CLAUSE.replace("the copyright holder", "Vell Ltd")]
    )
    code = random_text(1, 3_000)
    texts = [
        textwrap.indent(f"All rights reserved.\n\n{bsd_3}\n\n", "# ", lambda _: True)
        + code,
        f"{code}\n\n{bsd_2}\n\n\n{code}".replace("\n", "\r\n"),
        f"{bsd_2}\n\n{code}\n\n{bsd_3}",
        f"Licensed under the Apache License, Version 2.0\n\n{MIT_TEXT}",
    ]
    scanned = scan_licences(make_documents(spark, enumerate(texts)))
    assert collect_sorted_rows(scanned, "doc_id", "licence", "licences") == [
        (0, "BSD-3-Clause", ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"]),
        (1, "BSD-2-Clause", ["BSD-2-Clause"]),
        (2, "BSD-3-Clause", ["BSD-2-Clause", "BSD-3-Clause"]),
        (3, "MIT", ["Apache-2.0", "MIT"]),
    ]


def test_extracts_long_licence_from_surrounding_text(spark):
    terms = "\n\n".join(
        f"clause number {n} {random_text(n, 40, vocabulary=900)}" for n in range(30)
    )
    filler = random_text(99, 5_000).replace("w", "z")
    templates_df = create_small_df(spark, TEMPLATE_SCHEMA, [("Long", terms)])
    matches = find_licence_matches(
        make_documents(spark, [(1, f"{filler}\n\n{terms}\n\n{filler}")]), templates_df
    )
    assert collect_sorted_rows(matches, "licence", "dice", "passage") == [
        ("Long", 1.0, terms)
    ]


def test_detects_long_licence_and_distant_notices(spark):
    terms = "\n\n".join(
        f"clause number {n} {random_text(n, 40, vocabulary=900)}" for n in range(30)
    )
    notice = "Shared under the short terms"
    filler = random_text(99, 5_000).replace("w", "z")
    templates_df = create_small_df(
        spark, TEMPLATE_SCHEMA, [("Long", terms), ("Short", notice)]
    )
    text = "\n\n".join([notice, filler, terms, filler, notice])
    matches = find_licence_matches(make_documents(spark, [(1, text)]), templates_df)
    actual = collect_sorted_rows(matches, "licence", "dice", "passage")
    assert actual == [("Long", 1.0, terms), ("Short", 1.0, notice)]


def test_best_paragraph_span_matches_brute_force(spark):
    rng, texts, expected = random.Random(5), [], []
    clauses = [f"clause number {random_text(n, 8, vocabulary=40)}" for n in range(14)]
    terms = "\n\n".join(clauses)
    for doc_id in range(40):
        paragraphs = [clause for clause in clauses if rng.random() < 0.9]
        for seed in range(6):
            filler = f"clause number {random_text(50 + seed, rng.choice([3, 9, 60]))}"
            extra_paragraph = rng.choice([filler, filler, rng.choice(clauses)])
            paragraphs.insert(rng.randrange(len(paragraphs) + 1), extra_paragraph)
        texts.append("\n\n".join(paragraphs))
        spans = combinations_with_replacement(range(len(paragraphs)), 2)
        passages = [" ".join(paragraphs[start : end + 1]) for start, end in spans]
        scores = [
            (
                len(set(pairwise(passage.split())) & set(pairwise(terms.split()))),
                dice_coefficient(passage, terms),
            )
            for passage in passages
            if dice_coefficient(passage, terms) >= 0.8
        ]
        if scores:
            expected.append((doc_id, max(scores)[0], pytest.approx(max(scores)[1])))
    templates_df = create_small_df(spark, TEMPLATE_SCHEMA, [("Long", terms)])
    matches = find_licence_matches(
        make_documents(spark, enumerate(texts)), templates_df
    )
    assert 5 < len(expected) < 35
    assert collect_sorted_rows(matches, "doc_id", "common", "dice") == expected


def test_empty_tables_have_no_matches(spark):
    assert collect_sorted_rows(scan_licences(make_documents(spark, []))) == []
    docs = make_documents(spark, [(1, "All rights reserved.")])
    assert (
        collect_sorted_rows(
            find_licence_matches(docs, create_small_df(spark, TEMPLATE_SCHEMA))
        )
        == []
    )
