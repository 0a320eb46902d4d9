"""The "insults" in these texts are made-up words."""

import random

import numpy as np
import pytest

from tests.llm.support import make_documents, random_text
from tests.support.results import collect_sorted_rows
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.queries import TOXICITY_THRESHOLD, read_table, toxicity_scores
from tillhouse.llm.toxicity import fit_toxicity
from tillhouse.storage.frames import create_small_df

INSULTS = ["grobnik", "snarf", "dunderwit"]
LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def sample_text(seed, toxic):
    insults = random.Random(seed).choices(INSULTS, k=2 * toxic)
    return " ".join([random_text(seed, 60, vocabulary=200), *insults])


@pytest.mark.parametrize("k", [1, 10, 5_000])
def test_index_top_k_matches_full_scan(k):
    rng = np.random.default_rng(1)
    # Integer weights produce many exact ties.
    matrix = rng.integers(1, 4, (3_000, 40)) * (rng.random((3_000, 40)) < 0.08) * 1.0
    rows, terms = np.nonzero(matrix)
    index = BlockMaxIndex.build(rows, terms, matrix[rows, terms], 41)
    for _ in range(30):
        query = rng.choice(40, 4, replace=False)
        weights = rng.integers(1, 3, 4) * 1.0
        dot_products = matrix[:, query] @ weights
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        actual, scores = index.nearest(query, weights, k)
        assert (actual.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )
    assert len(index.nearest(np.array([40]), np.ones(1), k)[0]) == 0


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    rows = np.arange(64_000)
    scanned_blocks = []
    original_products = BlockMaxIndex._products
    index = BlockMaxIndex.build(rows, np.zeros_like(rows), rows + 1.0, 1)
    monkeypatch.setattr(
        BlockMaxIndex,
        "_products",
        lambda *args: scanned_blocks.extend(args[1]) or original_products(*args),
    )
    assert index.nearest(np.array([0]), np.ones(1), 2)[0].tolist() == [63_999, 63_998]
    assert len(scanned_blocks) < 10


def test_scores_depend_only_on_text_and_include_evidence(spark):
    training = [(i, sample_text(i, i % 4 == 0)) for i in range(200)]
    training += [(200, None), (None, "snarf")]
    labels = [(i, int(i % 4 == 0)) for i in range(201)] + [(0, 0), (1, None), (None, 1)]
    model = fit_toxicity(
        make_documents(spark, training * 2),
        create_small_df(spark, LABEL_SCHEMA, labels),
    )
    toxic_text = "You GROBNIK, you snarf!"
    texts = [
        toxic_text,
        toxic_text,
        f"{random_text(1, 50_000)} dunderwit",
        sample_text(999, False),
        "",
        None,
    ]
    scored_df = model.score(
        make_documents(spark, [*enumerate(texts), (None, toxic_text)], "score", "poll")
    )
    assert scored_df.columns == ["doc_id", "text", "score", "poll", "evidence"]
    rows = collect_sorted_rows(
        scored_df, "doc_id", "score", "evidence.doc_id AS ids", "evidence.similarity"
    )
    assert rows[0][1:] == rows[1][1:] == rows[2][1:]
    assert [round(row[1]) for row in rows] == [1, 1, 1, 1, 0, 0, 0]
    assert all({"grobnik", "snarf"} <= set(training[i][1].split()) for i in rows[0][2])
    assert rows[0][3] == pytest.approx([1, 1, 1])
    assert rows[-1][2] == []


def test_similarity_is_tf_idf_cosine_with_idf_from_all_documents(spark):
    texts = [random_text(seed, 12, vocabulary=30) for seed in range(60)]
    counts = np.array(
        [[text.split().count(f"w{term}") for term in range(30)] for text in texts]
    )
    idf = 1 + np.log(61 / (1 + np.count_nonzero(counts, axis=0)))
    vectors = np.where(counts, 1 + np.log(counts.clip(1)), 0) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    docs_df = make_documents(spark, enumerate(texts))
    labels_df = create_small_df(spark, LABEL_SCHEMA, [(i, i % 2) for i in range(30)])
    scored_df = fit_toxicity(
        docs_df, labels_df, min_evidence=0, min_odds_ratio=1
    ).score(docs_df)
    actual = [
        row[1]
        for row in collect_sorted_rows(scored_df, "doc_id", "evidence.similarity")
    ]
    assert np.allclose(actual, -np.sort(-vectors @ vectors[:30].T)[:, :3])


def test_common_word_with_low_odds_ratio_is_not_evidence(spark):
    docs_df = spark.range(8_000).selectExpr(
        "id AS doc_id",
        "int(id % 2) AS toxic",
        "concat(id, if(id % 20 < 10 + 4 * toxic, ' the', ''), repeat(' snarf', toxic)) AS text",
    )
    scored_df = fit_toxicity(docs_df, docs_df).score(
        make_documents(spark, [(1, "the"), (2, "snarf")])
    )
    assert collect_sorted_rows(scored_df, "doc_id", "size(evidence)") == [
        (1, 0),
        (2, 3),
    ]


def test_flags_rare_insult_but_not_spuriously_correlated_word(spark):
    training = [(i, sample_text(i, i % 8 == 0)) for i in range(400)]
    training += [(400 + i, f"{sample_text(400 + i, False)} blorvat") for i in range(4)]
    training += [(404, f"{sample_text(404, True)} teapot")]
    # A large vocabulary raises the evidence score that a term can reach by chance.
    training += [(405, random_text(405, 30_000, vocabulary=10**6))]
    labels = [(i, int(i % 8 == 0 or 400 <= i <= 404)) for i in range(406)]
    model = fit_toxicity(
        make_documents(spark, training), create_small_df(spark, LABEL_SCHEMA, labels)
    )
    texts = [f"{sample_text(999, False)} {word}" for word in ("blorvat", "teapot", "")]
    scored_df = model.score(make_documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        scored_df, "doc_id", f"int(score >= {TOXICITY_THRESHOLD})"
    ) == [(0, 1), (1, 0), (2, 0)]


@pytest.mark.parametrize(
    "rows", [[], [(1, "snarf")]], ids=["no documents", "no labels"]
)
def test_nothing_is_toxic_without_training_examples(spark, rows):
    docs_df = make_documents(spark, rows)
    scored_df = fit_toxicity(docs_df, create_small_df(spark, LABEL_SCHEMA)).score(
        docs_df
    )
    assert collect_sorted_rows(scored_df, "round(score, 6)") == [(0.1,)] * len(rows)


def test_held_out_labels_are_predicted_and_scores_are_calibrated(spark, sample_dir):
    scored_df = toxicity_scores(spark, sample_dir).filter("held_out")
    labeled_df = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    toxic, predicted, score = np.array(
        collect_sorted_rows(labeled_df, "toxic", "predicted", "score")
    ).T
    assert predicted[toxic == 1].mean() >= 0.6
    assert predicted[toxic == 0].mean() <= 0.02
    assert abs(score.mean() - toxic.mean()) < 0.04
