"""Toxicity scoring with a k-nearest-neighbours classifier over labelled examples.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. Using the full vocabulary would
match texts by topic, since an insult is only a few words among hundreds. The vectors are therefore
restricted to terms that discriminate between the labels, each weighted by the confidence in that
association, with document frequencies computed over the whole corpus. Similarities are scaled down
for texts that contain only low-confidence terms.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    explode_outer,
    expr,
    lit,
    xxhash64,
)

from tillhouse.functions import exprs
from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.frames import (
    TEXT_EXPR,
    select_keyed_texts,
    staged,
    unpack_row_struct,
    pack_row_struct,
)
from tillhouse.llm.words import shingle_sets

MAX_INDEX_ENTRIES = 5_000_000
"""Maximum number of postings in the broadcast model. Larger models are rejected, not truncated."""
NEAR_DUPLICATE_WORDS = 5
"""Shingle size in words. Examples with the same minimum shingle hash count as near duplicates."""
EVIDENCE_ROWS = 3
DOUBT = 1.0
"""Weight of the prior vote for "not toxic", which dominates when neighbours are few or distant."""

_TERM_PATTERN = re.compile(r"[^\W_]+")
_EVIDENCE_TYPE = "array<struct<doc_id: bigint, toxic: int, similarity: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """An index of examples and the logistic calibration that maps their vote to a probability."""

    examples: Broadcast
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that `text` is toxic, and `evidence`, the nearest examples.

        Both depend only on the text and overwrite columns of the same name. All rows are preserved.
        A text that is null, empty or entirely out of vocabulary has no evidence, and gets the same
        score as examples with no toxic votes. Does not trigger a shuffle.
        """
        with_votes = pack_row_struct(docs, self.votes(expr(TEXT_EXPR)).alias("poll"))
        score = f"1 / (1 + exp(-({self.slope!r}D * poll.vote + {self.intercept!r}D)))"
        return unpack_row_struct(with_votes, score=score, evidence="poll.evidence")

    def votes(self, text: Column, without: Column | None = None) -> Column:
        """Return a struct of `vote`, the weighted fraction of toxic votes, and its `evidence`.

        `without` is the id of an example to exclude. A neighbour at cosine distance d has weight
        (1 - d) squared.
        """
        examples, k = self.examples, self.neighbours
        evidence_type = pa.struct(
            {"doc_id": pa.int64(), "toxic": pa.int32(), "similarity": pa.float64()}
        )
        result_type = pa.struct(
            {"vote": pa.float64(), "evidence": pa.list_(evidence_type)}
        )

        @arrow_udf(f"vote double, evidence {_EVIDENCE_TYPE}")
        def compute_batch_votes(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            vocabulary, idf, confidence, index_arrays, ids, labels = examples.value
            index = BlockMaxIndex(*index_arrays)

            def compute_vote(text: str, excluded_id: int | None) -> tuple[float, list]:
                terms, counts = _term_counts(text, vocabulary)
                if not len(terms):
                    return 0.0, []
                weights = _tfidf_weights(counts, idf[terms], confidence[terms])
                rows, similarities = index.nearest(terms, weights, k + 1)
                top_k = np.flatnonzero(ids[rows] != excluded_id)[:k]
                rows = rows[top_k]
                similarities = similarities[top_k]
                toxic_fraction = (
                    similarities**2
                    @ labels[rows]
                    / (similarities @ similarities + DOUBT)
                )
                evidence = list(zip(ids[rows], labels[rows], similarities, strict=True))
                return toxic_fraction, evidence[:EVIDENCE_ROWS]

            for texts, excluded_ids in batches:
                yield pa.array(
                    map(
                        compute_vote,
                        (t.as_py() for t in texts),
                        excluded_ids.to_pylist(),
                    ),
                    result_type,
                )

        return compute_batch_votes(
            text, lit(None).cast("bigint") if without is None else without
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 15,
    max_examples: int = 40_000,
    min_evidence: float | None = None,
    min_odds_ratio: float = 3,
) -> ToxicityModel:
    """Index the documents listed in `labels` (`doc_id`, `toxic` 0 or 1) and calibrate the votes.

    Samples at most `max_examples` labelled rows by id hash and drops near duplicates. A term is
    selected, regardless of frequency, if it occurs only in toxic examples or changes the odds of
    "toxic" by a factor of at least `min_odds_ratio` in either direction. Its weight grows with its
    G statistic and saturates at `min_evidence`, which defaults to the maximum expected by chance
    for the number of terms. With `min_odds_ratio=1` and `min_evidence=0`, every term gets full
    weight. The logistic curve is fitted to leave-one-out votes (Platt, 1999).

    Null ids and labels are ignored, and conflicting labels resolve to "toxic". If there are no
    examples, every text scores 0.1.
    """
    texts = select_keyed_texts(docs)
    examples = _sample_examples(texts, labels, max_examples)
    vocabulary, confidence = _select_discriminative_terms(
        examples, min_evidence, min_odds_ratio
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    vocabulary_bc = broadcast(vocabulary)
    idf = _compute_idf(texts, vocabulary_bc)
    index, ids, toxic = _build_index(examples, vocabulary_bc, idf, confidence)
    model = ToxicityModel(
        broadcast((vocabulary, idf, confidence, tuple(index), ids, toxic)), neighbours
    )
    vote = model.votes(col("text"), without=col("doc_id"))["vote"]
    held_out = examples.select(vote.alias("vote"), "toxic").toArrow()
    slope, intercept = _fit_logistic_curve(
        held_out["vote"].to_numpy(), held_out["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def _term_counts(
    text: str, vocabulary: Mapping[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    counts = Counter(
        filter(vocabulary.__contains__, _TERM_PATTERN.findall(text.lower()))
    )
    terms = np.fromiter(map(vocabulary.__getitem__, counts), np.int64, len(counts))
    return terms, np.fromiter(counts.values(), np.int64, len(counts))


def _tfidf_weights(
    counts: np.ndarray, idf: np.ndarray, confidence: np.ndarray
) -> np.ndarray:
    """Return a text's TF-IDF vector, scaled so its L2 norm equals the highest term confidence.

    With unit norm, two texts that share only one noise term could have maximum similarity.
    Confidence is squared so that the many noise terms in a long text do not outweigh one insult.
    """
    weights = (1 + np.log(counts)) * idf * confidence**2
    return weights * (confidence.max() / math.sqrt(weights @ weights))


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` `(doc_id, toxic, text)` rows, one per label and near-duplicate group."""

    @arrow_udf("bigint")
    def compute_minhash(batch: pa.Array) -> pa.Array:
        min_hashes = [
            shingles[:1].sum() for shingles in shingle_sets(batch, NEAR_DUPLICATE_WORDS)
        ]
        return pa.array(np.array(min_hashes, np.uint64).view(np.int64))

    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy(*exprs(doc_id="cast(doc_id AS bigint)"))
        .agg(*exprs(toxic="max(int(cast(toxic AS double) > 0))"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    sampled = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    labelled = texts.join(F.broadcast(sampled), "doc_id").withColumn(
        "family", compute_minhash("text")
    )
    is_first = "row_number() OVER (PARTITION BY family, toxic ORDER BY xxhash64(text), doc_id) = 1"
    deduped = labelled.selectExpr(
        "doc_id", "toxic", "text", f"{is_first} AS chosen"
    ).filter("chosen")
    return staged(deduped.drop("chosen"))


def _select_discriminative_terms(
    examples: DataFrame, min_evidence: float | None, min_odds_ratio: float
) -> tuple[dict[str, int], np.ndarray]:
    """Return a term-to-id mapping of the discriminative terms, and their confidence in (0, 1].

    Significance alone is not enough: in a large sample, even "the" correlates with one label.
    """

    @arrow_udf("array<string>")
    def extract_terms(batch: pa.Array) -> pa.Array:
        distinct_terms = (
            list(set(_TERM_PATTERN.findall(text.as_py().lower()))) for text in batch
        )
        return pa.array(distinct_terms, pa.list_(pa.string()), size=len(batch))

    n_total, n_toxic = examples.selectExpr("count(*)", "count_if(toxic = 1)").first()
    term_stats = staged(
        examples.select(explode(extract_terms("text")).alias("term"), "toxic")
        .groupBy("term")
        .agg(*exprs(used="count(*)", toxic="count_if(toxic = 1)"))
    )
    if min_evidence is None:
        min_evidence = 2 * math.log(term_stats.count() + 1)

    def log_likelihood(successes: str, trials: str) -> str:
        counts = (f"({successes})", f"({trials} - ({successes}))")
        return " + ".join(
            f"if({count} > 0, {count} * ln({count} / ({trials})), 0)"
            for count in counts
        )

    split_log_likelihoods = [
        log_likelihood("toxic", "used"),
        log_likelihood(f"{n_toxic} - toxic", f"{n_total} - used"),
    ]
    g_statistic = f"2 * ({' + '.join(split_log_likelihoods)} - ({log_likelihood(str(n_toxic), str(n_total))}))"
    odds_with = "(toxic + 0.5D) / (used - toxic + 0.5D)"
    odds_without = (
        f"({n_toxic} - toxic + 0.5D) / ({n_total - n_toxic} - (used - toxic) + 0.5D)"
    )
    # With imbalanced classes, smoothing alone can bias a term towards a label it never occurs with.
    direction = f"signum(toxic * {n_total} - used * {n_toxic})"
    log_odds_ratio = (
        f"greatest({direction} * (ln({odds_with}) - ln({odds_without})), 0)"
    )
    confidence = (
        f"least({g_statistic} / {min_evidence}, 1)" if min_evidence > 0 else "1D"
    )
    selected_terms = (
        term_stats.filter(f"toxic = used OR {log_odds_ratio} >= ln({min_odds_ratio})")
        .selectExpr("term", "used", f"{confidence} AS certainty")
        .filter("certainty > 0")
    )
    if (selected_terms.selectExpr("sum(used)").first()[0] or 0) > MAX_INDEX_ENTRIES:
        raise ValueError(
            "the index would be too large; lower max_examples or raise min_odds_ratio"
        )
    table = selected_terms.select("term", "certainty").toArrow().sort_by("term")
    vocabulary = {
        term: term_id for term_id, term in enumerate(table["term"].to_pylist())
    }
    return vocabulary, table["certainty"].to_numpy()


def _term_count_vectors(vocabulary: Broadcast) -> Column:
    """Return a struct of the in-vocabulary `terms` in the `text` column and their `counts`."""
    vector_type = pa.struct(
        {"terms": pa.list_(pa.int64()), "counts": pa.list_(pa.int64())}
    )

    @arrow_udf("terms array<bigint>, counts array<bigint>")
    def count_terms(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_term_counts(text.as_py(), vocabulary.value) for text in batch],
            vector_type,
        )

    return count_terms("text")


def _compute_idf(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    terms = texts.select(
        explode_outer(_term_count_vectors(vocabulary)["terms"]).alias("term")
    )
    doc_counts = terms.groupBy("term").count().toArrow().drop_null()
    doc_freq = np.zeros(len(vocabulary.value))
    doc_freq[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return 1 + np.log((1 + texts.count()) / (1 + doc_freq))


def _build_index(
    examples: DataFrame, vocabulary: Broadcast, idf: np.ndarray, confidence: np.ndarray
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Return the index and its rows' ids and labels. Rows are clustered into blocks by top term."""
    table = examples.select(
        "doc_id",
        "toxic",
        xxhash64("text").alias("lot"),
        _term_count_vectors(vocabulary).alias("vector"),
    ).toArrow()
    table = table.flatten().sort_by([("lot", "ascending"), ("toxic", "ascending")])
    table = table.filter(pc.greater(pc.list_value_length(table["vector.terms"]), 0))
    terms = table["vector.terms"].to_numpy()
    counts = table["vector.counts"].to_numpy()
    vectors = zip(terms, counts, strict=True)
    weights = [
        _tfidf_weights(count, idf[term], confidence[term]) for term, count in vectors
    ]
    top_terms = [
        term[weight.argmax()] for term, weight in zip(terms, weights, strict=True)
    ]
    order = np.argsort(top_terms, kind="stable")
    index = BlockMaxIndex.build(
        np.repeat(np.argsort(order), [len(term) for term in terms]),
        np.concatenate([np.empty(0, np.int64), *terms]),
        np.concatenate([np.empty(0), *weights]),
        len(idf),
    )
    return index, table["doc_id"].to_numpy()[order], table["toxic"].to_numpy()[order]


def _fit_logistic_curve(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit slope and intercept with Newton's method. A few pseudo-observations keep them finite."""
    votes = np.concatenate([votes, [0, 0, 1, 1]])
    targets = np.concatenate([labels, [0.1, 0.1, 0.9, 0.9]])
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - probs))
        coefs += step / max(1, np.abs(step).max() / 2)
    return float(coefs[0]), float(coefs[1])
