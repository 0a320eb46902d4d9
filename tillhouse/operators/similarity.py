"""Text similarity joins that use signatures as join keys to avoid comparing all pairs."""

from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize

SIGNATURE_WORDS = 3


def best_jaccard_matches(
    queries_df: DataFrame, candidates_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """For each query, find a candidate with the highest Jaccard similarity at or above `threshold`.

    Both sides have the columns `id` and `words`, an array of distinct words without spaces. Returns
    `id`, `match_id` and `similarity`. The result is exact, and the threshold must exceed 2/3.

    Uses prefix filtering: with words sorted by ascending frequency, the three rarest words that a
    matching pair shares are near the start of both sets, and serve as the join key. All other
    shared words are in the suffixes (`tail`) after them. Sets with the same key and suffix are
    therefore compared only once, and among such candidates only the shortest can be the best match.
    This keeps duplicates and shared boilerplate from causing a join explosion.
    """
    if threshold <= Fraction(SIGNATURE_WORDS - 1, SIGNATURE_WORDS):
        raise ValueError(
            f"a threshold of {threshold} admits pairs that share no signature"
        )
    word_sets = queries_df.selectExpr("true AS is_seeker", "id", "words").union(
        candidates_df.selectExpr("false AS is_seeker", "id", "words")
    )
    signatures = _generate_signatures(
        materialize(_sort_words_by_frequency(word_sets)), threshold
    )
    query_signatures = signatures.filter("is_seeker")
    group_keys = ["signature", "tail", "size"]
    candidate_signatures = (
        signatures.filter("NOT is_seeker")
        .groupBy(*exprs("signature", offer_tail="tail"))
        .agg(*exprs(offer="min(struct(size, id))"))
    )
    # This omits shared words before the signature, but is exact for the pair's rarest signature.
    overlap = "size(signature) + size(array_intersect(tail, offer_tail))"
    best_per_group = (
        skew_join(
            query_signatures.selectExpr(*group_keys).distinct(),
            candidate_signatures,
            ["signature"],
        )
        .selectExpr("*", f"{overlap} AS shared", "size + offer.size - shared AS either")
        .filter(f"shared * {threshold.denominator} >= either * {threshold.numerator}")
        .groupBy(*group_keys)
        .agg(*exprs(best="min(struct(-shared / either AS distance, offer.id AS id))"))
    )
    return (
        skew_join(query_signatures, best_per_group, group_keys)
        .groupBy("id")
        .agg(*exprs(match_id="min(best).id", similarity="-min(best).distance"))
    )


def _sort_words_by_frequency(word_sets: DataFrame) -> DataFrame:
    words_df = word_sets.selectExpr("is_seeker", "id", "explode(words) AS word")
    return (
        skew_join(words_df, words_df.groupBy("word").count(), ["word"])
        .groupBy("is_seeker", "id")
        .agg(*exprs(words="sort_array(collect_list(struct(count, word))).word"))
    )


def _generate_signatures(word_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate every signature that skips no more words than the similarity threshold allows."""
    max_distance = 1 - threshold
    df = word_sets.selectExpr(
        "is_seeker",
        "id",
        "size(words) AS size",
        f"int(size(words) * {max_distance.numerator} DIV {max_distance.denominator}) AS spare",
        "slice(words, 1, 0) AS signature",
        "words AS tail",
    )
    for _ in range(SIGNATURE_WORDS):
        df = df.selectExpr("*", "explode(sequence(0, spare)) AS skipped").selectExpr(
            "is_seeker",
            "id",
            "size",
            "spare - skipped AS spare",
            "concat(signature, slice(tail, skipped + 1, 1)) AS signature",
            "slice(tail, skipped + 2, size) AS tail",
        )
    return df.drop("spare")


def single_deletion_variants(text: str) -> str:
    """Build an array expression of a string and all its single-character deletions.

    Two strings share a variant if one character was inserted, deleted, substituted or moved.
    """
    deletion_expr = f"concat(left({text}, i), substr({text}, i + 2))"
    return (
        f"array_distinct(transform(sequence(0, length({text})), i -> {deletion_expr}))"
    )


def edit_similarity(left: str, right: str) -> str:
    """Build an expression for normalized Levenshtein similarity: 1 - distance / longer length."""
    max_length = f"greatest(length({left}), length({right}), 1)"
    return f"(1 - levenshtein({left}, {right}) / {max_length})"
