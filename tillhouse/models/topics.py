"""Topic modelling of customer complaints in low-rated reviews."""

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.reviews import IS_LOW_RATING
from tillhouse.functions import exprs
from tillhouse.functions.text import quote_text, word_sequence
from tillhouse.operators.joins import skew_join
from tillhouse.operators.running import running_total
from tillhouse.plans.silver import REVIEWS
from tillhouse.plans.star import DIM_PRODUCT
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize

FEATURES = 2**16
"""Maximum feature count. Rarer words beyond it are hashed onto existing features, not dropped."""
COMPLAINT_LIFT = 1.5
"""Minimum ratio of a complaint word's frequency in low-rated reviews to that in other reviews."""
TERMS_PER_TOPIC = 4
MINOR_TERM_SHARE = 0.25
"""Terms below this fraction of the top term's weight are omitted from a topic's description."""


def review_complaint_topics(
    spark: SparkSession, location: str, topics: int = 8
) -> DataFrame:
    """Return the recurring topics in low-rated reviews and their weight per product category."""
    warehouse = open_warehouse(spark, location)
    reviews = warehouse.clean(
        REVIEWS, "product_id", "datasource", "rating", "review_text"
    )
    categories = warehouse.gold(DIM_PRODUCT).selectExpr(
        "src_product_id AS product_id", "datasource", "category"
    )
    return complaint_topics(
        skew_join(reviews, categories, ["product_id", "datasource"]), topics
    )


def complaint_topics(reviews: DataFrame, topics: int) -> DataFrame:
    """Fit an LDA topic model to the complaints in `(category, rating, review_text)` rows.

    A review often lists unrelated problems, so each sentence is treated as a separate document.
    Returns one row per category and topic. `top_terms` describes the topic, `mentions` counts the
    sentences where it is dominant, and `weight` is its mean proportion, summing to 1 per category.
    Low-rated sentences with no complaint words are counted under a null topic.
    """
    sentences = materialize(_tokenize_sentences(reviews))
    vocabulary = materialize(_select_complaint_words(sentences))
    low_rated_sentences = materialize(
        _with_terms(sentences.filter("is_low"), vocabulary)
    )
    null_topic_counts = (
        low_rated_sentences.filter("size(terms) = 0")
        .groupBy(*exprs("category", topic="int(NULL)", top_terms="string(NULL)"))
        .agg(*exprs(mentions="count(*)", weight="double(NULL)"))
    )
    feature_ids = [str(index) for index in range(min(vocabulary.count(), FEATURES))]
    if not feature_ids:
        return null_topic_counts
    vectorizer = CountVectorizerModel.from_vocabulary(
        feature_ids, "terms", "features", binary=True
    )
    complaints = vectorizer.transform(low_rated_sentences.filter("size(terms) > 0"))
    model = LDA(
        k=topics,
        maxIter=12,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[0.5],
        optimizeDocConcentration=False,
        seed=1,
    ).fit(complaints)
    return (
        model.transform(complaints)
        .select("category", vector_to_array("topicDistribution").alias("shares"))
        .selectExpr("*", "array_position(shares, array_max(shares)) - 1 AS main")
        .selectExpr("category", "main", "posexplode(shares) AS (topic, share)")
        .groupBy("category", "topic")
        .agg(*exprs(mentions="count_if(topic = main)", weight="avg(share)"))
        .join(_describe_topics(model, vocabulary), "topic", "left")
        .select(null_topic_counts.columns)
        .union(null_topic_counts)
    )


def _tokenize_sentences(reviews: DataFrame) -> DataFrame:
    """Tokenize each review sentence into distinct words and negation bigrams such as "not good"."""
    negations = r"regexp_extract_all(lower(sentence), r'\b(?:no|not|never) \p{L}+', 0)"
    return reviews.selectExpr(
        "*", r"explode(split(review_text, r'[.!?\n]+')) AS sentence"
    ).selectExpr(
        "monotonically_increasing_id() AS sentence_id",
        "category",
        f"{IS_LOW_RATING} AS is_low",
        f"array_union({word_sequence('sentence')}, {negations}) AS words",
    )


def _select_complaint_words(sentences: DataFrame) -> DataFrame:
    """Select the recurring words that are overrepresented in low-rated reviews.

    Returns each `word` with its frequency rank (`place`) and feature ID (`term`).
    """
    num_low_rated, num_other = sentences.selectExpr(
        "count_if(is_low)", "count_if(NOT is_low)"
    ).first()
    stop_words = ", ".join(
        map(quote_text, StopWordsRemover.loadDefaultStopWords("english"))
    )
    words = materialize(
        sentences.selectExpr("is_low", "explode(words) AS word")
        .groupBy("word")
        .agg(*exprs(low="count_if(is_low)", other="count_if(NOT is_low)"))
        .filter(f"word NOT IN ({stop_words})")
        .filter(
            f"low > 1 AND low / {max(num_low_rated, 1)} >= {COMPLAINT_LIFT}D * other / {max(num_other, 1)}"
        )
        .selectExpr("word", "low", "true AS is_complaint")
    )
    ranked_words = running_total(words, ["is_complaint"], ["-low", "word"], "1")
    feature_id = f"if(place < {FEATURES}, place, pmod(hash(word), {FEATURES}))"
    return ranked_words.selectExpr(
        "word", "running_total - 1 AS place", f"string({feature_id}) AS term"
    )


def _with_terms(sentences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each non-empty sentence's `category` and complaint-word feature IDs (`terms`)."""
    tokens = sentences.selectExpr("sentence_id", "category", "explode(words) AS word")
    return (
        skew_join(tokens, vocabulary, ["word"], "left")
        .groupBy("sentence_id", "category")
        .agg(*exprs(terms="collect_list(term)"))
    )


def _describe_topics(model: LDAModel, vocabulary: DataFrame) -> DataFrame:
    """Return `top_terms` per `topic`: the most frequent word for each highest-weighted feature."""
    top_features = (
        model.describeTopics(TERMS_PER_TOPIC)
        .selectExpr("topic", "termWeights", "posexplode(termIndices) AS (rank, place)")
        .filter(f"termWeights[rank] >= {MINOR_TERM_SHARE} * termWeights[0]")
    )
    top_terms_expr = (
        "array_join(array_sort(collect_list(struct(rank, word))).word, ', ')"
    )
    return (
        top_features.join(vocabulary, "place")
        .groupBy("topic")
        .agg(*exprs(top_terms=top_terms_expr))
    )
