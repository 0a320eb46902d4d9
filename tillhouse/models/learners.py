"""Shared MLlib classifiers: logistic regression and naive Bayes."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, arrays_zip, lit

from tillhouse.functions.text import word_sequence
from tillhouse.storage.scratch import materialize

NUM_HASH_FEATURES = 2**16
MAX_LABELS = 512
"""Caps a text model at 256 MB. Every executor holds one weight per label and hashed term."""


def predict_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[str],
    label_col: str,
) -> DataFrame:
    """Fit a logistic regression on a boolean label and add its `probability` to `scoring_df`.

    `features` must be non-null numeric SQL expressions. Unless the training data contains both
    classes, every row gets the same Laplace-smoothed base rate.
    """
    feature_array = f"array({', '.join(f'double({feature})' for feature in features)})"
    examples = training_df.selectExpr(
        f"{feature_array} AS features", f"double({label_col}) AS label"
    )
    examples = materialize(examples)
    num_rows, num_positives = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_rows):
        return scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(
        examples.withColumn("features", array_to_vector("features"))
    )
    terms = [
        f"{w}D * double({f})" for w, f in zip(model.coefficients, features, strict=True)
    ]
    log_odds = " + ".join([f"{model.intercept}D", *terms])
    return scoring_df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS probability")


def classify_text(
    training_df: DataFrame, scoring_df: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    """Add class probabilities to `scoring_df` as `chances`, an array of `(chance, label)`.

    The array is empty if there are no training rows. The model is naive Bayes over unigrams and
    bigrams, fitted in one pass. Collecting the labels takes another pass, so `training_df` should
    be materialized.
    """
    examples = training_df.selectExpr(text_col, f"string({label_col}) AS name")
    labels = sorted(
        row.name for row in examples.select("name").distinct().take(MAX_LABELS + 1)
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(
            f"{label_col} has over {MAX_LABELS} values, too many for one model"
        )
    if len(labels) > 1:
        hashing_tf = HashingTF(
            inputCol="_terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        indexed_df = StringIndexerModel.from_labels(labels, "name", "label").transform(
            examples
        )
        model = NaiveBayes(smoothing=0.1).fit(
            hashing_tf.transform(_with_terms(indexed_df, text_col))
        )
        predictions = model.transform(
            hashing_tf.transform(_with_terms(scoring_df, text_col))
        )
        probabilities = vector_to_array("probability")
    else:
        predictions = scoring_df
        probabilities = array_repeat(lit(1.0), len(labels))
    label_names = lit(labels).cast("array<string>")
    label_probabilities = arrays_zip(
        probabilities.alias("chance"), label_names.alias("label")
    )
    return predictions.select(*scoring_df.columns, label_probabilities.alias("chances"))


def _with_terms(df: DataFrame, text_col: str) -> DataFrame:
    bigrams = "zip_with(_words, slice(_words, 2, size(_words)), (a, b) -> concat(a, ' ', nvl(b, '')))"
    tokenized_df = df.selectExpr("*", f"{word_sequence(text_col)} AS _words")
    return tokenized_df.selectExpr("*", f"concat(_words, {bigrams}) AS _terms")
