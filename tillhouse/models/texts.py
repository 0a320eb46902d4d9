"""Text classifiers for reviews and product names."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import date_literal
from tillhouse.functions.text import is_filled
from tillhouse.models.learners import classify_text
from tillhouse.plans.silver import PRODUCTS, REVIEWS
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize


def review_rating_model(
    spark: SparkSession, location: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the rating of each review on or after the cutoff, using only its text.

    The prediction is the expected rating. A large gap from the actual rating suggests that the
    rating is inconsistent with the text.
    """
    reviews = materialize(
        open_warehouse(spark, location)
        .clean(REVIEWS, "review_id", "rating", "review_text", "review_date")
        .filter(is_filled("review_text"))
    )
    is_training = f"review_date < {date_literal(cutoff)}"
    predictions = classify_text(
        reviews.filter(is_training),
        reviews.filter(f"NOT {is_training}"),
        "review_text",
        "rating",
    )
    # Sum deviations from the scale's midpoint so an untrained model defaults to the midpoint.
    expected_rating = (
        "aggregate(chances, 3D, (mean, c) -> mean + c.chance * (int(c.label) - 3))"
    )
    return predictions.selectExpr(
        "review_id",
        "rating",
        f"least(5D, greatest(1D, {expected_rating})) AS predicted_rating",
    )


def product_category_model(
    spark: SparkSession, location: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict categories from names for uncategorized products and those created since `cutoff`."""
    products = materialize(
        open_warehouse(spark, location).clean(
            PRODUCTS, "product_key", "product_name", "category", "src_created_date"
        )
    )
    is_training = f"(category <> '' AND src_created_date < {date_literal(cutoff)})"
    predictions = classify_text(
        products.filter(is_training),
        products.filter(f"NOT {is_training}"),
        "product_name",
        "category",
    )
    return predictions.selectExpr(
        "product_key", "category", "array_max(chances).label AS predicted_category"
    )
