"""Review analytics: product ratings and verified purchases."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.operators.columns import add_composite_keys
from tillhouse.operators.joins import skew_join
from tillhouse.plans.silver import REVIEWS
from tillhouse.plans.star import DIM_PRODUCT
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize

IS_LOW_RATING = "rating <= 2"


def product_rating_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return the review count, average rating and latest review date for each product.

    Only clean reviews are counted. Products without reviews are included.
    """
    warehouse = open_warehouse(spark, location)
    ratings = (
        warehouse.clean(REVIEWS, "product_id", "datasource", "rating", "review_date")
        .groupBy(*exprs("product_id AS src_product_id", "datasource"))
        .agg(
            *exprs(
                reviews="count(*)",
                low_reviews=f"count_if({IS_LOW_RATING})",
                avg_rating="avg(rating)",
                last_review_date="max(review_date)",
            )
        )
    )
    return (
        warehouse.gold(DIM_PRODUCT)
        .join(ratings, ["src_product_id", "datasource"], "left")
        .selectExpr(
            "product_key",
            "product_name",
            "category",
            "coalesce(reviews, 0) AS reviews",
            "coalesce(low_reviews, 0) AS low_reviews",
            "avg_rating",
            "last_review_date",
        )
    )


def verified_purchase_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Flag clean reviews whose author bought the product on or before the review date.

    The result includes the latest such purchase date. Purchases are aggregated into a set of
    dates per customer and product, bounded in size by the number of calendar days. Each review
    therefore joins to at most one row, however often the customer bought the product.
    """
    warehouse = open_warehouse(spark, location)
    join_keys = ["customer_key", "product_key", "datasource"]
    composite_keys = {"customer_key": ["customer_id"], "product_key": ["product_id"]}
    reviews = add_composite_keys(warehouse.clean(REVIEWS), composite_keys)
    reviews = materialize(
        reviews.select("review_id", "rating", "review_date", *join_keys)
    )
    purchases = (
        skew_join(
            warehouse.sales(),
            reviews.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys)
        .agg(*exprs(days="collect_set(order_date)"))
    )
    return (
        skew_join(reviews, purchases, join_keys, "left")
        .selectExpr(
            "*", "array_max(filter(days, day -> day <= review_date)) AS purchase_date"
        )
        .selectExpr(
            "review_id",
            "rating",
            "purchase_date IS NOT NULL AS is_verified",
            "purchase_date",
            "datediff(review_date, purchase_date) AS days_since_purchase",
        )
    )
