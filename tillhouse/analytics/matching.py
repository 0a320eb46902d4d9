"""Product matching across the two stores' catalogues."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import distinct_words
from tillhouse.operators.similarity import best_jaccard_matches
from tillhouse.plans.star import DIM_PRODUCT
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.sources.schemas import STORE_A, STORE_B


def cross_store_product_matches(
    spark: SparkSession, location: str, min_similarity: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Return each store B product's best name match in store A, if it meets `min_similarity`.

    Uses the Jaccard similarity of the names' word sets, ignoring case and word order.
    """
    products = open_warehouse(spark, location).gold(DIM_PRODUCT)
    products_b, products_a = (
        products.filter(f"datasource = '{store}'").selectExpr(
            "product_key AS id", f"{distinct_words('product_name')} AS words"
        )
        for store in (STORE_B, STORE_A)
    )
    matches = best_jaccard_matches(products_b, products_a, min_similarity)
    return matches.toDF("product_key_b", "product_key_a", "similarity")
