"""Market basket analysis. A basket is the set of distinct products in an order."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.joins import skew_join
from tillhouse.parallel import run_parallel
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.scratch import materialize


def basket_pairs(spark: SparkSession, location: str, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets.

    `confidence` is the fraction of the first product's baskets that also contain the second. `lift`
    is the ratio of observed to expected co-occurrence, assuming independence within the store.
    """
    baskets = _load_order_baskets(spark, location)
    basket_counts = baskets.baskets.groupBy("store").agg(
        *exprs(store_baskets="count(*)")
    )
    return skew_join(
        baskets.frequent_pairs(min_orders), basket_counts, ["store"]
    ).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "together AS pair_orders",
        "baskets_a AS orders_a",
        "baskets_b AS orders_b",
        "together / baskets_a AS confidence",
        "double(together) * store_baskets / (double(baskets_a) * baskets_b) AS lift",
    )


def product_copurchase_rank(
    spark: SparkSession, location: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank centrality in its store's co-purchase graph."""
    baskets = _load_order_baskets(spark, location)
    scores, neighbour_counts = run_parallel(
        spark,
        lambda: baskets.page_rank(iterations, damping),
        lambda: materialize(baskets.neighbour_counts()),
    )
    return scores.join(neighbour_counts, "item").selectExpr(
        "item AS product_key", "store AS datasource", "neighbours", "score"
    )


def _load_order_baskets(spark: SparkSession, location: str) -> Baskets:
    sales = (
        open_warehouse(spark, location)
        .sales()
        .select("datasource", "order_key", "product_key")
    )
    return Baskets(sales.toDF("store", "basket", "item"))
