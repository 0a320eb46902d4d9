"""Top-N product recommendations based on popularity and category affinity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.dates import date_literal
from tillhouse.operators.joins import split_by_bloom_filter, skew_join
from tillhouse.operators.running import running_total
from tillhouse.parallel import parallel_map
from tillhouse.plans.star import DIM_CUSTOMER, DIM_PRODUCT
from tillhouse.plans.warehouse import open_warehouse
from tillhouse.storage.frames import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

PRIOR_PURCHASES = 3
"""Prior weight, in purchases, for smoothing customer preferences towards store-wide popularity."""
RANK_BLOCK_SIZE = 16
"""Positions per block of a popularity ranking. A bitmask per block marks the purchased products."""
NUM_TOP_BLOCKS = 8
"""Number of leading blocks per ranking that suffices for all but high-volume customers."""

_RANK_BIT = f"shiftleft(1, int(place % {RANK_BLOCK_SIZE}))"


def product_recommendations(
    spark: SparkSession, location: str, cutoff: date = date(2025, 10, 1), top: int = 10
) -> DataFrame:
    """Recommend the top unpurchased products to each customer with a purchase before the cutoff."""
    warehouse = open_warehouse(spark, location)
    products = warehouse.gold(DIM_PRODUCT).select(
        "product_key", "datasource", "category"
    )
    sales = warehouse.sales().filter(f"order_date < {date_literal(cutoff)}")
    purchases = skew_join(
        sales.select("customer_key", "product_key").distinct(),
        warehouse.gold(DIM_CUSTOMER).select("customer_key"),
        ["customer_key"],
    )
    return recommend(*parallel_map(spark, materialize, (purchases, products)), top)


def recommend(purchases: DataFrame, products: DataFrame, top: int) -> DataFrame:
    """Return the `top` highest-scoring unpurchased products for each customer.

    `purchases` holds distinct `(customer_key, product_key)` rows, and `products` holds
    `(product_key, datasource, category)` rows.

    Each product appears in two popularity rankings (`shelf`) within its store: one for its category
    and one store-wide. The model assumes a customer picks a ranking, then a product in proportion
    to its share of that ranking's buyers. A category ranking is weighted by the customer's purchase
    count in it, and the store-wide ranking by `PRIOR_PURCHASES`. A product's score is proportional
    to the resulting probability.

    Within one category, and across all categories the customer has not purchased from, the score
    increases with popularity. Candidates can therefore be pruned to a ranking's first `top`
    positions, plus one per purchase from it, with exactly the same result as scoring all products.

    Most customers need the same top blocks, so a shuffle join on block would skew the scoring onto
    a few tasks. These blocks are materialized separately, small enough to broadcast, and the work
    is partitioned by customer.
    """
    rankings = materialize(_rank_products(purchases, products))
    purchase_counts = purchases.groupBy("customer_key").count()
    high_volume_customers = materialize(
        purchase_counts.filter(f"count + {top} > {NUM_TOP_BLOCKS * RANK_BLOCK_SIZE}")
    )
    high_volume_purchases, regular_purchases = split_by_bloom_filter(
        purchases, high_volume_customers, ["customer_key"]
    )
    top_blocks = materialize(
        _build_rank_blocks(rankings.filter(f"row < {NUM_TOP_BLOCKS}"))
    )
    all_blocks = _build_rank_blocks(rankings).hint("merge")
    recommendations = _select_top_recommendations(
        _get_top_candidate_blocks(regular_purchases, rankings, top), top_blocks, top
    )
    return recommendations.union(
        _select_top_recommendations(
            _get_candidate_blocks(high_volume_purchases, rankings, top), all_blocks, top
        )
    )


def _build_rank_blocks(rankings: DataFrame) -> DataFrame:
    agg_exprs = exprs(
        offers="collect_list(struct(place, product_key, store_share, category_share))"
    )
    return rankings.groupBy("shelf", "row").agg(*agg_exprs)


def _select_top_recommendations(
    candidate_blocks: DataFrame, rank_blocks: DataFrame, top: int
) -> DataFrame:
    """Score the unpurchased products in each customer's candidate blocks and keep the best `top`."""
    candidates = (
        skew_join(candidate_blocks, rank_blocks, ["shelf", "row"])
        .selectExpr("customer_key", "visits", "bought", "inline(offers)")
        .filter(
            f"place < visits + {top} AND bit_get(bought, int(place % {RANK_BLOCK_SIZE})) = 0"
        )
        .selectExpr(
            "customer_key",
            "product_key",
            f"{PRIOR_PURCHASES} * store_share + visits * category_share AS score",
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, product_key)"
    )
    # A product can come from both of its rankings, so keep twice as many rows until deduplication.
    return (
        candidates.selectExpr("*", f"{rank_expr} AS list_rank")
        .filter(f"list_rank <= {2 * top}")
        .groupBy("customer_key", "product_key")
        .agg(*exprs(score="max(score)"))
        .selectExpr("customer_key", f"{rank_expr} AS list_rank", "product_key")
        .filter(f"list_rank <= {top}")
    )


def _rank_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute zero-based popularity ranks (`place`) and buyer shares, per store and per category."""
    buyer_counts = purchases.groupBy("product_key").count()
    ranking_entries = products.join(buyer_counts, "product_key", "left").selectExpr(
        "product_key",
        "datasource",
        "coalesce(count, 0) AS buyers",
        "explode(array(datasource, concat(datasource, '/', category))) AS shelf",
    )
    ranked_products = running_total(
        ranking_entries, ["shelf"], ["-buyers", "product_key"], "1"
    )
    totals = ranked_products.groupBy("shelf").agg(
        *exprs(shelf_buyers="greatest(sum(buyers), 1)")
    )
    share_expr = "buyers / shelf_buyers"
    return skew_join(ranked_products, totals, ["shelf"]).selectExpr(
        "shelf",
        "product_key",
        "running_total - 1 AS place",
        f"(running_total - 1) DIV {RANK_BLOCK_SIZE} AS row",
        f"min({share_expr}) OVER (PARTITION BY product_key) AS store_share",
        f"if(shelf = datasource, 0, {share_expr}) AS category_share",
    )


def _get_candidate_blocks(
    purchases: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return each customer's candidate rank blocks, with a `bought` bitmask of their purchases."""
    ranked_purchases = skew_join(purchases, rankings, ["product_key"])
    group_keys = ["customer_key", "shelf"]
    masks = ranked_purchases.groupBy(*group_keys, "row").agg(
        *exprs(bought=f"bit_or({_RANK_BIT})")
    )
    return (
        ranked_purchases.groupBy(*group_keys)
        .agg(*exprs(visits="count(*)"))
        .selectExpr(
            "*",
            f"explode(sequence(0, (visits + {top - 1}) DIV {RANK_BLOCK_SIZE})) AS row",
        )
        .join(masks, [*group_keys, "row"], "left")
        .fillna({"bought": 0})
    )


def _get_top_candidate_blocks(
    purchases: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Variant of `_get_candidate_blocks` for customers who need only the top blocks.

    The result is partitioned by customer.
    """
    ranked_purchases = skew_join(purchases, rankings, ["product_key"])
    mask_exprs = ", ".join(
        f"bit_or(if(row = {block}, {_RANK_BIT}, 0))" for block in range(NUM_TOP_BLOCKS)
    )
    candidate_masks = (
        f"slice(masks, 1, int((visits + {top - 1}) DIV {RANK_BLOCK_SIZE}) + 1)"
    )
    # An explicit partition count stops AQE from coalescing partitions that fan out downstream.
    return (
        ranked_purchases.repartition(
            get_shuffle_partitions(ranked_purchases), "customer_key"
        )
        .groupBy("customer_key", "shelf")
        .agg(*exprs(visits="count(*)", masks=f"array({mask_exprs})"))
        .selectExpr(
            "customer_key",
            "shelf",
            "visits",
            f"posexplode({candidate_masks}) AS (row, bought)",
        )
        .selectExpr("* EXCEPT (row)", "bigint(row) AS row")
    )
