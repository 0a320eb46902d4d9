"""Category hierarchies of arbitrary depth, which may contain orphans or cycles."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import exprs
from tillhouse.functions.money import total_or_zero
from tillhouse.functions.text import compose_key
from tillhouse.operators.graph import ancestor_chains
from tillhouse.plans.star import DIM_CATEGORY, DIM_PRODUCT
from tillhouse.plans.warehouse import open_warehouse


def category_hierarchy(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's root, depth and path, or flag its ancestry as orphaned or cyclic."""
    categories = open_warehouse(spark, location).gold(DIM_CATEGORY)
    return (
        _build_category_hierarchy(categories)
        .selectExpr("*", "if(chain_state = 'rooted', reverse(chain), NULL) AS from_top")
        .selectExpr(
            "node AS category_key",
            "chain_state",
            "from_top[0].node AS root_key",
            "array_size(from_top) - 1 AS depth",
            "array_join(from_top.label, ' > ') AS category_path",
        )
    )


def category_subtree_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's direct revenue and the revenue rolled up over its subtree.

    Products reference categories only by name, so the join uses trimmed, lowercased names. If
    several categories share a name, products are assigned to the one with the smallest key.
    """
    warehouse = open_warehouse(spark, location)
    categories = warehouse.gold(DIM_CATEGORY)
    category_lookup = categories.groupBy(
        *exprs("datasource", name="lower(trim(category_name))")
    ).agg(*exprs(node="min(category_key)"))
    direct_revenue = (
        warehouse.sales()
        .groupBy("product_key")
        .agg(*exprs(revenue="sum(line_total)"))
        .join(warehouse.gold(DIM_PRODUCT), "product_key")
        .groupBy(*exprs("datasource", name="lower(trim(sub_category))"))
        .agg(*exprs(revenue="sum(revenue)"))
        .join(category_lookup, ["datasource", "name"])
    )
    return (
        _build_category_hierarchy(categories)
        .join(direct_revenue, "node", "left")
        .selectExpr("revenue", "posexplode(chain) AS (steps, above)")
        .groupBy(*exprs(category_key="above.node", category_name="above.label"))
        .agg(
            *exprs(
                own_revenue=total_or_zero("sum(if(steps = 0, revenue, NULL))"),
                subtree_revenue=total_or_zero("sum(revenue)"),
            )
        )
    )


def _build_category_hierarchy(categories: DataFrame) -> DataFrame:
    parent_key_expr = f"if(parent_category IS NULL, NULL, {compose_key('parent_category', 'datasource')})"
    nodes = categories.selectExpr("category_key", parent_key_expr, "category_name")
    return ancestor_chains(nodes.toDF("node", "parent", "label"))
