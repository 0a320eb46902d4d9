"""Connected components and ancestor chains, computed in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.operators.joins import skew_join
from tillhouse.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges `(node, other)`.

    Returns `node`, `component` (its minimum node) and `component_size` for every node with an edge
    to another node. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration
    merges every node into the neighbour with the minimum hash, which shrinks any graph by a
    constant factor on average. No component is ever collected into a single task.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    for seed in count():
        contractions.append(_min_hash_neighbours(edges, seed))
        edges = _deduplicate_edges(_relabel_edges(edges, contractions[-1]))
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        labels = skew_join(contraction, final_labels, ["label"], "left")
        labels = labels.selectExpr("node", "coalesce(final, label) AS label")
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        *exprs(component="min(node)", component_size="count(*)")
    )
    return skew_join(labels, components, ["label"]).drop("label")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's `label` to the node with the minimum hash among itself and its neighbours."""
    node, other = (
        f"struct(xxhash64({n}, {seed}) AS rank, {n} AS id)" for n in ("node", "other")
    )
    return materialize(
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node")
        .agg(*exprs(label=f"min(least({node}, {other})).id"))
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    half_relabelled = skew_join(edges, labels, ["node"]).selectExpr(
        "other AS node", "label AS other"
    )
    return skew_join(half_relabelled, labels, ["node"]).selectExpr(
        "label AS node", "other"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize(canonical.filter("node <> other").distinct())


def ancestor_chains(nodes: DataFrame) -> DataFrame:
    """Resolve the ancestors of `(node, parent, label)` rows to any depth. Nodes must be unique.

    Returns `node`, `chain` and `chain_state`. The chain lists the `(node, label)` of the node and
    each ancestor once, from the bottom up. The state is 'rooted' if the chain ends at a null
    parent, 'orphan' if it ends at a parent missing from `nodes`, and 'cycle' otherwise. Uses
    pointer jumping: each iteration appends the next ancestor's chain, doubling the depth covered.
    """
    chains = nodes.selectExpr(
        "node",
        "array(struct(node, label)) AS chain",
        "parent",
        "if(parent IS NULL, 'rooted', NULL) AS chain_state",
    )
    while True:
        parent_chains = chains.toDF(
            "parent", "upper_chain", "upper_parent", "upper_state"
        )
        chains = materialize(
            skew_join(
                chains, parent_chains, ["parent"], "left", "chain_state IS NULL"
            ).selectExpr(
                "node",
                "coalesce(array_union(chain, upper_chain), chain) AS chain",
                "upper_parent AS parent",
                """CASE WHEN chain_state IS NOT NULL THEN chain_state
                        WHEN upper_chain IS NULL THEN 'orphan'
                        WHEN arrays_overlap(chain.node, upper_chain.node) THEN 'cycle'
                        ELSE upper_state END AS chain_state""",
            )
        )
        if chains.filter("chain_state IS NULL").isEmpty():
            return chains.drop("parent")
