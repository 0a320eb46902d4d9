"""Market basket analysis of item co-occurrence."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.operators.joins import skew_join
from tillhouse.parallel import run_parallel
from tillhouse.storage.frames import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

BLOCK_SIZE = 256
"""Baskets with more items than this count as large and are never collected into a single task."""
PIECE_SIZE = 4_096
"""Approximate number of links per salt bucket when spreading a frequent item across tasks."""


class Baskets:
    """Co-occurrence analyses over `(store, basket, item)` rows.

    Input rows are deduplicated. Baskets and items are assigned numeric IDs, so downstream joins
    and shuffles move two integers per row instead of two strings.
    """

    def __init__(self, rows: DataFrame, block_size: int = BLOCK_SIZE) -> None:
        self.block_size = block_size
        self._is_large = f"basket_size > {block_size}"
        basket_items = materialize(rows.select("store", "basket", "item").distinct())
        self.baskets, self.items = run_parallel(
            rows.sparkSession,
            lambda: _assign_ids(basket_items, "basket", count="basket_size"),
            lambda: _assign_ids(basket_items, "item", count="baskets"),
        )
        multi_item_baskets = skew_join(
            basket_items,
            self.baskets.filter("basket_size > 1").drop("store"),
            ["basket"],
        )
        links = skew_join(
            multi_item_baskets, self.items.select("item", "item_id"), ["item"]
        )
        self.links = materialize(links.select("basket_id", "item_id", "basket_size"))

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Find the item pairs that co-occur in at least `min_baskets` baskets.

        Returns `store`, `item_a` < `item_b`, `together`, `baskets_a` and `baskets_b`.

        Two properties allow lossless candidate pruning. Each item must meet the minimum support on
        its own, and a pair's smallest shared basket cannot be among either item's `min_baskets - 1`
        largest. Those baskets, if large, are therefore skipped when generating the item's pairs and
        only add to the counts of pairs found elsewhere.
        """
        frequent_items = self.items.filter(f"baskets >= {min_baskets}")
        links = skew_join(
            self.links, frequent_items.select("item_id"), ["item_id"], "left_semi"
        )
        large_links = links.filter(self._is_large)
        rank_expr = "row_number() OVER (PARTITION BY item_id ORDER BY basket_size DESC, basket_id)"
        ranked_links = large_links.selectExpr(
            "item_id", "basket_id", f"{rank_expr} AS place"
        )
        skipped_links = materialize(ranked_links.filter(f"place < {min_baskets}"))
        candidate_links = skew_join(
            links, skipped_links, ["item_id", "basket_id"], "left_anti"
        )
        pairs = self._pairs(candidate_links)
        if not skipped_links.isEmpty():
            pairs = _add_skipped_basket_counts(
                materialize(pairs), skipped_links, large_links
            )
        pairs = pairs.filter(f"together >= {min_baskets}")
        item_details = frequent_items.selectExpr(
            "item_id", "struct(item, baskets, store)"
        )
        for side in ("one", "another"):
            pairs = skew_join(pairs, item_details.toDF(side, f"{side}_item"), [side])
        ordered_items = (
            "least(one_item, another_item) AS a",
            "greatest(one_item, another_item) AS b",
        )
        return pairs.selectExpr("together", *ordered_items).selectExpr(
            "a.store",
            "a.item AS item_a",
            "b.item AS item_b",
            "together",
            "a.baskets AS baskets_a",
            "b.baskets AS baskets_b",
        )

    def neighbour_counts(self) -> DataFrame:
        """Count the distinct co-occurring items (`neighbours`) of each `item` that has any.

        Items in the same set of large baskets have the same neighbours in those baskets. They are
        grouped, and large-basket pairs are generated for one representative (`leader`) per group.
        """
        large_links = self.links.filter(self._is_large)
        basket_set_hash = (
            "struct(bit_xor(xxhash64(basket_id, 1)), bit_xor(xxhash64(basket_id, 2)))"
        )
        members = large_links.groupBy("item_id").agg(*exprs(baskets=basket_set_hash))
        groups = members.groupBy("baskets").agg(
            *exprs(leader="min(item_id)", size="count(*)")
        )
        members = materialize(skew_join(members, groups, ["baskets"]).drop("baskets"))
        representatives = members.filter("item_id = leader")
        group_edges = materialize(
            self._pairs(
                skew_join(large_links, representatives, ["item_id"], "left_semi")
            )
            .selectExpr(
                "stack(2, one, another, another, one) AS (one_leader, another_leader)"
            )
            .union(representatives.select("leader", "item_id"))
        )
        group_sizes = representatives.selectExpr("leader AS another_leader", "size")
        group_neighbour_counts = (
            skew_join(group_edges, group_sizes, ["another_leader"])
            .groupBy(*exprs(leader="one_leader"))
            .agg(*exprs(neighbours="sum(size) - 1"))
        )

        pairs = self._pairs(self.links.filter(f"NOT {self._is_large}"))
        for side in ("one", "another"):
            pairs = skew_join(
                pairs, members.drop("size").toDF(side, f"{side}_leader"), [side], "left"
            )
        # An item that is not in any large basket represents itself and has no group edges.
        representative_exprs = (
            f"coalesce({side}_leader, {side}) AS {side}_leader"
            for side in ("one", "another")
        )
        pairs = pairs.selectExpr("one", "another", *representative_exprs)
        return (
            skew_join(pairs, group_edges, group_edges.columns, "left_anti")
            .selectExpr("explode(array(one, another)) AS item_id", "1L AS neighbours")
            .union(
                skew_join(members, group_neighbour_counts, ["leader"]).select(
                    "item_id", "neighbours"
                )
            )
            .groupBy("item_id")
            .agg(*exprs(neighbours="sum(neighbours)"))
            .join(self.items, "item_id")
            .select("item", "neighbours")
        )

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Compute PageRank per store, weighting item edges by their number of shared baskets.

        Returns `store`, `item` and `score` for items that share a basket. No pairs are generated:
        contributions are summed per basket, and each item receives its baskets' totals minus its
        own contributions. Each iteration is thus linear in the row count, regardless of basket size.

        The links are partitioned once by item and once by basket and cached, so only the aggregates
        are shuffled. Large-basket links are rejoined in each iteration so they can be split across
        tasks.
        """
        items = (
            self.links.groupBy("item_id")
            .agg(*exprs(pools="count(*)", weight="sum(basket_size - 1)"))
            .join(self.items.drop("baskets"), "item_id")
        )
        initial_scores = items.groupBy("store").agg(*exprs(start="1 / count(*)"))
        scores = materialize(
            skew_join(items, initial_scores, ["store"]).selectExpr(
                "*", "start AS score"
            )
        )
        score_expr = f"(1 - {damping}D) * start + {damping}D * (received - pools * score / weight)"
        num_salts = f"(pools DIV {PIECE_SIZE} + 1)"
        salted_links = skew_join(self.links, scores, ["item_id"], "left").selectExpr(
            "item_id", "basket_id", f"pmod(hash(basket_id), {num_salts}) AS piece"
        )
        large_links = self.links.filter(self._is_large).drop("basket_size")
        small_links = self.links.filter(f"NOT {self._is_large}").drop("basket_size")
        explode_salts_expr = f"explode(sequence(0, {num_salts} - 1)) AS piece"
        with _cache_by_keys(
            salted_links, "item_id", "piece"
        ) as salted_links, _cache_by_keys(small_links, "basket_id") as small_links:
            for _ in range(iterations):
                item_contributions = scores.selectExpr(
                    "item_id", "score / weight AS part", explode_salts_expr
                )
                link_contributions = salted_links.join(
                    item_contributions.hint("merge"), ["item_id", "piece"], "left"
                )
                basket_totals = (
                    link_contributions.groupBy("basket_id")
                    .agg(*exprs(pool="sum(part)"))
                    .hint("merge")
                )
                scores = materialize(
                    small_links.join(basket_totals, "basket_id", "left")
                    .unionByName(
                        skew_join(large_links, basket_totals, ["basket_id"], "left")
                    )
                    .groupBy("item_id")
                    .agg(*exprs(received="sum(pool)"))
                    .join(scores, "item_id")
                    .selectExpr("* EXCEPT (score, received)", f"{score_expr} AS score")
                )
        return scores.select("store", "item", "score")

    def _pairs(self, links: DataFrame) -> DataFrame:
        """Return item ID pairs (`one` < `another`) with their co-occurrence count (`together`).

        Large baskets are split into blocks, and each pair of blocks forms a separate group. This
        distributes a basket's work across the cluster and limits each group to about two blocks.
        """
        agg_exprs = exprs(blocks=f"int(ceil(count(*) / {self.block_size}))")
        block_counts = links.filter(self._is_large).groupBy("basket_id").agg(*agg_exprs)
        return (
            skew_join(links.filter(self._is_large), block_counts, ["basket_id"])
            .unionByName(
                links.filter(f"NOT {self._is_large}").selectExpr("*", "1 AS blocks")
            )
            .selectExpr(
                "basket_id",
                "item_id",
                "pmod(hash(item_id), blocks) AS block",
                "explode(sequence(0, blocks - 1)) AS other",
            )
            .groupBy(
                *exprs(
                    "basket_id",
                    low="least(block, other)",
                    high="greatest(block, other)",
                )
            )
            .agg(
                *exprs(
                    low_items="collect_list(if(block <= other, item_id, NULL))",
                    high_items="collect_list(if(block >= other, item_id, NULL))",
                )
            )
            .selectExpr(
                "low = high AS is_same_block", "high_items", "explode(low_items) AS x"
            )
            .selectExpr("is_same_block", "x", "explode(high_items) AS y")
            .filter("x < y OR NOT is_same_block")
            .groupBy(*exprs(one="least(x, y)", another="greatest(x, y)"))
            .agg(*exprs(together="count(*)"))
        )


@contextmanager
def _cache_by_keys(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache `rows` partitioned and sorted by `keys`, so joins on them skip that shuffle and sort."""
    cached_df = (
        rows.repartition(get_shuffle_partitions(rows), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def _add_skipped_basket_counts(
    pairs: DataFrame, skipped_links: DataFrame, links: DataFrame
) -> DataFrame:
    """Increment `together` for each shared basket where pair generation skipped either item."""
    skipped_baskets = skipped_links.groupBy("item_id").agg(
        *exprs("collect_list(basket_id)")
    )
    shared_baskets = pairs
    for side in ("one", "another"):
        shared_baskets = skew_join(
            shared_baskets, skipped_baskets.toDF(side, f"{side}_skipped"), [side]
        )
    explode_skipped_expr = (
        "explode(array_union(one_skipped, another_skipped)) AS basket_id"
    )
    shared_baskets = shared_baskets.selectExpr(
        "one", "another", "1L AS together", explode_skipped_expr
    )
    for side in ("one", "another"):
        item_baskets = links.selectExpr(f"item_id AS {side}", "basket_id")
        shared_baskets = skew_join(
            shared_baskets, item_baskets, item_baskets.columns, "left_semi"
        )
    combined_counts = pairs.union(shared_baskets.drop("basket_id"))
    return combined_counts.groupBy("one", "another").agg(
        *exprs(together="sum(together)")
    )


def _assign_ids(basket_items: DataFrame, column: str, count: str) -> DataFrame:
    """Return each value of `column` with its row count and an ID, materialized for stable IDs."""
    value_counts = basket_items.groupBy("store", column).agg(
        *exprs(f"count(*) AS {count}")
    )
    return materialize(
        value_counts.selectExpr("*", f"monotonically_increasing_id() AS {column}_id")
    )
