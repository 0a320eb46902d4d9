"""A word-level suffix tree, partitioned by variable-length prefix into subtrees that fit in a task.

Uses the vertical partitioning of Mansour, Allam, Skiadopoulos and Kalnis (2011): a prefix with too
many suffixes is extended until its partitions are small enough. The nodes above the subtrees (the
trunk) are computed by ordinary aggregation, so no task ever holds all suffixes of a common passage.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.llm.frames import get_shuffle_partitions, staged
from tillhouse.operators.joins import skew_join

SUBTREE_BYTES = 16 << 20
"""Approximate memory limit for the suffixes under one prefix."""

SUFFIX_ID = "unhex(md5(suffix))"
_ESTIMATED_BYTES = "sum(octet_length(suffix) + 300)"
_MIN_SUBTREE_BYTES = 128 << 10
_ANCESTORS_TYPE = "array<struct<depth: int, first_id: bigint>>"
_REPEATS_SCHEMA = "passage string, n_words int, occurrences bigint, first_id bigint"


class SuffixTree:
    """A suffix tree over `(suffix, doc_id, before)` rows, for depths of at least `min_depth` words.

    A suffix is a sequence of words joined by single spaces. `before` identifies the preceding word,
    and is 0 at the start of a text. Identical suffixes share a leaf.
    """

    def __init__(
        self, suffixes: DataFrame, min_depth: int, subtree_bytes: int = SUBTREE_BYTES
    ) -> None:
        self.min_depth = min_depth
        occurrences = suffixes.selectExpr(
            "suffix", "doc_id AS first_id", "1 AS occurrences", "before"
        )
        leaves = staged(occurrences.groupBy("suffix").agg(*_node_aggregates()))
        total_bytes = leaves.selectExpr(_ESTIMATED_BYTES).first()[0] or 0
        bytes_per_partition = max(
            total_bytes // get_shuffle_partitions(leaves), _MIN_SUBTREE_BYTES
        )
        max_bytes = min(subtree_bytes, bytes_per_partition)
        partitioned, self._trunk = _partition_by_prefix(leaves, max_bytes)
        num_buckets = 2 * total_bytes // max_bytes + 1
        self._placed = partitioned.selectExpr(
            "* EXCEPT (prefix)", f"pmod(xxhash64(prefix), {num_buckets}) AS subtrees"
        )

    def ancestors(self) -> DataFrame:
        """Return each `suffix_id` with its leaf's `ancestors` that are at least `min_depth` deep.

        Each ancestor has a `depth` and a `first_id`, the lowest `doc_id` sharing that many words
        with the suffix. Nodes with the same `first_id` as a deeper node may be omitted.
        """
        min_depth = self.min_depth
        path_type = pa.list_(pa.struct({"depth": pa.int32(), "first_id": pa.int64()}))

        def collect_ancestors(group: pa.Table) -> pa.Table:
            leaves = _build_nodes(group)[: len(group)]
            paths = pa.array(
                [leaf.earlier_documents(min_depth) for leaf in leaves], path_type
            )
            return group.select(["suffix_id", "trunk"]).append_column("path", paths)

        return (
            self._placed.selectExpr("*", f"{SUFFIX_ID} AS suffix_id")
            .groupBy("subtrees")
            .applyInArrow(
                collect_ancestors,
                f"suffix_id binary, trunk {_ANCESTORS_TYPE}, path {_ANCESTORS_TYPE}",
            )
            .selectExpr(
                "suffix_id",
                f"concat(path, filter(trunk, node -> node.depth >= {min_depth})) AS ancestors",
            )
        )

    def maximal_repeats(self) -> DataFrame:
        """Return repeats of at least `min_depth` words that do not always follow the same word.

        The output columns are `passage`, `n_words`, `occurrences` and `first_id`.
        """
        min_depth = self.min_depth
        field_types = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
        repeat_type = pa.struct(
            zip(
                ["passage", "n_words", "occurrences", "first_id"],
                field_types,
                strict=True,
            )
        )

        def find_repeats(group: pa.Table) -> pa.Table:
            repeats = [
                (node.passage(), node.depth, node.occurrences, node.first_id)
                for node in _build_nodes(group)
                if node.depth >= max(min_depth, node.cut)
                if node.occurrences > 1 and not node.before
            ]
            return pa.Table.from_struct_array(pa.array(repeats, repeat_type))

        trunk_repeats = self._trunk.filter(
            f"depth >= {min_depth} AND before = 0"
        ).selectExpr(
            "substring_index(low, ' ', depth) AS passage",
            "depth",
            "occurrences",
            "first_id",
        )
        return (
            self._placed.groupBy("subtrees")
            .applyInArrow(find_repeats, _REPEATS_SCHEMA)
            .union(trunk_repeats)
        )


def _node_aggregates() -> list:
    return exprs(
        first_id="min(first_id)",
        occurrences="sum(occurrences)",
        before="if(min(before) = max(before), min(before), 0)",
    )


def _partition_by_prefix(
    leaves: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each leaf a `prefix` of `cut` words and its `trunk` ancestors; also return the trunk.

    An oversized partition is split by extending its prefix one word past the next branching point.
    """
    word_matches = "zip_with(split(low, ' '), split(high, ' '), (a, b) -> a <=> b)"
    prefix_stats = exprs(
        weight=_ESTIMATED_BYTES, low="min(suffix || ' ')", high="max(suffix || ' ')"
    )
    pending = leaves.selectExpr(
        "*", "1 AS cut", f"cast(array() AS {_ANCESTORS_TYPE}) AS trunk"
    )
    partitioned, trunk = [], []
    while True:
        pending = pending.selectExpr("*", "substring_index(suffix, ' ', cut) AS prefix")
        oversized = staged(
            pending.groupBy("prefix")
            .agg(*_node_aggregates(), *prefix_stats)
            .filter(f"weight > {max_bytes} AND low <> high")
            .selectExpr("*", f"int(array_position({word_matches}, false) - 1) AS depth")
        )
        trunk.append(oversized)
        if oversized.isEmpty():
            return reduce(DataFrame.union, partitioned, pending), reduce(
                DataFrame.union, trunk
            )
        nodes = oversized.selectExpr("prefix", "struct(depth, first_id) AS node")
        partitioned.append(skew_join(pending, nodes, ["prefix"], "left_anti"))
        pending = staged(
            skew_join(pending, nodes, ["prefix"]).selectExpr(
                *leaves.columns,
                "node.depth + 1 AS cut",
                "array_prepend(trunk, node) AS trunk",
            )
        )


@dataclass
class _Node:
    """A node for the first `depth` words of `suffix`, with aggregates of the suffixes below it."""

    suffix: bytes
    cut: int
    first_id: int
    occurrences: int
    before: int
    depth: int
    parent: "_Node | None" = None

    def adopt(self, child: "_Node") -> None:
        child.parent = self
        self.first_id = min(self.first_id, child.first_id)
        self.occurrences += child.occurrences
        if self.before != child.before:
            self.before = 0

    def passage(self) -> str:
        return b" ".join(self.suffix.split(b" ", self.depth)[: self.depth]).decode()

    def earlier_documents(self, min_depth: int) -> list[tuple[int, int]]:
        ancestors, node = [], self
        while node.depth >= min_depth:
            if not ancestors or node.first_id < ancestors[-1][1]:
                ancestors.append((node.depth, node.first_id))
            node = node.parent
        return ancestors


def _build_nodes(group: pa.Table) -> list[_Node]:
    """Build a group's subtrees by sorting its leaves. Leaves are returned first, in row order."""
    suffixes = [
        suffix + b" " for suffix in group["suffix"].cast(pa.large_binary()).to_numpy()
    ]
    column_names = ("cut", "first_id", "occurrences", "before")
    columns = [group[name].to_numpy().tolist() for name in column_names]
    nodes = [
        _Node(*row, row[0].count(b" ")) for row in zip(suffixes, *columns, strict=True)
    ]
    root = _Node(b"", 0, 0, 0, 0, 0)
    stack = [root]
    for leaf in [*sorted(nodes, key=lambda node: node.suffix), root]:
        lcp_length = _count_common_prefix_words(stack[-1].suffix, leaf.suffix)
        while stack[-1].depth > lcp_length:
            child = stack.pop()
            if stack[-1].depth < lcp_length:
                stack.append(
                    _Node(
                        child.suffix,
                        child.cut,
                        child.first_id,
                        0,
                        child.before,
                        lcp_length,
                    )
                )
                nodes.append(stack[-1])
            stack[-1].adopt(child)
        stack.append(leaf)
    return nodes


def _count_common_prefix_words(left: bytes, right: bytes) -> int:
    """Count the words in the longest common prefix (LCP). Every word must end with a space."""
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return left.count(b" ", 0, size - (diff_bits.bit_length() + 7) // 8)
