"""An exact Jaccard self-join over word shingles, using prefix filtering (Xiao et al., 2008).

1. Count shingle frequencies across the corpus and sort each document's shingles rarest first.
2. Deduplicate documents with identical shingle sets, keeping one representative.
3. Join sets on their prefix shingles, since two sets can reach the threshold only if their prefixes
   intersect. Each shingle has a leader among the sets containing it, and shingles with the same
   leader form a cell. A set is shuffled once to each of its few cells, not per shingle or per pair.
4. Split cells into tiles of bounded size and apply the length, positional and suffix filters to
   each tile. A pair is verified only in the cell of its first common prefix shingle.

Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle width
produces a single shingle of all its words. Null or blank texts have no shingles and never match.
Rows with a null `doc_id` never match either, and rows that share a `doc_id` are one graph node.
Shingles are compared by 56-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import exprs
from tillhouse.llm.block_join import (
    BlockKeys,
    hashes_to_buckets,
    group_equal_keys,
    join_blocks,
)
from tillhouse.llm.frames import (
    range_array,
    get_shuffle_partitions,
    staged,
    unpack_row_struct,
    pack_row_struct,
)
from tillhouse.llm.jaccard_tiles import LINKS_SCHEMA, ceil_fraction, find_tile_links
from tillhouse.llm.words import lengths_to_offsets, shingle_sets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import skew_join

CHUNK_SHINGLES = 400_000
"""Approximate maximum number of shingles per chunk. A tile holds two chunks of sets."""
MIN_CHUNK_SHINGLES = 50_000
"""Chunk size is capped at the average load per task or this value, whichever is larger."""

_SET_OVERHEAD = 100
# In an oversized cell, two followers are already connected through the leader. Two outliers cannot
# be similar: the smaller of two similar sets has their first common shingle in its short prefix.
_OPEN, _FOLLOWER, _OUTLIER = range(3)


class JaccardJoinResult(NamedTuple):
    """All similar pairs of distinct shingle sets, and the mapping from documents to sets."""

    pairs: DataFrame
    """`doc_id` < `other_id`, both representatives, with their `intersection` and `jaccard`."""
    members: DataFrame
    """Each row's `doc_id`, `n_shingles` and `representative_id` (lowest id with the same set)."""


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> JaccardJoinResult:
    """Find every pair of shingle sets whose Jaccard similarity is at least `threshold`."""
    return _run_similarity_join(
        docs, _to_fraction(threshold), width, chunk_shingles, spanning=False
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the lowest id in its group).

    Groups are exactly the connected components of `jaccard_join`. Pairs known to be connected skip
    verification, so the cost of a large group of near-duplicates of one text is linear in its size.
    """
    pairs, members = _run_similarity_join(
        docs, _to_fraction(threshold), width, chunk_shingles, spanning=True
    )
    components = connected_components(
        pairs.selectExpr("doc_id AS node", "other_id AS other")
    )
    components = components.selectExpr("node AS representative_id", "component")
    return skew_join(members, components, ["representative_id"], "left").selectExpr(
        "doc_id", "n_shingles", "coalesce(component, representative_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop near-duplicates, preserving rows whose `doc_id` is null or the lowest in their group."""
    groups = find_near_duplicate_groups(docs, threshold, width)
    duplicate_ids = staged(groups.filter("doc_id <> component_id").select("doc_id"))
    return unpack_row_struct(
        pack_row_struct(docs, col("doc_id")).join(duplicate_ids, "doc_id", "left_anti")
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _ceil_fraction_expr(value: str, fraction: Fraction) -> str:
    return f"((({value}) * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"


def _run_similarity_join(
    docs: DataFrame,
    threshold: Fraction,
    width: int,
    chunk_shingles: int,
    spanning: bool,
) -> JaccardJoinResult:
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    schema = "doc_id bigint, size bigint, set_id binary, shared array<bigint>"
    profiles = staged(
        join_blocks(docs, _ShingleFrequencyJoin(width, threshold), schema)
    )
    sets = staged(
        profiles.filter("shared IS NOT NULL")
        .groupBy("set_id", "size")
        .agg(*exprs(doc_id="min(doc_id)", shared="any_value(shared)"))
    )
    representatives = sets.selectExpr("set_id", "doc_id AS first_id")
    members = skew_join(
        profiles, representatives, ["set_id"], "left", "doc_id IS NOT NULL"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first_id, doc_id) AS representative_id",
    )

    sets = sets.drop("set_id")
    assignments = staged(_assign_sets_to_cells(sets, threshold))
    load_per_task = (
        assignments.selectExpr("sum(weight)").first()[0] or 0
    ) // get_shuffle_partitions(assignments)
    chunk_shingles = min(chunk_shingles, max(load_per_task, MIN_CHUNK_SHINGLES))
    roles = staged(
        _assign_oversized_cell_roles(
            assignments, sets, threshold, chunk_shingles, spanning
        )
    )
    tiles = _build_tiles(assignments, roles, sets, chunk_shingles).groupBy(
        "cell", "low", "high"
    )
    pairs = tiles.applyInArrow(
        lambda tile: find_tile_links(tile, threshold, spanning), LINKS_SCHEMA
    )
    followers = roles.filter(f"role = {_FOLLOWER}").selectExpr(
        "doc_id", "cell AS other_id"
    )
    pairs = pairs.unionByName(followers, allowMissingColumns=True)
    return JaccardJoinResult(pairs.filter("doc_id <> other_id"), members)


def _assign_sets_to_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Join sets on prefix shingles, giving one row per cell and set with its `owned` shingles.

    A shingle's cell id is the `doc_id` of its leader: of the sets with that prefix shingle, the one
    with the lowest fraction of unshared shingles. Among edited copies, it is usually the original.
    """
    prefix_length = f"int(size(shared) - {_ceil_fraction_expr('size', threshold)} + 1)"
    short_prefix_length = f"size(shared) - {_ceil_fraction_expr('size', 2 * threshold / (1 + threshold))} + 1"
    postings = sets.selectExpr(
        "doc_id",
        f"size(shared) + {_SET_OVERHEAD} AS weight",
        "float(1 - size(shared) / size) AS oddity",
        f"{short_prefix_length} AS short_prefix",
        f"posexplode(slice(shared, 1, {prefix_length})) AS (position, shingle)",
    ).selectExpr(
        "shingle", "doc_id", "weight", "oddity", "position < short_prefix AS early"
    )
    cells = (
        postings.groupBy("shingle")
        .agg(
            *exprs(
                cell="min((oddity, doc_id)).doc_id",
                useful="count(*) > 1 AND bool_or(early)",
            )
        )
        .filter("useful")
    )
    return (
        skew_join(postings, cells, ["shingle"])
        .groupBy("cell", "doc_id")
        .agg(
            *exprs(
                owned="collect_list(shingle)",
                early="bool_or(early)",
                weight="max(weight)",
            )
        )
    )


def _assign_oversized_cell_roles(
    assignments: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    chunk_shingles: int,
    spanning: bool,
) -> DataFrame:
    """Assign a `role` to each set in the cells that are too large for one chunk."""
    cell_loads = assignments.groupBy("cell").agg(*exprs(load="sum(weight)"))
    oversized = skew_join(
        assignments, cell_loads.filter(f"load > {chunk_shingles}"), ["cell"]
    )
    role = f"if(early, {_OPEN}, {_OUTLIER})"
    if spanning:
        leaders = sets.selectExpr(
            "doc_id AS cell", "size AS leader_size", "shared AS leader"
        )
        oversized = skew_join(skew_join(oversized, sets, ["doc_id"]), leaders, ["cell"])
        min_overlap = _ceil_fraction_expr(
            "size + leader_size", threshold / (1 + threshold)
        )
        role = f"if(size(array_intersect(shared, leader)) >= {min_overlap}, {_FOLLOWER}, {role})"
    return oversized.selectExpr("cell", "doc_id", f"{role} AS role")


def _build_tiles(
    assignments: DataFrame, roles: DataFrame, sets: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Partition each cell's sets into chunks by role and replicate them to their chunk's tiles."""
    assignments = assignments.join(roles, ["cell", "doc_id"], "left").fillna(
        {"role": _OPEN}
    )
    chunk_counts = [
        f"int(ceil(sum(if(role = {r}, weight, 0)) / {chunk_shingles}))"
        for r in range(3)
    ]
    bounds = ", ".join(" + ".join(["0", *chunk_counts[:role]]) for role in range(4))
    cell_bounds = assignments.groupBy("cell").agg(*exprs(bounds=f"array({bounds})"))
    start, stop = "bounds[role]", "bounds[role + 1]"
    remaining_chunks = range_array(f"if(role = {_OPEN}, 0, {stop})", "bounds[3]")
    chunked = skew_join(assignments, cell_bounds, ["cell"]).selectExpr(
        "cell",
        "doc_id",
        "owned",
        f"{start} + int(pmod(xxhash64(doc_id), {stop} - {start})) AS chunk",
        f"concat({range_array('0', start)}, {remaining_chunks}) AS partners",
    )
    return (
        skew_join(chunked.filter("size(partners) > 0"), sets, ["doc_id"])
        .selectExpr("* EXCEPT (partners)", "explode(partners) AS partner")
        .selectExpr(
            "*", "least(chunk, partner) AS low", "greatest(chunk, partner) AS high"
        )
    )


@dataclass(frozen=True)
class _ShingleFrequencyJoin:
    """Block join that computes each shingle's corpus-wide document frequency on a log scale.

    Keys are shingles with per-block document counts. Answers are frequency bins: bin 0 means one
    document, and the count doubles every four bins. Within a bucket, shingles use 32-bit keys. A
    hash collision inflates a shingle's frequency equally for all documents containing it, so no
    pairs are lost. Capping the count from each block or relay at 65,535 loses no pairs either.
    """

    width: int
    threshold: Fraction
    entry = np.dtype([("key", "<u4"), ("documents", "<u2")])

    def keys(self, block: pa.Table, buckets: int) -> BlockKeys:
        sets = shingle_sets(block["text"].combine_chunks(), self.width)
        hashes, doc_counts = np.unique(np.concatenate(sets), return_counts=True)
        entries = np.empty(len(hashes), self.entry)
        entries["key"], entries["documents"] = hashes, doc_counts.clip(max=0xFFFF)
        return BlockKeys(entries, hashes_to_buckets(hashes, buckets), block)

    def answer(self, keys: bytes) -> np.ndarray:
        entries = np.frombuffer(keys, self.entry)
        _, shingle_ids = np.unique(entries["key"], return_inverse=True)
        doc_counts = np.bincount(shingle_ids, entries["documents"])
        return (
            np.ceil(4 * np.log2(doc_counts)).clip(max=127).astype(np.uint8)[shingle_ids]
        )

    def rows(self, block: pa.Table, answers: bytes) -> pa.Table:
        sets = shingle_sets(block["text"].combine_chunks(), self.width)
        hashes = np.concatenate(sets)
        sizes = np.array([len(shingles) for shingles in sets])
        freq_bins = self.split(answers)[np.unique(hashes, return_inverse=True)[1]]
        sort_keys = freq_bins.astype(np.int64) << 56 | (hashes >> np.uint64(8)).astype(
            np.int64
        )
        sort_keys, offsets = (
            sort_keys[freq_bins > 0],
            lengths_to_offsets(freq_bins > 0)[lengths_to_offsets(sizes)],
        )
        # A set with no shared shingle in its prefix cannot match another. This prunes most sets.
        candidate_mask = np.diff(offsets) >= np.maximum(
            ceil_fraction(sizes, self.threshold), 1
        )
        candidate_mask &= block["doc_id"].is_valid().to_numpy()
        shared = [
            np.sort(sort_keys[start:stop]) if is_candidate else None
            for (start, stop), is_candidate in zip(
                pairwise(offsets), candidate_mask, strict=True
            )
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "set_id": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    def merge(self, keys: bytes, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = np.frombuffer(keys, self.entry)
        first_indices, group_ids = group_equal_keys(buckets, entries["key"])
        merged = entries[first_indices]
        merged["documents"] = np.bincount(group_ids, entries["documents"]).clip(
            max=0xFFFF
        )
        return merged, group_ids

    def split(self, answers: bytes) -> np.ndarray:
        return np.frombuffer(answers, np.uint8)
