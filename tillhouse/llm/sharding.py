"""Balance shards by byte size using the Karmarkar-Karp largest differencing method (1982)."""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions import exprs
from tillhouse.llm.frames import staged, unpack_row_struct, pack_row_struct
from tillhouse.operators.joins import hot_keys, salted_join, skew_join
from tillhouse.operators.running import running_total

TEXT_SIZE_EXPR = "coalesce(octet_length(cast(text AS string)), 0) + 8L"
"""Document size: the UTF-8 byte length of the text plus 8 bytes for the id."""
TEXT_GROUP_EXPR = "md5(coalesce(cast(text AS string), ''))"
CHUNK_ITEMS = 20_000
"""Approximate number of groups or bundles balanced per task."""


def assign_shards(
    docs: DataFrame,
    shards: int = 24,
    size: str = TEXT_SIZE_EXPR,
    group: str = TEXT_GROUP_EXPR,
    chunk_items: int = CHUNK_ITEMS,
) -> DataFrame:
    """Add each row's `size`, `shard` and `slot` (a contiguous 0-based position within the shard).

    `size` and `group` are SQL expressions, and rows in the same group go to the same shard. By
    default rows are grouped by `text`, treating null as empty. A null size counts as 0, and null
    group keys form a group of their own. Slots are ordered by `doc_id`, nulls first.

    If there are too many groups for one task, they are hash-partitioned into chunks. Differencing
    packs each chunk into `shards` bundles, which become the groups of the next pass. The largest
    groups and one chunk are deferred unbundled, so the final pass has small items available to
    balance the large ones.

    All rows are preserved, including duplicates, and existing columns with the same names are
    overwritten. Results do not depend on row order. A group larger than the average shard size
    gets its own shard, and some shards stay empty if there are fewer groups than shards.
    """
    if shards < 1 or chunk_items < 4 * shards:
        raise ValueError(
            "there must be a shard, and at least four items per shard in a chunk"
        )
    group_key = f"md5(to_json(named_struct('group', {group})))"
    df = staged(
        pack_row_struct(
            docs, *exprs(item=group_key, size=f"coalesce(bigint({size}), 0)")
        )
    )
    group_sizes = df.groupBy("item").agg(*exprs(size="sum(size)"))
    assignments = _balance_shards(staged(group_sizes), shards, chunk_items)
    # Hash the whole row to salt skewed groups and to break ties between rows with the same id.
    df = df.selectExpr("*", "xxhash64(to_json(row)) AS lot")
    df = staged(salted_join(df, assignments, "item", hot_keys(df, "item"), "lot"))
    numbered = running_total(df, ["shard"], ["row.doc_id", "lot"], "1")
    return unpack_row_struct(
        numbered, size="size", shard="shard", slot="running_total - 1"
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new folder, partitioned as `shard=N/` in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def largest_differencing(sizes: Sequence[int], num_parts: int) -> np.ndarray:
    """Partition items into parts with near-equal sums and return each item's part index.

    Each item starts as its own partition. The two partitions with the largest spread are merged,
    pairing the largest part of one with the smallest of the other, until only one remains.
    """
    # Each partition lists its non-empty parts as (sum, items), in descending order of sum.
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, partition_id, first = heapq.heappop(heap)
        second = heap[0][2]
        num_pairs = max(len(first) + len(second) - num_parts, 0)
        combined = first[: len(first) - num_pairs] + second[: len(second) - num_pairs]
        for a, b in zip(
            first[len(first) - num_pairs :], reversed(second), strict=False
        ):
            shorter, longer = sorted((a[1], b[1]), key=len)
            longer += shorter
            combined.append((a[0] + b[0], longer))
        combined.sort(reverse=True)
        spread = combined[0][0] - (combined[-1][0] if len(combined) == num_parts else 0)
        heapq.heapreplace(heap, (-spread, partition_id, combined))
    assignments = np.zeros(len(sizes), np.int32)
    for part, (_, items) in enumerate(heap[0][2] if heap else []):
        assignments[items] = part
    return assignments


def _balance_shards(items: DataFrame, shards: int, chunk_items: int) -> DataFrame:
    """Assign each `item` to a `shard`, balancing the total `size` across shards."""

    def partition_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("item")
        part_ids = largest_differencing(chunk["size"].to_numpy().tolist(), shards)
        return chunk.append_column("part", pa.array(part_ids))

    def partition_chunks(df: DataFrame) -> DataFrame:
        schema = "item string, size bigint, chunk bigint, part int"
        return staged(df.groupBy("chunk").applyInArrow(partition_chunk, schema))

    deferred, bundle_mappings = [], []
    while True:
        num_items, total_size = items.selectExpr("count(*)", "sum(size)").first()
        if num_items <= chunk_items:
            break
        # At most `chunk_items` items can exceed this size.
        is_large = f"size > {total_size // chunk_items}"
        chunk_expr = f"if({is_large}, 0, pmod(xxhash64(item), {math.ceil(num_items / chunk_items)}))"
        chunked = items.selectExpr("*", f"{chunk_expr} AS chunk")
        deferred.append(chunked.filter("chunk = 0"))
        bundle_expr = f"concat_ws('/', {len(bundle_mappings)}, chunk, part) AS bundle"
        bundle_mappings.append(
            partition_chunks(chunked.filter("chunk > 0")).selectExpr(
                "item", "size", bundle_expr
            )
        )
        items = staged(
            bundle_mappings[-1]
            .groupBy(*exprs(item="bundle"))
            .agg(*exprs(size="sum(size)"))
        )

    final_chunk = reduce(
        DataFrame.union, deferred, items.selectExpr("*", "0L AS chunk")
    )
    assignments = partition_chunks(final_chunk).selectExpr("item", "part AS shard")
    for mapping in reversed(bundle_mappings):
        unpacked = skew_join(
            mapping, assignments.withColumnRenamed("item", "bundle"), ["bundle"]
        )
        assignments = staged(assignments.union(unpacked.select("item", "shard")))
    return assignments
