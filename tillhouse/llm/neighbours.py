"""Maximum inner product search using a block matrix join over int8-quantized vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. Each
tile multiplies the int8 codes and bounds the error of each product using the quantization
residuals. Only pairs whose upper bound reaches the query's current k-th best score are rescored
from the original vectors. The bounds never prune a true neighbour, so recall is 1.

The candidates are replicated for every query block, so tiles are processed in batches. Each batch
is materialised and releases its shuffle data before the next one starts.
"""

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillhouse.llm.frames import get_shuffle_partitions, staged
from tillhouse.llm.words import lengths_to_offsets

BLOCK_VALUES = 1 << 23
"""Approximate maximum number of vector components per block."""
MERGE_FAN_IN = 16
"""Maximum number of tiles whose results one task merges. More tiles require extra passes."""

# Query and candidate batch sizes for multiplying a tile, chosen to fit in the CPU cache.
_QUERY_STRIP, _CANDIDATE_STRIP = 128, 8_192
_VALUES_PER_BATCH = 1 << 20
_VALUES_PER_NEIGHBOUR = 4
_MERGES_PER_BLOCK = 64
_EXACT_FLOAT32_SUM = (1 << 24) // 127**2
_TILE_KEYS = ("query_block", "part", "width")
_NEIGHBOUR_LISTS_SCHEMA = "query_block int, part int, query_id bigint, ids array<bigint>, scores array<double>"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find each query's top `k` candidates by inner product, or all of them if there are fewer.

    Both inputs need `vec_id` and `embedding`. Returns `query_id`, a 1-based `rank`, `vec_id` and a
    double-precision `score`. Ties go to the smaller `vec_id`, and a query's own id is excluded.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated
    by id, keeping the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = staged(_filter_valid_vectors(queries)), staged(
        _filter_valid_vectors(candidates)
    )
    num_tasks = get_shuffle_partitions(queries)
    num_query_blocks = _block_count(queries, block_values, _VALUES_PER_NEIGHBOUR * k)
    # With few queries, use smaller candidate blocks to increase parallelism.
    num_parts = max(
        _block_count(candidates, block_values, 0),
        min(num_tasks // num_query_blocks, MERGE_FAN_IN),
    )
    queries = _assign_blocks(queries, "query_block", num_query_blocks)
    candidates = _assign_blocks(candidates, "part", num_parts)

    block_ids = range(num_query_blocks)
    batch_size = math.ceil(num_tasks / num_parts)
    batches = (
        block_ids[start : start + batch_size] for start in block_ids[::batch_size]
    )
    neighbours = reduce(
        DataFrame.union,
        (
            _search_query_blocks(queries, candidates, batch, num_parts, k)
            for batch in batches
        ),
    )
    return neighbours.selectExpr(
        "query_id", "posexplode(arrays_zip(ids, scores))"
    ).selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS vec_id", "col.scores AS score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    embedding_expr = (
        "embedding" if is_float32 else "cast(embedding AS array<double>) AS embedding"
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        df.selectExpr("cast(vec_id AS bigint) AS vec_id", embedding_expr)
        .filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy("vec_id")
        .agg({"embedding": "max"})
        .toDF("vec_id", "embedding")
    )


def _block_count(df: DataFrame, block_values: int, row_overhead: int) -> int:
    total_values = df.selectExpr(
        f"sum(array_size(embedding) + {row_overhead}L)"
    ).first()[0]
    return max(math.ceil((total_values or 0) / block_values), 1)


def _assign_blocks(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
    block_expr = f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}"
    return df.selectExpr("*", block_expr, "size(embedding) AS width")


def _search_query_blocks(
    queries: DataFrame, candidates: DataFrame, block_ids: range, num_parts: int, k: int
) -> DataFrame:
    """Compute and materialise the final top-k neighbour lists for a range of query blocks."""
    queries = queries.filter(f"query_block BETWEEN {block_ids[0]} AND {block_ids[-1]}")
    left = queries.selectExpr("*", f"explode(sequence(0, {num_parts - 1})) AS part")
    right = candidates.selectExpr(
        "*", f"explode(sequence({block_ids[0]}, {block_ids[-1]})) query_block"
    )
    tiles = left.groupBy(*_TILE_KEYS).cogroup(right.groupBy(*_TILE_KEYS))
    neighbours = tiles.applyInArrow(
        lambda query_rows, candidate_rows: _search_tile(query_rows, candidate_rows, k),
        _NEIGHBOUR_LISTS_SCHEMA,
    )
    # Partition the merge more finely than the tiles so that its per-task size is also bounded.
    merge_bucket = expr(f"pmod(hash(query_id), {_MERGES_PER_BLOCK * len(block_ids)})")
    while num_parts > 1:
        num_parts = math.ceil(num_parts / MERGE_FAN_IN)
        neighbours = (
            neighbours.withColumns(
                {"query_block": merge_bucket, "part": col("part") % num_parts}
            )
            .groupBy("query_block", "part")
            .applyInArrow(lambda group: _merge_top_k(group, k), _NEIGHBOUR_LISTS_SCHEMA)
        )
    return staged(neighbours)


class _QuantizedBatch:
    """A batch of vectors, each equal to its scale times its int8 `codes` plus a small residual."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
        scaled = vectors / max_abs[:, None] * 127
        # BLAS multiplies the codes exactly, as long as every sum fits in the mantissa.
        dtype = np.float32 if vectors.shape[1] <= _EXACT_FLOAT32_SUM else np.float64
        self.scales = max_abs / 127
        self.codes = np.rint(scaled).astype(np.int8).astype(dtype)
        self.norms = np.linalg.norm(scaled, axis=1)
        # Add a tolerance for floating-point rounding error.
        self.remainders = (
            np.linalg.norm(scaled - self.codes, axis=1) + 1e-6 * self.norms
        )
        self.unit = self.scales.max()
        self.shares = max_abs / max_abs.max()
        self.reach = (
            np.stack([self.remainders, self.norms + self.remainders]) * self.shares
        )


class _TopKSearch:
    """Running top-k candidates for a batch of queries, ordered by query and then by rank."""

    def __init__(self, queries: _QuantizedBatch, k: int) -> None:
        self.queries, self.k = queries, k
        self.rows = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.floors = np.full(len(queries.ids), -np.inf)

    def meet(self, candidates: _QuantizedBatch) -> None:
        # A threshold far outside the batch's range may overflow; infinity still compares correctly.
        with np.errstate(over="ignore"):
            rows, columns = self._survivors(candidates)
        if not len(rows):
            return
        scores = np.append(
            self.scores, _exact_inner_products(self.queries, candidates, rows, columns)
        )
        rows = np.append(self.rows, rows)
        ids = np.append(self.ids, candidates.ids[columns])
        order = np.lexsort((ids, -scores, rows))
        ranks = _positions_within_groups(rows[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.rows, self.ids, self.scores = rows[top_k], ids[top_k], scores[top_k]
        self.floors[rows[kth]] = scores[kth]

    def lists(self) -> pa.Table:
        offsets = lengths_to_offsets(
            np.bincount(self.rows, minlength=len(self.queries.ids))
        )
        ids, scores = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (self.ids, self.scores)
        )
        return pa.table({"query_id": self.queries.ids, "ids": ids, "scores": scores})

    def _survivors(self, candidates: _QuantizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs that the error bounds cannot prune.

        Products are expressed in units of the query's scale times the candidates' `unit`.
        """
        queries = self.queries
        estimates = queries.codes @ candidates.codes.T
        estimates *= candidates.shares.astype(estimates.dtype)
        query_norms = np.stack([queries.norms, queries.remainders])
        max_errors = candidates.reach.max(axis=1) @ query_norms
        thresholds = self.floors / queries.scales / candidates.unit
        if np.isneginf(self.floors).any() and len(candidates.ids) > self.k:
            # Use k + 1 because the query itself may be among the top candidates.
            kth = np.partition(estimates, -self.k - 1, axis=1)[:, -self.k - 1]
            thresholds = np.maximum(thresholds, kth - max_errors)

        min_estimates = (thresholds - max_errors).astype(estimates.dtype)
        rows, columns = np.divmod(
            np.flatnonzero(estimates >= min_estimates[:, None]), len(candidates.ids)
        )
        errors = (query_norms[:, rows] * candidates.reach[:, columns]).sum(axis=0)
        keep_mask = estimates[rows, columns] + errors >= thresholds[rows]
        keep_mask &= queries.ids[rows] != candidates.ids[columns]
        return rows[keep_mask], columns[keep_mask]


def _search_tile(query_rows: pa.Table, candidate_rows: pa.Table, k: int) -> pa.Table:
    if not len(query_rows) or not len(candidate_rows):
        return pa.table({})
    searches = [
        _TopKSearch(batch, k)
        for batch in _iter_quantized_batches(query_rows, _QUERY_STRIP)
    ]
    for candidates in _iter_quantized_batches(
        _prune_duplicate_vectors(candidate_rows, k), _CANDIDATE_STRIP
    ):
        for search in searches:
            search.meet(candidates)
    neighbours = pa.concat_tables(search.lists() for search in searches)
    for position, name in enumerate(["query_block", "part"]):
        neighbours = neighbours.add_column(position, name, query_rows[name])
    return neighbours.combine_chunks()


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)


def _prune_duplicate_vectors(table: pa.Table, k: int) -> pa.Table:
    """Keep the `k` + 1 smallest ids per vector. Duplicates tie, so the rest cannot be top-k."""
    vectors = _to_embedding_matrix(table)
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((table["vec_id"].to_numpy(), group_ids))
    return table.take(order[_positions_within_groups(group_ids[order]) <= k])


def _iter_quantized_batches(
    table: pa.Table, batch_size: int
) -> Iterator[_QuantizedBatch]:
    """Yield batches of vectors of similar magnitude, largest first.

    This raises the pruning thresholds early and keeps the error bounds tight. Scales within a
    batch are close enough for their ratios to be represented in single precision.
    """
    ids = table["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(table)
    max_abs = np.maximum(vectors.max(axis=1), -vectors.min(axis=1))
    order = np.argsort(-max_abs, kind="stable")
    batch_size = min(batch_size, math.ceil(_VALUES_PER_BATCH / vectors.shape[1]))
    exponent_buckets = (np.frexp(max_abs[order])[1] + 32) // 64
    for bucket in np.split(order, np.flatnonzero(np.diff(exponent_buckets)) + 1):
        for start in range(0, len(bucket), batch_size):
            indices = bucket[start : start + batch_size]
            yield _QuantizedBatch(ids[indices], vectors[indices])


def _positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's 0-based position in its group. `group_ids` must be sorted ascending."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _exact_inner_products(
    queries: _QuantizedBatch,
    candidates: _QuantizedBatch,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute each pair's float64 inner product, summing in order so equal vectors tie exactly."""
    scores = np.zeros(len(rows))
    batch_size = math.ceil(_VALUES_PER_BATCH / queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        terms = (
            queries.vectors[rows[batch]].astype(np.float64)
            * candidates.vectors[columns[batch]]
        )
        scores[batch] += terms.cumsum(axis=1)[:, -1]
    return scores


def _merge_top_k(group: pa.Table, k: int) -> pa.Table:
    """Heap-merge each query's sorted neighbour lists and keep the top `k`."""
    merged = []
    for _, rows in groupby(
        group.sort_by("query_id").to_pylist(), lambda row: row["query_id"]
    ):
        rows = list(rows)
        neighbour_lists = [zip(row["ids"], row["scores"], strict=True) for row in rows]
        top_k = dict(
            islice(
                heapq.merge(*neighbour_lists, key=lambda pair: (-pair[1], pair[0])), k
            )
        )
        merged.append({**rows[0], "ids": list(top_k), "scores": list(top_k.values())})
    return pa.Table.from_pylist(merged, group.schema)
