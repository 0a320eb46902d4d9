"""Skew-resistant join of each document's words or n-grams to values computed across the corpus.

Exploding a corpus into one row per word, grouping and joining back would shuffle ten times the text
size and send every occurrence of a hot key to one task. Instead, each task takes a block of a few
megabytes, deduplicates its keys, and packs them into one request row per hash bucket. Each bucket
computes a response per key, and the responses are cogrouped with the requesting block.

With millions of blocks and buckets, each row would hold a single key, and a hot key would reach its
bucket millions of times. The blocks of a large corpus are therefore sharded into groups called
lanes. Each lane has one relay (an intermediate combiner) per bucket range, which merges duplicate
keys across the lane's blocks and forwards the requests. Regardless of a key's frequency, a relay
receives it at most once per block in its lane, and its bucket at most once per lane.
"""

from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from tillhouse.llm.frames import select_keyed_texts, get_shuffle_partitions
from tillhouse.llm.words import lengths_to_offsets, batch_slices

BLOCK_BYTES = 3 << 20
"""Bytes of text a task processes at a time, unless a single document is larger."""
MIN_BLOCK_BYTES = 256 << 10
"""Minimum block size. Small corpora use smaller blocks so that every task gets one."""
TEXT_PER_BUCKET = 8 << 20
"""Corpus bytes per hash bucket, which keeps bucket size bounded as the corpus grows."""
TEXT_PER_LANE = 32 << 30
"""Corpus bytes per lane. Relays are skipped when there is only one lane."""

# `target` is a bucket or relay ID (non-negative) or a block ID (negative); `entries` is the number
# of keys or responses. `routes` gives a relay the destination bucket of each key within its range.
_PACKED_SCHEMA = (
    "target bigint, source bigint, entries bigint, data binary, routes binary"
)
_INPUT_CHANGED_MESSAGE = "the documents changed between two attempts; store them first"

Entries = np.ndarray | pa.LargeBinaryArray
"""An array of keys or responses, either fixed-width or variable-width."""


class BlockKeys(NamedTuple):
    """A block's distinct keys, sorted by bucket, and the state needed to apply the responses."""

    entries: Entries
    buckets: np.ndarray
    kept: pa.Table


class BlockJoin(Protocol):
    """The operator interface: three join steps, plus `merge` and `split` for relays."""

    def keys(self, block: pa.Table, num_buckets: int) -> BlockKeys:
        """Extract the distinct join keys from a block of `doc_id`, `row_key` and `text`."""

    def answer(self, keys: bytes) -> Entries:
        """Compute one response for each of a bucket's concatenated keys."""

    def rows(self, state: pa.Table, responses: bytes) -> pa.Table:
        """Build a block's output from its state and the responses, which arrive in key order."""

    def merge(self, keys: bytes, buckets: np.ndarray) -> tuple[Entries, np.ndarray]:
        """Return one merged key per `group_equal_keys` group and each input key's group index."""

    def split(self, responses: bytes) -> Entries:
        """Split concatenated responses into individual entries."""


def join_blocks(
    docs: DataFrame, join: BlockJoin, schema: str, block_scale: int = 1
) -> DataFrame:
    """Run the join over all documents: one pass over the texts and two shuffles (four with relays).

    For highly repetitive keys, a larger `block_scale` reduces shuffle volume but uses more memory.
    """
    text_bytes = (
        docs.selectExpr("sum(octet_length(cast(text AS string)))").first()[0] or 0
    )
    num_partitions = get_shuffle_partitions(docs)
    num_buckets = max(text_bytes // TEXT_PER_BUCKET, 2 * num_partitions)
    num_lanes = text_bytes // TEXT_PER_LANE + 1
    block_bytes = min(
        max(text_bytes // num_partitions, MIN_BLOCK_BYTES), block_scale * BLOCK_BYTES
    )

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            pa.table(batch[row_slice])
            for batch in batches
            for row_slice in batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), block_bytes
            )
        )
        for block_index, block in enumerate(
            blocks, TaskContext.get().partitionId() << 32
        ):
            keys = join.keys(block, num_buckets)
            state = _compress_table(keys.kept)
            block_id = ~(xxhash.xxh3_64_intdigest(state, block_index) >> 1)
            yield _build_packed_batch(
                [block_id], [block_id], [len(keys.entries)], pa.array([state])
            )
            routes = keys.buckets % num_lanes
            targets = keys.buckets - routes + block_id % num_lanes
            routes = (
                routes.astype(np.min_scalar_type(num_lanes)) if num_lanes > 1 else None
            )
            yield _pack_requests(block_id, targets, keys.entries, routes)

    def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        if len(block) and block["target"][0].as_py() >= 0:
            return pa.table({})
        if block["entries"].to_pylist() != [responses["entries"].to_numpy().sum()]:
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        pa.default_memory_pool().release_unused()
        state = pa.ipc.open_stream(block["data"][0].as_buffer()).read_all()
        return join.rows(
            state, _concat_binary_column(responses.sort_by("source")["data"])
        )

    # Sort so that a retried task produces the same blocks. All groupings reuse one shuffle, so the
    # UDFs skip irrelevant rows themselves: a filter would be pushed down below the shuffle.
    sorted_df = select_keyed_texts(docs).sortWithinPartitions("doc_id", "row_key")
    by_target = sorted_df.mapInArrow(pack_keys, _PACKED_SCHEMA).groupBy("target")
    responses_df = (
        _process_relay_requests(by_target, join, num_lanes)
        if num_lanes > 1
        else _process_bucket_requests(by_target, join)
    )
    return by_target.cogroup(responses_df.groupBy("target")).applyInArrow(
        finalize_block, schema
    )


def hashes_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to buckets using their upper 32 bits, which preserves hash order."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_buckets) >> shift).astype(np.int64)


def group_equal_keys(
    buckets: np.ndarray, key_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group keys by bucket and 32-bit key ID, in ascending order.

    Returns the index of the first key in each group and the group index of each key.
    """
    return np.unique(buckets << 32 | key_ids, return_index=True, return_inverse=True)[
        1:
    ]


def split_at_offsets(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Split a buffer into binary values at the given offsets, without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _process_bucket_requests(by_bucket: GroupedData, join: BlockJoin) -> DataFrame:
    """Compute each bucket's responses, addressed to the requesting blocks or relays."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        if bucket["target"][0].as_py() < 0:
            return bucket.schema.empty_table()
        return _pack_responses(
            bucket, join.answer(_concat_binary_column(bucket["data"]))
        )

    return by_bucket.applyInArrow(process_bucket, _PACKED_SCHEMA)


def _process_relay_requests(
    by_relay: GroupedData, join: BlockJoin, num_lanes: int
) -> DataFrame:
    """Forward each relay's merged requests to the buckets and route responses back to blocks."""

    def merge_requests(relay: pa.Table) -> tuple[Entries, np.ndarray, np.ndarray]:
        routes = np.frombuffer(
            _concat_binary_column(relay["routes"]), np.min_scalar_type(num_lanes)
        )
        buckets = relay["target"][0].as_py() // num_lanes * num_lanes + routes.astype(
            np.int64
        )
        keys, group_indices = join.merge(_concat_binary_column(relay["data"]), buckets)
        targets = np.empty(len(keys), np.int64)
        targets[group_indices] = buckets
        return keys, targets, group_indices

    def forward_requests(relay: pa.Table) -> pa.Table:
        if (relay_id := relay["target"][0].as_py()) < 0:
            return relay.schema.empty_table()
        keys, targets, _ = merge_requests(relay.sort_by("source"))
        return pa.table(_pack_requests(relay_id, targets, keys))

    def route_responses(relay: pa.Table, responses: pa.Table) -> pa.Table:
        if not len(relay) or relay["target"][0].as_py() < 0:
            return relay.schema.empty_table()
        # Repeating the merge in the same order is cheaper than shuffling the key-to-group mapping.
        relay = relay.sort_by("source")
        keys, _, group_indices = merge_requests(relay)
        responses = join.split(
            _concat_binary_column(responses.sort_by("source")["data"])
        )
        if len(responses) != len(keys):
            raise RuntimeError(_INPUT_CHANGED_MESSAGE)
        return _pack_responses(relay, responses.take(group_indices))

    responses_df = _process_bucket_requests(
        by_relay.applyInArrow(forward_requests, _PACKED_SCHEMA).groupBy("target"), join
    )
    return by_relay.cogroup(responses_df.groupBy("target")).applyInArrow(
        route_responses, _PACKED_SCHEMA
    )


def _pack_requests(
    source: int, targets: np.ndarray, keys: Entries, routes: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack keys into one row per target. The keys must already be sorted by target."""
    targets, counts = np.unique(targets, return_counts=True)
    routes = None if routes is None else _concat_entries(routes, counts)
    return _build_packed_batch(
        targets, [source] * len(targets), counts, _concat_entries(keys, counts), routes
    )


def _pack_responses(requests: pa.Table, responses: Entries) -> pa.Table:
    """Pack responses into one row per request, addressed to that request's source."""
    counts = requests["entries"].to_numpy()
    data = _concat_entries(responses, counts)
    return pa.table(
        _build_packed_batch(requests["source"], requests["target"], counts, data)
    )


def _build_packed_batch(
    targets, sources, counts, data: pa.Array, routes: pa.Array | None = None
) -> pa.RecordBatch:
    int_columns = [
        pa.array(np.asarray(column, np.int64)) for column in (targets, sources, counts)
    ]
    routes = pa.nulls(len(data), pa.binary()) if routes is None else routes
    column_names = ["target", "source", "entries", "data", "routes"]
    return pa.record_batch([*int_columns, data, routes], column_names)


def _concat_entries(entries: Entries, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive entries into binary values, with `counts[i]` entries in value `i`."""
    bounds = lengths_to_offsets(counts)
    if isinstance(entries, np.ndarray):
        offsets = bounds * entries.itemsize
        data = entries.view(np.uint8)
    else:
        offsets = lengths_to_offsets(pc.binary_length(entries).to_numpy())[bounds]
        data = entries.buffers()[2]
    return split_at_offsets(data, offsets).cast(pa.binary())


def _concat_binary_column(column: pa.ChunkedArray) -> bytes:
    data = column.combine_chunks()
    return pc.binary_join(pa.ListArray.from_arrays([0, len(data)], data), b"")[
        0
    ].as_py()


def _compress_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
