"""Byte-level BPE that encodes each distinct word of a corpus once."""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillhouse.llm.block_join import (
    BlockKeys,
    hashes_to_buckets,
    group_equal_keys,
    join_blocks,
    split_at_offsets,
)
from tillhouse.llm.words import lengths_to_offsets, concat_ranges, batch_slices

# The pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added in Unicode 17 and 18. tiktoken splits using Unicode 16, where these code
# points are unassigned and so match neither letters nor numbers.
POST_UNICODE_16_CHARS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
MAX_TOKEN_ID = 2_000_000
"""Largest allowed token ID. The vocabulary is broadcast, so its size must be bounded."""

_ID_BATCH_SIZE = 1 << 19
_UNASSIGNED_CHAR = "\uffff"  # A noncharacter, which Unicode will never assign.
_WORD_END = b"\xff"  # This byte never occurs in valid UTF-8.

Ranks = Mapping[bytes, int]


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a local `.tiktoken` file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize `text`, returning `doc_id` and `token_ids` for every row of `docs`.

    Texts are split into pre-tokens ("words") by `pattern`. Each block of documents records its word
    positions and shuffles its words by hash. Every distinct word in the corpus is then encoded
    exactly once, its token IDs are joined back to the blocks, and the documents are reassembled
    by position.

    Null or empty text produces no tokens. Duplicate rows and null document IDs are preserved, other
    columns are dropped, and special tokens are treated as ordinary text. Texts and words may be of
    any length.
    """
    if regex.compile(pattern).groups:
        raise ValueError(
            "the split pattern must not capture; write its groups as (?:...)"
        )
    join = _WordEncodingJoin(_broadcast_ranks(docs, ranks), pattern)
    return join_blocks(docs, join, "doc_id bigint, token_ids array<int>", block_scale=2)


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any column of that name.

    Token IDs are looked up in the broadcast vocabulary batch by batch, without a shuffle.
    The result is null if the array is null or contains a null or unknown ID.
    """
    vocabulary = _broadcast_ranks(encoded_df, ranks)

    @arrow_udf("binary")
    def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_ids = pa.array(vocabulary.value.values(), pa.int32())
        tokens = pa.array(vocabulary.value.keys(), pa.binary())
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in batch_slices(lengths, _ID_BATCH_SIZE):
                token_bytes = tokens.take(
                    pc.index_in(batch[row_slice].flatten(), token_ids)
                )
                offsets = lengths_to_offsets(lengths[row_slice])
                is_null = batch[row_slice].is_null()
                yield pc.binary_join(
                    pa.ListArray.from_arrays(offsets, token_bytes, mask=is_null), b""
                )

    return encoded_df.withColumn(
        "decoded", decode_tokens(col("token_ids").cast("array<int>"))
    )


def pre_tokenize(
    texts: pa.ChunkedArray, pattern: str = SPLIT_PATTERN
) -> Iterator[list[str]]:
    """Yield each text's pattern matches, using the Unicode 16 letter and number categories."""
    splitter = regex.compile(pattern)
    new_char_mask = pc.match_substring_regex(texts, POST_UNICODE_16_CHARS).to_pylist()
    for text, has_new_chars in zip(texts.to_numpy(), new_char_mask, strict=True):
        if has_new_chars:
            matches = splitter.finditer(
                regex.sub(POST_UNICODE_16_CHARS, _UNASSIGNED_CHAR, text)
            )
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield splitter.findall(text)


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token IDs by merging adjacent pairs, lowest rank first, leftmost on ties."""
    get_rank, size = ranks.get, len(word)
    if word in ranks:
        return [ranks[word]]
    # Segments are indexed by start offset. `ends` is 0 at offsets where no segment starts.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(pairs)
    while pairs:
        _, start, end = heapq.heappop(pairs)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(pairs, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(pairs, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _broadcast_ranks(df: DataFrame, ranks: Ranks) -> Broadcast:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    token_ids = set(ranks.values())
    if (
        len(token_ids) < len(ranks)
        or min(token_ids) < 0
        or max(token_ids) > MAX_TOKEN_ID
    ):
        raise ValueError(f"ranks must be distinct and lie between 0 and {MAX_TOKEN_ID}")
    return df.sparkSession.sparkContext.broadcast(dict(ranks))


@dataclass(frozen=True)
class _WordEncodingJoin:
    """Block join from words to token IDs. Each word's last ID is bit-inverted to mark its end."""

    ranks: Broadcast
    pattern: str

    def keys(self, block: pa.Table, num_buckets: int) -> BlockKeys:
        word_to_id = defaultdict(count().__next__)
        doc_word_ids = [
            np.fromiter(map(word_to_id.__getitem__, filter(None, words)), np.int32)
            for words in pre_tokenize(block["text"], self.pattern)
        ]
        words = [word.encode() + _WORD_END for word in word_to_id]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hash_order = np.argsort(hashes)

        # Renumbering word IDs by descending frequency and storing them as byte planes lets them
        # compress to a third of the text size.
        word_ids = np.concatenate(doc_word_ids)
        frequency_order = np.argsort(-np.bincount(word_ids), kind="stable")
        planes = (
            np.argsort(frequency_order)
            .astype("<u4")[word_ids]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        state = {
            "doc_ids": block["doc_id"].combine_chunks(),
            "lengths": pa.array(map(len, doc_word_ids), pa.int32()),
            "planes": pa.array(planes.ravel()),
            "slots": pa.array(np.argsort(hash_order)[frequency_order], pa.int32()),
        }
        state_row = {
            name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in state.items()
        }
        entries = pa.array(words, pa.large_binary()).take(hash_order)
        return BlockKeys(
            entries,
            hashes_to_buckets(hashes[hash_order], num_buckets),
            pa.table(state_row),
        )

    def answer(self, keys: bytes) -> pa.Array:
        words = (
            pc.split_pattern(pa.array([keys[:-1]]), _WORD_END)
            .flatten()
            .dictionary_encode()
        )
        ranks = self.ranks.value
        token_ids = []
        offsets = [0]
        for word in words.dictionary.to_numpy(zero_copy_only=False):
            token_ids += merge_bytes(word, ranks)
            token_ids[-1] = ~token_ids[-1]
            offsets.append(4 * len(token_ids))
        return split_at_offsets(np.array(token_ids, "<i4"), np.array(offsets)).take(
            words.indices
        )

    def rows(self, state: pa.Table, responses: bytes) -> pa.Table:
        doc_ids, lengths, planes, slots = (column[0].values for column in state.columns)
        marked_ids = np.frombuffer(responses, "<i4")
        starts = np.concatenate([[0], np.flatnonzero(marked_ids < 0) + 1])
        word_indices = slots.to_numpy()[
            planes.to_numpy().reshape(4, -1).T.ravel().view("<u4")
        ]
        token_counts = np.diff(starts)[word_indices]
        token_ids = np.where(marked_ids < 0, ~marked_ids, marked_ids)[
            concat_ranges(starts[word_indices], token_counts)
        ]
        offsets = lengths_to_offsets(token_counts)[
            lengths_to_offsets(lengths.to_numpy())
        ]
        return pa.table(
            {
                "doc_id": doc_ids,
                "token_ids": pa.ListArray.from_arrays(offsets, token_ids),
            }
        )

    def merge(self, keys: bytes, buckets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        ends = np.flatnonzero(np.frombuffer(keys, np.uint8) == ord(_WORD_END)) + 1
        words = split_at_offsets(keys, np.append(0, ends))
        first_indices, group_indices = group_equal_keys(
            buckets, words.dictionary_encode().indices.to_numpy()
        )
        return words.take(first_indices), group_indices

    def split(self, responses: bytes) -> pa.Array:
        ends = np.flatnonzero(np.frombuffer(responses, "<i4") < 0) + 1
        return split_at_offsets(responses, 4 * np.append(0, ends))
