"""Cross-document substring deduplication using a prefix-partitioned suffix tree.

A suffix is added to the tree only if it can start a maximal repeat: its first window of words also
occurs in another document, and not always after the same word. Any other match just continues one
that starts further left. Candidate suffixes are selected by hash; the tree compares actual words.

A suffix ends at the last consecutive window shared with other documents. If another repeat starts
inside it, it is truncated to `reach` words, or more if needed to leave no gap before the next
suffix. This keeps the tree's text linear in corpus size rather than quadratic in document length.
A repeat longer than `reach` may therefore be split into overlapping pieces that cover it exactly.

Words are delimited by ASCII whitespace and compared without normalisation.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tillhouse.functions import exprs
from tillhouse.llm.block_join import (
    BLOCK_BYTES,
    BlockKeys,
    hashes_to_buckets,
    group_equal_keys,
    join_blocks,
)
from tillhouse.llm.frames import (
    evaluate_once,
    staged,
    unpack_row_struct,
    join_document_results,
)
from tillhouse.llm.suffix_trees import SUBTREE_BYTES, SUFFIX_ID, SuffixTree
from tillhouse.llm.words import (
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    batch_slices,
    split_words,
    hash_words,
)
from tillhouse.operators.joins import skew_join

_UNIQUE, _CONTINUES, _STARTS = range(3)
_WORD_WITH_WHITESPACE = re.compile(r"\s*\S+\s*", re.ASCII)
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 13,
    reach: int = 32,
    subtree_bytes: int = SUBTREE_BYTES,
) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs under a lower `doc_id`.

    Returns all input rows and columns, with the deduplicated `text`, the original word count
    `n_words`, `n_removed`, and `removed_spans` as word positions from `start` to `stop`
    (exclusive). These overwrite columns of the same name. Duplicates are detected on the original
    input, and retained words keep their trailing whitespace.

    Texts that are null or shorter than the window are unchanged. Rows with a null `doc_id` are also
    unchanged and never cause removals from other rows. Rows that share a `doc_id` are not
    deduplicated against each other, and neither are repeats within a single text.
    """
    suffixes = _build_suffixes(docs, window, reach)
    ancestors = SuffixTree(suffixes, window, subtree_bytes).ancestors()
    occurrences = suffixes.selectExpr(
        "doc_id", "row_key", "start", f"{SUFFIX_ID} AS suffix_id"
    )
    match_length = "array_max(filter(ancestors, node -> node.first_id < doc_id).depth)"
    spans = staged(
        skew_join(occurrences, ancestors, ["suffix_id"])
        .selectExpr("doc_id", "row_key", "start", f"start + {match_length} AS stop")
        .filter("stop IS NOT NULL")
        .groupBy("doc_id", "row_key")
        .agg(*exprs(spans="collect_set(struct(start, stop))"))
    )
    remove_spans = arrow_udf(
        _remove_spans_in_batches, f"text string, n_words bigint, spans {_SPANS_TYPE}"
    )
    text = make_valid_utf8(col("row.text").cast("string"))
    return unpack_row_struct(
        join_document_results(docs, spans).select(
            "row", evaluate_once(remove_spans(text, "spans")).alias("cut")
        ),
        text="coalesce(cut.text, row.text)",
        n_words="cut.n_words",
        n_removed="aggregate(cut.spans, 0L, (total, span) -> total + span.stop - span.start)",
        removed_spans="cut.spans",
    )


def maximal_repeats(
    docs: DataFrame,
    window: int = 13,
    reach: int = 32,
    subtree_bytes: int = SUBTREE_BYTES,
) -> DataFrame:
    """Find the maximal repeats of at least `window` words.

    A repeat is maximal if no word on either side extends all of its occurrences. Returns `passage`,
    `n_words`, `occurrences` and `first_id`, the lowest `doc_id` containing the passage. Results are
    exact up to `reach` words; longer repeats may be split as described in the module docstring.
    """
    return SuffixTree(
        _build_suffixes(docs, window, reach), window, subtree_bytes
    ).maximal_repeats()


def _build_suffixes(docs: DataFrame, window: int, reach: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    schema = "doc_id bigint, row_key bigint, start bigint, before bigint, suffix string"
    return staged(
        join_blocks(
            docs.filter("doc_id IS NOT NULL"), _RepeatStartFinder(window, reach), schema
        )
    )


@dataclass(frozen=True)
class _RepeatStartFinder:
    """Block join that classifies each window by whether a repeat can start there.

    Each key is a window hash plus its context. The context's lowest bit is set if the window occurs
    in multiple documents. The remaining bits hash the preceding word, and are 0 if there is none or
    it varies. Within a bucket, windows are identified by a 32-bit hash; a collision only adds an
    unnecessary suffix to the tree.
    """

    window: int
    reach: int
    entry = np.dtype([("key", "<u4"), ("context", "<u4")])

    def keys(self, block: pa.Table, num_buckets: int) -> BlockKeys:
        words, offsets = split_words(block["text"].combine_chunks())
        _, rows, hashes, prev_hashes = self._windows(words, offsets)
        hashes, group_ids = np.unique(hashes, return_inverse=True)
        entries = np.empty(len(hashes), self.entry)
        entries["key"] = hashes
        entries["context"] = _common_value_per_group(prev_hashes, group_ids) << 1 | (
            _common_value_per_group(rows + 1, group_ids) == 0
        )
        return BlockKeys(entries, hashes_to_buckets(hashes, num_buckets), block)

    def answer(self, keys: bytes) -> np.ndarray:
        entries = np.frombuffer(keys, self.entry)
        _, group_ids = np.unique(entries["key"], return_inverse=True)
        contexts = _merge_contexts(entries["context"], group_ids)
        statuses = np.where(contexts >> 1, _CONTINUES, _STARTS)
        return np.where(contexts & 1, statuses, _UNIQUE).astype(np.uint8)[group_ids]

    def rows(self, block: pa.Table, answers: bytes) -> pa.Table:
        words, offsets = split_words(block["text"].combine_chunks())
        positions, rows, hashes, prev_hashes = self._windows(words, offsets)
        statuses = self.split(answers)[np.unique(hashes, return_inverse=True)[1]]
        candidates = np.flatnonzero(statuses == _STARTS)

        # Count the windows from each candidate to the end of its shared run and to the next candidate.
        run_ends = np.flatnonzero(
            np.append((statuses[1:] == _UNIQUE) | (np.diff(rows) > 0), True)
        )
        remaining_windows = (
            run_ends[np.searchsorted(run_ends, candidates)] - candidates + 1
        )
        max_windows = np.maximum(
            np.diff(candidates, append=len(statuses)), self.reach - self.window + 1
        )
        starts = positions[candidates]
        rows = rows[candidates]
        stops = starts + np.minimum(remaining_windows, max_windows) + self.window - 1

        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_buffer()
        text, byte_offsets = text.to_pybytes(), lengths_to_offsets(
            pc.binary_length(words).to_numpy() + 1
        )
        spans = zip(
            byte_offsets[starts].tolist(),
            (byte_offsets[stops] - 1).tolist(),
            strict=True,
        )
        return pa.table(
            {
                "doc_id": block["doc_id"].take(rows),
                "row_key": block["row_key"].take(rows),
                "start": starts - offsets[rows],
                "before": prev_hashes[candidates],
                "suffix": pa.array(
                    (text[start:stop] for start, stop in spans), pa.string()
                ),
            }
        )

    def merge(self, keys: bytes, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = np.frombuffer(keys, self.entry)
        first_indices, group_ids = group_equal_keys(buckets, entries["key"])
        merged = entries[first_indices]
        merged["context"] = _merge_contexts(entries["context"], group_ids)
        return merged, group_ids

    def split(self, answers: bytes) -> np.ndarray:
        return np.frombuffer(answers, np.uint8)

    def _windows(self, words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each window's start position, row index, hash and preceding word hash."""
        hashes = hash_words(words)
        counts = np.maximum(np.diff(offsets) - self.window + 1, 0)
        positions = concat_ranges(offsets[:-1], counts)
        rows = np.repeat(np.arange(len(counts)), counts)
        prev_hashes = (hashes[positions - 1] >> np.uint64(33)).astype(np.int64)
        prev_hashes[positions == offsets[rows]] = 0
        return positions, rows, hash_ngrams(hashes, self.window)[positions], prev_hashes


def _merge_contexts(contexts: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Merge the contexts in each group of equal windows, which come from different documents."""
    is_shared = np.bincount(group_ids, 1 + (contexts & 1)) > 1
    return _common_value_per_group(contexts >> 1, group_ids) << 1 | is_shared


def _common_value_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the value shared by all members of each group, or 0 if they differ."""
    common = np.zeros(group_ids.max(initial=-1) + 1, values.dtype)
    common[group_ids] = values
    common[group_ids[common[group_ids] != values]] = 0
    return common


def _remove_spans_in_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for rows in batch_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES // 2
        ):
            yield _remove_spans(texts[rows], spans[rows])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge and remove each text's spans. The output text is null for rows without spans."""
    word_counts = np.diff(split_words(texts.fill_null(""))[1])
    deduped_texts = [None] * len(texts)
    merged_spans = [[]] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        size = word_counts[row] + 1
        starts, stops = (
            np.bincount(positions, minlength=size)
            for positions in spans[row].values.flatten()
        )
        is_covered = np.cumsum(starts - stops) > 0
        bounds = np.flatnonzero(np.diff(is_covered, prepend=False)).tolist()
        merged_spans[row] = list(zip(bounds[::2], bounds[1::2], strict=True))
        words = _WORD_WITH_WHITESPACE.findall(texts[row].as_py())
        retained_spans = zip(
            [0, *bounds[1::2]], [*bounds[::2], len(words)], strict=True
        )
        deduped_texts[row] = "".join(
            word for start, stop in retained_spans for word in words[start:stop]
        )
    span_type = pa.struct({"start": pa.int64(), "stop": pa.int64()})
    columns = [
        pa.array(deduped_texts, pa.string()),
        word_counts,
        pa.array(merged_spans, pa.list_(span_type)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "spans"])
