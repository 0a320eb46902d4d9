"""Detect benchmark contamination in training texts using spaced seeds, allowing word substitutions.

A seed hashes the tokens at the 1 positions of a mask and ignores those at the 0 positions (Ma,
Tromp and Li, 2002). Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillhouse.functions import exprs
from tillhouse.llm.frames import (
    TEXT_EXPR,
    select_keyed_texts,
    range_array,
    staged,
    unpack_row_struct,
    join_document_results,
)
from tillhouse.operators.joins import skew_join

MAX_BROADCAST_TOKENS = 500_000
"""Maximum benchmark size for a broadcast join. Larger benchmarks use a shuffle join."""

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_UNSPACED_SCRIPTS = (
    "Han",
    "Hiragana",
    "Katakana",
    "Yi",
    "Thai",
    "Lao",
    "Khmer",
    "Myanmar",
)
# The Japanese long vowel marks belong to no specific script, so they are listed explicitly.
_UNSPACED_CHARS = (
    "".join(rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS) + r"\x{30FC}\x{FF70}"
)
# Matching ASCII first avoids the script lookup for most characters.
_WORD_PATTERN = (
    rf"[a-z0-9[{_WORD_CHARS}&&[^{_UNSPACED_CHARS}]]]+|[{_WORD_CHARS}]\p{{M}}*"
)
_WORDS_EXPR = f"regexp_extract_all(lower({TEXT_EXPR}), r'{_WORD_PATTERN}', 0)"
_TOKENS_EXPR = f"transform({_WORDS_EXPR}, word -> xxhash64(word))"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: `window` consecutive item tokens with at most `substitutions` mismatches.

    For any set of mismatch positions, one of the `masks` must fit in the window with no mismatch at
    its 1 positions. Masks that could miss an overlap raise a ValueError.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1111101", "1011000111")

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window:
            raise ValueError("a window must be longer than its substitutions")
        if any(set(mask) - {"0"} != {"1"} for mask in self.masks):
            raise ValueError(
                "a mask consists of ones and zeros, and has at least one 1"
            )
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with changes at {mismatches}"
                )


DEFAULT_RULE = OverlapRule()


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Find every overlap between `docs` and the items (`item_id`, `text`) of `benchmark`.

    Returns one row per document, item and alignment: `doc_id`, `row_key`, `item_id`, the token
    positions `doc_start` and `item_start` of the first matching window, `n_tokens` from there to
    the end of the last matching window, and the number of `substitutions` in that span.

    Tokens are lower-cased runs of letters and digits, or single characters in scripts written
    without spaces, such as Chinese, Japanese and Thai. An item shorter than the window requires an
    exact, full match, and can be as short as one token. Null and empty texts never match. Duplicate
    rows count once, and null ids are preserved.
    """
    items = staged(
        benchmark.selectExpr("item_id", f"{_TOKENS_EXPR} AS item")
        .distinct()
        .selectExpr("*", "xxhash64(item_id, item) AS item_key")
    )
    too_short = f"size(item) BETWEEN 1 AND {min(map(len, rule.masks)) - 1}"
    n_tokens, short_sizes = items.selectExpr(
        "sum(size(item) + 1)", f"collect_set(size(item)) FILTER (WHERE {too_short})"
    ).first()
    use_broadcast = (n_tokens or 0) <= max_broadcast_tokens
    # Items shorter than all of the rule's masks are hashed in full as a single seed.
    exact_masks = ["1" * size for size in sorted(short_sizes)]

    def join_items(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        return (
            df.join(broadcast(lookup), key)
            if use_broadcast
            else skew_join(df, lookup, [key])
        )

    texts = select_keyed_texts(docs)
    item_tokens = items.selectExpr("item_key", "item AS tokens")
    item_seeds = _generate_seeds(item_tokens, rule.masks, "item_position")
    for mask in exact_masks:
        short_items = item_tokens.filter(f"size(tokens) = {len(mask)}")
        item_seeds = item_seeds.unionByName(
            _generate_seeds(short_items, [mask], "item_position")
        )
    tokenised = texts.selectExpr("row_key", f"{_TOKENS_EXPR} AS tokens")
    hits = staged(
        join_items(
            _generate_seeds(tokenised, [*rule.masks, *exact_masks], "position"),
            item_seeds,
            "seed",
        )
        .selectExpr("row_key", "item_key", "position - item_position AS shift")
        .distinct()
    )
    candidates = texts.join(
        hits.select("row_key").distinct(), "row_key", "left_semi"
    ).distinct()
    candidates = candidates.selectExpr("doc_id", "row_key", f"{_TOKENS_EXPR} AS tokens")
    return _verify_seed_hits(
        skew_join(join_items(hits, items, "item_key"), candidates, ["row_key"]), rule
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Add `contaminated`, `n_items` (overlapping item count) and `longest_overlap` (in tokens).

    Preserves all rows and overwrites columns of the same name. See `find_benchmark_overlaps`.
    """
    overlap_stats = staged(
        find_benchmark_overlaps(docs, benchmark, rule)
        .groupBy("doc_id", "row_key")
        .agg(*exprs(items="count(DISTINCT struct(item_id))", longest="max(n_tokens)"))
    )
    return unpack_row_struct(
        join_document_results(docs, overlap_stats),
        contaminated="items IS NOT NULL",
        n_items="coalesce(items, 0)",
        longest_overlap="coalesce(longest, 0)",
    )


def _generate_seeds(
    df: DataFrame, masks: Sequence[str], position_col: str
) -> DataFrame:
    """Explode `tokens` into one `seed` row for each mask and each position where it fits."""
    seed_exprs = []
    for mask in masks:
        tokens = ", ".join(
            f"tokens[{position_col} + {offset}]" for offset in _mask_offsets(mask)
        )
        in_bounds = f"{position_col} + {len(mask)} <= size(tokens)"
        seed_exprs.append(f"if({in_bounds}, xxhash64('{mask}', {tokens}), NULL)")
    # An outer explode keeps Spark from tokenising a second time to test for an empty array.
    return (
        df.selectExpr("*", f"posexplode_outer(tokens) AS ({position_col}, token)")
        .selectExpr(
            "* EXCEPT (tokens, token)",
            f"explode(array({', '.join(seed_exprs)})) AS seed",
        )
        .filter("seed IS NOT NULL")
    )


def _verify_seed_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Align the item and document at each seed hit's offset and find the matching windows."""
    first = "greatest(0, -shift)"
    stop = "least(size(item), size(tokens) - shift)"
    aligned = hits.selectExpr(
        "doc_id",
        "row_key",
        "item_id",
        "shift",
        f"{first} AS first",
        f"transform({range_array(first, stop)}, i -> item[i] <> tokens[i + shift]) AS changed",
        f"least(size(item), {rule.window}) AS width",
        f"if(size(item) < {rule.window}, 0, {rule.substitutions}) AS allowed",
    )

    def count_mismatches(start: str, length: str) -> str:
        return f"size(array_remove(slice(changed, {start} + 1, {length}), false))"

    starts = range_array("0", "size(changed) - width + 1")
    windows = (
        f"filter({starts}, start -> {count_mismatches('start', 'width')} <= allowed)"
    )
    return (
        aligned.selectExpr("*", f"explode(array({windows})) AS windows")
        .filter("size(windows) > 0")
        .selectExpr(
            "*",
            "windows[0] AS start",
            "array_max(windows) + width - windows[0] AS length",
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "item_id",
            "first + start + shift AS doc_start",
            "first + start AS item_start",
            "length AS n_tokens",
            f"{count_mismatches('start', 'length')} AS substitutions",
        )
    )
