"""Joins that handle heavily skewed join keys."""

import json
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions import exprs
from tillhouse.functions.text import format_column_list, quote_name
from tillhouse.storage.frames import get_observed_metrics

MAX_HOT_KEYS = 50
"""A hot key covers at least 1 / MAX_HOT_KEYS of the rows, which caps the number of hot keys."""
NUM_SALT_BUCKETS = 1_024
"""Number of salt buckets that a hot key's rows are distributed over."""
SIEVE_WORDS = 2**18
"""Number of 64-bit words per lane in `split_by_bloom_filter`. Must be a power of two."""
BLOOM_KEYS_PER_WORD = 4
"""At this load factor, the false positive rate is below 1%."""
MAX_BLOOM_LANES = 16
"""Caps the Bloom filter's bitset at 32 MB, regardless of the number of keys."""


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join `df`, which may have a hot key, to a `lookup_df` with few rows per key.

    Adaptive query execution (AQE) broadcasts a side that turns out to be small, and otherwise
    splits a skewed partition across tasks. It splits only if both sides come directly from a
    shuffle and no downstream operator relies on the join's partitioning. That fails if the lookup
    was just grouped by the join key, or the result is grouped by it. Also joining on a hash of the
    keys gives the join its own partitioning, which can always be split. The hash is not a column,
    so it is not shuffled, and it comes last, so the output is sorted by key and compresses well.

    `how` is an inner or left join type, and `condition` an extra predicate over both sides.
    """
    renames = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [
        f"{quote_name(left)} = {quote_name(right)}" for left, right in renames.items()
    ]
    hash_condition = f"hash({format_column_list(renames)}) = hash({format_column_list(renames.values())})"
    on = expr(" AND ".join([*key_conditions, hash_condition, f"({condition})"]))
    return df.join(lookup_df.withColumnsRenamed(renames), on, how).drop(
        *renames.values()
    )


def shuffle_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `skew_join` as a sort-merge join, so that neither side is broadcast.

    Spark estimates a side's size from its compressed source files. Exploded rows and strings can
    take a hundred times as much driver memory.
    """
    return skew_join(df, lookup_df.hint("merge"), keys, how)


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], size: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose keys may be in `lookup_df` and the rest.

    The Bloom filter is broadcast as a table of bounded size. There are no false negatives. False
    positives are rare up to a few million keys, and beyond that only affect performance. Given
    `size`, the row count of `lookup_df`, the filter grows to stay selective for up to sixteen times
    as many keys. The keys must have the same types on both sides.
    """
    num_lanes = min(size // (SIEVE_WORDS * BLOOM_KEYS_PER_WORD) + 1, MAX_BLOOM_LANES)
    key_hash = f"xxhash64({format_column_list(keys)})"
    lane_index = (
        f"int(shiftrightunsigned({key_hash}, 48) % {num_lanes})"
        if num_lanes > 1
        else "0"
    )
    word_index = f"(shiftright({key_hash}, 18) & {SIEVE_WORDS - 1})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    lane_words = ", ".join(
        f"bit_or(if(_lane = {lane}, _bits, 0L))" for lane in range(num_lanes)
    )
    masks_df = lookup_df.select(*exprs(_word=word_index, _lane=lane_index, _bits=mask))
    bloom_df = masks_df.groupBy("_word").agg(*exprs(_bits=f"array({lane_words})"))
    joined_df = df.join(broadcast(bloom_df), expr(f"{word_index} = _word"), "left")
    may_match = expr(f"(coalesce(_bits[{lane_index}], 0L) & ({mask})) = ({mask})")
    return joined_df.filter(may_match).drop(*bloom_df.columns), joined_df.filter(
        ~may_match
    ).drop(*bloom_df.columns)


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "left_semi", "left_anti"],
    condition: str = "true",
    size: int = 0,
) -> DataFrame:
    """Run `skew_join` for a lookup with few matches, shuffling only rows that pass a Bloom filter.

    Both sides may be read twice, so they should be materialized or cheap to recompute. `size` is
    the row count of the lookup, as in `split_by_bloom_filter`.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup_df, keys, size)
    joined_df = skew_join(candidates_df, lookup_df, keys, how, condition)
    if how == "left_semi":
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def hot_keys(df: DataFrame, key: str) -> list:
    """Find the keys worth salting, in a single pass that shuffles only fixed-size sketches."""
    return _select_hot_keys(*df.select(*_key_sketch(key)).first())


class HotKeyObserver:
    """Finds the same keys as `hot_keys` from observed metrics, avoiding an extra scan."""

    def __init__(self, key: str) -> None:
        self.key = key
        self._observation = Observation()

    def over(self, df: DataFrame) -> DataFrame:
        """Return `df` with an observation that collects key frequencies during its next action."""
        return df.observe(self._observation, *_key_sketch(self.key))

    def hot_keys(self) -> list:
        """Return the keys worth salting. Blocks until the observed action has finished."""
        metrics = get_observed_metrics(self._observation)
        return _select_hot_keys(**metrics) if metrics else []


def _key_sketch(key: str) -> list:
    top_k = f"approx_top_k({quote_name(key)}, {MAX_HOT_KEYS}, {20 * MAX_HOT_KEYS})"
    return [expr(f"to_json({top_k}) AS commonest"), expr("count(*) AS total")]


def _select_hot_keys(commonest: str, total: int) -> list:
    min_count = max(total / MAX_HOT_KEYS, NUM_SALT_BUCKETS)
    return [
        entry["item"]
        for entry in json.loads(commonest)
        if entry["count"] >= min_count and "item" in entry
    ]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_values: Sequence,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run `skew_join`, salting the rows whose join key is in `hot_values`.

    AQE handles skew only once a partition reaches hundreds of megabytes. Here a hot key's rows are
    salted up front with a hash of the `spread_by` column, and its lookup rows are replicated to
    every salt bucket. The choice of hot keys does not affect the result.
    """
    if not hot_values:
        return skew_join(df, lookup_df, [key], how)
    num_buckets = when(col(key).isin(*hot_values), NUM_SALT_BUCKETS).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return skew_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")
