"""Test block joins on a synthetic corpus split into bucket groups (lanes), as at multi-TB scale."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_documents, replace_words, random_text
from tests.support.results import collect_sorted_rows
from tillhouse.llm import bpe
from tillhouse.llm.block_join import BlockKeys, group_equal_keys, join_blocks
from tillhouse.llm.jaccard import jaccard_join
from tillhouse.llm.queries import load_production_ranks
from tillhouse.llm.substrings import remove_duplicate_substrings

NUM_BUCKET_GROUPS = 4
FOOTER = random_text(999, 20)
ROWS = [
    *((i, f"{random_text(i, 90)} {FOOTER}") for i in range(120)),
    *(
        (200 + i, f"{replace_words(random_text(i, 90), {i})} {FOOTER}")
        for i in range(40)
    ),
    *[(300, None), (301, ""), (302, "größer 語"), (302, "größer 語"), (None, FOOTER)],
    (303, " " * 5_000),
]
OPERATORS = {
    "similar pairs": lambda docs: jaccard_join(docs).pairs,
    "repeats": lambda docs: remove_duplicate_substrings(docs).select(
        "doc_id", "text", "n_removed"
    ),
    "token ids": lambda docs: bpe.encode(docs, load_production_ranks()),
}


def force_bucket_groups(monkeypatch):
    text_bytes = sum(len((text or "").encode()) for _, text in ROWS)
    monkeypatch.setattr(
        "tillhouse.llm.block_join.TEXT_PER_LANE", text_bytes // NUM_BUCKET_GROUPS + 1
    )
    monkeypatch.setattr("tillhouse.llm.block_join.TEXT_PER_BUCKET", text_bytes // 10)


@pytest.mark.parametrize("name", OPERATORS)
def test_bucket_groups_do_not_change_results(spark, small_blocks, monkeypatch, name):
    baseline = collect_sorted_rows(OPERATORS[name](make_documents(spark, ROWS)))
    force_bucket_groups(monkeypatch)
    assert len(baseline) >= 40
    assert collect_sorted_rows(OPERATORS[name](make_documents(spark, ROWS))) == baseline


def test_hot_key_is_sent_to_its_bucket_once_per_bucket_group(
    spark, small_blocks, monkeypatch
):
    class HotKeyCounter:
        """Emit the same key from every block and return how many copies its bucket received."""

        def keys(self, block, num_buckets):
            return BlockKeys(np.zeros(1, np.uint32), np.array([num_buckets - 1]), block)

        def answer(self, keys):
            return np.full(len(keys) // 4, len(keys) // 4)

        def rows(self, block_state, answers):
            return pa.table({"arrivals": self.split(answers)})

        def merge(self, keys, buckets):
            key_array = np.frombuffer(keys, np.uint32)
            first_indices, group_ids = group_equal_keys(buckets, key_array)
            return key_array[first_indices], group_ids

        def split(self, answers):
            return np.frombuffer(answers, np.int64)

    def collect_key_counts():
        return collect_sorted_rows(
            join_blocks(make_documents(spark, ROWS), HotKeyCounter(), "arrivals bigint")
        )

    baseline = collect_key_counts()
    num_blocks = len(baseline)
    assert (
        num_blocks > 10 * NUM_BUCKET_GROUPS and baseline == [(num_blocks,)] * num_blocks
    )
    force_bucket_groups(monkeypatch)
    assert collect_key_counts() == [(NUM_BUCKET_GROUPS,)] * num_blocks
