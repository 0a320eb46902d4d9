import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents, random_text
from tests.support.results import executed_plan, collect_sorted_rows
from tests.support.results import settings as spark_settings
from tillhouse.llm import bpe
from tillhouse.llm.queries import load_production_ranks
from tillhouse.storage.frames import create_small_df

# Synthetic texts that stress the split pattern and the BPE merges.
TEXTS = [
    None,
    "",
    " ",
    "It's they'll WE'RE  two  spaces \n\n\ttabs    \x1c\x85 end  ",
    "naïve 東京 العربية हिन्दी 🙂👩‍👧 ÿ\x00\x7f 12345.678 ½",
    "<|endoftext|>",
    "\U000323b0's new\ua7ce'll 1\U00011de0't",
    "a" * 50_001,
    "ab" * 20_000 + " " * 3_000,
    random_text(1, 60_000),
    *(random_text(seed, 80, vocabulary=300) for seed in range(30)),
]


@pytest.fixture(scope="module")
def ranks():
    return load_production_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, small_blocks, ranks, library):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (3, "same id"), (None, "no id")]
    decoded = bpe.decode(
        bpe.encode(make_documents(spark, rows, "token_ids", "target"), ranks), ranks
    )
    expected = [
        (i, library.encode_ordinary(text or ""), (text or "").encode())
        for i, text in rows
    ]
    assert sorted(collect_sorted_rows(decoded), key=repr) == sorted(expected, key=repr)


@settings(database=None, deadline=None)
@given(word=st.text("aeinrstéü", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(ranks, library, word):
    assert bpe.merge_bytes(word.encode(), ranks) == library.encode_ordinary(word)


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(pattern):
    text = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    (matched_chars,) = bpe.pre_tokenize(pa.chunked_array([[text]]), pattern)
    assert not set(matched_chars) ^ set(bytes(encoding.encode_ordinary(text)).decode())


def test_texts_are_split_once_and_shuffled_once(spark, ranks):
    plan = executed_plan(
        bpe.encode(make_documents(spark, [(1, "one"), (2, "two")]), ranks)
    )
    assert plan.count("MapInArrow") == plan.count("ReusedExchange") == 1


def test_encoding_is_correct_when_blocks_are_recomputed(
    spark, small_blocks, ranks, library
):
    # With exchange reuse disabled, the two shuffle readers compute the blocks independently.
    rows = list(enumerate(TEXTS[-30:]))
    with spark_settings(spark, {"spark.sql.exchange.reuse": "false"}):
        encoded = collect_sorted_rows(
            bpe.encode(make_documents(spark, rows).repartition(3, "text"), ranks)
        )
    assert encoded == [(doc_id, library.encode_ordinary(text)) for doc_id, text in rows]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_yields_no_token_ids(spark, ranks, rows):
    assert collect_sorted_rows(bpe.encode(make_documents(spark, rows), ranks)) == [
        (i, []) for i, _ in rows
    ]


def test_unknown_and_null_ids_decode_to_null(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"\xff"]], [], None, [None], [1, -5], [10**8]]
    df = create_small_df(
        spark, {"n": "int", "token_ids": "array<int>"}, list(enumerate(id_lists))
    )
    decoded = [
        row[1] for row in collect_sorted_rows(bpe.decode(df, ranks), "n", "decoded")
    ]
    assert decoded == [b"a\xff", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_documents(spark, []), {b"a": 0})
