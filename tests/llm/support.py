"""Helpers for building small, synthetic test corpora."""

import random

from tillhouse.storage.frames import create_small_df

DOC_SCHEMA = {"doc_id": "bigint", "text": "string"}


def random_text(seed, num_words, vocabulary=5_000):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text, positions, prefix="x"):
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split(" ")
    return " ".join(
        f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_documents(spark, rows, *conflicting_columns):
    """Build a `(doc_id, text)` DataFrame in up to two partitions, with extra columns set to "mine"."""
    df = create_small_df(spark, DOC_SCHEMA, list(rows)).coalesce(2)
    return with_conflicting_columns(df, *conflicting_columns)


def with_conflicting_columns(df, *names):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def split_ascii_words(text):
    return (text or "").encode().split()
