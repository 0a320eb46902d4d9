"""Words and n-gram hashes for a block of texts at a time, inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of many ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows of these sizes into runs of about `limit`, to be worked on one after the other."""
    _, firsts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)
    for first, stop in pairwise([*firsts, len(sizes)]):
        yield slice(first, stop)
        # Arrow would keep freed memory, also while the worker process idles.
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, split at ASCII white space, and each text's offset among them."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(filled),
        lengths_to_offsets(filled)[
            lengths_to_offsets(pieces.value_lengths().to_numpy())
        ],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word. Each distinct word is hashed once."""
    coded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = map(
        xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(coded.dictionary))[
        coded.indices.to_numpy()
    ]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` consecutive word hashes, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    grams = np.zeros(count, np.uint64)
    for shift in range(width):
        grams += hashes[shift : shift + count]
        grams *= _ODD_MULTIPLIER
        grams ^= grams >> np.uint64(29)
    return grams


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted, distinct hashes of `width` consecutive words, with A-Z lower-cased.

    A shorter text has its whole sequence as its one shingle, and a blank text has none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    grams, sets = hash_ngrams(hashes, width), []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < width:
            sets.append(hash_ngrams(hashes[start:stop], max(stop - start, 1)))
        else:
            own = np.sort(grams[start : stop - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
    return sets
