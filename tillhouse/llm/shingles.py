"""Word shingle sets, represented as sorted 64-bit hashes.

For two texts of n words, the probability of a hash collision between different shingles is about n^2 / 2^64.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.batches import (
    prepare_arrow_text,
    bounded_slices,
    hash_strings,
    run_offsets,
    splitmix64,
    split_words,
)

_ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the hashes of each text's distinct `width`-word shingles, after lowercasing ASCII letters.

    A text with fewer than `width` words produces a single shingle, and a text without words produces none.
    """
    vocabulary, codes, offsets = split_words(texts, _ASCII_LOWER)
    word_hashes = hash_strings(vocabulary)[codes]
    shingle_hashes = _window_hashes(word_hashes, width)
    sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_offsets(sorted_hashes)[:-1]])
        else:
            sets.append(_window_hashes(word_hashes[start:end], max(1, end - start)))
    return sets


def shingle_count(text: Column | str, width: int) -> Column:
    """Count the distinct shingles in a text. Returns 0 for null."""

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        sizes = [
            len(shingles)
            for rows in bounded_slices(texts)
            for shingles in shingle_sets(texts[rows], width)
        ]
        return pa.array(sizes, pa.int64())

    return count(prepare_arrow_text(text))


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes.view(np.int64)
