"""Build network inputs from text: overlapping word windows with whole-word and character n-gram features."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    TokenizedTexts,
    to_byte_buffer,
    hash_strings,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    splitmix64,
    split_words,
)

WINDOW_WORDS = 32
_STRIDE_WORDS = 24
_VOCABULARY_CHUNK_SIZE = 16_384
# Byte lengths of the n-grams extracted at every position in a word, and of those extracted only as prefixes.
_NGRAM_BYTES = (5, 4)
_STEM_BYTES = range(12, 5, -1)
# The high bit of a feature key distinguishes whole words from n-grams.
_WHOLE_WORD_FLAG = np.uint64(1 << 63)
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    string.ascii_lowercase.encode().ljust(26 + 32, b" "),
)


class FeatureOccurrences(NamedTuple):
    """Parallel arrays of vocabulary and feature indices, with one entry per known feature found in a word."""

    word: np.ndarray
    feature: np.ndarray


class Windows(NamedTuple):
    """Window boundaries. Text i has windows `offsets[i]` up to `offsets[i + 1]`; window w starts at word `starts[w]`."""

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words on whitespace and ASCII punctuation."""
    words = split_words(texts, _NORMALIZATION_TABLE)
    return words._replace(vocabulary=pc.utf8_lower(words.vocabulary))


def build_windows(words: TokenizedTexts) -> Windows:
    """Build overlapping windows that cover every word. A text without words gets one empty window."""
    overflow_lengths = np.maximum(np.diff(words.offsets) - WINDOW_WORDS, 0)
    offsets = lengths_to_offsets(1 - (-overflow_lengths // _STRIDE_WORDS))
    text_idx = segment_ids(offsets)
    starts = words.offsets[text_idx] + segment_positions(offsets) * _STRIDE_WORDS
    return Windows(
        offsets, starts, np.minimum(starts + WINDOW_WORDS, words.offsets[text_idx + 1])
    )


def get_window_word_codes(
    words: TokenizedTexts, windows: Windows, window_idx: np.ndarray | slice
) -> np.ndarray:
    """Return the selected windows' word codes with shape (step, window), padding short windows with -1."""
    positions = windows.starts[window_idx] + np.arange(WINDOW_WORDS)[:, None]
    is_word = positions < windows.ends[window_idx]
    codes = np.full(positions.shape, -1)
    codes[is_word] = words.codes[positions[is_word]]
    return codes


def iter_feature_keys(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature keys) for whole words, then for each n-gram length in descending order.

    Words are padded with a space on both sides so that n-grams can distinguish prefixes and suffixes.
    """
    yield np.arange(len(vocabulary)), hash_strings(vocabulary) | _WHOLE_WORD_FLAG
    space = pa.scalar(" ", vocabulary.type)
    separator = pa.scalar("", vocabulary.type)
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, vocabulary, space, separator)
    )
    # Overlapping view: element i holds the eight bytes starting at byte i.
    uint64_view = np.ndarray(len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1)

    def compute_ngram_keys(starts: np.ndarray, length: int) -> np.ndarray:
        if length < 8:
            return uint64_view[starts] & (1 << 8 * length) - 1
        return (
            splitmix64(
                splitmix64(uint64_view[starts]) + uint64_view[starts + length - 8]
            )
            >> 1
        )

    for length in _STEM_BYTES:
        word_idx = np.flatnonzero(np.diff(offsets) >= length)
        yield word_idx, compute_ngram_keys(offsets[word_idx], length)
    for length in _NGRAM_BYTES:
        ngram_offsets = lengths_to_offsets(np.maximum(np.diff(offsets) - length + 1, 0))
        word_idx = segment_ids(ngram_offsets)
        yield word_idx, compute_ngram_keys(
            offsets[word_idx] + segment_positions(ngram_offsets), length
        )


def iter_vocabulary_chunks(vocabulary: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, vocabulary chunk) pairs. Generating all n-grams at once would use too much memory."""
    for start in range(0, max(1, len(vocabulary)), _VOCABULARY_CHUNK_SIZE):
        yield start, vocabulary[start : start + _VOCABULARY_CHUNK_SIZE]


def find_features(vocabulary: pa.Array, known_keys: np.ndarray) -> FeatureOccurrences:
    """Find the occurrences of `known_keys` in each vocabulary word."""
    words = [np.empty(0, int)]
    features = [np.empty(0, int)]
    for start, chunk in iter_vocabulary_chunks(vocabulary):
        for word_idx, keys in iter_feature_keys(chunk):
            feature_idx = (
                pc.index_in(keys, pa.array(known_keys, pa.uint64()))
                .fill_null(-1)
                .to_numpy()
            )
            words.append(start + word_idx[feature_idx >= 0])
            features.append(feature_idx[feature_idx >= 0])
    return FeatureOccurrences(np.concatenate(words), np.concatenate(features))


def is_whole_word(keys: np.ndarray) -> np.ndarray:
    return keys >= _WHOLE_WORD_FLAG
