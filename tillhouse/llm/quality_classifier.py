"""Document quality scoring from text statistics alone, using quadratic discriminant analysis.

High-quality text forms one tight cluster surrounded by low-quality text, so the classes aren't linearly separable.
Proportions get a variance-stabilising transform and lengths a log transform, to make the classes more Gaussian.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillhouse.llm.batches import (
    to_byte_buffer,
    prepare_arrow_text,
    bounded_slices,
    segment_ids,
    reduce_segments,
    run_offsets,
    split_words,
)
from tillhouse.llm.corpus import consistent_labels
from tillhouse.llm.discriminant import fit_discriminant
from tillhouse.operators.skew import salted_join
from tillhouse.storage.scratch import materialize

# Character classes whose proportions are used as features.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#*$%&|<>{}[]^~\\",
    "exclamations": "!?",
    "stops": ".,;:",
}
STATISTICS = (
    "words",
    "word_length",
    "variety",
    "commonest_word",
    "echoed_words",
    "short_words",
    "line_breaks",
    "duplicate_lines",
    *_CHARACTER_CLASSES,
)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on all `labels` (`doc_id`, `label`), and return `doc_id` and `score` for every row of `docs`.

    The score is the probability of label 1 and depends only on `text`, so identical texts tie. Texts are read once.

    Null text is scored as empty. Duplicate rows and null ids are each scored. Null or conflicting labels are
    ignored, and all texts get the same score unless both classes are present. Other columns are ignored, and empty
    input produces empty output.
    """
    features_df = materialize(
        docs.select("doc_id", text_statistics("text").alias("features"))
    )
    train_df = salted_join(features_df, consistent_labels(labels), ["doc_id"], "inner")
    model = fit_discriminant(train_df, len(STATISTICS))
    return features_df.select("doc_id", model.probability("features").alias("score"))


def text_statistics(text: Column | str) -> Column:
    """Compute the transformed `STATISTICS` over the full text, as an array of finite doubles."""

    @arrow_udf("array<double>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in bounded_slices(texts):
                values = _compute_statistics(texts[batch_slice]).ravel()
                yield pa.ListArray.from_arrays(
                    np.arange(0, len(values) + 1, len(STATISTICS), dtype=np.int32),
                    values,
                )

    return extract_features(prepare_arrow_text(text))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    vocabulary, codes, offsets = split_words(texts)
    vocab_bytes, vocab_offsets = to_byte_buffer(vocabulary)
    word_length = pc.utf8_length(vocabulary).to_numpy()
    n_words = np.diff(offsets)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, vocab_values[codes], offsets)

    def count_chars(chars: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(chars.encode()))
        return sum_per_text(
            reduce_segments(np.add, byte_mask[vocab_bytes], vocab_offsets)
        )

    n_chars = sum_per_text(word_length)
    n_distinct_words, top_word_count = _repetition_counts(codes, offsets)
    repeats_previous = np.diff(codes, prepend=-1) == 0
    repeats_previous[offsets[:-1][n_words > 0]] = False
    lines = pc.split_pattern(texts, "\n")
    line_offsets = lines.offsets.to_numpy()
    n_lines = np.diff(line_offsets)
    n_distinct_lines, _ = _repetition_counts(
        lines.values.dictionary_encode().indices.to_numpy(), line_offsets
    )
    features = {
        "words": np.log1p(n_words),
        "word_length": np.log1p(n_chars / np.maximum(n_words, 1)),
        "variety": np.log1p(n_distinct_words) / np.log1p(np.maximum(n_words, 1)),
        "commonest_word": _arcsine_transform(top_word_count - 1, n_words),
        "echoed_words": _arcsine_transform(
            reduce_segments(np.add, repeats_previous, offsets), n_words
        ),
        "short_words": _arcsine_transform(sum_per_text(word_length <= 3), n_words),
        "line_breaks": _arcsine_transform(n_lines - 1, n_words),
        "duplicate_lines": _arcsine_transform(n_lines - n_distinct_lines, n_lines),
    } | {
        name: _arcsine_transform(count_chars(chars), n_chars)
        for name, chars in _CHARACTER_CLASSES.items()
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _arcsine_transform(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(np.clip(counts / np.maximum(totals, 1), 0, 1)))


def _repetition_counts(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the count of the most frequent code in each segment."""
    run_starts = run_offsets(np.sort(segment_ids(offsets) << 32 | codes))
    segment_bounds = np.searchsorted(run_starts, offsets)
    return np.diff(segment_bounds), reduce_segments(
        np.maximum, np.diff(run_starts), segment_bounds
    )
