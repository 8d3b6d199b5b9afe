"""Toxicity scoring with a bidirectional GRU and attention, applied to every overlapping window of a text.

A final logistic regression combines a text's two highest window logits with its most toxic span of windows, so
benign text cannot dilute a toxic passage. The network is small and is trained on a bounded sample of labelled texts.
Scoring is a column expression, so it needs no shuffle and leaves rows and other columns unchanged.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tillhouse.llm.batches import (
    TokenizedTexts,
    prepare_arrow_text,
    bounded_slices,
    segment_ids,
)
from tillhouse.llm.corpus import consistent_labels
from tillhouse.llm.cues import select_features, near_duplicate_weights
from tillhouse.llm.expressions import sanitize_text
from tillhouse.llm.gru import Adam, Weights, backward, forward, init_weights, sigmoid
from tillhouse.llm.word_inputs import (
    FeatureOccurrences,
    Windows,
    build_windows,
    find_features,
    is_whole_word,
    tokenize_words,
    get_window_word_codes,
)
from tillhouse.storage.scratch import materialize, scratch_scope

# A word's input vector is its own embedding concatenated with the sum of its character n-gram embeddings.
_EMBEDDING = 4
_UNITS = 8
_WINDOWS_AT_ONCE = 512
_STRETCH_WINDOWS = 12
_ROUNDS = 3
_STEPS_PER_ROUND = 60
_WINDOWS_PER_LABEL = 48
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.3
_CUE_SCALE = 3.0
_NEWTON_STEPS, _RIDGE = 25, 1.0
# Regularize toward max pooling: by default, a text gets the score of its most toxic window.
_PRIOR_VERDICT = (0, 1, 0, 0)


class ToxicityModel(NamedTuple):
    """Word and n-gram feature keys, their embeddings, the GRU weights, and the logistic regression coefficients."""

    features: np.ndarray
    embeddings: np.ndarray
    network: Weights
    verdict: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is toxic. Null texts and texts without words score 0."""

        @arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for batch_slice in bounded_slices(texts):
                    yield pa.array(_score_texts(self, texts[batch_slice]))

        return score_batches(prepare_arrow_text(text))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows whose `text` scores below the threshold, unchanged. Duplicates are all kept or all dropped."""
    return docs.filter(model.score("text") < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 10 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the texts in `docs` that have a label in `labels` (`doc_id`, `label`).

    Sampling is hash-based, so it doesn't depend on partitioning. The sample has at most `max_examples` whole texts,
    with up to a third of that limit toxic, and at most `max_bytes` of text; texts over a tenth of `max_bytes` are
    skipped. Texts are deduplicated. Null ids and null or conflicting labels are ignored. Unless both classes are
    present, every text with words scores the smoothed fraction of toxic examples, or 0.5 if the sample is empty.
    """
    texts, is_toxic = _sample_training_data(docs, labels, max_examples, max_bytes)
    return fit_toxicity(texts, is_toxic, seed)


def fit_toxicity(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model to in-memory texts using multiple-instance learning.

    All windows of a clean text are negatives, and hard negatives are sampled more often. Windows of a toxic text are
    sampled by how likely they are to explain its label, first by their cue scores and then by the model's predictions.
    """
    rng = np.random.default_rng(seed)
    network = init_weights(2 * _EMBEDDING, _UNITS, rng)
    if len(set(labels.tolist())) < 2:
        coefficients = np.array(
            [np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)), 0, 0, 0]
        )
        return ToxicityModel(
            np.empty(0, np.uint64),
            np.empty((0, _EMBEDDING), np.float32),
            network,
            coefficients,
        )

    weights = near_duplicate_weights(texts)
    words = tokenize_words(texts)
    pa.default_memory_pool().release_unused()
    windows = build_windows(words)
    features, cue_scores = select_features(words, labels, weights)
    embeddings = rng.normal(0, 0.02, (len(features), _EMBEDDING)).astype(np.float32)
    embeddings[:, 0] += _CUE_SCALE * cue_scores
    model = ToxicityModel(features, embeddings, network, np.zeros(4))
    optimizer = Adam(network, _NETWORK_RATE)
    occurrences = find_features(words.vocabulary, features)

    cue_cumsum = np.append(
        0,
        np.bincount(
            occurrences.word, cue_scores[occurrences.feature], len(words.vocabulary)
        )[words.codes].cumsum(),
    )
    window_scores = np.clip(cue_cumsum[windows.ends] - cue_cumsum[windows.starts], 0, 1)
    for _ in range(_ROUNDS):
        for window_ids in _sample_balanced_batches(windows, labels, window_scores, rng):
            _train_step(
                model,
                optimizer,
                get_window_word_codes(words, windows, window_ids),
                occurrences,
                len(words.vocabulary),
            )
        logits = _window_logits(model, words, windows, occurrences)
        window_scores = sigmoid(logits)
    return model._replace(
        verdict=_fit_logistic_regression(
            _pool_window_logits(logits, windows), labels, weights / weights.mean()
        )
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    valid_labels = consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id"
    )

    def sample_class(label: int, count: int) -> DataFrame:
        return (
            valid_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(count)
        )

    sampled_labels = broadcast(
        sample_class(1, max_examples // 3).union(
            sample_class(0, max_examples - max_examples // 3)
        )
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select(sanitize_text().alias("text"), "label")
    )
    distinct_texts = (
        texts.filter(octet_length("text") <= max_bytes // 10)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    with scratch_scope():
        examples = materialize(
            distinct_texts.withColumns(
                {"draw": xxhash64("text"), "bytes": octet_length("text")}
            )
        )
        sizes = examples.select("draw", "bytes").orderBy("draw").take(max_examples)
        num_within_budget = np.searchsorted(
            np.cumsum([row.bytes for row in sizes]), max_bytes, side="right"
        )
        sample = (
            examples.filter(col("draw") <= sizes[num_within_budget - 1].draw)
            if num_within_budget
            else examples.limit(0)
        )
        table = sample.toArrow().sort_by("draw")
    return table["text"].combine_chunks(), table["label"].to_numpy()


def _sample_balanced_batches(
    windows: Windows,
    labels: np.ndarray,
    window_scores: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample one row of window indices per step, the first half from clean texts and the second from toxic ones."""
    text_ids = segment_ids(windows.offsets)
    window_scores = window_scores + 1e-9
    clean_weights = np.where(
        labels[text_ids] == 0,
        window_scores + window_scores[labels[text_ids] == 0].mean(),
        0,
    )
    toxic_weights = np.where(
        labels[text_ids] == 1,
        window_scores / np.add.reduceat(window_scores, windows.offsets[:-1])[text_ids],
        0,
    )
    shape = _STEPS_PER_ROUND, _WINDOWS_PER_LABEL
    return np.hstack(
        [
            rng.choice(len(text_ids), shape, p=weight / weight.sum())
            for weight in (clean_weights, toxic_weights)
        ]
    )


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    codes: np.ndarray,
    occurrences: FeatureOccurrences,
    vocab_size: int,
) -> None:
    """Take one gradient step on a batch's cross-entropy loss, updating the network and the batch's word embeddings."""
    batch_vocab, local_codes = np.unique(codes, return_inverse=True)
    global_to_local = np.full(vocab_size + 1, -1)
    global_to_local[batch_vocab] = np.arange(len(batch_vocab))
    in_batch = global_to_local[occurrences.word] >= 0
    occurrences = FeatureOccurrences(
        global_to_local[occurrences.word[in_batch]], occurrences.feature[in_batch]
    )

    trace = forward(
        model.network,
        _embed_words(model, occurrences, len(batch_vocab))[local_codes],
        codes >= 0,
        for_training=True,
    )
    targets = np.repeat(np.float32([0, 1]), _WINDOWS_PER_LABEL)
    gradients, d_inputs = backward(
        model.network, trace, (sigmoid(trace.logits) - targets) / len(targets)
    )
    optimizer.step(gradients)
    d_words = np.zeros((len(batch_vocab), 2, _EMBEDDING), np.float32)
    np.add.at(d_words, local_codes.ravel(), d_inputs.reshape(-1, 2, _EMBEDDING))
    np.subtract.at(
        model.embeddings,
        occurrences.feature,
        _EMBEDDING_RATE
        * d_words[occurrences.word, _feature_type_index(model, occurrences)],
    )


def _feature_type_index(
    model: ToxicityModel, occurrences: FeatureOccurrences
) -> np.ndarray:
    return np.where(is_whole_word(model.features[occurrences.feature]), 0, 1)


def _embed_words(
    model: ToxicityModel, occurrences: FeatureOccurrences, vocab_size: int
) -> np.ndarray:
    """Return the input vector for each vocabulary word, plus a final row of zeros for padding."""
    vectors = np.zeros((vocab_size + 1, 2, _EMBEDDING), np.float32)
    np.add.at(
        vectors,
        (occurrences.word, _feature_type_index(model, occurrences)),
        model.embeddings[occurrences.feature],
    )
    return vectors.reshape(len(vectors), -1)


def _window_logits(
    model: ToxicityModel,
    words: TokenizedTexts,
    windows: Windows,
    occurrences: FeatureOccurrences,
) -> np.ndarray:
    vectors = _embed_words(model, occurrences, len(words.vocabulary))
    logits = []
    for start in range(0, len(windows.starts), _WINDOWS_AT_ONCE):
        codes = get_window_word_codes(
            words, windows, slice(start, start + _WINDOWS_AT_ONCE)
        )
        logits.append(
            forward(model.network, vectors.take(codes, axis=0), codes >= 0).logits
        )
    return np.concatenate(logits).astype(np.float64)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    words = tokenize_words(texts)
    windows = build_windows(words)
    logits = _window_logits(
        model, words, windows, find_features(words.vocabulary, model.features)
    )
    return np.where(
        np.diff(words.offsets) > 0,
        sigmoid(_pool_window_logits(logits, windows) @ model.verdict),
        0.0,
    )


def _pool_window_logits(logits: np.ndarray, windows: Windows) -> np.ndarray:
    """Return, per text, an intercept term, the top two window logits, and its most toxic span's log mean probability."""
    starts = windows.offsets[:-1]
    ends = windows.offsets[1:]
    text_ids = segment_ids(windows.offsets)
    sorted_logits = logits[np.lexsort((logits, text_ids))]
    prefix_sums = np.append(0, sigmoid(logits).cumsum())
    span_sums = (
        prefix_sums[
            np.minimum(np.arange(len(logits)) + _STRETCH_WINDOWS, ends[text_ids])
        ]
        - prefix_sums[:-1]
    )
    max_span_mean = np.maximum.reduceat(span_sums, starts) / np.minimum(
        ends - starts, _STRETCH_WINDOWS
    )
    top_logits = sorted_logits[ends - 1]
    second_logits = sorted_logits[np.maximum(ends - 2, starts)]
    return np.column_stack(
        [
            np.ones(len(top_logits)),
            top_logits,
            second_logits,
            np.log(max_span_mean + 1e-6),
        ]
    )


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    coefficients = np.zeros(inputs.shape[1])
    ridge = _RIDGE * np.eye(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ coefficients)
        hessian = (
            inputs.T * (weights * probabilities * (1 - probabilities)) @ inputs + ridge
        )
        gradient = inputs.T @ (weights * (probabilities - labels)) + ridge @ (
            coefficients - _PRIOR_VERDICT
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
