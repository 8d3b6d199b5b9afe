"""Selection of the words and character n-grams that the toxicity network embeds, with their initial values.

Labels are document-level, and a network with the full vocabulary would overfit the few toxic examples. The
vocabulary is therefore limited to the most frequent words and to cues: features that are significantly more
frequent in toxic texts. Cues are selected greedily: once a stem covers many such words, redundant n-grams that
overlap it get no credit for them.
"""

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    TokenizedTexts,
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
)
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.word_inputs import (
    iter_feature_keys,
    find_features,
    iter_vocabulary_chunks,
)

_MAX_CUES = 2000
_CANDIDATES_PER_KIND = 2000
_CONTEXT_WORDS = 300
# The assumed toxicity odds ratio of a cue, and the minimum log-likelihood ratio against chance to select one.
_CUE_ODDS = 50.0
_MIN_EVIDENCE = 11.0
_SKETCH_SHINGLES = 9


def near_duplicate_weights(texts: pa.Array) -> np.ndarray:
    """Weight each of k near-duplicates by about 1/k, so neutral words in duplicated texts aren't selected as cues."""
    sketches = [
        hashes[:_SKETCH_SHINGLES]
        for part in bounded_slices(texts)
        for hashes in shingle_sets(texts[part], 4)
    ]
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sketches), return_inverse=True, return_counts=True
    )
    counts_per_text = np.split(
        doc_freq[shingle_ids],
        lengths_to_offsets([len(sketch) for sketch in sketches])[1:-1],
    )
    return np.array(
        [1 / np.median(counts) if len(counts) else 1 for counts in counts_per_text]
    )


def select_features(
    words: TokenizedTexts, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected feature keys and their values: the toxicity rate for cues, 0 for other frequent words."""
    pairs = np.sort(segment_ids(words.offsets) << 32 | words.codes)
    text_ids, word_ids = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
    doc_freq = np.bincount(word_ids, weights[text_ids], len(words.vocabulary))
    toxic_freq = np.bincount(
        word_ids, (weights * labels)[text_ids], len(words.vocabulary)
    )
    base_rate = toxic_freq.sum() / max(doc_freq.sum(), 1)
    evidence = toxic_freq * np.log(_CUE_ODDS) - doc_freq * np.log1p(
        base_rate * (_CUE_ODDS - 1)
    )

    candidates = _candidate_keys(words.vocabulary, evidence)
    matches = find_features(words.vocabulary, candidates)
    toxicity_rates = {}
    while len(toxicity_rates) < min(_MAX_CUES, len(candidates)):
        totals = np.bincount(matches.feature, evidence[matches.word]).round(6)
        best = totals.argmax()
        if totals[best] < _MIN_EVIDENCE:
            break
        covered_words = matches.word[matches.feature == best]
        toxicity_rates[candidates[best]] = toxic_freq[covered_words].sum() / (
            doc_freq[covered_words].sum() + 1
        )
        evidence[covered_words] = np.minimum(evidence[covered_words], 0)

    _, top_keys = next(
        iter_feature_keys(
            words.vocabulary.take(np.argsort(-doc_freq, kind="stable")[:_CONTEXT_WORDS])
        )
    )
    toxicity_rates = dict.fromkeys(top_keys, 0.0) | toxicity_rates
    return np.fromiter(toxicity_rates, np.uint64), np.fromiter(
        toxicity_rates.values(), float
    )


def _candidate_keys(vocabulary: pa.Array, evidence: np.ndarray) -> np.ndarray:
    """Return the top keys of each feature type, ranked by the total log-likelihood ratio of their words."""
    partial_sums = [
        [
            _sum_by_key(keys, evidence[start + word_ids])
            for word_ids, keys in iter_feature_keys(chunk)
        ]
        for start, chunk in iter_vocabulary_chunks(vocabulary)
    ]
    candidates = []
    for sums_for_type in zip(*partial_sums):
        keys, totals = _sum_by_key(*map(np.concatenate, zip(*sums_for_type)))
        top_indices = np.argsort(-totals, kind="stable")[:_CANDIDATES_PER_KIND]
        candidates.append(keys[top_indices[totals[top_indices] >= _MIN_EVIDENCE]])
    return np.concatenate(candidates)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), np.bincount(
        encoded.indices.to_numpy(), values
    )
