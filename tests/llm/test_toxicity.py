"""Tests for GRU gradients and for toxicity scores on held-out texts. The insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
)
from tests.support import assert_rows_equal, read_table
from tillhouse.llm import gru, toxicity
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, train_toxicity
from tillhouse.llm.word_inputs import (
    build_windows,
    tokenize_words,
    get_window_word_codes,
)

LABEL_SCHEMA = "doc_id long, label int"


def labelled_rows(count):
    """Return document rows and labels. Every fourth text contains insults: a fixed word or a stem with a random suffix."""
    rng, texts = random.Random(0), []
    for doc_id in range(count):
        words = generate_text(doc_id, rng.randint(10, 300)).split(" ")
        for _ in range(0 if doc_id % 4 else 2 + len(words) // 60):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["wretch", f"skronk{generate_text(rng.random(), 1)}"]),
            )
        texts.append(" ".join(words))
    return make_rows(texts), [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = labelled_rows(300)
    edge_case_labels = [
        (None, 1),
        (9000, 0),
        (9001, 1),
        (9003, None),
        (9100, 0),
        (9100, 0),
        (-5, 0),
        (-5, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, rows + edge_case_rows()),
        spark.createDataFrame(labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape)
        for name, value in gru.init_weights(3, 2, rng).items()
    }
    vectors = rng.normal(size=(5, 4, 3))
    word_mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    d_logits = rng.normal(size=4)
    gradients, d_vectors = gru.backward(
        weights, gru.forward(weights, vectors, word_mask, for_training=True), d_logits
    )
    for values, gradient in [
        (vectors, d_vectors),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(
                    gru.forward(weights, vectors, word_mask).logits @ d_logits
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_windows_cover_every_ngram_without_crossing_text_boundaries():
    words = tokenize_words(
        pa.array(
            [" ".join(f"t{count}w{n}" for n in range(count)) for count in range(90)]
        )
    )
    windows = build_windows(words)
    for text_index, (start, end) in enumerate(zip(words.offsets, words.offsets[1:])):
        window_codes = [
            set(codes) - {-1}
            for codes in get_window_word_codes(
                words, windows, slice(*windows.offsets[text_index : text_index + 2])
            ).T
        ]
        assert set.union(*window_codes) == set(words.codes[start:end])
        assert all(
            any(set(words.codes[i : i + 8]) <= window for window in window_codes)
            for i in range(start, end - 7)
        )


def test_detects_insults_regardless_of_position_case_or_suffix(spark, model):
    insults = "You WRETCH! Wretch, skronkish wretch."
    long_text = generate_text(7, 30_000)
    toxic_texts = [
        insults,
        f"{long_text} {insults}",
        f"{insults} {long_text}",
        f"{generate_text(8, 20)} skronkotron skronkwise",
    ]
    docs_df = make_documents_df(spark, edge_case_rows() + make_rows(toxic_texts))
    filtered_df = drop_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id"), [(row["doc_id"],) for row in edge_case_rows()]
    )


def test_texts_without_words_score_zero_and_empty_input_returns_no_rows(spark, model):
    assert_rows_equal(
        make_documents_df(spark, make_rows([None, "", " ...\n"])).select(
            model.score("text")
        ),
        [(0.0,)] * 3,
    )
    assert_rows_equal(drop_toxic(make_documents_df(spark, []), model, 0.7), [])


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 0), (1, 0)], 0.25)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, make_rows(["a", "b c"]))
    assert_rows_equal(
        docs_df.select(
            train_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)).score(
                "text"
            )
        ),
        [(score,)] * 2,
    )


@pytest.mark.parametrize("texts", [["", " "], ["", "a"], ["a b", "c"]])
def test_training_on_minimal_data_produces_finite_parameters(texts):
    assert np.isfinite(
        toxicity.fit_toxicity(pa.array(texts), np.array([0, 1])).verdict
    ).all()


def test_model_trained_on_short_texts_detects_single_insult_at_end_of_long_text(spark):
    texts = [
        f"{generate_text(n, 20)} {'wretch' if n % 2 else 'friend'}" for n in range(60)
    ]
    short_text_model = toxicity.fit_toxicity(pa.array(texts), np.arange(60) % 2)
    docs_df = make_documents_df(
        spark,
        make_rows(
            f"{generate_text(99, 10_000)} {word}" for word in ("friend", "wretch")
        ),
    )
    assert_rows_equal(
        drop_toxic(docs_df, short_text_model, 0.7).select("doc_id"), [(0,)]
    )


def test_training_sample_respects_limits_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_toxicity", lambda texts, labels, seed: texts.to_pylist()
    )
    rows, labels = labelled_rows(300)
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert (
        len(train_toxicity(make_documents_df(spark, rows), labels, max_examples=30))
        == 30
    )
    first, second = (
        train_toxicity(
            make_documents_df(spark, rows, n_partitions), labels, max_bytes=20_000
        )
        for n_partitions in (1, 4)
    )
    assert first == second and 18_000 < len("".join(first)) <= 20_000


def test_held_out_accuracy_on_the_sample_corpus(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(large_dir, "labels")}
    scored_rows = toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    for label, min_recall in ((0, 0.99), (1, 0.85)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > min_recall
        )
