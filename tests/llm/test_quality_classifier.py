"""Tests for quadratic discriminant analysis against a NumPy reference, and for quality scores on held-out labels."""

import zlib

import numpy as np
import pytest

from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
)
from tests.support import assert_rows_equal, read_table
from tillhouse.llm.discriminant import fit_discriminant
from tillhouse.llm.quality_classifier import STATISTICS, score_quality, text_statistics
from tillhouse.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id long, label int"


def test_scores_match_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(0)
    classes = [
        rng.normal(0, 3, (300, 3)) @ rng.normal(size=(3, 3)),
        rng.normal(1, 1, (700, 3)),
    ]
    rows = [
        (point, label)
        for label, points in enumerate(classes)
        for point in points.tolist()
    ]
    train_df = spark.createDataFrame(rows, "features array<double>, label int")
    scores = train_df.select(
        fit_discriminant(train_df, 3, 0.2, 0.1).probability("features")
    ).collect()

    points = np.vstack(classes)
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    joint_densities = []
    for samples, class_covariance in zip(classes, covariances):
        pooled = 0.8 * class_covariance + 0.2 * (
            0.3 * covariances[0] + 0.7 * covariances[1]
        )
        covariance = 0.9 * pooled + 0.1 * np.diag(points.var(axis=0))
        centered = points - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        joint_densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert np.ravel(scores) == pytest.approx(joint_densities[1] / sum(joint_densities))


def test_text_statistics_match_expected_values_regardless_of_adjacent_rows(spark):
    text = "go go GO! Éé#\ngo go GO! Éé#\nwordy 12"
    docs_df = make_documents_df(
        spark, make_rows(["go", text, "", text, "12"]), partitions=1
    )
    stats_df = docs_df.filter("doc_id IN (1, 3)").select(text_statistics("text"))
    ratios = [3 / 10, 2 / 10, 9 / 10, 2 / 10, 1 / 3, 4 / 27, 2 / 27, 2 / 27, 2 / 27, 0]
    expected = [
        np.log(11),
        np.log(3.7),
        np.log(6) / np.log(11),
        *np.arcsin(np.sqrt(ratios)),
    ]
    assert (
        len(expected) == len(STATISTICS)
        and [row[0] for row in stats_df.collect()] == [pytest.approx(expected)] * 2
    )


def test_edge_case_scores_depend_only_on_text(spark, crowded):
    texts = [
        generate_text(n, 60 + n) if n % 2 else generate_text(n, 3 + n % 7).upper() * 20
        for n in range(120)
    ]
    rows = make_rows(texts) + edge_case_rows() + make_rows(texts[:2], 500, None)
    labels = [(n, n % 2) for n in range(80)] + [
        (None, 1),
        (81, None),
        (83, 7),
        (85, 0),
        (85, 1),
        (1, 1),
    ]
    scored_rows = score_quality(
        make_documents_df(spark, rows), spark.createDataFrame(labels, LABEL_SCHEMA)
    ).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [round(scores[n]) for n in range(80, 120)] == [0, 1] * 20
    assert (scores[500], scores[501], scores[9000]) == (
        scores[0],
        scores[1],
        scores[9001],
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    scored_df = score_quality(
        make_documents_df(spark, make_rows(["a", "b c", None])),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    assert_rows_equal(scored_df, [(n, score) for n in range(3)])


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        score_quality(
            make_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
        ),
        [],
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, large_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(large_dir, "labels")}
    scored_rows = quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.97
        )
