"""Regularised quadratic discriminant analysis for binary classification (Friedman, 1989).

Moments are aggregated on the executors, so the fit uses every labelled row but collects only two small matrices.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

_MIN_VARIANCE = 1e-6


class Gaussian(NamedTuple):
    """A per-class Gaussian. Stores the covariance's inverse Cholesky factor so a distance takes one matrix product."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    def log_joint(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        mahalanobis = np.square(
            np.einsum("ij,nj->ni", self.whitener, points - self.mean)
        ).sum(axis=1)
        return self.log_scale - mahalanobis / 2


class Discriminant(NamedTuple):
    negative: Gaussian
    positive: Gaussian

    def probability(self, features: Column | str) -> Column:
        """Return the posterior probability of label 1 for an array of finite doubles."""

        @arrow_udf("double")
        def posterior(arrays: pa.Array) -> pa.Array:
            points = _to_matrix(arrays, len(self.positive.mean))
            log_odds = self.positive.log_joint(points) - self.negative.log_joint(points)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return posterior(features)


def fit_discriminant(
    examples: DataFrame, dim: int, pooling: float = 0.1, shrinkage: float = 0.05
) -> Discriminant:
    """Fit the model to `features` (arrays of `dim` finite doubles) and a 0/1 `label`.

    Each class covariance is shrunk by `pooling` towards the pooled covariance, then by `shrinkage` towards the
    diagonal of overall feature variances. Smaller classes get more shrinkage, so the Cholesky factorisation always
    exists. If either class is missing, the model predicts the smoothed prior of label 1, or 0.5 for empty input.
    """
    moments = _moments(examples, dim)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        return Discriminant(
            *(
                Gaussian(np.zeros(dim), np.zeros((dim, dim)), np.log(prior))
                for prior in priors
            )
        )
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), _MIN_VARIANCE)
    )
    gaussians = []
    for count, prior, mean, covariance in zip(counts, priors, means, covariances):
        gamma = max(shrinkage, dim / (dim + count))
        factor = np.linalg.cholesky(
            (1 - gamma) * ((1 - pooling) * covariance + pooling * pooled)
            + gamma * variances
        )
        gaussians.append(
            Gaussian(
                mean,
                np.linalg.inv(factor),
                np.log(prior) - np.log(np.diag(factor)).sum(),
            )
        )
    return Discriminant(*gaussians)


def _to_matrix(arrays: pa.Array, dim: int) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(-1, dim)


def _moments(examples: DataFrame, dim: int) -> np.ndarray:
    """Sum the outer product of (1, features) with itself over the rows of each label."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.insert(_to_matrix(batch["features"], dim), 0, 1, axis=1)
            points_by_class = (
                points[batch["label"].to_numpy() == label] for label in (0, 1)
            )
            sums = np.concatenate(
                [
                    (class_points.T @ class_points).ravel()
                    for class_points in points_by_class
                ]
            )
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

    partial_sums = examples.select("features", "label").mapInArrow(
        compute_partial_sums, "cell long, value double"
    )
    moments = np.zeros((2, dim + 1, dim + 1))
    for flat_index, value in partial_sums.groupBy("cell").sum("value").collect():
        moments.flat[flat_index] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
