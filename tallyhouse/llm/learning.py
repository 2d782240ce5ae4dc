"""Shared classifier utilities: bounded training samples and regularised logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import stage


def clean_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return the mean ``label`` for each ``id``, ignoring nulls and labels outside [0, 1]."""
    typed_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")
    )
    return (
        typed_labels.filter("id IS NOT NULL AND label BETWEEN 0 AND 1")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )


def sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Join ``texts`` to a hash-based sample of at most ``max_rows`` labels, broadcast to avoid shuffling the text."""
    sampled_labels = stage(
        labels.orderBy(F.xxhash64("id"), "id").limit(max_rows), "sample"
    )
    return texts.join(F.broadcast(sampled_labels), "id")


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format: non-zero ``values`` with their ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    counts: np.ndarray,
    lasso: float | np.ndarray = 0.0,
    ridge: float | np.ndarray = 0.0,
    num_iterations: int = 1500,
) -> tuple[np.ndarray, float]:
    """Fit regularised logistic regression on non-negative features and return the weights and intercept.

    Each row represents ``counts`` examples, of which the fraction ``labels`` is positive. One
    pseudo-observation with no features and label 0.5 keeps the intercept finite. The solver is
    accelerated proximal gradient descent, with a safe step size for each weight.
    """
    num_features = features.shape[1]

    def sum_by_coefficient(per_row: np.ndarray, intercept_prior: float) -> np.ndarray:
        return np.append(
            features.transposed_times(per_row), per_row.sum() + intercept_prior
        )

    lasso, ridge = (
        np.append(np.broadcast_to(penalty, num_features), 0.0)
        for penalty in (lasso, ridge)
    )
    step_size = 1 / (
        sum_by_coefficient(counts * (features.times(np.ones(num_features)) + 1), 1) / 4
        + ridge
        + 1e-9
    )
    weights = lookahead = np.zeros(num_features + 1)
    for iteration in range(num_iterations):
        residuals = counts * (
            sigmoid(features.times(lookahead) + lookahead[-1]) - labels
        )
        updated = lookahead - step_size * (
            sum_by_coefficient(residuals, sigmoid(lookahead[-1]) - 0.5)
            + ridge * lookahead
        )
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * lasso, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights[:-1], float(weights[-1])
