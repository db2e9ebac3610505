"""Logistic regression on bounded samples, and deterministic sampling of the training data."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

_MAX_ITERATIONS = 200
_GRADIENT_TOLERANCE = 1e-5


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id`` and ``quality`` for at most ``max_examples`` documents, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored. If a document has conflicting labels, the lower one is used.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality in (0, 1)"
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    labelled_docs = deduplicated_labels.join(docs.select("doc_id").distinct(), "doc_id")
    return labelled_docs.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the weights that minimise the mean logistic loss plus ``l2_penalty / 2`` times their squared L2 norm."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (features @ weights.astype(features.dtype)).astype(np.float64)
        residuals = ((sigmoid(margins) - targets) / len(targets)).astype(features.dtype)
        loss = np.mean(
            np.logaddexp(0, margins) - targets * margins
        ) + l2_penalty / 2 * (weights @ weights)
        return loss, residuals @ features + l2_penalty * weights

    initial_weights = np.zeros(features.shape[1])
    return (
        _minimise_lbfgs(objective, initial_weights) if len(targets) else initial_weights
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strongly convex function using L-BFGS with a backtracking line search."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            break
        step = _descent_direction(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
            if np.linalg.norm(step) < 1e-8:
                return point
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction


@dataclass(frozen=True)
class PlattCalibrator:
    """Converts a model's margins to probabilities using Platt scaling (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> PlattCalibrator:
        """Fit the calibrator, falling back to the smoothed positive rate if the margins are uninformative."""
        n_pos = int(labels.sum())
        n_neg = int((1 - labels).sum())
        if n_pos and n_neg and margins.std() > 1e-9:
            targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
            z_scores = (margins - margins.mean()) / margins.std()
            slope, intercept = fit_logistic(
                np.column_stack([z_scores, np.ones(len(labels))]), targets, 1e-8
            )
            if slope > 0:
                return cls(
                    float(slope / margins.std()),
                    float(intercept - slope * margins.mean() / margins.std()),
                )
        return cls(0.0, float(np.log((n_pos + 1) / (n_neg + 1))))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
