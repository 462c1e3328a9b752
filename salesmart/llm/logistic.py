"""Logistic regression on sparse data that fits in a single task's memory."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's log odds, given one weight per column followed by an intercept."""
        products = weights[self.columns] * self.values
        return np.bincount(self.rows, products, self.shape[0]) + weights[-1]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit weights and an intercept by minimising L2-regularised log loss on targets in [0, 1]."""

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features.margins(weights)
        errors = sigmoid(margins) - targets
        gradient_terms = errors[features.rows] * features.values
        gradient = np.append(
            np.bincount(features.columns, gradient_terms, features.shape[1]),
            errors.sum(),
        )
        log_loss = np.sum(np.logaddexp(0, margins) - targets * margins)
        return log_loss + penalty * weights @ weights / 2, gradient + penalty * weights

    return _minimise_lbfgs(compute_loss_and_gradient, np.zeros(features.shape[1] + 1))


def fit_platt(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds.

    Targets are smoothed away from 0 and 1 so that separable classes give finite odds (Platt, 1999).
    """
    count, positives = len(labels), labels.sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        count - positives + 2
    )
    features = SparseMatrix(np.arange(count), np.zeros(count, int), margins, (count, 1))
    slope, intercept = fit_logistic(features, targets, penalty=1e-3)
    return float(slope), float(intercept)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    ``objective`` returns the loss and its gradient.
    """
    loss, gradient = objective(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -gradient @ step <= _TOLERANCE * max(loss, 1):
            break
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        vector = vector + step * (
            alphas.pop() - grad_diff @ vector / (step @ grad_diff)
        )
    return vector
