"""Logistic regression for a bounded training sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10
_MIN_IMPROVEMENT = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    prior_stds: np.ndarray,
) -> np.ndarray:
    """Fit MAP weights on the ``train_mask`` rows, under a zero-mean normal prior with standard deviations ``prior_stds``."""

    def objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            features @ (scaled_weights * prior_stds).astype(features.dtype)
        ).astype(float)
        loss = (np.logaddexp(0, margins) - labels * margins)[
            train_mask
        ].sum() + scaled_weights @ scaled_weights / 2
        errors = (sigmoid(margins) - labels) * train_mask
        return (
            loss,
            errors.astype(features.dtype) @ features * prior_stds + scaled_weights,
        )

    return _minimise(objective, np.zeros(len(prior_stds))) * prior_stds


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    (value, gradient), history = objective(point), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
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
        while (trial := objective(point + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 4
        history.append((direction, trial[1] - gradient))
        improvement, point, (value, gradient) = (
            value - trial[0],
            point + direction,
            trial,
        )
        if improvement <= _MIN_IMPROVEMENT * value:
            break
    return point
