"""Optimisation routines for fitting small classifiers (a few dozen weights) to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def minimise(
    objective: Objective, start: np.ndarray, max_steps: int = 200
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    point, (value, gradient) = start, objective(start)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            if -(gradient @ step) <= 1e-6 * (1 + abs(value)):
                return point
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression, L2-regularised towards ``prior``, and return (loss, weights)."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        delta = weights - prior
        loss = (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + penalty * (delta @ delta) / 2
        )
        return loss, features.T @ (sigmoid(log_odds) - labels) + penalty * delta

    weights = minimise(objective, prior)
    return objective(weights)[0], weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
