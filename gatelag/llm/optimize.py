"""L-BFGS optimiser for the small models that are fitted to bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-7


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_params: int,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS from the origin on a smooth convex ``objective`` that returns its value and gradient."""
    point = np.zeros(n_params)
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            if -(gradient @ step) < _TOLERANCE * max(value, 1.0):
                return point
            new_value, new_gradient = objective(point + step)
            if new_value <= value + _SUFFICIENT_DECREASE * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ result / (step @ gradient_diff))
        result -= alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    result *= step @ gradient_diff / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_diff @ result / (step @ gradient_diff)) * step
    return result
