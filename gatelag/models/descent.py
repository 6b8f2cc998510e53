"""L-BFGS for smooth, low-dimensional objectives, using the same line search and convergence criteria as MLlib."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Maps a point to the objective's value and gradient at that point.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_TOLERANCE = 1e-6
_REMEMBERED_STEPS, _REMEMBERED_VALUES = 10, 20
_LEAST_DECREASE = 1e-4
_MOST_SLOPE = 0.9
_TRIES = 10


class _LineSearchPoint(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def minimise(objective: Objective, point: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimise ``objective`` from ``point`` until the value or gradient converges, or ``max_iter`` is reached."""
    value, gradient = objective(point)
    history = deque(maxlen=_REMEMBERED_STEPS)
    recent_values = deque([np.inf], _REMEMBERED_VALUES)
    value_tol = _TOLERANCE * abs(value)
    for iteration in range(max_iter):
        if max(recent_values) - value <= value_tol or np.linalg.norm(gradient) <= max(
            _TOLERANCE * abs(value), 1e-8
        ):
            break
        direction = _search_direction(gradient, history)
        start = _LineSearchPoint(0.0, value, gradient @ direction, gradient)
        result = _line_search(
            objective,
            point,
            direction,
            start,
            1.0 if iteration else 1 / np.linalg.norm(direction),
        )
        if result:
            history.append((result.step * direction, result.gradient - gradient))
            point = point + result.step * direction
            value = result.value
            gradient = result.gradient
            recent_values.append(value)
        elif history:
            history.clear()
        else:
            break
    return point


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by the L-BFGS two-loop recursion over recent steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction = direction * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Find a step that satisfies the strong Wolfe conditions by bracketing and zooming. Return ``None`` on failure."""
    best = start
    bracket_end = None
    tries_left = _TRIES
    while tries_left and start.slope < 0 and np.isfinite(step):
        value, gradient = objective(point + step * direction)
        trial = _LineSearchPoint(step, value, gradient @ direction, gradient)
        was_unbracketed = bracket_end is None
        if (
            value > start.value + _LEAST_DECREASE * step * start.slope
            or value >= best.value
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _MOST_SLOPE * abs(start.slope):
            return trial
        else:
            if trial.slope * (bracket_end.step - best.step if bracket_end else 1) >= 0:
                bracket_end = best
            best = trial
        tries_left = _TRIES if was_unbracketed and bracket_end else tries_left - 1
        step = _interpolate_cubic(best, bracket_end) if bracket_end else 1.5 * step
    return None


def _interpolate_cubic(*endpoints: _LineSearchPoint) -> float:
    """Return the minimiser of the cubic through two endpoints, clipped to the middle 80% of the interval."""
    lower, upper = sorted(endpoints, key=lambda endpoint: endpoint.step)
    width = upper.step - lower.step
    d1 = lower.slope + upper.slope - 3 * (upper.value - lower.value) / width
    d2 = np.sqrt(d1 * d1 - lower.slope * upper.slope)
    return upper.step - width * np.clip(
        (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2), 0.1, 0.9
    )
