"""Quasi-Newton optimization of a small weight vector, with the loss computed by the caller.

An optimizer is a generator: it yields weights, is sent their loss and gradient, and returns the
final weights. This lets many optimizers share one pass over a table. The step rules match MLlib's
logistic regression, so a fit that stops after a few iterations ends at the same weights.
"""

from collections.abc import Generator
from typing import NamedTuple

import numpy as np

_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_ENOUGH_DECREASE, _FLAT_ENOUGH = 1e-4, 0.9

OptimizerGenerator = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


class _Iterate(NamedTuple):
    """Weights with their loss and gradient; ``total`` and ``slopes`` add the L1 penalty to each."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    total: float
    slopes: np.ndarray


class _LineSearchStep(NamedTuple):
    size: float
    loss: float
    slope: float


def minimize_lbfgs(
    initial_weights: np.ndarray, l1: np.ndarray, max_iterations: int, tolerance: float
) -> OptimizerGenerator:
    """Minimize the loss with L-BFGS, or with OWL-QN if any weight has an ``l1`` penalty."""
    line_search = _backtracking_line_search if l1.any() else _wolfe_line_search
    current = yield from _evaluate_iterate(initial_weights, l1)
    history, losses, search_failed = [], [], False
    while len(losses) < max_iterations and np.linalg.norm(current.slopes) > max(
        tolerance, 1e-8
    ):
        candidate = yield from line_search(
            current, _compute_search_direction(current.slopes, history), l1, not losses
        )
        if candidate is None:
            if search_failed:
                break
            history, search_failed = [], True
            continue
        deltas = (
            candidate.weights - current.weights,
            candidate.gradient - current.gradient,
        )
        current = candidate
        history = [deltas, *history][:_HISTORY_SIZE]
        search_failed = False
        losses.append(current.total)
        recent_losses = losses[-_CONVERGENCE_WINDOW:]
        if (
            len(recent_losses) == _CONVERGENCE_WINDOW
            and max(recent_losses) - current.total <= tolerance
        ):
            break
    return current.weights


def _evaluate_iterate(weights: np.ndarray, l1: np.ndarray) -> Generator:
    loss, gradient = yield weights
    gradient_at_zero = gradient - np.clip(gradient, -l1, l1)
    pseudo_gradient = np.where(
        weights == 0, gradient_at_zero, gradient + np.sign(weights) * l1
    )
    return _Iterate(
        weights, loss, gradient, loss + l1 @ np.abs(weights), pseudo_gradient
    )


def _compute_search_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over weight and gradient deltas, given newest first."""
    history = [
        (step, grad_delta) for step, grad_delta in history if step @ grad_delta > 0
    ]
    direction, alphas = -gradient, []
    for step, grad_delta in history:
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    for step, grad_delta in history[:1]:
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history[::-1], alphas[::-1]):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _wolfe_line_search(
    current: _Iterate, direction: np.ndarray, l1: np.ndarray, is_first_iter: bool
) -> Generator:
    """Bracket and zoom to a point meeting the strong Wolfe conditions; return None on failure."""
    slope = current.gradient @ direction
    low = _LineSearchStep(0.0, current.loss, slope)
    high = None
    attempts_left = 10
    step_size = 1 / np.linalg.norm(direction) if is_first_iter else 1.0
    while attempts_left and slope <= 0:
        candidate = yield from _evaluate_iterate(
            current.weights + step_size * direction, l1
        )
        step = _LineSearchStep(
            step_size, candidate.loss, candidate.gradient @ direction
        )
        was_unbracketed = high is None
        if (
            not step.loss <= current.loss + _ENOUGH_DECREASE * step_size * slope
            or step.loss >= low.loss
        ):
            high = step
        elif abs(step.slope) <= _FLAT_ENOUGH * abs(slope):
            return candidate
        else:
            if step.slope * (1 if was_unbracketed else high.size - low.size) >= 0:
                high = low
            low = step
        attempts_left = 10 if was_unbracketed and high else attempts_left - 1
        step_size = _cubic_minimum(*sorted([low, high])) if high else 1.5 * step_size
    return None


def _cubic_minimum(left: _LineSearchStep, right: _LineSearchStep) -> float:
    width = right.size - left.size
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    fraction = 1 - (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return left.size + width * np.clip(fraction, 0.1, 0.9)


def _backtracking_line_search(
    current: _Iterate, direction: np.ndarray, l1: np.ndarray, is_first_iter: bool
) -> Generator:
    """Run the line search for an L1-penalized loss, where no weight may cross zero in a step."""
    direction = np.where(direction * current.slopes < 0, direction, 0)
    orthant = np.sign(np.where(current.weights == 0, -current.slopes, current.weights))
    slope = current.slopes @ direction
    step_size, shrink_factor = (
        (0.5 / np.linalg.norm(current.gradient), 0.1) if is_first_iter else (1.0, 0.5)
    )
    for attempt in range(20):
        weights = current.weights + step_size * direction
        candidate = yield from _evaluate_iterate(
            np.where(np.sign(weights) == orthant, weights, 0), l1
        )
        # MLlib checks the first attempt using the unpenalized loss at the starting point.
        trial_loss = candidate.total if attempt else current.loss
        if not trial_loss <= current.total + _ENOUGH_DECREASE * step_size * slope:
            step_size *= shrink_factor
        elif candidate.slopes @ direction < _FLAT_ENOUGH * slope:
            step_size *= 2.1
        elif candidate.slopes @ direction > -_FLAT_ENOUGH * slope:
            step_size *= shrink_factor
        else:
            break
        if not 1e-10 <= step_size <= 1e10:
            return None
    return candidate
