"""OWL-QN: quasi-Newton minimization of a smooth convex function plus an L1 penalty (Andrew and Gao, ICML 2007).

The penalty is linear within an orthant, so each iteration takes an L-BFGS step there and clips to zero any penalized
coordinate that would change sign.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable

import numpy as np

_HISTORY_SIZE = 30
_SUFFICIENT_DECREASE = 1e-4
_STEP_LENGTHS = 0.5 ** np.arange(50)


def pseudo_gradient(
    x: np.ndarray, grad: np.ndarray, penalties: np.ndarray | float
) -> np.ndarray:
    """Return the L1 pseudo-gradient, given the smooth term's gradient. It is zero if and only if `x` is optimal."""
    grad_at_zero = np.sign(grad) * np.maximum(np.abs(grad) - penalties, 0)
    return np.where(x == 0, grad_at_zero, grad + penalties * np.sign(x))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    penalties: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Iterate from `x` until the pseudo-gradient's max norm is within `tolerance` or float64 precision stops progress.

    `objective` returns the smooth term's value (infinite where undefined) and gradient. `hessian_diag` approximates
    the diagonal of the Hessian and is used as a preconditioner to scale each coordinate.
    """
    value, grad = objective(x)
    history = deque(maxlen=_HISTORY_SIZE)
    while np.abs(pseudo_grad := pseudo_gradient(x, grad, penalties)).max() > tolerance:
        orthant = np.sign(np.where(x == 0, -pseudo_grad, x))
        direction = -_quasi_newton_step(
            pseudo_grad, history, orthant != 0, hessian_diag
        )
        for step_length in _STEP_LENGTHS:
            trial_x = x + step_length * direction
            trial_x[(penalties > 0) & (trial_x * orthant < 0)] = 0
            trial_value, trial_grad = objective(trial_x)
            objective_delta = (
                trial_value - value + penalties @ (np.abs(trial_x) - np.abs(x))
            )
            if objective_delta < min(
                _SUFFICIENT_DECREASE * pseudo_grad @ (trial_x - x), 0
            ):
                history.append((trial_x - x, trial_grad - grad))
                x, value, grad = trial_x, trial_value, trial_grad
                break
        else:
            if not history:
                break
            history.clear()
    return x


def _quasi_newton_step(
    grad: np.ndarray,
    history: Iterable[tuple[np.ndarray, np.ndarray]],
    is_free: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Multiply `grad` by the approximate inverse Hessian of the free coordinates, using the L-BFGS two-loop recursion.

    `history` holds (s, y) pairs of past position and gradient differences.
    """
    pairs = [(s * is_free, y * is_free) for s, y in history]
    pairs = [(s, y, s @ y) for s, y in pairs if s @ y > 0]
    step, alphas = grad.copy(), []
    for s, y, s_dot_y in reversed(pairs):
        alphas.append(s @ step / s_dot_y)
        step -= alphas[-1] * y
    step /= hessian_diag
    for _, y, s_dot_y in pairs[-1:]:
        step *= s_dot_y / (y @ (y / hessian_diag))
    for (s, y, s_dot_y), alpha in zip(pairs, reversed(alphas)):
        step += (alpha - y @ step / s_dot_y) * s
    return step
