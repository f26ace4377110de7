"""Gradient descent optimizers for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, 2015) and linear learning rate decay.

    Parameters are clipped to ``lower_bound`` after each step.
    """
    params, m, v = initial_params, 0.0, 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(params)
        m = 0.9 * m + 0.1 * grad
        v = 0.95 * v + 0.05 * grad**2
        direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.95**step)) + 1e-9)
        params = np.maximum(
            params - rate * (1 - (step - 1) / steps) * direction, lower_bound
        )
    return params


def minimize_rprop(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    lower_bound: np.ndarray,
) -> np.ndarray:
    """Minimize with Rprop (after Riedmiller and Braun, 1993), which needs few gradient evaluations.

    Each parameter has its own step size, which grows while its gradient keeps the same sign and
    halves when the sign flips. Only signs are used, so summation order rarely affects the result.
    """
    params = initial_params
    step_sizes = np.full(len(initial_params), 0.3)
    prev_signs = 0
    for _ in range(steps):
        signs = np.sign(grad_fn(params))
        signs[(params <= lower_bound) & (signs > 0)] = 0
        same_sign = signs * prev_signs > 0
        flipped = signs * prev_signs < 0
        step_sizes = np.minimum(
            step_sizes * np.select([same_sign, flipped], [1.2, 0.5], 1), 1
        )
        params = np.maximum(params - step_sizes * signs, lower_bound)
        prev_signs = signs * ~flipped
    return params
