"""Gradient ascent for the small models in this package."""

from collections.abc import Callable, Sequence

import numpy as np


def maximise_with_adam(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    rate: float,
) -> list[np.ndarray]:
    """Maximise an objective with Adam (Kingma and Ba, 2015), decaying the learning rate towards zero."""
    params = [np.array(param, float) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for param, exp_avg, exp_avg_sq, gradient in zip(
            params, first_moments, second_moments, grad_fn(*params)
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.05 * (gradient**2 - exp_avg_sq)
            param += (
                step_size
                * (exp_avg / (1 - 0.9**step))
                / (np.sqrt(exp_avg_sq / (1 - 0.95**step)) + 1e-8)
            )
    return params
