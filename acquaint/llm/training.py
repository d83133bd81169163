"""Shared classifier training utilities: bounded sampling and an L-BFGS optimiser."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 52

LBFGS_HISTORY_SIZE = 8
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-6


def uniform_hash(*columns: str) -> Column:
    """Hash the values of ``columns`` to a deterministic number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_RANGE)) / HASH_RANGE


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to roughly ``size`` distinct rows; the result is independent of partitioning."""
    return df.where(uniform_hash(*df.columns) * df.count() < size).distinct()


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    iterations: int,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimise ``objective``, which returns its value and gradient, with L-BFGS (Nocedal, 1980).

    Stops early once the relative improvement from a step is within ``tolerance``.
    """
    params = initial_params
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    for _ in range(iterations):
        if not gradient.any():
            break
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while True:
            new_value, new_gradient = objective(params + step_size * direction)
            if new_value <= value + SUFFICIENT_DECREASE * step_size * _dot(
                gradient, direction
            ):
                break
            step_size /= 2
            if step_size < MIN_STEP_SIZE:
                return params
        if _dot(direction, new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        has_converged = value - new_value <= tolerance * abs(value)
        params = params + step_size * direction
        value = new_value
        gradient = new_gradient
        if has_converged:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= _dot(step, grad_delta) / _dot(grad_delta, grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(step, grad_delta)
        ) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product, so the result does not depend on the core count."""
    return float(np.einsum("i,i", a, b))
