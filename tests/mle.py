"""Independent fits in NumPy for checking Spark's models."""

from __future__ import annotations

import numpy as np


def logistic_mle(x: np.ndarray, y: np.ndarray, iters: int = 100) -> np.ndarray:
    """Newton-Raphson maximum likelihood; ``x`` already holds an intercept column."""
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        grad = x.T @ (y - p)
        hess = (x * (p * (1 - p))[:, None]).T @ x
        step = np.linalg.solve(hess, grad)
        w += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept first, then one coefficient per column of ``x``."""
    a = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(a, y, rcond=None)[0]


def indicators(values, drop_last_of: list) -> np.ndarray:
    """Indicator columns for each category but the last in ``drop_last_of``."""
    return np.array([[1.0 if v == c else 0.0 for c in drop_last_of[:-1]] for v in values])
