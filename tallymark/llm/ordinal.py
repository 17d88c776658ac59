"""Fit a cumulative-link model with the logit link to a bounded set of sparse examples."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-5


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def fit_cumulative_link(
    offsets: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    levels: np.ndarray,
    n_features: int,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by L2-regularised maximum likelihood.

    The penalty is ``l2 / 2 * |weights|^2``. Every example must have at least one feature, and
    ``levels`` must contain every integer from 0 to its maximum. With two levels this is logistic
    regression.
    """
    counts = np.diff(offsets)
    n_thresholds = levels.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and threshold gaps. Gaps are stored as logs to keep thresholds ordered."""
        return params[n_thresholds:], np.append(
            params[0], np.exp(params[1:n_thresholds])
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = unpack_params(params)
        latent = np.add.reduceat(
            weights.astype(values.dtype)[features] * values, offsets[:-1]
        )
        thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        upper = thresholds[levels + 1] - latent
        lower = thresholds[levels] - latent
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width
        width = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = (np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)).sum()
        grad_upper = sigmoid(upper) - 1 / width
        grad_lower = 1 / width - sigmoid(-lower)
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(1, gaps[1:])
        neg_grad_entries = (
            np.repeat((grad_upper + grad_lower).astype(values.dtype), counts) * values
        )
        grad_weights = l2 * weights - np.bincount(
            features, neg_grad_entries, n_features
        )
        return loss + l2 / 2 * _dot(weights, weights), np.append(
            grad_gaps, grad_weights
        )

    weights, gaps = unpack_params(
        _minimise_lbfgs(loss_and_gradient, np.zeros(n_thresholds + n_features))
    )
    return weights, np.cumsum(gaps)


def _minimise_lbfgs(objective: Callable, params: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
            step /= 2
        else:
            return params
        if loss - new_loss <= _TOLERANCE * loss:
            return params + step
        if _dot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1, np.sqrt(_dot(gradient, gradient)))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - _dot(grad_diff, direction) / _dot(step, grad_diff)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, so it sums in a fixed order and starts no threads."""
    return float((left * right).sum())
