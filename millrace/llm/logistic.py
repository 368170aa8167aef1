"""Logistic regression on a bounded sample of rows with sparse features."""

from collections import deque
from collections.abc import Callable

import numpy as np

from millrace.llm.ragged import RaggedArray

_MAX_STEPS = 200
_HISTORY_SIZE = 10
_BIAS_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: RaggedArray,
    labels: np.ndarray,
    num_features: int,
    penalty: float,
    prior: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression to 0/1 ``labels``; return the weights and bias.

    Each row lists its feature indices, repeated once per occurrence. ``penalty`` regularizes the
    weights towards ``prior``. The bias is weakly regularized towards zero so that it stays finite
    when either or both classes have no rows.
    """
    row_ids = rows.owners()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = np.bincount(row_ids, weights[rows.values], len(rows)) + bias
        errors = sigmoid(logits) - labels
        deviation = np.append(weights - prior, bias)
        grad_penalty = np.append(penalty * deviation[:-1], _BIAS_PENALTY * bias)
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _dot(grad_penalty, deviation) / 2
        )
        grad_weights = np.bincount(rows.values, errors[row_ids], num_features)
        return loss, np.append(grad_weights, errors.sum()) + grad_penalty

    best_params = _minimize(loss_and_gradient, np.zeros(num_features + 1))
    return best_params[:-1], float(best_params[-1])


def _minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_inverse_hessian_product(gradient, history)
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * _dot(
            gradient, step
        ):
            step /= 2
        grad_diff = trial[1] - gradient
        if _dot(step, grad_diff) <= 0:
            break
        history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _inverse_hessian_product(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / _dot(gradient, gradient) ** 0.5
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
    return direction


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading is a net slowdown at this size."""
    return np.einsum("i,i", a, b)
