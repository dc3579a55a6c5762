"""Cumulative-link regression: P(grade > k) = sigmoid(weights . x - threshold[k]).

With two grades this reduces to logistic regression. The model is fitted in memory on a bounded sample.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from tollgauge.llm.ragged import Ragged

_LBFGS_HISTORY_SIZE = 10
_THRESHOLD_PENALTY = 1e-9


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: Ragged,
    values: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `num_features` shared weights and ascending thresholds by L2-penalised maximum likelihood.

    Each row is a sparse vector with `values` at the indices in `features`. `labels` encodes the
    grades as consecutive integers starting at 0.
    """
    num_thresholds = int(labels.max(initial=0))
    if not num_thresholds:
        return np.zeros(num_features), np.zeros(0)
    norm_weights = sample_weights / sample_weights.sum()
    indices = features.values.astype(np.intp)

    def get_threshold_deltas(params: np.ndarray) -> np.ndarray:
        # Thresholds are parameterised as the first value and log increments, which keeps them ordered.
        return np.concatenate(
            [
                params[num_features : num_features + 1],
                np.exp(params[num_features + 1 :].clip(-20, 20)),
            ]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        deltas = get_threshold_deltas(params)
        bounds = np.concatenate([[-np.inf], np.cumsum(deltas), [np.inf]])
        scores = features.reduce(np.add, weights[indices] * values)
        lower = bounds[labels] - scores
        upper = bounds[labels + 1] - scores
        # sigmoid(upper) - sigmoid(lower) equals sigmoid(upper) * sigmoid(-lower) * span.
        span = -np.expm1(lower - upper)
        loss = norm_weights @ (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(span)
        )
        grad_upper = norm_weights * (1 - 1 / span - sigmoid(-upper))
        grad_lower = norm_weights * (sigmoid(lower) - 1 + 1 / span)
        grad_bounds = np.bincount(labels + 1, grad_upper, num_thresholds + 2)
        grad_bounds += np.bincount(labels, grad_lower, num_thresholds + 2)
        grad_deltas = np.cumsum(grad_bounds[num_thresholds:0:-1])[
            ::-1
        ] * np.concatenate([[1], deltas[1:]])
        grad_terms = np.repeat(-grad_upper - grad_lower, features.sizes) * values
        grad_penalty = params * np.repeat(
            [penalty, _THRESHOLD_PENALTY], [num_features, num_thresholds]
        )
        gradient = np.concatenate(
            [np.bincount(indices, grad_terms, num_features), grad_deltas]
        )
        return loss + params @ grad_penalty / 2, gradient + grad_penalty

    best_params = _minimise(loss_and_gradient, np.zeros(num_features + num_thresholds))
    return best_params[:num_features], np.cumsum(get_threshold_deltas(best_params))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_diff = trial[1] - gradient
        improvement = loss - trial[0]
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * loss:
            break
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
