"""Fit small linear models to bounded-size statistics or samples collected from Spark."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_NEWTON_ITERATIONS = 100
MAX_GRADIENT_ITERATIONS = 1500
TOLERANCE = 1e-7


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit logistic regression to soft targets by damped Newton steps, with an L2 `penalty` centered on `prior`."""
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - targets * logits
        ) + penalty / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(MAX_NEWTON_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (predicted - targets)) + penalty * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_cumulative_logit(
    features: SparseMatrix, levels: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds such that P(level > k) = sigmoid(features @ weights - thresholds[k]).

    Levels must be consecutive integers from 0, and `counts` is the number of examples each row represents.
    Accelerated projected gradient descent maximizes the likelihood under an elastic-net `penalty` and a
    non-negativity constraint on the weights. Thresholds are parameterized as the first threshold plus
    successive gaps, which keeps them ordered.
    """
    n_weights = features.shape[1]
    n_thresholds = int(levels.max())
    min_params = np.r_[np.zeros(n_weights), -np.inf, np.full(n_thresholds - 1, 1e-3)]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_weights]
        cutpoints = np.r_[-np.inf, np.cumsum(params[n_weights:]), np.inf]
        scores = features.times(weights)
        upper_margin = cutpoints[levels + 1] - scores
        lower_margin = scores - cutpoints[levels]
        gaps = np.diff(cutpoints)[levels]
        loss = counts @ (
            np.logaddexp(0, -upper_margin)
            + np.logaddexp(0, -lower_margin)
            - np.log(-np.expm1(-gaps))
        )
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        grad_upper = -counts * (sigmoid(-upper_margin) + gap_term)
        grad_lower = counts * (sigmoid(-lower_margin) + gap_term)
        grad_thresholds = (
            np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
        )
        grad_weights = penalty * (1 + weights) - features.transposed_times(
            grad_upper + grad_lower
        )
        return (
            loss + penalty * np.sum(weights + weights**2 / 2),
            np.r_[grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]],
        )

    cdf = np.cumsum(np.bincount(levels, counts))[:-1] / counts.sum()
    params = lookahead = np.maximum(
        np.r_[np.zeros(n_weights), np.diff(np.log(cdf / (1 - cdf)), prepend=0)],
        min_params,
    )
    step_size, momentum_steps = 1.0, 0
    for _ in range(MAX_GRADIENT_ITERATIONS):
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            step = np.maximum(lookahead - step_size * gradient, min_params) - lookahead
            if (
                loss_and_gradient(lookahead + step)[0]
                <= loss + gradient @ step + step @ step / (2 * step_size) + TOLERANCE
            ):
                break
            step_size /= 2
        delta = lookahead + step - params
        params = lookahead + step
        if np.abs(delta).max() < TOLERANCE:
            break
        momentum_steps = momentum_steps + 1 if step @ delta > 0 else 0
        lookahead = np.maximum(
            params + momentum_steps / (momentum_steps + 3) * delta, min_params
        )
        step_size = step_size * 1.1
    return params[:n_weights], np.cumsum(params[n_weights:])
