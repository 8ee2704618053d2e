"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

A single weight vector scores each row, and ``P(grade >= g) = sigmoid(score - thresholds[g - 1])``.
"""

from __future__ import annotations

import numpy as np

_STEPS = 600
_LEARNING_RATE = 0.3
_MIN_GAP = 1e-3


def fit_cumulative_link(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    n_grades: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    The matrix is in coordinate (COO) format. Weights are non-negative, so features cannot cancel each
    other out. The parameters are the weights, the first threshold and the gaps between consecutive
    thresholds. They are optimized with Adam and projected onto their bounds after each step.
    """
    # A pseudocount of 0.5 per grade keeps the thresholds of unobserved grades finite.
    grades = np.concatenate([grades, np.arange(n_grades)])
    row_weights = np.where(np.arange(len(grades)) < len(grades) - n_grades, 1.0, 0.5)
    grade_cdf = np.cumsum(np.bincount(grades, row_weights))[:-1] / row_weights.sum()
    parameters = np.concatenate(
        [np.zeros(n_features), np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)]
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_grades - 2, _MIN_GAP)]
    )

    def compute_gradient(weights: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        scores = np.bincount(rows, values * weights[columns], len(grades))
        thresholds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        # A grade's probability is sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper)).
        lower_grad = row_weights * _sigmoid(thresholds[grades] - scores)
        upper_grad = row_weights * _sigmoid(scores - thresholds[grades + 1])
        gap_grad = row_weights / np.expm1(np.diff(thresholds))[grades]
        threshold_grad = (
            np.bincount(grades, lower_grad + gap_grad)[1:]
            - np.bincount(grades, upper_grad + gap_grad)[:-1]
        )
        weight_grad = (
            np.bincount(columns, values * (upper_grad - lower_grad)[rows], n_features)
            + penalty
        )
        return np.concatenate([weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])

    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        grad = compute_gradient(parameters[:n_features], parameters[n_features:])
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - _LEARNING_RATE * (1 - step / _STEPS) * direction, lower_bounds
        )
    return parameters[:n_features], np.cumsum(parameters[n_features:])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
