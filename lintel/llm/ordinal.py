"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

An example's score is the weighted sum of its features, and ``P(grade > k)`` is the logistic
function of the score minus the ``k``-th threshold. All grades share the weights, and the thresholds
are increasing, so a higher score raises ``P(grade > k)`` for every ``k``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 600

_TOLERANCE = 1e-4
_MIN_THRESHOLD_GAP = 1e-3

# A small L2 penalty keeps the threshold finite for a grade with no examples.
_THRESHOLD_RIDGE = 1e-4


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in coordinate (COO) format with ``width`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def scores(self, weights: np.ndarray, num_rows: int) -> np.ndarray:
        """Return the weighted sum of each of the ``num_rows`` rows."""
        return np.bincount(self.rows, self.values * weights[self.columns], num_rows)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.width
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and threshold. Each row sums to its expected grade."""
    return _logistic(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseFeatures, grades: np.ndarray, lasso: float, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to zero-based grades by penalised maximum likelihood.

    Weights are constrained to be non-negative, so no feature can cancel the evidence of another.
    """
    num_thresholds = max(int(grades.max(initial=0)), 1)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        thresholds = np.cumsum(params[:num_thresholds])
        edges = np.r_[-np.inf, thresholds, np.inf]
        scores = features.scores(weights, len(grades))
        upper = edges[grades + 1] - scores
        lower = edges[grades] - scores
        # logistic(a) - logistic(b) = logistic(a) * logistic(-b) * (1 - exp(b - a)), in log space.
        gap_factor = -np.expm1(lower - upper)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = -_logistic(-upper) - (1 - gap_factor) / gap_factor
        grad_lower = _logistic(lower) + (1 - gap_factor) / gap_factor
        grad_edges = np.bincount(
            grades + 1, grad_upper, num_thresholds + 2
        ) + np.bincount(grades, grad_lower, num_thresholds + 2)
        grad_thresholds = grad_edges[1:-1] + _THRESHOLD_RIDGE * thresholds
        grad_weights = (
            lasso + ridge * weights - features.column_sums(grad_upper + grad_lower)
        )
        loss += lasso * weights.sum() + ridge / 2 * _dot(weights, weights)
        loss += _THRESHOLD_RIDGE / 2 * thresholds @ thresholds
        return loss, np.r_[np.cumsum(grad_thresholds[::-1])[::-1], grad_weights]

    # The parameters are the first threshold, the gaps between thresholds, and the weights.
    initial_params = np.r_[np.ones(num_thresholds), np.zeros(features.width)]
    lower_bounds = np.r_[
        -np.inf,
        np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
        np.zeros(features.width),
    ]
    sum_squares = np.bincount(features.columns, features.values**2, features.width)
    curvature = (
        1 + np.r_[np.full(num_thresholds, np.count_nonzero(grades)), sum_squares]
    )
    solution = _minimise(loss_and_gradient, initial_params, lower_bounds, curvature)
    return solution[num_thresholds:], np.cumsum(solution[:num_thresholds])


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without ``@``.

    On long vectors ``@`` starts BLAS threads, which busy-wait on every core between calls.
    """
    return (left * right).sum()


def _minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    lower_bounds: np.ndarray,
    curvature: np.ndarray,
) -> np.ndarray:
    """Run spectral projected gradient descent (Birgin et al., 2000) subject to ``lower_bounds``."""
    loss, gradient = loss_and_gradient(params)
    recent_losses, step_size = [loss], 1.0
    for _ in range(MAX_STEPS):
        if (
            np.abs(np.maximum(params - gradient, lower_bounds) - params).max()
            < _TOLERANCE
        ):
            break
        step = (
            np.maximum(params - step_size * gradient / curvature, lower_bounds) - params
        )
        loss, next_gradient = loss_and_gradient(params + step)
        while (
            loss > max(recent_losses) + 1e-4 * _dot(gradient, step)
            and np.abs(step).max() > 1e-12
        ):
            step /= 4
            loss, next_gradient = loss_and_gradient(params + step)
        step_curvature = _dot(step, next_gradient - gradient)
        step_size = (
            min(_dot(step, curvature * step) / step_curvature, 1e6)
            if step_curvature > 0
            else 1.0
        )
        params = params + step
        gradient = next_gradient
        recent_losses = [*recent_losses[-9:], loss]
    return params
