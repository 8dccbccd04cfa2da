"""Cumulative-link ordinal regression on a sparse matrix.

One weight vector gives a score, and P(class > k) = logistic(score - threshold[k]) with ascending
thresholds. See McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Above this magnitude the weight penalty approximates L1, which keeps the model effectively sparse.
_SMOOTHING = 0.1
_HISTORY_SIZE = 20
_MAX_ITERATIONS = 20_000


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with `width` columns."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    width: int


class _Evaluation(NamedTuple):
    """The loss, its gradient (`slopes`) and an approximate Hessian diagonal (`curvatures`)."""

    loss: float
    slopes: np.ndarray
    curvatures: np.ndarray


def fit(
    features: SparseRows, labels: np.ndarray, penalty: float, tolerance: float = 1e-5
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the penalised likelihood.

    `labels` holds zero-based class indices. There must be at least two classes, and each must
    occur. Optimisation stops when the max norm of the mean loss gradient is within `tolerance`, and
    raises ArithmeticError if it does not converge.
    """
    rows, columns, values, n_features = features
    n_samples = len(labels)
    matvec = _make_matvec(rows, columns, values, n_samples)
    rmatvec = _make_matvec(columns, rows, values, n_features)
    # Optimise on centred features to decouple the weights from the thresholds.
    means = rmatvec(np.ones(n_samples)) / n_samples
    sum_squares = np.bincount(columns, values**2, n_features) - n_samples * means**2

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_threshold = params[n_features] + means @ params[:n_features]
        return params[:n_features], np.cumsum(
            [first_threshold, *np.exp(params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> _Evaluation:
        weights, thresholds = unpack(params)
        loss, grad_scores, grad_thresholds = negative_log_likelihood(
            matvec(weights), thresholds, labels
        )
        smooth_abs = np.hypot(weights, _SMOOTHING)
        gaps = np.append(1, np.diff(thresholds))
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * gaps
        grad_weights = (
            rmatvec(grad_scores) + grad_gaps[0] * means + penalty * weights / smooth_abs
        )
        hessian_scale = np.abs(grad_scores).mean() + 1 / n_samples
        weight_curvatures = (
            hessian_scale * sum_squares + penalty * _SMOOTHING**2 / smooth_abs**3
        )
        total_loss = loss + penalty * (smooth_abs - _SMOOTHING).sum()
        curvatures = np.append(weight_curvatures, hessian_scale * n_samples * gaps**2)
        return _Evaluation(total_loss, np.append(grad_weights, grad_gaps), curvatures)

    return unpack(
        _minimise(objective, np.zeros(n_features + labels.max()), tolerance * n_samples)
    )


def negative_log_likelihood(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the loss for `labels` and its gradients with respect to the scores and thresholds."""
    bounds = np.array([-np.inf, *thresholds, np.inf])
    lower = bounds[labels] - scores
    upper = bounds[labels + 1] - scores
    lower_loss = np.logaddexp(0, lower)
    upper_loss = np.logaddexp(0, -upper)
    gap_factor = -np.expm1(lower - upper)
    grad_lower = 1 / gap_factor - np.exp(-lower_loss)
    grad_upper = np.exp(-upper_loss) - 1 / gap_factor
    grad_thresholds = (
        np.bincount(labels, grad_lower)[1:] + np.bincount(labels, grad_upper)[:-1]
    )
    return (
        (lower_loss + upper_loss - np.log(gap_factor)).sum(),
        -grad_lower - grad_upper,
        grad_thresholds,
    )


def _make_matvec(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that multiplies the given COO matrix by a vector."""
    order = np.argsort(rows, kind="stable")
    columns, values = columns[order], values[order]
    nonempty_rows, row_starts = np.unique(rows[order], return_index=True)

    def multiply(vector: np.ndarray) -> np.ndarray:
        products = vector.take(columns)
        result = np.zeros(n_rows)
        products *= values
        result[nonempty_rows] = np.add.reduceat(products, row_starts)
        return result

    return multiply


def _minimise(
    objective: Callable[[np.ndarray], _Evaluation], params: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise `objective` with diagonally preconditioned L-BFGS and a backtracking line search."""
    history = deque(maxlen=_HISTORY_SIZE)
    current = objective(params)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(current.slopes).max() <= tolerance:
            return params
        step = -_apply_inverse_hessian(current, history)
        step /= max(1.0, np.abs(step).max())
        while (
            not (trial := objective(params + step)).loss
            <= current.loss + 1e-4 * current.slopes @ step
        ):
            step /= 2
        if step @ (grad_diff := trial.slopes - current.slopes) > 0:
            history.append((step, grad_diff))
        params, current = params + step, trial
    raise ArithmeticError("the ordinal fit did not converge")


def _apply_inverse_hessian(current: _Evaluation, history: deque) -> np.ndarray:
    result, alphas = current.slopes.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    result /= current.curvatures
    if history:
        step, grad_diff = history[-1]
        result *= (step @ grad_diff) / (grad_diff @ (grad_diff / current.curvatures))
    for step, grad_diff in history:
        result += (alphas.pop() - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
