"""Least squares, ridge and lasso regression, solved from the moments of the training data.

One pass over the data computes the moments of every fold. All fits in a hyperparameter search, and
their held-out errors, are then derived from those small matrices without rescanning the data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, from_json, lit, zip_with

from platewear.learning.layout import FeatureLayout
from platewear.learning.moments import Moments
from platewear.learning.stored_model import StoredModel
from platewear.learning.training import TrainingSet

# Maps moments and a list of penalties to a matrix with one column of weights per penalty.
Solver = Callable[[Moments, Sequence[float]], np.ndarray]

# Default (untuned) regularization strengths.
RIDGE_ALPHA = 1.0
LASSO_ALPHA = 0.1

_RANK_TOLERANCE = 1e-11
_LASSO_TOLERANCE = 1e-10
_GRADIENT_TOLERANCE = 1e-11
_POWER_ITERATIONS = 100
_MOST_STEPS = 100_000


class LinearModel(StoredModel):
    """Predicts ``intercept`` plus the dot product of ``weights`` and the features, in the JVM."""

    def prediction(self, spark: SparkSession, inputs: Column) -> Column:
        layout = FeatureLayout.from_array(self.arrays["layout"])
        weights = self.arrays["weights"]
        numeric_inputs = F.slice(inputs, 1, layout.numbers)
        terms = zip_with(
            numeric_inputs,
            _to_array_literal(weights[: layout.numbers]),
            lambda x, w: x * w,
        )
        total = aggregate(
            terms, lit(float(self.arrays["intercept"])), lambda acc, x: acc + x
        )
        for column, feature_slice in layout.coded_columns():
            total += _to_array_literal(np.append(0.0, weights[feature_slice]))[
                inputs[column].cast("int")
            ]
        return total


def _to_array_literal(values: np.ndarray) -> Column:
    return from_json(lit(json.dumps(values.tolist())), "ARRAY<DOUBLE>")


def fit_least_squares(training: TrainingSet) -> LinearModel:
    """Fit ordinary least squares, taking the minimum-norm solution if it is not unique."""
    return _model("linear", training, solve_least_squares(training.moments()))


def fit_ridge(training: TrainingSet, alpha: float = RIDGE_ALPHA) -> LinearModel:
    """Minimize the sum of squared errors plus ``alpha`` times the squared L2 norm of the weights."""
    return _model("ridge", training, solve_ridge(training.moments(), [alpha])[:, 0])


def fit_lasso(training: TrainingSet, alpha: float = LASSO_ALPHA) -> LinearModel:
    """Minimize half the mean squared error plus ``alpha`` times the L1 norm of the weights."""
    return _model("lasso", training, solve_lasso(training.moments(), [alpha])[:, 0])


def _model(family: str, training: TrainingSet, weights: np.ndarray) -> LinearModel:
    mean = training.moments().mean
    intercept = np.array(mean[-1] - mean[:-1] @ weights)
    layout = training.layout.to_array()
    return LinearModel(family, layout=layout, weights=weights, intercept=intercept)


def solve_least_squares(moments: Moments) -> np.ndarray:
    """Return the minimum-norm least squares solution.

    Rank is determined from the correlation matrix, so rare indicators are not dropped.
    """
    if moments.is_sparse.any():
        return _solve_conjugate_gradient(moments, 0.0)
    correlations = (
        moments.divided_by(moments.spreads()).scatter[:-1, :-1] / moments.rows
    )
    eigenvalues, eigenvectors = np.linalg.eigh(correlations)
    eigenvectors = eigenvectors / moments.spreads()[:-1, None]
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    basis = eigenvectors[:, is_nonzero]
    null_basis = np.linalg.qr(eigenvectors[:, ~is_nonzero]).Q
    weights = basis @ (
        basis.T @ moments.scatter[:-1, -1] / moments.rows / eigenvalues[is_nonzero]
    )
    return weights - null_basis @ (null_basis.T @ weights)


def solve_ridge(moments: Moments, alphas: Sequence[float]) -> np.ndarray:
    """Return the ridge weights for each penalty in ``alphas``, which must be positive."""
    if moments.is_sparse.any():
        return np.column_stack(
            [_solve_conjugate_gradient(moments, alpha) for alpha in alphas]
        )
    eigenvalues, eigenvectors = np.linalg.eigh(moments.scatter[:-1, :-1])
    projected_xty = eigenvectors.T @ moments.scatter[:-1, -1]
    return eigenvectors @ (
        projected_xty[:, None] / (eigenvalues.clip(0)[:, None] + np.asarray(alphas))
    )


def _solve_conjugate_gradient(moments: Moments, alpha: float) -> np.ndarray:
    """Solve ridge without forming the Gram matrix. Starting at 0 gives the minimum-norm solution."""
    direction = residual = moments.label_products()
    weights = np.zeros_like(residual)
    norm_sq = residual @ residual
    tolerance = _GRADIENT_TOLERANCE**2 * norm_sq
    for _ in range(_MOST_STEPS):
        if norm_sq <= tolerance:
            return weights
        matvec = moments.times(direction[:, None])[:, 0] + alpha * direction
        step_size = norm_sq / (direction @ matvec)
        weights = weights + step_size * direction
        residual = residual - step_size * matvec
        norm_sq, prev_norm_sq = residual @ residual, norm_sq
        direction = residual + norm_sq / prev_norm_sq * direction
    raise ArithmeticError(f"Least squares did not converge in {_MOST_STEPS} steps")


def compute_alpha_max(moments: Moments) -> float:
    """Return the smallest lasso penalty at which all weights are 0."""
    return float(np.abs(moments.label_products() / moments.rows).max(initial=0))


def solve_lasso(moments: Moments, alphas: Sequence[float]) -> np.ndarray:
    """Solve the lasso for all penalties at once.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) on features scaled
    to unit variance, with gradient-based adaptive restart (O'Donoghue and Candès, 2015).
    """
    feature_std = moments.spreads()[:-1, None]
    label_std = moments.spreads()[-1]
    correlations = moments.divided_by(moments.spreads() * moments.rows**0.5)
    scaled_xty = moments.label_products()[:, None] / moments.rows / feature_std
    step_size = 1 / _estimate_lipschitz_constant(correlations)
    thresholds = step_size * (np.asarray(alphas) / feature_std)

    solutions = np.zeros_like(thresholds)
    pending = np.arange(len(alphas))
    weights = lookahead = np.zeros_like(thresholds)
    momentum_steps = np.zeros(len(alphas))
    for _ in range(_MOST_STEPS):
        prox_input = lookahead - step_size * (
            correlations.times(lookahead) - scaled_xty
        )
        next_weights = prox_input - np.clip(prox_input, -thresholds, thresholds)
        prox_step = next_weights - lookahead
        delta = next_weights - weights
        momentum_steps = np.where(
            (prox_step * delta).sum(axis=0) < 0, 0, momentum_steps + 1
        )
        weights = next_weights
        lookahead = next_weights + delta * (momentum_steps / (momentum_steps + 3))
        converged = (
            np.abs(prox_step).max(axis=0, initial=0)
            <= _LASSO_TOLERANCE * step_size * label_std
        )
        if converged.any():
            solutions[:, pending[converged]] = weights[:, converged]
            state = (pending, weights, lookahead, thresholds, momentum_steps)
            pending, weights, lookahead, thresholds, momentum_steps = (
                array[..., ~converged] for array in state
            )
        if not len(pending):
            return solutions / feature_std
    raise ArithmeticError(f"The lasso did not converge in {_MOST_STEPS} steps")


def _estimate_lipschitz_constant(correlations: Moments) -> float:
    """Estimate the largest eigenvalue by power iteration, with a 5% margin and a minimum of 1."""
    vector = np.random.default_rng(0).normal(size=(len(correlations.mean) - 1, 1))
    for _ in range(_POWER_ITERATIONS):
        vector = correlations.times(vector / (np.linalg.norm(vector) or 1))
    return max(1.05 * np.linalg.norm(vector), 1.0)


def compute_held_out_errors(
    fold_moments: Mapping[int, Moments], solver: Solver, alphas: Sequence[float]
) -> dict[int, np.ndarray]:
    """Return each fold's mean squared error per penalty when fitting on the other folds.

    Requires at least two folds.
    """
    errors = {}
    for fold, held_out in fold_moments.items():
        train = Moments.pooled(
            moments
            for other_fold, moments in fold_moments.items()
            if other_fold != fold
        )
        weights = solver(train, alphas)
        explained = weights * (
            2 * held_out.label_products()[:, None] - held_out.times(weights)
        )
        centered_rss = (held_out.scatter[-1, -1] - explained.sum(axis=0)).clip(0)
        mean_diff = held_out.mean - train.mean
        errors[fold] = (
            centered_rss / held_out.rows
            + (mean_diff[:-1] @ weights - mean_diff[-1]) ** 2
        )
    return errors
