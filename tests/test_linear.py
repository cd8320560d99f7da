"""Test linear models against reference solutions computed directly from the data."""

from operator import add

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import LinearRegression

from platewear.learning import linear, moments, partials, training
from tests.building import predictions, make_training_set

RNG = np.random.default_rng(1)
ONE_HOT_INPUTS = np.eye(3)[RNG.choice(3, 300, p=[0.7, 0.29, 0.01])]
NUMERIC_INPUTS = RNG.normal(size=(300, 3)) * [1, 5, 0.2] + [0, 1000, 0]
# The one-hot columns are collinear with the intercept, one input is duplicated and one is constant.
INPUTS = np.column_stack(
    [NUMERIC_INPUTS, ONE_HOT_INPUTS, NUMERIC_INPUTS[:, 0], np.full(300, 0.1)]
)
LABELS = (
    2 * NUMERIC_INPUTS[:, 0]
    - 0.3 * NUMERIC_INPUTS[:, 1]
    + ONE_HOT_INPUTS[:, 1]
    + RNG.normal(size=300)
)


@pytest.fixture(scope="module")
def rows(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(training, "_MOST_ROWS_PER_PARTITION", 60)
        return make_training_set(spark, INPUTS, LABELS)


def compute_ridge_predictions(inputs, labels, alpha, new_inputs):
    centred = inputs - inputs.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(8), centred.T @ labels
    )
    return labels.mean() + (new_inputs - inputs.mean(axis=0)) @ weights


def test_least_squares_returns_minimum_norm_solution(rows):
    expected = np.linalg.lstsq(
        INPUTS - INPUTS.mean(axis=0), LABELS - LABELS.mean(), 1e-10
    )[0]
    model = linear.fit_least_squares(rows)
    assert model.arrays["weights"] == pytest.approx(expected, abs=1e-9)
    assert (predictions(model, rows) - LABELS).sum() == pytest.approx(0, abs=1e-7)


def test_ridge_adds_penalty_to_sum_of_squared_errors(rows):
    expected = compute_ridge_predictions(INPUTS, LABELS, 7.0, INPUTS)
    assert predictions(linear.fit_ridge(rows, 7.0), rows) == pytest.approx(
        expected, abs=1e-8
    )


@pytest.mark.parametrize("alpha", [0.001, 0.1, 100])
def test_lasso_satisfies_kkt_conditions(rows, alpha):
    model = linear.fit_lasso(rows, alpha)
    weights = model.arrays["weights"]
    residuals = LABELS - model.arrays["intercept"] - INPUTS @ weights
    neg_gradient = (INPUTS - INPUTS.mean(axis=0)).T @ residuals / len(residuals)
    assert neg_gradient[weights != 0] == pytest.approx(
        alpha * np.sign(weights[weights != 0]), abs=1e-7
    )
    assert np.abs(neg_gradient).max() <= alpha + 1e-7
    assert weights.any() == (alpha < 100)


def test_lasso_agrees_with_mllib(rows):
    regressor = LinearRegression(
        regParam=0.1, elasticNetParam=1, standardization=False, tol=1e-12, maxIter=1000
    )
    expected = predictions(regressor.fit(rows.for_models()), rows)
    assert predictions(linear.fit_lasso(rows), rows) == pytest.approx(
        expected, abs=1e-3
    )


def test_lasso_raises_on_non_convergence(rows, monkeypatch):
    monkeypatch.setattr(linear, "_MOST_STEPS", 2)
    with pytest.raises(ArithmeticError, match="converge"):
        linear.fit_lasso(rows)


def test_partials_are_merged_by_tree_reduction(spark, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 3)

    def sum_by_parity(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from ((key, ids[ids % 2 == key].sum()) for key in (0, 1))

    partial_sums = partials.to_partials(
        spark.range(100, numPartitions=11), sum_by_parity
    )
    assert partials.reduce_by_key(partial_sums, keys=2, sources=11, merge=add) == {
        0: 2450,
        1: 2500,
    }


@pytest.mark.parametrize(("keys", "method"), [(1, "treeAggregate"), (3, "reduceByKey")])
def test_partials_are_merged_with_expected_rdd_method(spark, monkeypatch, keys, method):
    original, calls = getattr(RDD, method), []
    monkeypatch.setattr(
        RDD, method, lambda *args: calls.append(method) or original(*args)
    )
    monkeypatch.setattr(partials, "FAN_IN", 3)

    def emit_keyed_ids(batches):
        return ((5 + n % keys, n) for batch in batches for n in batch["id"].to_pylist())

    keyed_ids = partials.to_partials(spark.range(9, numPartitions=11), emit_keyed_ids)
    actual = partials.reduce_by_key(
        keyed_ids, keys, 11, add, lambda key, total: (key, total)
    )
    assert actual == {5 + n: (5 + n, sum(range(n, 9, keys))) for n in range(keys)}
    assert calls == [method]
