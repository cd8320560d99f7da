"""Test the gated neural network."""

import tracemalloc

import numpy as np
import pytest

from platewear.learning import network, training
from tests.building import predictions, make_training_set


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(6, 3))
    labels = rng.normal(size=6)
    dropout_masks = [
        (rng.random((6, width)) >= 0.3) / 0.7 for width in network.LAYER_WIDTHS[:2]
    ]
    parameters = 3 * network.initialize_parameters(3, seed=0).astype(float)
    layers, gradients = (
        network.unpack_layers(flat, 3) for flat in (parameters, 0 * parameters)
    )
    network.backward(layers, gradients, inputs, labels, dropout_masks)

    def compute_loss():
        return np.mean(
            (network.forward(layers, inputs, dropout_masks)[0] - labels) ** 2
        )

    for values, gradient in zip(sum(layers, ()), sum(gradients, ())):
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        loss_plus = compute_loss()
        values -= 2 * perturbation
        loss_minus = compute_loss()
        values += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4, abs=0
        )


def test_adam_step_matches_reference_without_allocating_arrays():
    gradients = np.random.default_rng(0).normal(size=(3, 50_000))
    state = np.zeros((3, 50_000))
    scratch = np.zeros(50_000)
    expected = 0
    m = 0
    v = 0
    for step, gradient in enumerate(gradients, start=1):
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        expected -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        tracemalloc.start()
        network._adam_step(state, gradient, scratch, 0.01, step)
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < gradient.nbytes
    np.testing.assert_allclose(state[0], expected, atol=1e-12)


def test_align_to_cache_lines_returns_aligned_copy():
    state = np.stack([network.initialize_parameters(20, seed) for seed in range(3)])
    aligned = network._align_to_cache_lines(state)
    assert [row.ctypes.data % 64 for row in aligned] == [0, 0, 0]
    assert (aligned == state).all()
    assert not np.shares_memory(aligned, state)


def test_each_task_emits_one_state_and_fit_is_independent_of_task_count(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "_MOST_ROWS_PER_PARTITION", 100)
    inputs = np.random.default_rng(1).normal(size=(600, 3))
    training_set = make_training_set(spark, inputs, inputs[:, 0])
    reduce_by_key = network.reduce_by_key
    state_counts = []

    def reduce_by_key_spy(states, **kwargs):
        state_counts.append(states.count())
        return reduce_by_key(states, **kwargs)

    def fit_parameters(tasks: int) -> np.ndarray:
        monkeypatch.setattr(training.TrainingSet, "pass_tasks", tasks)
        return network.fit_network(training_set, epochs=2).arrays["parameters"]

    monkeypatch.setattr(network, "reduce_by_key", reduce_by_key_spy)
    assert fit_parameters(tasks=2).tolist() == fit_parameters(tasks=6).tolist()
    assert state_counts == [2, 2, 6, 6]


def test_multi_partition_training_generalizes_to_unseen_rows(spark, monkeypatch):
    monkeypatch.setattr(training, "_MOST_ROWS_PER_PARTITION", 1000)
    inputs = np.random.default_rng(1).normal(size=(3300, 3))
    labels = 100 + 10 * np.abs(inputs[:, 0]) + 5 * inputs[:, 1]
    model = network.fit_network(
        make_training_set(spark, inputs[:3000], labels[:3000]), epochs=12
    )
    test_indices = np.r_[3000:3300, 3000:3300]
    predicted = predictions(
        model, make_training_set(spark, inputs[test_indices], labels[test_indices])
    )
    assert np.abs(predicted - labels[test_indices]).mean() < 0.25 * labels.std()
    assert predicted[:300].tolist() == predicted[300:].tolist()
