"""A gated neural network with data-parallel training across partitions.

In each epoch, every partition runs Adam on its local rows from the same initial weights, and the
results are averaged, weighted by row count (federated averaging; McMahan et al., 2017). Each epoch
is one Spark job, so a failed task is simply retried.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, SparkSession

from platewear.functions.randomness import DEFAULT_SEED
from platewear.learning.layout import FeatureLayout
from platewear.learning.partials import (
    Batches,
    Partial,
    arrow_to_matrix,
    read_partials,
    reduce_by_key,
    to_partials,
)
from platewear.learning.stored_model import StoredModel
from platewear.learning.training import TrainingSet
from platewear.workspace import cached

# Layer widths: two dense layers, the attention gate, a third dense layer and the output.
LAYER_WIDTHS = (256, 128, 128, 64, 1)

# Adam's beta1, beta2 and epsilon (Kingma and Ba, 2015).
_DECAY_OF_MEAN = 0.9
_DECAY_OF_SQUARE = 0.999
_EPSILON = 1e-8

_INPUTS_PER_CHUNK = 1 << 22
_CACHE_LINE_BYTES = 64

Layers = list[tuple[np.ndarray, np.ndarray]]


def unpack_layers(parameters: np.ndarray, inputs: int) -> Layers:
    """Return each layer's weights and biases as views into the flat parameter vector."""
    layers, offset = [], 0
    for fan_in, width in zip((inputs, *LAYER_WIDTHS), LAYER_WIDTHS):
        layer = parameters[offset : offset + (fan_in + 1) * width].reshape(
            fan_in + 1, width
        )
        layers.append((layer[:-1], layer[-1]))
        offset += layer.size
    return layers


def initialize_parameters(inputs: int, seed: int) -> np.ndarray:
    """Sample each layer's weights and biases uniformly within +/- ``1 / sqrt(fan_in)``."""
    rng = np.random.default_rng(seed)
    layers = [
        rng.uniform(-1, 1, (fan_in + 1) * width) / max(fan_in, 1) ** 0.5
        for fan_in, width in zip((inputs, *LAYER_WIDTHS), LAYER_WIDTHS)
    ]
    return np.concatenate(layers).astype(np.float32)


def forward(layers: Layers, rows: np.ndarray, kept=(1, 1)) -> tuple[np.ndarray, ...]:
    """Return the output and the activations needed for backpropagation.

    ``kept`` holds the scaled masks of the two dropout layers.
    """
    dense1, dense2, gate, dense3, output = layers
    hidden1 = np.maximum(rows @ dense1[0] + dense1[1], 0) * kept[0]
    hidden2 = np.maximum(hidden1 @ dense2[0] + dense2[1], 0) * kept[1]
    logits = hidden2 @ gate[0] + gate[1]
    attention = np.exp(logits - logits.max(axis=1, keepdims=True))
    attention /= attention.sum(axis=1, keepdims=True)
    hidden3 = np.maximum(hidden2 * attention @ dense3[0] + dense3[1], 0)
    return (hidden3 @ output[0] + output[1])[:, 0], hidden1, hidden2, attention, hidden3


def backward(
    layers: Layers, grads: Layers, rows: np.ndarray, labels: np.ndarray, kept
) -> None:
    """Write the gradient of the batch's mean squared error into ``grads``."""
    predictions, hidden1, hidden2, attention, hidden3 = forward(layers, rows, kept)

    def write_grads(
        layer: int, layer_input: np.ndarray, grad_output: np.ndarray
    ) -> None:
        np.matmul(layer_input.T, grad_output, out=grads[layer][0])
        grad_output.sum(axis=0, out=grads[layer][1])

    def backprop(
        layer: int, layer_input: np.ndarray, grad_output: np.ndarray
    ) -> np.ndarray:
        write_grads(layer, layer_input, grad_output)
        return grad_output @ layers[layer][0].T

    grad_hidden3 = backprop(
        4, hidden3, (2 / len(rows) * (predictions - labels))[:, None]
    )
    grad_gated = (
        backprop(3, hidden2 * attention, grad_hidden3 * (hidden3 > 0)) * attention
    )
    grad_logits = grad_gated * hidden2
    grad_logits -= attention * grad_logits.sum(axis=1, keepdims=True)
    grad_hidden2 = grad_gated + backprop(2, hidden2, grad_logits)
    grad_hidden1 = backprop(1, hidden1, grad_hidden2 * kept[1] * (hidden2 > 0))
    write_grads(0, rows, grad_hidden1 * kept[0] * (hidden1 > 0))


class NetworkModel(StoredModel):
    """A fitted network: its ``parameters``, plus the label scaling applied to its output.

    ``mean`` and ``spread`` are the mean and standard deviation of the training labels.
    """

    def prediction(self, spark: SparkSession, inputs: Column) -> Column:
        return self.predicted_in_batches(spark, inputs, _predict)


def _predict(model: Mapping[str, np.ndarray], matrix: np.ndarray) -> np.ndarray:
    layout = FeatureLayout.from_array(model["layout"])
    layers = unpack_layers(model["parameters"].astype(float), layout.width)
    chunks = np.array_split(matrix, 1 + len(matrix) * layout.width // _INPUTS_PER_CHUNK)
    outputs = np.concatenate(
        [forward(layers, layout.expanded(chunk))[0] for chunk in chunks]
    )
    # A matrix product's low bits depend on the row's position in the batch; the cast drops them.
    standardized = outputs.astype(np.float32).astype(float)
    return model["mean"] + model["spread"] * standardized


def fit_network(
    training: TrainingSet,
    epochs: int = 50,
    batch_size: int = 32,
    learning_rate: float = 0.001,
    dropout: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> NetworkModel:
    """Train the network on the standardized label, minimising squared error."""
    moments = training.moments()
    mean = float(moments.mean[-1])
    stddev = float(moments.scatter[-1, -1] / moments.rows) ** 0.5
    layout = training.layout
    width = training.layout.width

    def to_arrays(batches: Batches) -> Iterator[Partial]:
        for batch in batches:
            labels = (batch["label"].to_numpy() - mean) / (stddev or 1)
            features = arrow_to_matrix(batch["inputs"]).astype(np.float32)
            yield batch["learner"][0].as_py(), (features, labels.astype(np.float32))

    def run_epoch(
        epoch: int, steps: int, initial_state: np.ndarray, batches: Batches
    ) -> Iterator[Partial]:
        state, (gradient, scratch), row_count = (
            _align_to_cache_lines(initial_state),
            _align_to_cache_lines(0 * initial_state[:2]),
            0,
        )
        layers = unpack_layers(state[0], width)
        grads = unpack_layers(gradient, width)
        dropout_scale, rng = np.float32(1) / np.float32(1 - dropout), None
        for partition_id, (features, labels) in read_partials(batches):
            rng = rng or np.random.default_rng([seed, epoch, partition_id])
            order = rng.permutation(len(labels))
            for rows, targets in _iter_mini_batches(
                features[order], labels[order], layout, batch_size
            ):
                dropout_masks = [
                    (rng.random((len(rows), size), np.float32) >= dropout)
                    * dropout_scale
                    for size in LAYER_WIDTHS[:2]
                ]
                backward(layers, grads, rows, targets, dropout_masks)
                steps += 1
                _adam_step(state, gradient, scratch, learning_rate, steps)
            # Flush to zero: the moments of inactive units decay into very slow subnormal floats.
            state[np.abs(state) < 1e-22] = 0
            row_count += len(labels)
        yield 0, (row_count, row_count * steps, row_count * state.astype(float))

    parameters = initialize_parameters(width, seed)
    state, steps = np.stack([parameters, 0 * parameters, 0 * parameters]), 0
    train_df = training.rows.selectExpr("*", "spark_partition_id() AS learner")
    with cached(to_partials(train_df, to_arrays)) as arrays_df:
        for epoch in range(epochs):
            states_df = to_partials(arrays_df, partial(run_epoch, epoch, steps, state))
            if training.pass_tasks < training.partitions:
                # Pre-aggregate partitions that share a core to avoid shuffling their states.
                states_df = to_partials(
                    states_df.coalesce(training.pass_tasks), _sum_partials
                )
            total_rows, weighted_steps, weighted_state = reduce_by_key(
                states_df, keys=1, sources=training.pass_tasks, merge=_add_tuples
            )[0]
            state, steps = (weighted_state / total_rows).astype(
                np.float32
            ), weighted_steps // total_rows
    if not np.isfinite(state[0]).all():
        raise ArithmeticError("The network diverged")
    return NetworkModel(
        "attention_mlp",
        layout=layout.to_array(),
        parameters=state[0],
        mean=np.array(mean),
        spread=np.array(stddev),
    )


def _add_tuples(first: tuple, second: tuple) -> tuple:
    return tuple(a + b for a, b in zip(first, second))


def _sum_partials(batches: Batches) -> Iterator[Partial]:
    yield 0, reduce(
        _add_tuples, (value for _, value in read_partials(batches)), (0, 0, 0)
    )


def _align_to_cache_lines(rows: np.ndarray) -> np.ndarray:
    """Return a copy with cache-line-aligned rows, so no vector load crosses a line boundary."""
    items_per_line = _CACHE_LINE_BYTES // rows.itemsize
    stride = rows.shape[1] + -rows.shape[1] % items_per_line
    buffer = np.empty(len(rows) * stride + items_per_line, rows.dtype)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // rows.itemsize
    aligned = buffer[offset : offset + len(rows) * stride].reshape(len(rows), stride)[
        :, : rows.shape[1]
    ]
    aligned[:] = rows
    return aligned


def _iter_mini_batches(
    features: np.ndarray, labels: np.ndarray, layout: FeatureLayout, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield inputs and labels in mini-batches of ``size`` rows, expanding many batches at once."""
    chunk_size = size * (1 + _INPUTS_PER_CHUNK // (size * max(layout.width, 1)))
    for offset in range(0, len(labels), chunk_size):
        rows = layout.expanded(features[offset : offset + chunk_size])
        targets = labels[offset : offset + chunk_size]
        for start in range(0, len(targets), size):
            yield rows[start : start + size], targets[start : start + size]


def _adam_step(
    state: np.ndarray,
    gradient: np.ndarray,
    scratch: np.ndarray,
    learning_rate: float,
    step: int,
) -> None:
    """Apply an in-place Adam update. Overwrites ``gradient`` and ``scratch`` to avoid allocating."""
    parameters, first_moment, second_moment = state
    np.subtract(gradient, first_moment, out=scratch)
    scratch *= 1 - _DECAY_OF_MEAN
    first_moment += scratch
    gradient *= gradient
    gradient -= second_moment
    gradient *= 1 - _DECAY_OF_SQUARE
    second_moment += gradient
    bias_correction = (1 - _DECAY_OF_SQUARE**step) ** 0.5
    np.sqrt(second_moment, out=gradient)
    gradient += _EPSILON * bias_correction
    np.multiply(
        first_moment,
        learning_rate * bias_correction / (1 - _DECAY_OF_MEAN**step),
        out=scratch,
    )
    scratch /= gradient
    parameters -= scratch
