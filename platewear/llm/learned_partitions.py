"""Learn a vector space partitioning from a sample (Dong, Indyk, Razenshteyn and Wagner, 2020).

The sample's k-NN graph is split into balanced partitions with few cut edges. A small classifier
is then trained to predict which partitions contain a vector's neighbours. It generalises the
partitioning to the whole space and ranks the partitions for a query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 256
_PROPAGATION_ITERATIONS = 12
_TRAINING_STEPS = 300
_TRAINING_BATCH_SIZE = 1024
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that routes L2-normalized vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, parts: int, graph_degree: int, seed: int
    ) -> PartitionRouter:
        """Train with AdaGrad to predict the partition distribution of a point's neighbourhood."""
        rng = np.random.default_rng(seed)
        points = normalize_vectors(sample).astype(np.float32)
        graph = build_knn_graph(points, graph_degree)
        targets = _neighbour_label_fractions(
            graph, partition_graph(points, graph, parts, rng), parts
        )
        centroid = points.mean(axis=0)
        scale = 1 / max(np.linalg.norm(points - centroid, axis=1).mean(), 1e-6)
        inputs = np.column_stack(
            [(points - centroid) * scale, np.full(len(points), 0.1, np.float32)]
        )
        weights = np.zeros((inputs.shape[1], parts), np.float32)
        squared_gradient_sum = np.full_like(weights, 1e-8)
        for _ in range(_TRAINING_STEPS):
            batch = rng.integers(len(points), size=_TRAINING_BATCH_SIZE)
            logits = inputs[batch] @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = inputs[batch].T @ (
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
            )
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
        coefficients = weights[:-1].astype(np.float64) * scale
        return cls(coefficients, 0.1 * weights[-1] - centroid @ coefficients)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's partition logits (unnormalized log probabilities)."""
        return normalize_vectors(vectors) @ self.weights + self.biases

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(-self.scores(vectors), axis=1, stable=True)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors of any magnitude. Zero vectors are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return each unit vector's ``degree + 1`` nearest neighbour indices, including its own."""
    k = min(degree + 1, len(points))
    graph = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        graph[rows] = np.argpartition(points[rows] @ points.T, -k, axis=1)[:, -k:]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign nodes to equal-capacity partitions using label propagation.

    Partitions are initialised from random centroids. Each iteration scores a node's partitions by
    the labels in its two-hop neighbourhood; centroid similarity only breaks ties.
    """
    centroids = points[rng.choice(len(points), parts, replace=False)]
    labels = _assign_with_capacity(points @ centroids.T)
    for _ in range(_PROPAGATION_ITERATIONS):
        one_hop = _neighbour_label_fractions(graph, labels, parts)
        two_hop = sum(one_hop[neighbours] for neighbours in graph.T) / graph.shape[1]
        similarity = points @ normalize_vectors(one_hop.T @ points).T
        labels = _assign_with_capacity(
            one_hop + two_hop + similarity / graph.shape[1] ** 2
        )
    return labels


def _neighbour_label_fractions(
    graph: np.ndarray, labels: np.ndarray, parts: int
) -> np.ndarray:
    """Return the fraction of each node's neighbours in each partition."""
    flat_indices = np.arange(len(graph))[:, None] * parts + labels[graph]
    counts = np.bincount(flat_indices.ravel(), minlength=len(graph) * parts).reshape(
        -1, parts
    )
    return counts.astype(np.float32) / graph.shape[1]


def _assign_with_capacity(scores: np.ndarray) -> np.ndarray:
    """Greedily assign each node to its best partition with capacity, highest scores first."""
    num_nodes, parts = scores.shape
    labels = np.full(num_nodes, -1)
    capacity = np.full(parts, math.ceil(num_nodes / parts))
    while len(unassigned := np.flatnonzero(labels < 0)):
        choices = np.where(capacity > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, choices], choices))
        unassigned = unassigned[order]
        choices = choices[order]
        accepted = (
            np.arange(len(choices)) - np.searchsorted(choices, choices)
            < capacity[choices]
        )
        labels[unassigned[accepted]] = choices[accepted]
        capacity -= np.bincount(choices[accepted], minlength=parts)
    return labels
