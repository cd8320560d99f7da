"""Logistic regression on a sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MOST_STEPS = 30
_MIN_IMPROVEMENT = 1e-2


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Minimise log loss plus ``penalty / 2`` times the squared weights with Newton's method.

        Labels are smoothed as in Platt (1999) to keep the fit finite when the classes are linearly
        separable or only one class is present.
        """
        num_pos = labels.sum()
        num_neg = len(labels) - labels.sum()
        targets = np.where(labels > 0, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        inputs = np.hstack([features, np.ones((len(labels), 1))], dtype=np.float64)
        penalties = np.append(np.full(features.shape[1], penalty), 1e-6)

        def compute_loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + penalties @ weights**2 / 2

        weights = np.zeros(inputs.shape[1])
        for _ in range(_MOST_STEPS):
            probabilities = sigmoid(inputs @ weights)
            gradient = inputs.T @ (probabilities - targets) + penalties * weights
            scaled = inputs * np.sqrt(probabilities * (1 - probabilities))[:, None]
            step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
            if gradient @ step < _MIN_IMPROVEMENT:
                break
            current_loss = compute_loss(weights)
            while compute_loss(weights - step) > current_loss:
                step /= 2
            weights -= step
        return cls(weights[:-1], float(weights[-1]))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return features @ self.weights + self.bias
