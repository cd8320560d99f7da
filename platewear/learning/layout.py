"""Storage layout of model features: numeric values as is, and one code per categorical column."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from platewear.functions.arrays import one_hot


class FeatureLayout(NamedTuple):
    """A layout of ``numbers`` numeric features, then ``levels[i]`` indicators per categorical column.

    A stored row has one value per categorical column, regardless of cardinality: the 1-based index
    of the active indicator, or 0 if none is set.
    """

    numbers: int
    levels: tuple[int, ...] = ()

    @classmethod
    def from_array(cls, counts: np.ndarray) -> FeatureLayout:
        """Deserialize a layout produced by :meth:`to_array`."""
        return cls(int(counts[0]), tuple(counts[1:].tolist()))

    def to_array(self) -> np.ndarray:
        """Serialize the layout for saving with a model."""
        return np.array([self.numbers, *self.levels])

    @property
    def width(self) -> int:
        """The number of features after one-hot encoding."""
        return self.numbers + sum(self.levels)

    def columns_of_inputs(self) -> np.ndarray:
        """Return the index of the stored column that each feature comes from."""
        counts = np.array([1] * self.numbers + list(self.levels), dtype=int)
        return np.repeat(np.arange(len(counts)), counts)

    def coded_columns(self) -> Iterator[tuple[int, slice]]:
        """Yield each categorical column's index in a stored row and the slice of its indicators."""
        offset = self.numbers
        for column, cardinality in enumerate(self.levels, start=self.numbers):
            yield column, slice(offset, offset + cardinality)
            offset += cardinality

    def expanded(
        self, stored_rows: np.ndarray, max_levels: float = math.inf
    ) -> np.ndarray:
        """One-hot encode stored rows, dropping columns with more than ``max_levels`` levels."""
        indicators = [
            stored_rows[:, [column]] == np.arange(1, cardinality + 1)
            for column, cardinality in enumerate(self.levels, start=self.numbers)
            if cardinality <= max_levels
        ]
        return np.hstack([stored_rows[:, : self.numbers], *indicators])

    def expanded_array(self, array_expr: str) -> str:
        """Build the SQL expression for the full one-hot encoded feature array, for MLlib."""
        indicators = [
            one_hot(f"int({array_expr}[{column}])", cardinality)
            for column, cardinality in enumerate(self.levels, start=self.numbers)
        ]
        return f"concat({', '.join([f'slice({array_expr}, 1, {self.numbers})', *indicators])})"
