"""Means and cross products: the sufficient statistics for linear models and correlations.

The indicators of a high-cardinality categorical column are *sparse*: most pairs never co-occur in a
row. Their pairwise products are stored as counts of the pairs that do, so the moments grow linearly
rather than quadratically with the number of levels.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from platewear.learning.layout import FeatureLayout

# Categorical columns with more levels are treated as sparse. This only affects how results are computed.
MAX_DENSE_LEVELS = 256

_CELLS_PER_CHUNK = 1 << 22


class Moments(NamedTuple):
    """The row count, column means and cross products. The label is the last column.

    ``scatter`` holds the centered cross products among dense columns, and ``crossed`` those between
    sparse and dense columns. ``products`` holds the uncentered cross products for the sorted
    ``pairs`` of sparse columns.
    """

    rows: int
    mean: np.ndarray
    is_sparse: np.ndarray
    scatter: np.ndarray
    crossed: np.ndarray
    pairs: np.ndarray
    products: np.ndarray

    @classmethod
    def of(
        cls, stored_rows: np.ndarray, labels: np.ndarray, layout: FeatureLayout
    ) -> Moments:
        """Compute the moments of ``stored_rows``. A constant column has a scatter of exactly 0."""
        dense = np.column_stack(
            [layout.expanded(stored_rows, MAX_DENSE_LEVELS), labels]
        )
        shifted = dense - dense[0]
        offset = shifted.mean(axis=0)
        centered = shifted - offset

        is_sparse = np.zeros(layout.width + 1, bool)
        active_indices = np.zeros((0, len(dense)), int)
        for column, feature_slice in layout.coded_columns():
            if feature_slice.stop - feature_slice.start > MAX_DENSE_LEVELS:
                codes = stored_rows[:, column].astype(int)
                active_indices = np.vstack(
                    [
                        active_indices,
                        np.where(codes > 0, is_sparse.sum() + codes - 1, -1),
                    ]
                )
                is_sparse[feature_slice] = True
        cross_scatter = np.zeros((is_sparse.sum(), dense.shape[1]))
        for indices in active_indices:
            np.add.at(cross_scatter, indices[indices >= 0], centered[indices >= 0])
        pairs = np.stack(
            np.broadcast_arrays(active_indices[:, None], active_indices[None])
        ).reshape(2, -1)
        pairs = pairs[:, (pairs >= 0).all(axis=0)]

        mean = np.empty(len(is_sparse))
        mean[~is_sparse] = dense[0] + offset
        mean[is_sparse] = np.bincount(
            active_indices[active_indices >= 0], minlength=len(cross_scatter)
        ) / len(dense)
        cooccurrences = _sum_by_pair(pairs, np.ones(pairs.shape[1]))
        return cls(
            len(dense),
            mean,
            is_sparse,
            centered.T @ centered,
            cross_scatter,
            *cooccurrences,
        )

    @classmethod
    def pooled(cls, partial_moments: Iterable[Moments]) -> Moments:
        """Merge ``partial_moments`` into the moments of all their rows."""
        return reduce(cls.merge, partial_moments)

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        row_count = self.rows + other.rows
        mean_diff = other.mean - self.mean
        correction = np.outer(mean_diff, mean_diff[~self.is_sparse]) * (
            self.rows * other.rows / row_count
        )
        pairs = np.hstack([self.pairs, other.pairs])
        return Moments(
            row_count,
            self.mean + mean_diff * (other.rows / row_count),
            self.is_sparse,
            self.scatter + other.scatter + correction[~self.is_sparse],
            self.crossed + other.crossed + correction[self.is_sparse],
            *_sum_by_pair(pairs, np.append(self.products, other.products)),
        )

    def only(self, feature_indices: Sequence[int]) -> Moments:
        """Return the moments restricted to the given features and the label."""
        selected = [*feature_indices, len(self.mean) - 1]
        is_sparse = self.is_sparse[selected]
        indices = self._places()[selected]
        dense_idx = indices[~is_sparse]
        sparse_idx = indices[is_sparse]
        index_map = np.full(len(self.crossed), -1)
        index_map[sparse_idx] = np.arange(len(sparse_idx))
        pair_mask = (index_map[self.pairs] >= 0).all(axis=0)
        return Moments(
            self.rows,
            self.mean[selected],
            is_sparse,
            self.scatter[np.ix_(dense_idx, dense_idx)],
            self.crossed[np.ix_(sparse_idx, dense_idx)],
            *_sum_by_pair(
                index_map[self.pairs[:, pair_mask]], self.products[pair_mask]
            ),
        )

    def spreads(self) -> np.ndarray:
        """Return each column's population standard deviation, or 1 for a constant column."""
        variances = np.empty(len(self.mean))
        is_diagonal = self.pairs[0] == self.pairs[1]
        sum_squares = np.bincount(
            self.pairs[0, is_diagonal], self.products[is_diagonal], len(self.crossed)
        )
        variances[self.is_sparse] = (
            sum_squares / self.rows - self.mean[self.is_sparse] ** 2
        )
        variances[~self.is_sparse] = np.diag(self.scatter) / self.rows
        return np.sqrt(np.where(variances > 0, variances, 1.0))

    def divided_by(self, divisors: np.ndarray) -> Moments:
        """Return the moments after dividing each column by its entry in ``divisors``."""
        dense_scale = divisors[~self.is_sparse]
        sparse_scale = divisors[self.is_sparse]
        return self._replace(
            mean=self.mean / divisors,
            scatter=self.scatter / np.outer(dense_scale, dense_scale),
            crossed=self.crossed / np.outer(sparse_scale, dense_scale),
            products=self.products / sparse_scale[self.pairs].prod(axis=0),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the scatter matrix of all features by the ``weights`` matrix."""
        if not len(self.crossed):
            return self.scatter[:-1, :-1] @ weights
        is_sparse = self.is_sparse[:-1]
        cross_scatter = self.crossed[:, :-1]
        dense_weights = weights[~is_sparse]
        sparse_weights = weights[is_sparse]
        mean = self.mean[self.is_sparse]
        sparse_result = cross_scatter @ dense_weights - np.outer(
            self.rows * mean, mean @ sparse_weights
        )
        row_starts = np.flatnonzero(np.diff(self.pairs[0], prepend=-1))
        chunk_size = max(1, _CELLS_PER_CHUNK // max(len(self.products), 1))
        for start in range(0, weights.shape[1], chunk_size):
            terms = self.products * sparse_weights.T[start : start + chunk_size].take(
                self.pairs[1], axis=1
            )
            sums = np.add.reduceat(terms, row_starts, axis=1)
            sparse_result[
                self.pairs[0, row_starts], start : start + chunk_size
            ] += sums.T
        result = np.empty_like(weights)
        result[~is_sparse] = (
            self.scatter[:-1, :-1] @ dense_weights + cross_scatter.T @ sparse_weights
        )
        result[is_sparse] = sparse_result
        return result

    def label_products(self) -> np.ndarray:
        """Return the centered cross product of each feature with the label."""
        return self._scatter_of(len(self.mean) - 1, len(self.mean))[0, :-1]

    def closeness(self) -> np.ndarray:
        """Return each feature's maximum absolute correlation with an earlier one (0 for the first)."""
        scaled = self.divided_by(self.spreads())
        feature_count = len(self.mean) - 1
        chunk_size = max(1, _CELLS_PER_CHUNK // len(self.mean))
        maxima = [
            np.abs(
                np.tril(
                    scaled._scatter_of(start, min(start + chunk_size, feature_count)),
                    start - 1,
                )
            ).max(1)
            for start in range(0, feature_count, chunk_size)
        ]
        return np.minimum(np.concatenate(maxima) / self.rows, 1.0)

    def _places(self) -> np.ndarray:
        """Return each column's index within its own group, sparse or dense."""
        return (
            np.where(
                self.is_sparse, self.is_sparse.cumsum(), (~self.is_sparse).cumsum()
            )
            - 1
        )

    def _scatter_of(self, start: int, stop: int) -> np.ndarray:
        """Return the centered cross products of columns ``start:stop`` with all columns."""
        is_sparse = self.is_sparse[start:stop]
        indices = self._places()[start:stop]
        dense_idx = indices[~is_sparse]
        sparse_idx = indices[is_sparse]
        mean = self.mean[self.is_sparse]
        sparse_scatter = -self.rows * np.outer(mean[sparse_idx], mean)
        offset = self.is_sparse[:start].sum()
        pair_slice = slice(
            *self.pairs[0].searchsorted([offset, offset + len(sparse_idx)])
        )
        sparse_scatter[
            self.pairs[0, pair_slice] - offset, self.pairs[1, pair_slice]
        ] += self.products[pair_slice]
        result = np.empty((stop - start, len(self.mean)))
        result[np.ix_(~is_sparse, ~self.is_sparse)] = self.scatter[dense_idx]
        result[np.ix_(~is_sparse, self.is_sparse)] = self.crossed[:, dense_idx].T
        result[np.ix_(is_sparse, ~self.is_sparse)] = self.crossed[sparse_idx]
        result[np.ix_(is_sparse, self.is_sparse)] = sparse_scatter
        return result


def _sum_by_pair(
    pairs: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs and the sum of ``products`` for each."""
    keys, inverse = np.unique(pairs[0] << 32 | pairs[1], return_inverse=True)
    return np.stack(np.divmod(keys, 1 << 32)), np.bincount(inverse, products)
