"""Feature binning for tree models, which need only the bin that each value falls in."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from platewear.learning.layout import FeatureLayout
from platewear.operators.distribution import cut_points, value_counts

MAX_BINS = 64

# Reserved histogram cells that map to no bin: one for the total over all rows, one for padding.
WHOLE_CELL, PADDING_CELL = 0, 1

# A split is identified by the first cell it routes right. This sentinel routes every row left.
NO_SPLIT = WHOLE_CELL


class Bins:
    """Bin thresholds for the features in ``inputs``, and a mapping from bins to histogram cells.

    A feature's lowest bin has no cell, as it is derived by subtracting the other bins from the
    total. Zero indicators therefore add no cost, and a binned row has one cell per stored column.
    """

    def __init__(
        self,
        layout: FeatureLayout,
        inputs: Sequence[int],
        thresholds: Sequence[np.ndarray],
    ):
        self.layout = layout
        self.inputs = np.array(inputs, dtype=np.int64)
        self.thresholds = list(thresholds)
        counts = np.array([len(values) for values in thresholds], dtype=np.int64)
        self._first_cell = PADDING_CELL + 1 + np.cumsum(counts) - counts
        self.cell_count = PADDING_CELL + 1 + int(counts.sum())
        self.cell_type = np.min_scalar_type(self.cell_count)
        self.input_of_cell = np.concatenate(
            [[-1, -2], np.repeat(np.arange(len(counts)), counts)]
        )
        source_columns = layout.columns_of_inputs()[self.inputs]
        self.columns, self._column_of_input = np.unique(
            source_columns, return_inverse=True
        )
        self._column_of_cell = np.append(
            [0, 0], np.repeat(self._column_of_input, counts)
        )
        self._last_of_cell = np.append(
            [0, 0], np.repeat(self._first_cell + counts - 1, counts)
        )

    @classmethod
    def fit(cls, rows: DataFrame, column: str, layout: FeatureLayout) -> Bins:
        """Fit thresholds on the array ``column``: exact quantiles for numerics, 0 for indicators."""
        numeric_features = f"slice({column}, 1, {layout.numbers})"
        values_df = rows.selectExpr(f"posexplode({numeric_features}) AS (input, value)")
        cut_points_df = cut_points(
            value_counts(values_df, "input", "value"), "input", MAX_BINS
        )
        thresholds = [
            [] if index < layout.numbers else [0] for index in range(layout.width)
        ]
        for feature_index, value in sorted(cut_points_df.collect()):
            thresholds[feature_index].append(value)
        return cls(
            layout,
            range(layout.width),
            [np.array(values, dtype=float) for values in thresholds],
        )

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> Bins:
        """Deserialize bins from the output of :meth:`to_arrays`."""
        thresholds = np.split(
            arrays["thresholds"], np.cumsum(arrays["threshold_counts"])[:-1]
        )
        return cls(
            FeatureLayout.from_array(arrays["layout"]), arrays["inputs"], thresholds
        )

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the bins to arrays for saving with a model."""
        return {
            "layout": self.layout.to_array(),
            "inputs": self.inputs,
            "thresholds": np.concatenate(self.thresholds),
            "threshold_counts": np.array([len(values) for values in self.thresholds]),
        }

    def only(self, indices: Sequence[int]) -> Bins:
        """Return the bins for the subset of ``inputs`` at the given indices."""
        return Bins(
            self.layout,
            self.inputs[list(indices)],
            [self.thresholds[i] for i in indices],
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Map each value in ``columns`` to its cell. The lowest bin maps to the padding cell."""
        binned = np.empty((len(features), len(self.columns)), dtype=self.cell_type)
        one_hot_ranges = dict(self.layout.coded_columns())
        for position, column in enumerate(self.columns):
            input_indices = np.flatnonzero(self._column_of_input == position)
            if column in one_hot_ranges:
                code_to_cell = np.full(
                    one_hot_ranges[column].stop - one_hot_ranges[column].start + 1,
                    PADDING_CELL,
                )
                code_to_cell[
                    self.inputs[input_indices] - one_hot_ranges[column].start + 1
                ] = self._first_cell[input_indices]
                binned[:, position] = code_to_cell[features[:, column].astype(int)]
            else:
                bin_indices = np.searchsorted(
                    self.thresholds[input_indices[0]], features[:, column]
                )
                cells = self._first_cell[input_indices] + bin_indices - 1
                binned[:, position] = np.where(bin_indices, cells, PADDING_CELL)
        return binned

    def cells(self, binned: np.ndarray) -> np.ndarray:
        """Return the histogram cells for each row, padded to the same length."""
        max_length = np.count_nonzero(binned != PADDING_CELL, axis=1).max(initial=0)
        padded_cells = np.sort(binned, axis=1)[:, binned.shape[1] - max_length :]
        return np.hstack(
            [
                np.full((len(binned), 1), WHOLE_CELL, dtype=padded_cells.dtype),
                padded_cells,
            ]
        )

    def cells_of_columns(self) -> list[np.ndarray]:
        """Return the possible cells for each of the ``columns``, with the padding cell first."""
        cells = np.arange(PADDING_CELL + 1, self.cell_count)
        column_indices = self._column_of_cell[cells]
        return [
            np.append(PADDING_CELL, cells[column_indices == i])
            for i in range(len(self.columns))
        ]

    def go_right(
        self, splits: np.ndarray, binned: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``rows`` in their split's cell or a later cell of the same feature."""
        row_cells = binned.ravel()[
            rows * binned.shape[1] + self._column_of_cell.take(splits)
        ]
        return (row_cells >= splits) & (row_cells <= self._last_of_cell.take(splits))

    def sent_right(self, split: int, binned_columns: np.ndarray) -> np.ndarray:
        """Return the :meth:`go_right` mask for one split over all rows, given transposed input."""
        row_cells = binned_columns[self._column_of_cell[split]]
        return (row_cells >= split) & (row_cells <= int(self._last_of_cell[split]))
