"""Histograms for nodes with many rows, aggregated over several columns at a time.

The bins of a few columns are combined into one joint code. Each row is accumulated once per code
instead of once per column, and the per-column sums are the marginals of the joint histogram.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np

from platewear.learning import splits
from platewear.learning.bins import PADDING_CELL, WHOLE_CELL, Bins
from platewear.learning.splits import Histogram

# Columns are combined only while there are at least this many rows per joint code.
_ROWS_PER_CODE = 32
_MAX_CODES_PER_ENTRY = 6


class JointBins:
    """Binned rows, jointly encoded for computing many histograms over subsets of them."""

    def __init__(self, bins: Bins, columns: np.ndarray):
        """Build the joint codes from ``columns``, the binned data with shape (columns, rows)."""
        self._bins = bins
        self._columns = columns
        self._cells = bins.cells_of_columns()
        bin_counts = [len(cells) for cells in self._cells]
        self._groups = _grouped(bin_counts, columns.shape[1] // _ROWS_PER_CODE)
        self._shapes = [
            [bin_counts[column] for column in group] for group in self._groups
        ]
        self._code_count = sum(map(math.prod, self._shapes))
        bin_indices = np.zeros(bins.cell_count, np.min_scalar_type(self._code_count))
        for cells in self._cells:
            bin_indices[cells] = np.arange(len(cells))
        self.codes = np.zeros((len(self._groups), columns.shape[1]), bin_indices.dtype)
        for codes, group in zip(self.codes, self._groups):
            for column in group:
                codes *= bin_counts[column]
                codes += bin_indices.take(columns[column], mode="wrap")

    def histogram(
        self, row_indices: np.ndarray, nodes: np.ndarray, stats: np.ndarray
    ) -> Histogram:
        """Compute :func:`splits.histogram` for the given rows, excluding padding cells."""
        if not len(row_indices):
            return np.zeros(0, dtype=np.int64), stats
        min_node = int(nodes.min())
        node_count = int(nodes.max()) - min_node + 1
        node_offsets = np.subtract(nodes, min_node, dtype=np.int64)
        if node_count * self._code_count > _MAX_CODES_PER_ENTRY * len(
            row_indices
        ) * len(self._columns):
            return self._by_single_columns(row_indices, nodes, stats)
        packed, unpack = _pack_counts_and_labels(stats)
        sums = np.zeros(
            (len(packed), node_count, self._bins.cell_count), dtype=np.int64
        )
        for codes, group, shape in zip(self.codes, self._groups, self._shapes):
            # mode="wrap" is faster than the default bounds check and equivalent for valid indices.
            size = math.prod(shape)
            row_codes = codes.take(row_indices, mode="wrap")
            joint_sums = splits.scatter_add(
                [node_offsets * size + row_codes], packed, node_count * size
            )
            for column, bin_count in zip(group[:-1], shape):
                joint_sums = joint_sums.reshape(len(packed), node_count, bin_count, -1)
                sums[:, :, self._cells[column]] = np.einsum("anij->ani", joint_sums)
                joint_sums = np.einsum("anij->anj", joint_sums)
            sums[:, :, self._cells[group[-1]]] = joint_sums = joint_sums.reshape(
                len(packed), node_count, -1
            )
        sums[:, :, WHOLE_CELL], sums[:, :, PADDING_CELL] = joint_sums.sum(axis=2), 0
        sums = sums.reshape(len(packed), -1)
        nonempty = np.flatnonzero(sums[0] != 0)
        return nonempty + min_node * self._bins.cell_count, unpack(
            sums.take(nonempty, axis=1)
        )

    def _by_single_columns(
        self, row_indices: np.ndarray, nodes: np.ndarray, stats: np.ndarray
    ) -> Histogram:
        cells = np.insert(
            self._columns.take(row_indices, axis=1), 0, WHOLE_CELL, axis=0
        )
        keys, sums = splits.histogram(nodes, cells.T, stats, self._bins)
        non_padding = np.flatnonzero(keys % self._bins.cell_count != PADDING_CELL)
        return keys.take(non_padding), sums.take(non_padding, axis=1)


def _grouped(bin_counts: Sequence[int], max_codes: int) -> list[list[int]]:
    """Group columns by first-fit decreasing on bin count, combining up to ``max_codes`` codes."""
    groups: list[list[int]] = []
    for column in sorted(
        range(len(bin_counts)), key=lambda column: -bin_counts[column]
    ):
        for group in groups:
            if (
                bin_counts[column] * math.prod(bin_counts[member] for member in group)
                <= max_codes
            ):
                group.insert(0, column)
                break
        else:
            groups.append([column])
    return groups


def _pack_counts_and_labels(
    stats: np.ndarray,
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Bit-pack each count and label into one integer if their sums cannot overflow.

    Returns the values to sum and a function that unpacks the sums.
    """
    count_bits = int(stats[0].sum()).bit_length()
    if len(stats) != 2 or int(np.abs(stats[1]).sum()).bit_length() + count_bits > 63:
        return stats, np.asarray

    def unpack(sums: np.ndarray) -> np.ndarray:
        return np.concatenate([sums & (1 << count_bits) - 1, sums >> count_bits])

    return stats[1:] << count_bits | stats[0], unpack
