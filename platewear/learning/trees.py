"""Regression trees as flat node tables, and the fitted model shared by forests and boosting.

MLlib trains one model per chain of Spark jobs, with a job for each level of each boosted tree and
for every few thousand forest nodes. A hyperparameter search over hundreds of fits needs about a
hundred thousand jobs. These ensembles train *all* models of a search in the same data passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession

from platewear.functions.randomness import DEFAULT_SEED
from platewear.learning.bins import MAX_BINS, NO_SPLIT, Bins
from platewear.learning.partials import (
    Batches,
    arrow_to_matrix,
    read_partials,
    to_partials,
)
from platewear.learning.splits import LabelScale
from platewear.learning.stored_model import StoredModel
from platewear.learning.training import TrainingSet

# A row is routed to node ``left``, or to ``left + 1`` if the split at ``cell`` sends it right.
# A leaf has no split, and its ``left`` points to itself.
NODE_DTYPE = np.dtype([("value", "f8"), ("left", "i4"), ("cell", "i4")], align=True)

# A task may receive 1/16 of the training rows to grow nodes from, clamped to these bounds.
# The bounds affect only where trees are grown, never the resulting trees.
SUBTREE_ROWS = (4_096, 500_000)

# Trees shuffle their rows in successive waves of at most this size, with at least one tree each.
WAVE_BYTES_PER_CORE = 256 << 20

# A block is flushed once it reaches this many rows, and always has fewer than twice as many.
_BLOCK_ROWS = 32_768

# Beyond this depth a tree has too many nodes to keep a row bitmap for each.
BITWISE_LEVELS = 7

# Node order per level when left children replace their parents and right children are appended.
_BIT_REVERSAL_PERMUTATIONS = [
    np.arange(1 << n).reshape((2,) * n).T.ravel() for n in range(BITWISE_LEVELS)
]


class BinnedBlock(NamedTuple):
    """A block of training rows within a task, with binned features and quantized labels."""

    lane: int
    keys: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    binned: np.ndarray


def read_blocks(
    batches: Batches, bins: Bins, scale: LabelScale, block_rows: int = _BLOCK_ROWS
) -> Iterator[BinnedBlock]:
    """Read one partition of :meth:`TrainingSet.in_lanes` as binned blocks of bounded size."""
    buffer, num_rows = [], 0
    for input_batch in batches:
        for start in range(0, input_batch.num_rows, block_rows):
            batch = input_batch.slice(start, block_rows)
            lane = batch["lane"][0].as_py()
            labels = scale.to_units(batch["label"].to_numpy())
            binned = bins.encode(arrow_to_matrix(batch["inputs"]))
            buffer.append(
                (batch["key"].to_numpy(), batch["fold"].to_numpy(), labels, binned)
            )
            num_rows += len(batch)
            if num_rows >= block_rows:
                yield BinnedBlock(lane, *map(np.concatenate, zip(*buffer)))
                buffer, num_rows = [], 0
    if buffer:
        yield BinnedBlock(lane, *map(np.concatenate, zip(*buffer)))


def build_block_table(rows: DataFrame, bins: Bins, scale: LabelScale) -> DataFrame:
    """Apply :func:`read_blocks` to every partition, so later passes can skip re-binning."""
    return to_partials(
        rows, lambda batches: enumerate(map(tuple, read_blocks(batches, bins, scale)))
    )


def read_stored_blocks(batches: Batches) -> Iterator[BinnedBlock]:
    """Read the blocks in one partition of a :func:`build_block_table` result."""
    return (BinnedBlock(*fields) for _, fields in read_partials(batches))


def get_max_wave_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed shuffle size for one wave of trees, in bytes."""
    return WAVE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


class TreeTraverser:
    """Routes the same binned rows through many trees.

    The rows that a split sends right are computed once and cached as a bitmap, so the upper levels
    of a tree need only a few bitwise operations and no per-row lookups.
    """

    def __init__(self, bins: Bins, binned: np.ndarray):
        self._bins, self._binned = bins, binned
        self._columns = np.ascontiguousarray(binned.T)
        self._sent_right: dict[int, np.ndarray] = {}
        self._space = np.empty(0, np.uint8)

    def paths(self, levels: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's left-to-right node index below ``levels`` of 1, 2, 4, ... splits.

        ``~cell`` denotes the split at ``cell`` with its branches swapped. If each level stacks the
        splits of several trees, the result has one row of indices per tree.
        """
        num_rows = len(self._binned)
        upper_levels = levels[:BITWISE_LEVELS]
        batch_shape = levels[0].shape[:-1] if levels else ()
        paths = np.zeros((*batch_shape, num_rows), np.uint8)
        node_bitmaps = self._scratch(
            (1 << len(upper_levels), *batch_shape, (num_rows + 7) // 8)
        )
        node_bitmaps[0] = 255
        for cells, order in zip(upper_levels, _BIT_REVERSAL_PERMUTATIONS):
            left = node_bitmaps[: len(order)]
            right = node_bitmaps[len(order) : 2 * len(order)]
            split_bitmaps = map(self._bits_of, cells.T[order].ravel().tolist())
            np.concatenate([*split_bitmaps], out=right.reshape(-1))
            right &= left
            paths += paths
            paths += np.unpackbits(np.bitwise_or.reduce(right), axis=-1, count=num_rows)
            if 2 * len(order) < 1 << len(upper_levels):
                left ^= right
        for cells in levels[BITWISE_LEVELS:]:
            row_cells = np.take_along_axis(cells, paths, axis=-1)
            goes_right = self._bins.go_right(
                np.where(row_cells < 0, ~row_cells, row_cells),
                self._binned,
                np.arange(num_rows),
            )
            paths = 2 * paths.astype(np.int64) + (goes_right != (row_cells < 0))
        return paths

    def leaves(self, nodes: np.ndarray, root: int) -> np.ndarray:
        """Return the leaf that each row reaches in the tree at ``root``."""
        level = np.array([root], dtype=np.int64)
        levels = []
        while (is_split := nodes["cell"][level] != NO_SPLIT).any() and len(
            levels
        ) < BITWISE_LEVELS:
            levels.append(nodes["cell"][level])
            left = nodes["left"][level].astype(np.int64)
            level = np.column_stack([left, left + is_split]).ravel()
        paths = self.paths(levels)
        node_ids = level.take(paths)
        rows = np.flatnonzero(is_split.take(paths))
        node_ids[rows] = find_leaves(
            nodes, node_ids[rows], self._bins, self._binned, rows
        )
        return node_ids

    def _bits_of(self, cell: int) -> np.ndarray:
        if cell < 0:
            return ~self._bits_of(~cell)
        if cell not in self._sent_right:
            self._sent_right[cell] = np.packbits(
                self._bins.sent_right(cell, self._columns)
            )
        return self._sent_right[cell]

    def _scratch(self, shape: tuple[int, ...]) -> np.ndarray:
        if len(self._space) < math.prod(shape):
            self._space = np.empty(math.prod(shape), np.uint8)
        return self._space[: math.prod(shape)].reshape(shape)


def get_label_scale(training: TrainingSet) -> LabelScale:
    """Return the scale that trees use to quantize the labels of ``training``."""
    training.require_rows()
    folds = training.folds.values()
    typical_magnitude = 2.0 ** (sum(fold.magnitudes for fold in folds) // training.size)
    low = min(fold.low for fold in folds)
    high = max(fold.high for fold in folds)
    return LabelScale.of(low, high, typical_magnitude, training.size)


def route_to_children(
    nodes: np.ndarray,
    node_ids: np.ndarray,
    bins: Bins,
    binned: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Route each row from its node in ``node_ids`` to a child. Rows at a leaf stay there."""
    return np.add(
        nodes["left"][node_ids],
        bins.go_right(nodes["cell"][node_ids], binned, rows),
        dtype=np.int64,
    )


def find_leaves(
    nodes: np.ndarray,
    node_ids: np.ndarray,
    bins: Bins,
    binned: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return the leaf that each of ``rows`` reaches from its node in ``node_ids``."""
    leaves = node_ids.astype(np.int64)
    active = np.arange(len(node_ids))
    while len(active):
        child_ids = route_to_children(nodes, node_ids, bins, binned, rows)
        leaves[active] = node_ids = route_to_children(
            nodes, child_ids, bins, binned, rows
        )
        moved = np.flatnonzero(node_ids != child_ids)
        active = active.take(moved)
        node_ids = node_ids.take(moved)
        rows = rows.take(moved)
    return leaves


def find_tree_leaves(
    nodes: np.ndarray, root: int, bins: Bins, binned: np.ndarray
) -> np.ndarray:
    """Return the leaf that each row of ``binned`` reaches in the tree at ``root``."""
    return find_leaves(
        nodes, np.full(len(binned), int(root)), bins, binned, np.arange(len(binned))
    )


class TreeEnsembleModel(StoredModel):
    """Predicts ``offset`` plus ``factor`` times the summed leaf values of trees at ``roots``."""

    @classmethod
    def of(
        cls, family: str, bins: Bins, **parts: np.ndarray | float
    ) -> TreeEnsembleModel:
        """Create a model from trees grown on ``bins``, given as ``nodes`` and ``roots``."""
        arrays = {name: np.asarray(part) for name, part in parts.items()}
        return cls(family, **bins.to_arrays(), **arrays)

    def prediction(self, spark: SparkSession, inputs: Column) -> Column:
        return self.predicted_in_batches(spark, inputs, _predict)


def _predict(model: Mapping[str, np.ndarray], matrix: np.ndarray) -> np.ndarray:
    bins = Bins.from_arrays(model)
    nodes = model["nodes"]
    total = np.zeros(len(matrix))
    traverser = TreeTraverser(bins, bins.encode(matrix))
    for root in model["roots"]:
        total += nodes["value"][traverser.leaves(nodes, root)]
    return model["offset"] + model["factor"] * total


def fit_tree(
    training: TrainingSet, max_depth: int = 10, seed: int = DEFAULT_SEED
) -> DecisionTreeRegressionModel:
    """Fit a single regression tree with MLlib."""
    regressor = DecisionTreeRegressor(maxDepth=max_depth, maxBins=MAX_BINS, seed=seed)
    return regressor.fit(training.for_models())
