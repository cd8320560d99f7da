"""Gradient-boosted trees with squared loss, training many models at once.

Each tree is fitted to the exact residuals of all previous trees. One pass over the data aggregates
residuals by node and bin and adds one level to every model's current tree. Only the smaller child
of each split is aggregated; its sibling is derived by histogram subtraction. Models with the same
tree count and depth form a *model group*, which is aggregated and split as a single forest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from platewear.functions.randomness import DEFAULT_SEED
from platewear.learning import partials, splits, trees
from platewear.learning.bins import NO_SPLIT, Bins
from platewear.learning.joint_bins import JointBins
from platewear.learning.partials import Batches, Partial
from platewear.learning.splits import Histogram, LabelScale
from platewear.learning.training import TrainingSet
from platewear.learning.trees import TreeTraverser, TreeEnsembleModel
from platewear.workspace import RollingCheckpoint, cached

# Residual checkpoint interval. Between checkpoints, tasks apply the newer trees on the fly.
_PASSES_PER_CHECKPOINT = 35

# Models share passes as long as the histograms of their widest levels fit in this many cells.
_MOST_CELLS_PER_PASS = 2_000_000

# To keep records small, each stores one block's residuals for at most this many models.
_MODELS_PER_RECORD = 24
_BLOCK_ROWS = 131_072

# For small blocks, several models in a group are stacked and aggregated at once. Each row then
# appears once per model, so the sums rely on the headroom reserved for repeated bootstrap draws.
_MAX_MODELS_PER_STACK = 8
_CELLS_SPLIT_TOGETHER = 16_384

# Residuals as int32, plus the overflow values that a sentinel replaces in the first array.
_Residuals = tuple[np.ndarray, np.ndarray]
_RESIDUAL_OVERFLOW_SENTINEL = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for a boosted model, with an optional held-out fold."""

    trees: int = 150
    learning_rate: float = 0.1
    max_depth: int = 5
    subsample: float = 1.0
    seed: int = DEFAULT_SEED
    held_out: int = -1


def _get_subsample_mask(
    tickets: np.ndarray, share: float, seed: int, tree: int
) -> np.ndarray:
    """Return a mask of the rows in a tree's subsample, given hashed row keys in ``tickets``."""
    return splits.draw_uniform_uint16(tickets, np.array([tree]), seed)[0] < math.ceil(
        share * 2**16
    )


def _downcast_residuals(values: np.ndarray) -> _Residuals:
    is_overflow = np.abs(values) >= _RESIDUAL_OVERFLOW_SENTINEL
    downcast = np.where(is_overflow, _RESIDUAL_OVERFLOW_SENTINEL, values).astype(
        np.int32
    )
    return downcast, values[is_overflow]


def _widened(stored: _Residuals, rows: np.ndarray) -> np.ndarray:
    downcast, overflow = stored
    values = downcast.take(rows, mode="wrap").astype(float)
    if len(overflow):
        overflow_rows, sentinel_indices = (
            np.flatnonzero(arr == _RESIDUAL_OVERFLOW_SENTINEL)
            for arr in (downcast, values)
        )
        values[sentinel_indices] = overflow[
            np.searchsorted(overflow_rows, rows[sentinel_indices])
        ]
    return values


def _group_splits_by_level(cells: np.ndarray) -> list[np.ndarray]:
    """Group splits by tree level. The last axis of ``cells`` is indexed by node ID."""
    return [
        cells[..., 1 << n : 2 << n] for n in range(cells.shape[-1].bit_length() - 1)
    ]


class _Tree(NamedTuple):
    """An array-backed binary tree rooted at node 1. The children of node n are 2n and 2n + 1."""

    cell: np.ndarray
    value: np.ndarray

    def predictions(self, traverser: TreeTraverser) -> np.ndarray:
        num_leaves = len(self.cell) // 2
        return self.value[num_leaves:].take(
            traverser.paths(_group_splits_by_level(self.cell[:num_leaves])), mode="wrap"
        )


class _FitState(NamedTuple):
    """A model's config, initial prediction and trees, with values in scaled label units."""

    settings: BoostingConfig
    start: float
    trees: list[_Tree]


def _fit_boosted_models(
    training: TrainingSet, configs: Sequence[BoostingConfig]
) -> list[_FitState]:
    scale = trees.get_label_scale(training)
    fits = [
        _FitState(config, scale.to_units(training.mean_label(config.held_out)), [])
        for config in configs
    ]
    bins, batch, batch_cells = training.bins(), [], 0
    for fit in fits:
        max_level_cells = (bins.cell_count << fit.settings.max_depth) // 2
        if batch and batch_cells + max_level_cells > _MOST_CELLS_PER_PASS:
            _grow_in_passes(training, batch, bins, scale)
            batch, batch_cells = [], 0
        batch.append(fit)
        batch_cells += max_level_cells
    _grow_in_passes(training, batch, bins, scale)
    return fits


def _grow_in_passes(
    training: TrainingSet, fits: list[_FitState], bins: Bins, scale: LabelScale
) -> None:
    df, num_lanes = training.in_lanes(len(fits))
    sources = training.pass_tasks * num_lanes
    uses_subsampling = any(f.settings.subsample < 1 for f in fits)
    fits_by_shape: dict[tuple[int, int], list[_FitState]] = {}
    for fit in sorted(fits, key=lambda fit: fit.settings.held_out):
        fits_by_shape.setdefault(
            (fit.settings.trees, fit.settings.max_depth), []
        ).append(fit)
    groups = [
        _ModelGroup(group_fits, bins, scale) for group_fits in fits_by_shape.values()
    ]
    models_by_fold = sorted(
        (fit.settings.held_out, group_id, model_idx, fit.start)
        for group_id, group_fits in enumerate(fits_by_shape.values())
        for model_idx, fit in enumerate(group_fits)
    )

    def initialize_residuals(batches: Batches) -> Iterator[Partial]:
        """Yield records holding only their models' training rows and the residuals per stack."""
        for block in trees.read_blocks(batches, bins, scale, _BLOCK_ROWS):
            start, end = (
                (block.lane + offset) * len(models_by_fold) // num_lanes
                for offset in (0, 1)
            )
            for fold, models in groupby(models_by_fold[start:end], itemgetter(0)):
                train_mask = block.folds != fold
                row_hashes = (
                    splits.splitmix64(block.keys[train_mask])
                    if uses_subsampling
                    else None
                )
                labels = block.labels[train_mask]
                columns = np.ascontiguousarray(block.binned[train_mask].T)
                for model_batch in batched(
                    (model[1:] for model in models), _MODELS_PER_RECORD
                ):
                    yield start, (
                        row_hashes,
                        columns,
                        dict(_stack_initial_residuals(model_batch, labels)),
                    )
                    start += len(model_batch)

    def get_next_steps(passes_done: int) -> dict[int, _LevelStep]:
        return {
            group_id: group.step(passes_done)
            for group_id, group in enumerate(groups)
            if passes_done < group.passes
        }

    histogram_fn = partials.preserialize(
        partial(_compute_partition_histograms, bins, scale)
    )
    with RollingCheckpoint() as checkpoint:
        state = checkpoint.advance(partials.to_partials(df, initialize_residuals))
        for interval in batched(
            range(max(group.passes for group in groups)), _PASSES_PER_CHECKPOINT
        ):
            if interval[0]:
                steps = get_next_steps(interval[0])
                state = checkpoint.advance(_update_residuals(state, steps, bins))
                for group_id, step in steps.items():
                    groups[group_id].settled = step.number
            with cached(state):
                for passes_done in interval:
                    for group_id, histogram in _histograms(
                        state, sources, get_next_steps(passes_done), bins, histogram_fn
                    ):
                        groups[group_id].split(passes_done, histogram)


def _stack_initial_residuals(
    models: Sequence[tuple[int, int, float]], labels: np.ndarray
) -> Iterator[tuple[tuple[int, slice], _Residuals]]:
    """Yield initial residuals concatenated across models, keyed by group ID and model slice.

    Each entry in ``models`` is a tuple of (group ID, index within the group, initial prediction).
    """
    stack_size = int(
        np.clip(_BLOCK_ROWS // max(len(labels), 1), 1, _MAX_MODELS_PER_STACK)
    )
    for group_id, group_models in groupby(models, itemgetter(0)):
        for stack in batched(group_models, stack_size):
            _, model_indices, initial_predictions = zip(*stack)
            residuals = labels - np.array(initial_predictions)[:, None]
            yield (
                group_id,
                slice(model_indices[0], model_indices[-1] + 1),
            ), _downcast_residuals(residuals.ravel())


class _LevelStep(NamedTuple):
    """Task inputs for aggregating the next level of tree ``number``, with one row per model.

    The last level of splits in ``cells`` is oriented so that the smaller child is on the right.
    The ``recent_*`` fields hold completed trees not yet reflected in the stored residuals.
    """

    number: int
    samples: list[tuple[float, int]]
    cells: np.ndarray
    recent_cells: np.ndarray
    recent_values: np.ndarray

    @property
    def width(self) -> int:
        """The number of nodes aggregated per model: the root, or one child per last-level split."""
        return max(1, self.cells.shape[1] // 2)

    def only(self, model_slice: slice) -> _LevelStep:
        return _LevelStep(self.number, *(field[model_slice] for field in self[1:]))

    def residuals(
        self,
        stored: _Residuals,
        traverser: TreeTraverser,
        stack_indices: np.ndarray,
        model_indices: np.ndarray,
    ) -> np.ndarray:
        """Return current residuals at ``stack_indices``, given each entry's model index."""
        residuals = _widened(stored, stack_indices)
        offsets = (
            model_indices * self.recent_values.shape[2] if len(self.cells) > 1 else 0
        )
        for tree in range(self.recent_cells.shape[1]):
            leaves = traverser.paths(_group_splits_by_level(self.recent_cells[:, tree]))
            leaves = (
                leaves.take(stack_indices, mode="wrap")
                if len(residuals) < leaves.size
                else leaves.ravel()
            )
            residuals -= self.recent_values[:, tree].take(offsets + leaves, mode="wrap")
        return residuals


class _ModelGroup:
    """Models with the same tree count and depth, which are trained in lockstep.

    The stored residuals reflect the first ``settled`` trees. Histograms index a level's nodes by
    model, then from left to right.
    """

    def __init__(self, fits: list[_FitState], bins: Bins, scale: LabelScale):
        """Preallocate the trees of ``fits`` as views into arrays that later passes populate."""
        num_trees = fits[0].settings.trees
        self._depth = fits[0].settings.max_depth
        self.passes = num_trees * self._depth
        self.settled = 0
        self._bins, self._scale = bins, scale
        self._samples = [(fit.settings.subsample, fit.settings.seed) for fit in fits]
        self._rates = np.array([fit.settings.learning_rate for fit in fits])
        self._cells = np.full(
            (len(fits), num_trees, 2 << self._depth), NO_SPLIT, dtype=np.int32
        )
        self._values = np.zeros(self._cells.shape)
        self._above, self._smaller = None, None
        for fit, cells, values in zip(fits, self._cells, self._values):
            fit.trees.extend(map(_Tree, cells, values))

    def step(self, passes_done: int) -> _LevelStep:
        tree_idx, level = divmod(passes_done, self._depth)
        cells = self._cells[:, tree_idx, : 1 << level].copy()
        num_leaves = 1 << self._depth
        if level:
            last_level = _group_splits_by_level(cells)[-1]
            np.invert(
                last_level,
                out=last_level,
                where=self._smaller.reshape(last_level.shape) == 0,
            )
        recent_cells = self._cells[:, self.settled : tree_idx, :num_leaves].astype(
            self._bins.cell_type
        )
        recent_values = self._values[:, self.settled : tree_idx, num_leaves:]
        return _LevelStep(tree_idx, self._samples, cells, recent_cells, recent_values)

    def split(self, passes_done: int, histogram: Histogram) -> None:
        """Add a level to the current trees using the histogram computed for :meth:`step`."""
        (tree_idx, level), bins = divmod(passes_done, self._depth), self._bins
        if level:
            child_ids = 2 * np.arange(len(self._smaller)) + np.array(
                [self._smaller, 1 - self._smaller]
            )
            histogram = splits.merge_histograms(
                *splits.derive_child_histograms(self._above, histogram, child_ids, bins)
            )
        self._above, self._smaller = histogram, np.zeros(len(self._rates) << level, int)
        keys, sums = histogram
        chunk_start_keys = (
            np.unique(keys[::_CELLS_SPLIT_TOGETHER] // bins.cell_count)
            * bins.cell_count
        )
        for start, end in pairwise(
            [*np.searchsorted(keys, chunk_start_keys), len(keys)]
        ):
            best_splits = splits.best_splits(
                (keys[start:end], sums[:, start:end]), bins, self._scale
            )
            self._smaller[best_splits["node"]] = best_splits["sizes"].argmin(axis=1)
            model_indices, node_offsets = np.divmod(
                best_splits["node"][:, None], 1 << level
            )
            nodes = node_offsets + (1 << level)
            values = np.rint(self._rates[model_indices] * best_splits["means"])
            self._cells[model_indices, tree_idx, nodes] = best_splits["cell"][:, None]
            self._values[model_indices, tree_idx, 2 * nodes + (0, 1)] = values


def _compute_record_histograms(
    bins: Bins, scale: LabelScale, orders: dict[int, tuple], record: tuple
) -> Iterator[Histogram]:
    """Yield a histogram for each active model stack in ``record``.

    ``orders`` maps each group ID to its node offset in the pass histogram, then its step fields.
    """
    row_hashes, columns, stacks = record
    traverser = TreeTraverser(bins, columns.T)
    joint_bins = JointBins(bins, columns)
    get_sample_mask = cache(partial(_get_subsample_mask, row_hashes))
    num_rows = columns.shape[1]
    for (group_id, model_slice), stored in stacks.items():
        if group_id not in orders:
            continue
        node_offset, *fields = orders[group_id]
        step = _LevelStep(*fields).only(model_slice)
        paths = (
            traverser.paths(levels)
            if (levels := _group_splits_by_level(step.cells))
            else np.ones(1, np.uint8)
        )
        row_masks = np.empty((len(step.cells), num_rows), bool)
        row_masks[:] = paths & 1
        for mask, (fraction, seed) in zip(row_masks, step.samples):
            if fraction < 1:
                mask &= get_sample_mask(fraction, seed, step.number)
        rows = stack_indices = np.flatnonzero(row_masks)
        nodes = (
            paths.take(stack_indices, mode="wrap") >> 1
            if levels
            else np.zeros(len(stack_indices), np.uint8)
        )
        model_indices = 0
        if len(step.cells) > 1:
            model_indices = stack_indices // num_rows
            rows = stack_indices - model_indices * num_rows
            nodes = nodes + model_indices * step.width
        amounts = scale.amounts(
            step.residuals(stored, traverser, stack_indices, model_indices)
        )
        keys, sums = joint_bins.histogram(rows, nodes, amounts)
        yield keys + (
            node_offset + model_slice.start * step.width
        ) * bins.cell_count, sums


def _compute_partition_histograms(
    bins: Bins, scale: LabelScale, orders: dict[int, tuple], batches: Batches
) -> Iterator[Partial]:
    histograms_by_key: dict[int, list[Histogram]] = {}
    for record_key, record in partials.read_partials(batches):
        if histograms := list(_compute_record_histograms(bins, scale, orders, record)):
            previous = histograms_by_key.get(record_key)
            histograms_by_key[record_key] = (
                [splits.merge_histograms(*previous, *histograms)]
                if previous
                else histograms
            )
    if histograms_by_key:
        yield 0, splits.merge_histograms(
            *chain.from_iterable(histograms_by_key.values())
        )


def _histograms(
    state: DataFrame,
    sources: int,
    steps: dict[int, _LevelStep],
    bins: Bins,
    count: Callable[[dict[int, tuple], Batches], Iterator[Partial]],
) -> Iterator[tuple[int, Histogram]]:
    """Run one pass and yield each group's histogram for its roots or newest smaller children.

    All groups are reduced as a single histogram, each in its own range of node IDs. Steps are sent
    as plain tuples because their class is slow to serialize.
    """
    node_offsets = np.cumsum(
        [0, *(len(step.cells) * step.width for step in steps.values())]
    )
    step_payloads = {
        group_id: (offset, *steps[group_id])
        for group_id, offset in zip(steps, node_offsets.tolist())
    }
    keys, sums = partials.reduce_by_key(
        partials.to_partials(state, partial(count, step_payloads)),
        keys=1,
        sources=sources,
        merge=splits.merge_histograms,
    )[0]
    boundaries = np.searchsorted(keys, node_offsets * bins.cell_count)
    for group_id, offset, group_slice in zip(
        steps, node_offsets, map(slice, boundaries, boundaries[1:])
    ):
        yield group_id, (
            keys[group_slice] - offset * bins.cell_count,
            sums[:, group_slice],
        )


def _update_residuals(
    state: DataFrame, steps: dict[int, _LevelStep], bins: Bins
) -> DataFrame:
    """Subtract completed trees' predictions from the stored residuals and drop finished models."""

    def update_partition(batches: Batches) -> Iterator[Partial]:
        for record_key, (row_hashes, columns, stacks) in partials.read_partials(
            batches
        ):
            traverser = TreeTraverser(bins, columns.T)
            updated_stacks = {}
            for (group_id, model_slice), stored in stacks.items():
                if group_id in steps:
                    step = steps[group_id].only(model_slice)
                    stack_indices = np.arange(len(stored[0]))
                    model_indices = stack_indices // columns.shape[1]
                    updated_stacks[group_id, model_slice] = _downcast_residuals(
                        step.residuals(stored, traverser, stack_indices, model_indices)
                    )
            if updated_stacks:
                yield record_key, (row_hashes, columns, updated_stacks)

    return partials.to_partials(state, update_partition)


def fit_boosting(training: TrainingSet, **settings) -> TreeEnsembleModel:
    """Fit boosted trees with :class:`BoostingConfig` settings, starting from the mean label."""
    (fit,) = _fit_boosted_models(training, [BoostingConfig(**settings)])
    nodes_per_tree = 2 << fit.settings.max_depth
    nodes = np.zeros((len(fit.trees), nodes_per_tree), dtype=trees.NODE_DTYPE)
    nodes["cell"], nodes["value"] = zip(*fit.trees)
    tree_offsets = nodes_per_tree * np.arange(len(nodes))
    node_ids = np.arange(nodes_per_tree)
    nodes["left"] = tree_offsets[:, None] + np.where(
        2 * node_ids < nodes_per_tree, 2 * node_ids, node_ids
    )
    scale = trees.get_label_scale(training)
    return TreeEnsembleModel.of(
        "boosting",
        training.bins(),
        nodes=nodes.ravel(),
        roots=tree_offsets + 1,
        offset=scale.origin + scale.unit * fit.start,
        factor=scale.unit,
    )


def compute_held_out_errors(
    training: TrainingSet, configs: Sequence[BoostingConfig]
) -> list[np.ndarray]:
    """Return each model's MSE on its ``held_out`` fold after every boosting iteration."""
    fits = _fit_boosted_models(training, configs)
    scale = trees.get_label_scale(training)
    bins = training.bins()
    df, num_lanes = training.in_lanes(len(configs))

    def sum_squared_errors(batches: Batches) -> Iterator[Partial]:
        totals = {}
        for block in trees.read_blocks(batches, bins, scale):
            for model_idx in range(block.lane, len(configs), num_lanes):
                held_out = block.folds == configs[model_idx].held_out
                traverser, labels = (
                    TreeTraverser(bins, block.binned[held_out]),
                    block.labels[held_out],
                )
                staged = np.cumsum(
                    [tree.predictions(traverser) for tree in fits[model_idx].trees], 0
                )
                totals[model_idx] = totals.get(model_idx, 0) + (
                    (fits[model_idx].start + staged - labels) ** 2
                ).sum(1)
        yield from totals.items()

    totals = partials.reduce_by_key(
        partials.to_partials(df, sum_squared_errors),
        len(configs),
        training.pass_tasks,
        np.add,
    )
    return [
        totals[model_idx] * scale.unit**2 / training.folds[config.held_out].rows
        for model_idx, config in enumerate(configs)
    ]
