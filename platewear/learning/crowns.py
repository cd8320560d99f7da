"""Random forest training, phase one: grow the upper levels, whose nodes are too large for one task.

In each pass, every partition aggregates histograms for the large nodes of all trees. Spark merges
them and returns the best splits to the driver, which extends the trees by one level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from platewear.functions.randomness import DEFAULT_SEED
from platewear.learning import partials, splits, trees
from platewear.learning.bins import NO_SPLIT, Bins
from platewear.learning.joint_bins import JointBins
from platewear.learning.partials import Batches, Partial
from platewear.learning.splits import LabelScale, SplitRule
from platewear.learning.training import TrainingSet
from platewear.learning.trees import BinnedBlock, TreeTraverser
from platewear.workspace import cached

UNLIMITED_DEPTH = 30

_STRAGGLER_SIZE_FACTOR = 2

# In addition to its bins, each shuffled row carries a key, a label and a node reference.
_ROW_OVERHEAD_BYTES = 24

# A node during training. It stays ``open`` until it is split or finalized as a leaf. Its ``seed``
# is derived from the tree ID and the path to the node.
GROWING_NODE_DTYPE = np.dtype(
    [
        *((name, trees.NODE_DTYPE[name]) for name in trees.NODE_DTYPE.names),
        ("depth", "u1"),
        ("size", "f8"),
        ("gain", "f8"),
        ("seed", "u8"),
        ("tree", "i4"),
        ("open", "?"),
    ],
    align=True,
)

_CHILD_OFFSETS = np.array([1, 2], dtype=np.uint64)
_TREES_PER_GROUP = 16
_MOST_NODES_PER_BATCH = 4_000_000
_MOST_CELLS_PER_TASK = 4_000_000
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)])


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for a random forest, with an optional held-out fold.

    Trees before ``first_tree`` are skipped.
    """

    trees: int = 200
    max_depth: int | None = 15
    min_split: int = 5
    min_leaf: int = 1
    max_features: str = "all"
    seed: int = DEFAULT_SEED
    held_out: int = -1
    first_tree: int = 0

    @property
    def depth_limit(self) -> int:
        """The effective maximum node depth."""
        return self.max_depth or UNLIMITED_DEPTH

    def rule(self, num_features: int) -> SplitRule:
        """Build the split rule for ``num_features`` input features."""
        subset_sizes = {
            "all": num_features,
            "sqrt": math.isqrt(num_features),
            "log2": num_features.bit_length() - 1,
        }
        return SplitRule(
            self.min_split, self.min_leaf, max(1, subset_sizes[self.max_features])
        )

    def extend(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Close the nodes with split results in ``found`` and append two children per split."""
        children = self.children(nodes, found)
        # Use byte views for a bulk copy; structured arrays are copied field by field.
        return np.concatenate([nodes.view(np.uint8), children.view(np.uint8)]).view(
            GROWING_NODE_DTYPE
        )

    def children(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Close the nodes with split results in ``found`` and return the children to append."""
        nodes["value"][found["node"]] = np.rint(found["mean"])
        nodes["size"][found["node"]] = np.add(*found["sizes"].T)
        nodes["open"][found["node"]] = False
        found = found.compress(found["cell"] != NO_SPLIT)
        parents = found["node"]
        nodes["cell"][parents], nodes["gain"][parents] = found["cell"], found["gain"]
        nodes["left"][parents] = len(nodes) + 2 * np.arange(len(found))

        children = _create_open_leaves(
            np.repeat(nodes["tree"][parents], 2), first=len(nodes)
        )
        children["size"] = found["sizes"].ravel()
        children["value"] = np.rint(found["means"].ravel())
        children["seed"] = splits.splitmix64(
            nodes["seed"][parents, None] ^ _CHILD_OFFSETS
        ).ravel()
        children["depth"] = np.repeat(nodes["depth"][parents], 2) + 1
        is_splittable = children["size"] >= max(self.min_split, 2 * self.min_leaf)
        children["open"] = is_splittable & (children["depth"] < self.depth_limit)
        return children

    def pruned_values(self, nodes: np.ndarray) -> np.ndarray:
        """Return node values after pruning to this config's depth and split size limits.

        Each pruned node inherits the value of the ancestor that becomes a leaf.
        """
        should_stop = (nodes["depth"] >= self.depth_limit) | (
            nodes["size"] < self.min_split
        )
        values = nodes["value"].copy()
        pruned_splits = np.flatnonzero(should_stop & (nodes["cell"] != NO_SPLIT))
        depths = nodes["depth"][pruned_splits]
        for depth in np.flatnonzero(np.bincount(depths)):
            parents = pruned_splits[depths == depth]
            left = nodes["left"][parents]
            values[left] = values[left + 1] = values[parents]
        return values


class UpperTrees(NamedTuple):
    """The upper nodes of a group of trees in forest ``number``, with the root nodes first."""

    number: int
    forest: ForestConfig
    roots: int
    nodes: np.ndarray

    def samples(
        self, block: BinnedBlock, traverser: TreeTraverser, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-row leaf IDs and bootstrap counts for each tree in the ``nodes`` mask."""
        tree_ids = np.unique(self.nodes["tree"][nodes])
        bootstrap_counts = draw_bootstrap_counts(block.keys, tree_ids, self.forest.seed)
        bootstrap_counts *= block.folds != self.forest.held_out
        for root, counts in zip(tree_ids - self.nodes["tree"][0], bootstrap_counts):
            yield traverser.leaves(self.nodes, root), counts

    def large(self, rows: int, histogram_rows: float) -> np.ndarray:
        """Return a mask of open nodes to split in another distributed pass, not in a single task.

        A node qualifies if its size exceeds ``rows``, or if so few levels remain that its
        histograms are cheaper to shuffle than its rows. One histogram costs as much as
        ``histogram_rows`` rows.
        """
        remaining_splits = 2.0 ** (self.forest.depth_limit - self.nodes["depth"]) - 1
        limit = np.minimum(rows, remaining_splits * histogram_rows)
        return self.nodes["open"] & (self.nodes["size"] > limit)


class UpperTreeBatch(NamedTuple):
    """Tree groups trained in the same passes, with their input blocks and lane count."""

    crowns: list[UpperTrees]
    bins: Bins
    scale: LabelScale
    rows: DataFrame
    lanes: int


def draw_bootstrap_counts(
    keys: np.ndarray, tree_ids: np.ndarray, seed: int
) -> np.ndarray:
    """Draw Poisson(1) bootstrap counts for each tree and row, deterministically by row key."""
    uniform_draws = splits.draw_uniform_uint16(splits.splitmix64(keys), tree_ids, seed)
    counts = np.zeros(uniform_draws.shape, dtype=np.uint8)
    for cumulative_prob in _POISSON_CDF:
        counts += uniform_draws > int(cumulative_prob * 2**16)
    return counts


def grow_upper_trees(
    training: TrainingSet, bins: Bins, forests: Sequence[ForestConfig]
) -> Iterator[UpperTreeBatch]:
    """Grow the trees of all ``forests`` until each open node fits in a single task.

    Trees are yielded in waves. Finishing each wave before requesting the next bounds the shuffle
    data on disk, regardless of the number of trees.
    """
    scale = trees.get_label_scale(training)
    max_subtree_rows = int(np.clip(training.size // 16, *trees.SUBTREE_ROWS))
    row_bytes = _ROW_OVERHEAD_BYTES + len(bins.columns) * bins.cell_type.itemsize
    max_wave_rows = trees.get_max_wave_bytes(training.spark) // row_bytes
    for tree_groups in _batch_root_nodes(
        training, forests, max_subtree_rows, max_wave_rows
    ):
        df, num_lanes = training.in_lanes(len(tree_groups))
        with cached(trees.build_block_table(df, bins, scale)) as blocks_df:
            batch = UpperTreeBatch(tree_groups, bins, scale, blocks_df, num_lanes)
            _split_until_small(batch, training, max_subtree_rows)
            for wave in _group_into_waves(tree_groups, training, max_wave_rows):
                yield batch._replace(crowns=wave)


def _split_until_small(
    batch: UpperTreeBatch, training: TrainingSet, max_subtree_rows: int
) -> None:
    tree_groups = batch.crowns
    histogram_rows = training.partitions * batch.bins.cell_count
    for level in count():
        # Skewed splits leave a few slightly oversized nodes, which do not justify extra passes.
        limit = (
            max_subtree_rows
            if max_subtree_rows << level < training.size
            else max_subtree_rows * _STRAGGLER_SIZE_FACTOR
        )
        masks = (group.large(limit, histogram_rows) for group in tree_groups)
        large_node_masks = {
            group_idx: mask for group_idx, mask in enumerate(masks) if mask.any()
        }
        if not large_node_masks:
            return
        best_splits = _find_large_node_splits(
            batch, large_node_masks, training.pass_tasks
        )
        for group_idx, mask in large_node_masks.items():
            group = tree_groups[group_idx]
            # A root with an empty bootstrap sample has no split result and remains a leaf.
            group.nodes["open"][mask] = False
            tree_groups[group_idx] = group._replace(
                nodes=group.forest.extend(group.nodes, best_splits[group_idx])
            )


def _group_into_waves(
    crowns: list[UpperTrees], training: TrainingSet, max_wave_rows: int
) -> Iterator[list[UpperTrees]]:
    wave, wave_rows = [], 0
    for group in crowns:
        num_rows = group.nodes["size"][group.nodes["open"]].sum()
        if held_out := training.folds.get(group.forest.held_out):
            num_rows += held_out.rows * (group.roots if num_rows else 1)
        if wave and wave_rows + num_rows > max_wave_rows:
            yield wave
            wave, wave_rows = [], 0
        wave.append(group)
        wave_rows += num_rows
    yield wave


def _create_open_leaves(tree_ids: np.ndarray, first: int = 0) -> np.ndarray:
    nodes = np.zeros(len(tree_ids), dtype=GROWING_NODE_DTYPE)
    nodes["left"] = first + np.arange(len(nodes))
    nodes["cell"], nodes["tree"] = NO_SPLIT, tree_ids
    nodes["open"], nodes["size"] = True, np.inf
    return nodes


def _batch_root_nodes(
    training: TrainingSet,
    forests: Sequence[ForestConfig],
    max_subtree_rows: int,
    max_wave_rows: int,
) -> Iterator[list[UpperTrees]]:
    """Yield all trees as unsplit roots, in as few batches as the per-task node limit allows."""
    batch, batch_nodes = [], 0
    for forest_idx, forest in enumerate(forests):
        mean = trees.get_label_scale(training).to_units(
            training.mean_label(forest.held_out)
        )
        nodes_per_tree = min(
            2 << forest.depth_limit, 1 + 4 * training.size // max_subtree_rows
        )
        max_trees = min(
            _MOST_NODES_PER_BATCH // nodes_per_tree, max_wave_rows // training.size
        )
        group_size = int(np.clip(max_trees, 1, _TREES_PER_GROUP))
        all_tree_ids = np.arange(forest.first_tree, forest.trees)
        for tree_ids in np.array_split(
            all_tree_ids, math.ceil(len(all_tree_ids) / group_size)
        ):
            if (
                batch
                and batch_nodes + len(tree_ids) * nodes_per_tree > _MOST_NODES_PER_BATCH
            ):
                yield batch
                batch, batch_nodes = [], 0
            roots = _create_open_leaves(tree_ids)
            roots["value"] = mean
            roots["seed"] = splits.splitmix64(
                splits.splitmix64(tree_ids) + np.uint64(forest.seed)
            )
            batch.append(UpperTrees(forest_idx, forest, len(roots), roots))
            batch_nodes += len(roots) * nodes_per_tree
    yield batch


def _find_large_node_splits(
    batch: UpperTreeBatch, large_node_masks: dict[int, np.ndarray], partitions: int
) -> dict[int, np.ndarray]:
    """Find the best splits for the large nodes in one pass, keyed by tree group index."""
    bins = batch.bins
    scale = batch.scale
    num_lanes = batch.lanes
    active_groups = [batch.crowns[group_idx] for group_idx in large_node_masks]
    masks = list(large_node_masks.values())

    def compute_tree_histograms(
        key: int, block: BinnedBlock, traverser: TreeTraverser, joint_bins: JointBins
    ) -> Iterator[splits.Histogram]:
        for leaves, counts in active_groups[key].samples(block, traverser, masks[key]):
            rows = np.flatnonzero(masks[key][leaves] & (counts > 0))
            amounts = scale.amounts(block.labels[rows], counts[rows])
            yield joint_bins.histogram(rows, leaves[rows], amounts)

    def compute_partition_histograms(batches: Batches) -> Iterator[Partial]:
        histograms_by_key: dict[int, splits.Histogram] = {}
        for block in trees.read_stored_blocks(batches):
            columns = np.ascontiguousarray(block.binned.T)
            traverser = TreeTraverser(bins, block.binned)
            joint_bins = JointBins(bins, columns)
            for key in range(block.lane, len(active_groups), num_lanes):
                previous = [histograms_by_key[key]] if key in histograms_by_key else []
                histograms = compute_tree_histograms(key, block, traverser, joint_bins)
                histograms_by_key[key] = splits.merge_histograms(*previous, *histograms)
                buffered_cells = sum(
                    len(keys) for keys, _ in histograms_by_key.values()
                )
                if len(active_groups) > 1 and buffered_cells > _MOST_CELLS_PER_TASK:
                    yield from histograms_by_key.items()
                    histograms_by_key = {}
        yield from histograms_by_key.items()

    def select_best_splits(key: int, found: splits.Histogram) -> np.ndarray:
        rule = active_groups[key].forest.rule(len(bins.inputs))
        return splits.best_splits(
            found, bins, scale, rule, active_groups[key].nodes["seed"]
        )

    best_splits = partials.reduce_by_key(
        partials.to_partials(batch.rows, compute_partition_histograms),
        keys=len(active_groups),
        sources=partitions,
        merge=splits.merge_histograms,
        finish=select_best_splits,
    )
    return {
        group_idx: best_splits[key] for key, group_idx in enumerate(large_node_masks)
    }
