"""The second phase of forest training: grow the remaining subtrees, in one shuffle per wave.

The open nodes of the upper trees are small, so they are grouped into *buckets* of bounded row
count. Spark shuffles each bucket's rows to a single task, which grows those subtrees to their full
depth.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewear.learning import splits, trees
from platewear.learning.bins import NO_SPLIT, Bins
from platewear.learning.crowns import UpperTrees, UpperTreeBatch, ForestConfig
from platewear.learning.partials import Batches
from platewear.learning.splits import LabelScale
from platewear.learning.trees import BinnedBlock, TreeTraverser

# A record sends one block's ``rows`` to bucket ``key``, once regardless of how many trees use them.
_SHUFFLE_RECORD_SCHEMA = "key BIGINT, crown BIGINT, rows BINARY, uses BINARY"

# Assigns a row to an upper-tree node, with its sample count for that tree (0 if it is held out).
_ROW_ASSIGNMENT_DTYPE = np.dtype(
    [("node", "i4"), ("row", "u2"), ("draws", "u1")], align=True
)

_BUCKETS_PER_TASK = 16
_USES_GROWN_TOGETHER = 32_768
_CELLS_SPLIT_TOGETHER = 150_000


class Subtrees(NamedTuple):
    """Fully grown subtrees whose roots correspond to the upper-tree nodes in ``anchors``.

    ``held_out`` holds row indices into ``keys``, which is shared by all subtrees of the bucket
    ``pack``. Each held-out row maps to one subtree root and to a leaf below it.
    """

    crown: int
    pack: int
    keys: np.ndarray
    anchors: np.ndarray
    nodes: np.ndarray
    held_out: np.ndarray
    held_out_starts: np.ndarray
    held_out_leaves: np.ndarray


class SubtreeGrowthPlan(NamedTuple):
    """A DataFrame with ``tasks`` partitions and the function that grows a partition's subtrees."""

    source: DataFrame
    tasks: int
    grow: Callable[[Batches], Iterator[Subtrees]]


def growth_below(batch: UpperTreeBatch) -> SubtreeGrowthPlan:
    """Build the plan for growing the subtrees below the open nodes of the upper trees."""
    upper_trees, bins, scale, blocks_df, num_lanes = batch
    num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    node_buckets, num_buckets = _assign_buckets(upper_trees, num_cores)

    def route_to_buckets(batches: Batches) -> Batches:
        for block in trees.read_stored_blocks(batches):
            traverser = TreeTraverser(bins, block.binned)
            for i in range(block.lane, len(upper_trees), num_lanes):
                if upper_trees[i].nodes["open"].any():
                    yield _build_shuffle_records(
                        block, traverser, bins, i, upper_trees[i], node_buckets[i]
                    )

    num_tasks = max(
        1, min(num_buckets, 8 * num_cores), num_buckets // _BUCKETS_PER_TASK
    )
    records_df = (blocks_df if num_buckets else blocks_df.limit(0)).mapInArrow(
        route_to_buckets, _SHUFFLE_RECORD_SCHEMA
    )
    bucketed_df = records_df.repartitionById(
        num_tasks, expr("int(key)")
    ).sortWithinPartitions("key")
    return SubtreeGrowthPlan(
        bucketed_df, num_tasks, partial(_grow_from_buckets, upper_trees, bins, scale)
    )


def _grow_from_buckets(
    grown: list[UpperTrees], bins: Bins, scale: LabelScale, batches: Batches
) -> Iterator[Subtrees]:
    records = chain.from_iterable(batch.to_pylist() for batch in batches)
    for (bucket_id, upper_idx), group in groupby(records, itemgetter("key", "crown")):
        row_bytes, assignment_bytes = zip(*map(itemgetter("rows", "uses"), group))
        table = np.frombuffer(b"".join(row_bytes), _build_row_dtype(bins))
        assignments = np.frombuffer(b"".join(assignment_bytes), _ROW_ASSIGNMENT_DTYPE)
        row_offsets = np.cumsum([0, *map(len, row_bytes[:-1])]) // table.itemsize
        rows = assignments["row"] + np.repeat(
            row_offsets,
            [len(b) // _ROW_ASSIGNMENT_DTYPE.itemsize for b in assignment_bytes],
        )
        binned = np.ascontiguousarray(table["binned"])
        order = _stable_argsort(assignments["node"])
        bucket = _RowBucket(
            table["key"], table["label"], binned, bins.cells(binned), bins, scale
        )
        sorted_assignments = (
            assignments["node"][order],
            rows[order],
            assignments["draws"][order],
        )
        for chunk in _grow_in_chunks(grown[upper_idx], bucket, *sorted_assignments):
            yield Subtrees(upper_idx, bucket_id, bucket.keys, *chunk)


def _grow_in_chunks(
    crown: UpperTrees,
    bucket: _RowBucket,
    node_ids: np.ndarray,
    rows: np.ndarray,
    sample_counts: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Grow a few complete subtrees at a time so that the working set fits in the CPU cache."""
    run_starts = np.flatnonzero(_is_run_start(node_ids))
    boundaries = [
        *run_starts[_is_run_start(run_starts // _USES_GROWN_TOGETHER)],
        len(node_ids),
    ]
    for chunk in map(slice, boundaries, boundaries[1:]):
        yield _grow_bucket_subtrees(
            crown, bucket, node_ids[chunk], rows[chunk], sample_counts[chunk]
        )


class _RowBucket(NamedTuple):
    keys: np.ndarray
    labels: np.ndarray
    binned: np.ndarray
    cells: np.ndarray
    bins: Bins
    scale: LabelScale


def _build_row_dtype(bins: Bins) -> np.dtype:
    binned_field = ("binned", bins.cell_type, (len(bins.columns),))
    return np.dtype([("key", "i8"), ("label", "f8"), binned_field], align=True)


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    return np.diff(sorted_values, prepend=-1) != 0


def _stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """Downcast and argsort, since NumPy sorts narrow integer types in linear time."""
    return np.argsort(
        numbers.astype(np.min_scalar_type(numbers.max(initial=0))), kind="stable"
    )


def _assign_buckets(
    grown: list[UpperTrees], num_cores: int
) -> tuple[list[np.ndarray], int]:
    """Return the bucket IDs of the open nodes for each entry of ``grown``, and the bucket count."""
    total_rows = sum(upper.nodes["size"][upper.nodes["open"]].sum() for upper in grown)
    rows_per_bucket = np.clip(total_rows / num_cores, *trees.SUBTREE_ROWS)
    node_buckets, num_buckets = [], 0
    for upper in grown:
        # Nodes with similar means share many rows; grouping them shuffles those rows only once.
        open_nodes = np.flatnonzero(upper.nodes["open"])
        open_nodes = open_nodes[
            np.argsort(upper.nodes["value"][open_nodes], kind="stable")
        ]
        sizes = upper.nodes["size"][open_nodes]
        bucket_ids = np.full(len(upper.nodes), -1)
        bucket_ids[open_nodes] = (
            num_buckets + (np.cumsum(sizes) - sizes) // rows_per_bucket
        )
        node_buckets.append(bucket_ids)
        num_buckets = max(num_buckets, int(bucket_ids.max()) + 1)
    return node_buckets, num_buckets


def _build_shuffle_records(
    block: BinnedBlock,
    traverser: TreeTraverser,
    bins: Bins,
    place: int,
    crown: UpperTrees,
    node_buckets: np.ndarray,
) -> pa.RecordBatch:
    """Build one shuffle record for each bucket of ``crown`` that needs rows from ``block``."""
    is_held_out = block.folds == crown.forest.held_out
    samples = crown.samples(block, traverser, crown.nodes["open"])
    leaves, sample_counts = map(np.column_stack, zip(*samples))
    selected = np.flatnonzero(
        crown.nodes["open"].take(leaves) & ((sample_counts > 0) | is_held_out[:, None])
    )
    bucket_ids = node_buckets.take(leaves.take(selected))
    order = _stable_argsort(bucket_ids)
    selected = selected[order]
    bucket_ids = bucket_ids[order]
    rows = selected // leaves.shape[1]
    is_new_bucket = _is_run_start(bucket_ids)
    is_new_row = is_new_bucket | _is_run_start(rows)

    deduped_rows = rows[is_new_row]
    table = np.zeros(len(deduped_rows), _build_row_dtype(bins))
    table["key"], table["label"] = block.keys[deduped_rows], block.labels[deduped_rows]
    table["binned"] = block.binned.take(deduped_rows, axis=0)
    positions = np.cumsum(is_new_row) - 1
    assignments = np.zeros(len(selected), _ROW_ASSIGNMENT_DTYPE)
    assignments["node"], assignments["draws"] = (
        leaves.ravel()[selected],
        sample_counts.ravel()[selected],
    )
    assignments["row"] = (
        positions - positions[is_new_bucket][np.cumsum(is_new_bucket) - 1]
    )
    return pa.record_batch(
        {
            "key": bucket_ids[is_new_bucket],
            "crown": np.full(np.count_nonzero(is_new_bucket), place),
            "rows": _to_binary_array(table, positions[is_new_bucket]),
            "uses": _to_binary_array(assignments, np.flatnonzero(is_new_bucket)),
        }
    )


def _to_binary_array(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _grow_bucket_subtrees(
    crown: UpperTrees,
    bucket: _RowBucket,
    node_ids: np.ndarray,
    rows: np.ndarray,
    sample_counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Grow the subtrees below ``node_ids``, the sorted upper-tree nodes that contain ``rows``."""
    bins = bucket.bins
    is_first = _is_run_start(node_ids)
    anchors = node_ids[is_first]
    root_ids = np.cumsum(is_first) - 1
    roots = crown.nodes[anchors]
    is_sampled = sample_counts > 0
    nodes = _grow_nodes(
        crown.forest,
        roots,
        bucket,
        root_ids[is_sampled],
        rows[is_sampled],
        sample_counts[is_sampled],
    )
    held_out_leaves = trees.find_leaves(
        nodes, root_ids[~is_sampled], bins, bucket.binned, rows[~is_sampled]
    )
    return anchors, nodes, rows[~is_sampled], root_ids[~is_sampled], held_out_leaves


def _grow_nodes(
    forest: ForestConfig,
    roots: np.ndarray,
    bucket: _RowBucket,
    node_ids: np.ndarray,
    rows: np.ndarray,
    sample_counts: np.ndarray,
) -> np.ndarray:
    """Return ``roots`` and their descendants, grown from the sampled ``rows`` at ``node_ids``.

    A level that exceeds the CPU cache is split into chunks, which are completed one at a time.
    """
    bins = bucket.bins
    rule = forest.rule(len(bucket.bins.inputs))
    nodes = np.empty(len(roots) + 2 * len(rows), roots.dtype)
    num_nodes = len(roots)
    nodes[:num_nodes], nodes["left"][:num_nodes] = roots, np.arange(num_nodes)
    binned, row_stats = bucket.binned.take(rows, axis=0), bucket.scale.amounts(
        bucket.labels[rows], sample_counts
    )
    histogram = splits.LevelHistogram.of(
        node_ids, bucket.cells.take(rows, axis=0), row_stats, bins
    )
    pending = [(np.arange(num_nodes), row_stats, histogram)] if len(rows) else []
    while pending:
        level, row_stats, histogram = pending.pop()
        seeds = nodes["seed"][level]
        best_splits = splits.splits_in_order(
            histogram.cells, histogram.sums, bins, bucket.scale, rule, seeds
        )
        best_splits["node"] = level
        new_nodes = forest.children(nodes[:num_nodes], best_splits)
        nodes[num_nodes : num_nodes + len(new_nodes)].view(np.uint8)[:] = (
            new_nodes.view(np.uint8)
        )
        num_nodes += len(new_nodes)
        if not new_nodes["open"].any():
            continue
        is_right_smaller = best_splits["sizes"][:, 1] < best_splits["sizes"][:, 0]
        child_offsets = np.array([is_right_smaller, ~is_right_smaller]) & (
            best_splits["cell"] != NO_SPLIT
        )
        children = nodes["left"][level] + child_offsets
        node_ids = histogram.nodes
        is_open = nodes["open"][children]
        cells = best_splits["cell"].astype(np.int64).take(node_ids)
        in_larger_child = bins.go_right(
            cells, binned, histogram.members
        ) != is_right_smaller.take(node_ids)
        active_masks = [
            ~in_larger_child & is_open[0].take(node_ids),
            in_larger_child & is_open[1].take(node_ids),
        ]
        active_rows = np.concatenate([np.flatnonzero(mask) for mask in active_masks])
        histogram, level = (
            histogram.below(in_larger_child, row_stats, is_open, active_rows),
            children[is_open],
        )
        row_stats = row_stats.take(active_rows, axis=1)
        if len(histogram.cells) <= _CELLS_SPLIT_TOGETHER:
            pending.append((level, row_stats, histogram))
        else:
            chunks = histogram.parts(_CELLS_SPLIT_TOGETHER * 2 // 3)
            pending.extend(
                (level[node_idx], row_stats[:, row_idx].copy(), chunk)
                for node_idx, row_idx, chunk in chunks
            )
    return nodes[:num_nodes]
