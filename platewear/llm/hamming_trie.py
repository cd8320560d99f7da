"""An exact self-join of 64-bit fingerprints by Hamming distance, using binary tries.

Trie nodes are traversed in pairs. A pair is pruned as soon as the Hamming distance between its
prefixes exceeds the threshold; each remaining pair of leaves is an edge.

A single trie would spend most of its work on the top levels, where nothing can be pruned yet. The
bits are therefore split into blocks, some of which must match exactly for two fingerprints to be
within the threshold. Each combination of shared blocks and block values gets its own trie. Most
tries fit in one task. For larger ones, Spark expands the node pairs until each pair fits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, sort_array

from platewear.llm.components import merge_labels
from platewear.llm.tables import join_lookup
from platewear.operators.frames import union_all
from platewear.workspace import materialize

BITS = 64
MAX_LEAVES_PER_TASK = 16_384

_TARGET_LEAVES_PER_TRIE = 64
_MAX_SHARED_BLOCKS = 4
_BITS_PER_SPARK_STEP = 4
_PAIRS_AT_ONCE = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_leaves: int = MAX_LEAVES_PER_TASK
) -> DataFrame:
    """Return edges ``(a, b)`` spanning the connected components of pairs within ``max_distance``.

    ``fingerprints`` is a checkpointed table of distinct ``fingerprint`` values. Each task reduces
    its matches to one edge per fingerprint, so a dense cluster never emits all of its pairs.
    Node pairs with more than ``task_leaves`` leaves are split before being assigned to a task.
    """
    if not 0 <= max_distance <= BITS - _MAX_SHARED_BLOCKS or task_leaves < 2:
        raise ValueError(
            "max_distance must be from 0 to 60, and task_leaves at least 2"
        )
    masks = array(
        *(
            expr(_bigint_literal(m))
            for m in build_blocking_masks(fingerprints.count(), max_distance)
        )
    )
    leaves = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    leaves = leaves.withColumn("trie", expr("xxhash64(mask, fingerprint & mask)"))
    large_tries = materialize(
        leaves.groupBy("trie").count().filter(col("count") > task_leaves)
    )
    node_pairs = []
    if large_tries.count():
        leaves = join_lookup(leaves, large_tries, "trie", "fingerprint")
        large_trie_leaves = leaves.filter("count IS NOT NULL").select(
            "mask", "fingerprint"
        )
        node_pairs += _split_large_tries(large_trie_leaves, max_distance, task_leaves)
        leaves = leaves.filter("count IS NULL")
    roots = leaves.selectExpr(
        "mask", "fingerprint", f"{_path(0)} AS a", f"{_path(0)} AS b"
    )
    node_pairs.append(_attach_leaves(roots))
    find_edges = partial(_find_edges_in_batches, max_distance=max_distance)
    return union_all(node_pairs).mapInArrow(find_edges, "a BIGINT, b BIGINT")


def build_blocking_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match on at least one.

    Larger inputs get more and wider masks to keep the tries small. This does not affect the edges.
    """
    for num_shared in range(1, _MAX_SHARED_BLOCKS + 1):
        num_blocks = num_shared + max_distance
        if count >> (BITS * num_shared // num_blocks) <= _TARGET_LEAVES_PER_TRIE:
            break
    block_masks = [
        sum(1 << bit for bit in range(offset, BITS, num_blocks))
        for offset in range(num_blocks)
    ]
    return [sum(selected) for selected in combinations(block_masks, num_shared)]


def _bigint_literal(value: int) -> str:
    return f"({value - (value >> (BITS - 1) << BITS)}L)"


def _path(depth: int) -> str:
    """Return SQL for a leaf's ancestor: its masked bits plus its first ``depth`` bits."""
    return f"(fingerprint & (mask | {_bigint_literal((1 << BITS) - (1 << (BITS - depth)))}))"


def _node_id_sql(path: str) -> str:
    return f"concat(hex(mask), ':', hex({path})) AS node"


def _attach_leaves(members: DataFrame) -> DataFrame:
    """Return one row per node pair, with the leaves of both nodes in trie order."""
    return (
        members.groupBy("mask", "a", "b")
        .agg(sort_array(collect_list("fingerprint")).alias("leaves"))
        .filter("size(leaves) > 1")
        .selectExpr("a = b AS is_self", "leaves")
    )


def _split_large_tries(
    leaves: DataFrame, max_distance: int, task_leaves: int
) -> list[DataFrame]:
    """Expand node pairs from the roots, a few bits per step, until each pair fits in a task."""
    leaves = materialize(leaves)
    pairs = leaves.selectExpr("mask", f"{_path(0)} AS a", f"{_path(0)} AS b").distinct()
    task_inputs = []
    for depth in range(_BITS_PER_SPARK_STEP, BITS + 1, _BITS_PER_SPARK_STEP):
        pairs = materialize(_expand_child_pairs(pairs, leaves, depth, max_distance))
        pair_nodes = pairs.selectExpr(
            "*", "explode(array_distinct(array(a, b))) AS side"
        )
        pair_nodes = pair_nodes.selectExpr(
            _node_id_sql("side"), "a", "b", f"size <= {task_leaves} AS fits"
        )
        keyed_leaves = leaves.selectExpr(
            "mask", "fingerprint", _node_id_sql(_path(depth))
        )
        members = join_lookup(
            keyed_leaves, pair_nodes.filter("fits"), "node", "fingerprint", "inner"
        )
        task_inputs.append(_attach_leaves(members))
        pairs = pairs.filter(col("size") > task_leaves)
        if pairs.isEmpty():
            break
        pending_nodes = pair_nodes.filter("NOT fits").select("node").distinct()
        leaves = materialize(
            join_lookup(keyed_leaves, pending_nodes, "node", "fingerprint", "inner")
        )
    return task_inputs


def _expand_child_pairs(
    pairs: DataFrame, leaves: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    parent = _path(depth - _BITS_PER_SPARK_STEP)
    child = _path(depth)
    children = leaves.groupBy("mask", expr(parent), expr(child)).count()
    return (
        pairs.join(children.toDF("mask", "a", "child_a", "size_a"), ["mask", "a"])
        .join(children.toDF("mask", "b", "child_b", "size_b"), ["mask", "b"])
        .filter(
            f"child_a <= child_b AND bit_count(child_a ^ child_b) <= {max_distance}"
        )
        .selectExpr(
            "mask",
            "child_a AS a",
            "child_b AS b",
            "IF(child_a = child_b, size_a, size_a + size_b) AS size",
        )
    )


@dataclass(frozen=True)
class _Tries:
    """Path-compressed tries over runs of sorted keys.

    Node ``i < n`` is leaf ``i``, and node ``n + i`` branches between leaves ``i`` and ``i + 1``.
    A node's leaves, ``first`` to ``last``, agree on all but their lowest ``height`` bits.
    """

    height: np.ndarray
    first: np.ndarray
    last: np.ndarray
    left: np.ndarray
    right: np.ndarray
    roots: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, starts: np.ndarray) -> _Tries:
        count = len(keys)
        diff_bits = keys[:-1] ^ keys[1:]
        diff_bits[starts[1:] - 1] = 0
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> np.uint64(shift)
        height = np.concatenate(
            [np.zeros(count, np.uint8), np.bitwise_count(diff_bits)]
        )
        first, last, left, right = (np.arange(len(height)) for _ in range(4))
        root_by_start = np.arange(count)
        root_by_end = np.arange(count)
        for level in range(1, BITS + 1):
            nodes = np.flatnonzero(height == level)
            left[nodes], right[nodes] = (
                root_by_end[nodes - count],
                root_by_start[nodes - count + 1],
            )
            first[nodes], last[nodes] = first[left[nodes]], last[right[nodes]]
            root_by_start[first[nodes]] = root_by_end[last[nodes]] = nodes
        return cls(height, first, last, left, right, root_by_start[starts])


def label_connected_components(
    keys: np.ndarray, sizes: np.ndarray, is_self: np.ndarray, max_distance: int
) -> np.ndarray:
    """Assign the same label to keys within ``max_distance`` in each run of ``sizes[i]`` keys.

    A run contains either one node to self-join or two nodes to join with each other.
    """
    tries = _Tries.build(keys, np.cumsum(sizes) - sizes)
    branch_nodes = len(keys) + np.flatnonzero(np.repeat(is_self, sizes)[:-1])
    branch_nodes = np.concatenate(
        [branch_nodes[tries.height[branch_nodes] > 0], tries.roots[~is_self]]
    )
    labels = np.arange(len(keys))
    label_run_ids = np.arange(len(keys))
    pending = [np.stack([tries.left[branch_nodes], tries.right[branch_nodes]])]
    while pending:
        pairs = pending.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            pending += np.array_split(pairs, 2, axis=1)
            continue
        heights = tries.height[pairs]
        first_leaves = tries.first[pairs]
        remaining_bits = heights.max(axis=0)
        prefix_distance = np.bitwise_count(
            (keys[first_leaves[0]] ^ keys[first_leaves[1]]) >> remaining_bits
        )
        # Prune pairs whose leaves already share one label, since they cannot merge any components.
        is_uniform = (
            label_run_ids[first_leaves] == label_run_ids[tries.last[pairs]]
        ).all(axis=0)
        is_candidate = (prefix_distance <= max_distance) & ~(
            is_uniform & (labels[first_leaves[0]] == labels[first_leaves[1]])
        )
        if (is_match := is_candidate & (remaining_bits == 0)).any():
            labels = merge_labels(labels, *pairs[:, is_match])
            label_run_ids = np.cumsum(np.diff(labels, prepend=-1) != 0)
        if (should_expand := is_candidate & (remaining_bits > 0)).any():
            taller, other = np.where(heights[0] >= heights[1], pairs, pairs[::-1])[
                :, should_expand
            ]
            children = np.concatenate([tries.left[taller], tries.right[taller]])
            pending.append(np.stack([children, np.tile(other, 2)]))
    return labels


def _find_edges_in_batches(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        leaves = batch["leaves"].flatten().to_numpy()
        sizes = batch["leaves"].value_lengths().to_numpy()
        is_self = batch["is_self"].to_numpy(zero_copy_only=False)
        representatives = leaves[
            label_connected_components(
                leaves.view(np.uint64), sizes, is_self, max_distance
            )
        ]
        edges = np.unique(
            np.stack([representatives, leaves])[:, representatives != leaves], axis=1
        )
        yield pa.record_batch({"a": edges[0], "b": edges[1]})
