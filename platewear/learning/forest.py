"""Batched random forest training, feature importances and held-out errors.

Trees are grown in two phases, as in Panda et al. (2009), "PLANET": :mod:`crowns` builds the upper
trees by splitting large nodes level by level across all partitions, and :mod:`subtrees` finishes
the small nodes after one shuffle. A deep forest therefore needs only a few passes. Trees are
shuffled in batches, and each batch's shuffle files are released before the next batch starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import chain, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewear.functions.sql import to_agg_columns
from platewear.learning import partials, trees
from platewear.learning.crowns import (
    UpperTrees,
    UpperTreeBatch,
    ForestConfig,
    grow_upper_trees,
)
from platewear.learning.large_forest import NO_PART, LargeForestModel
from platewear.learning.partials import Batches, Partial
from platewear.learning.subtrees import growth_below
from platewear.learning.training import TrainingSet
from platewear.learning.trees import TreeTraverser, TreeEnsembleModel
from platewear.operators.frames import union_all
from platewear.workspace import RollingCheckpoint, materialize, release_shuffles

# Above this size, subtrees stay in a table instead of being broadcast. Predictions are unaffected.
MOST_BROADCAST_BYTES = 128 << 20


def fit_forest(training: TrainingSet, **settings) -> TreeEnsembleModel:
    """Fit a random forest of any size with the given :class:`ForestConfig` settings."""
    forest = ForestConfig(**settings)
    bins = training.bins()
    scale = trees.get_label_scale(training)
    node_arrays, roots, subtree_dfs = [], [], []
    for batch in grow_upper_trees(training, bins, [forest]):
        offsets = []
        for upper_trees in batch.crowns:
            offsets.append(sum(map(len, node_arrays)))
            roots.extend(range(offsets[-1], offsets[-1] + upper_trees.roots))
            node_arrays.append(_to_scoring_nodes(upper_trees.nodes, offsets[-1]))
        batch_df = _build_subtree_table(batch, offsets)
        subtree_dfs.append(materialize(batch_df))
        release_shuffles(batch_df)
    upper = np.concatenate(node_arrays)
    subtrees_df = union_all(subtree_dfs)
    model_kwargs = {
        "roots": roots,
        "offset": scale.origin,
        "factor": scale.unit / forest.trees,
    }
    if (
        subtrees_df.selectExpr("nvl(sum(length(nodes)), 0)").first()[0]
        <= MOST_BROADCAST_BYTES
    ):
        return TreeEnsembleModel.of(
            "forest", bins, nodes=_attach_subtrees(upper, subtrees_df), **model_kwargs
        )

    part_ids = np.full(len(upper), NO_PART)
    starts = np.zeros(len(upper), dtype=int)
    for part_id, anchors in subtrees_df.select("part", "anchors").collect():
        part_ids[anchors], starts[anchors], upper["value"][anchors] = (
            part_id,
            range(len(anchors)),
            0,
        )
    model = LargeForestModel.of(
        "forest", bins, nodes=upper, parts=part_ids, starts=starts, **model_kwargs
    )
    model.tables["subtrees"] = subtrees_df.drop("anchors")
    return model


def _to_scoring_nodes(nodes: np.ndarray, first: int = 0) -> np.ndarray:
    """Convert nodes to the scoring dtype and offset their child indices by ``first``."""
    scoring_nodes = nodes[list(trees.NODE_DTYPE.names)].astype(trees.NODE_DTYPE)
    scoring_nodes["left"] += first
    return scoring_nodes


def _build_subtree_table(batch: UpperTreeBatch, offsets: list[int]) -> DataFrame:
    """Grow the batch's subtrees and return them serialized, a few per row.

    Anchors index into the concatenated upper trees, whose node arrays start at ``offsets``.
    """
    source_df, _, grow = growth_below(batch)

    def serialize_subtrees(batches: Batches) -> Batches:
        for subtrees in grow(batches):
            anchors = (subtrees.anchors + offsets[subtrees.crown]).tolist()
            nodes = _to_scoring_nodes(subtrees.nodes).tobytes()
            yield pa.record_batch(
                {"part": anchors[:1], "anchors": [anchors], "nodes": [nodes]}
            )

    return source_df.mapInArrow(
        serialize_subtrees, "part BIGINT, anchors ARRAY<BIGINT>, nodes BINARY"
    )


def _attach_subtrees(upper: np.ndarray, subtrees_df: DataFrame) -> np.ndarray:
    node_arrays, offset = [upper], len(upper)
    for _, anchors, nodes in sorted(subtrees_df.collect()):
        node_arrays.append(
            _to_scoring_nodes(np.frombuffer(nodes, trees.NODE_DTYPE), offset)
        )
        upper[anchors] = node_arrays[-1][: len(anchors)]
        offset += len(node_arrays[-1])
    return np.concatenate(node_arrays)


def compute_forest_importances(
    training: TrainingSet, inputs: Sequence[int], forest: ForestConfig
) -> np.ndarray:
    """Return each feature's share of a tree's squared error reduction, averaged over trees.

    Only aggregated gains are collected to the driver, so the trees can be of any size.
    """
    batches = grow_upper_trees(training, training.bins().only(inputs), [forest])
    gains = sum(_sum_split_gains(batch, forest.trees) for batch in batches)
    nonzero_gains = gains[gains.sum(axis=1) > 0]
    if not len(nonzero_gains):
        return np.zeros(len(inputs))
    return (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).mean(axis=0)


def _sum_split_gains(batch: UpperTreeBatch, tree_count: int) -> np.ndarray:
    upper_groups, bins = batch.crowns, batch.bins
    source_df, tasks, grow = growth_below(batch)

    def sum_by_tree_and_feature(node_arrays: Iterable[np.ndarray]) -> np.ndarray:
        gains = np.zeros((tree_count, len(bins.inputs)))
        for nodes in node_arrays:
            splits = nodes[nodes["gain"] > 0]
            np.add.at(
                gains,
                (splits["tree"], bins.input_of_cell[splits["cell"]]),
                splits["gain"],
            )
        return gains

    def sum_partition_gains(batches: Batches) -> Iterator[Partial]:
        yield 0, sum_by_tree_and_feature(subtrees.nodes for subtrees in grow(batches))

    partial_gains = partials.to_partials(source_df, sum_partition_gains)
    subtree_gains = partials.reduce_by_key(partial_gains, 1, tasks, np.add)
    release_shuffles(partial_gains)
    return sum_by_tree_and_feature(
        upper_trees.nodes for upper_trees in upper_groups
    ) + subtree_gains.get(0, 0)


class _SharedTrees(NamedTuple):
    """Trees grown once and shared by the forests in ``users``, keyed by index in their ``family``."""

    grown: ForestConfig
    family: int
    users: dict[int, ForestConfig]


def _group_forest_families(
    forests: Sequence[ForestConfig], feature_count: int
) -> list[list[ForestConfig]]:
    """Group forests that choose the same splits and differ only in tree count and stopping criteria."""
    families: dict[tuple, list[ForestConfig]] = {}
    for forest in dict.fromkeys(forests):
        rule = forest.rule(feature_count)._replace(min_split=0)
        families.setdefault((rule, forest.seed, forest.held_out), []).append(forest)
    return list(families.values())


def _plan_shared_trees(families: list[list[ForestConfig]]) -> Iterator[_SharedTrees]:
    """Yield ranges of trees, each with the loosest stopping criteria of the forests that share it."""
    for family_id, family in enumerate(families):
        for start, end in pairwise(sorted({0, *(forest.trees for forest in family)})):
            members = {
                index: forest
                for index, forest in enumerate(family)
                if forest.trees >= end
            }
            limits = {
                "max_depth": max(forest.depth_limit for forest in members.values()),
                "min_split": min(forest.min_split for forest in members.values()),
            }
            yield _SharedTrees(
                replace(family[0], first_tree=start, trees=end, **limits),
                family_id,
                members,
            )


def held_out_errors(
    training: TrainingSet, forests: Sequence[ForestConfig]
) -> list[float]:
    """Return the mean squared error of each forest on its ``held_out`` fold.

    A tree that stops earlier is a pruned version of a deeper one, so such forests share trees.
    Held-out rows are shuffled with the training rows and scored where their subtree is grown, so
    the trees are never collected. Only an unfinished family's sums carry over between batches.
    """
    families = _group_forest_families(forests, len(training.bins().inputs))
    plans = list(_plan_shared_trees(families))
    error_cols = [f"error_{index}" for index in range(max(map(len, families)))]
    sum_aggs = to_agg_columns({name: f"sum({name})" for name in error_cols})
    mse_aggs = to_agg_columns({name: f"avg({name} * {name})" for name in error_cols})
    mse_by_family, carryover_dfs = {}, []
    with RollingCheckpoint() as checkpoint:
        for batch in grow_upper_trees(
            training, training.bins(), [plan.grown for plan in plans]
        ):
            partials_df = union_all(
                [_compute_partial_errors(batch, plans, error_cols), *carryover_dfs]
            )
            sums_df = checkpoint.advance(
                partials_df.groupBy("family", "key").agg(*sum_aggs)
            )
            mse_df = sums_df.groupBy("family").agg(*mse_aggs)
            mse_by_family.update(
                (family_id, mse_values) for family_id, *mse_values in mse_df.collect()
            )
            release_shuffles(mse_df)
            carryover_dfs = [
                sums_df.filter(f"family = {plans[batch.crowns[-1].number].family}")
            ]
    unit = trees.get_label_scale(training).unit
    mse_by_forest = {
        forest: mse * (unit / forest.trees) ** 2
        for family_id, family in enumerate(families)
        for forest, mse in zip(family, mse_by_family[family_id])
    }
    return [mse_by_forest[forest] for forest in forests]


def _compute_partial_errors(
    batch: UpperTreeBatch, plans: list[_SharedTrees], names: list[str]
) -> DataFrame:
    """Return partial errors that sum, per ``family`` and held-out ``key``, to a forest's total.

    ``names`` lists the error columns, one for each forest in a family.
    """
    upper_groups, bins, scale, blocks_df, lanes = batch
    source_df, _, grow = growth_below(batch)

    def to_record_batch(
        family_id: int, keys: np.ndarray, errors: np.ndarray
    ) -> pa.RecordBatch:
        columns = [np.full(len(keys), family_id), keys, *errors]
        return pa.record_batch(columns, names=["family", "key", *names])

    def score_upper_trees(batches: Batches) -> Batches:
        for block in trees.read_stored_blocks(batches):
            for (family_id, fold), family_groups in groupby(
                upper_groups[block.lane :: lanes],
                lambda upper_trees: (
                    plans[upper_trees.number].family,
                    upper_trees.forest.held_out,
                ),
            ):
                is_held_out = block.folds == fold
                traverser, labels = (
                    TreeTraverser(bins, block.binned[is_held_out]),
                    block.labels[is_held_out],
                )
                errors = np.zeros((len(names), len(labels)))
                for upper_trees in family_groups:
                    leaves = [
                        traverser.leaves(upper_trees.nodes, root)
                        for root in range(upper_trees.roots)
                    ]
                    for index, forest in plans[upper_trees.number].users.items():
                        values = forest.pruned_values(upper_trees.nodes)
                        errors[index] += (
                            sum(map(values.take, leaves)) - upper_trees.roots * labels
                        )
                yield to_record_batch(family_id, block.keys[is_held_out], errors)

    def score_subtrees(batches: Batches) -> Batches:
        for _, pack_subtrees in groupby(grow(batches), attrgetter("pack")):
            first = next(pack_subtrees)
            _, family_id, members = plans[upper_groups[first.crown].number]
            errors = np.zeros((len(names), len(first.keys)))
            for subtrees in chain([first], pack_subtrees):
                for index, forest in members.items():
                    values = forest.pruned_values(subtrees.nodes)
                    deltas = values.take(subtrees.held_out_leaves) - values.take(
                        subtrees.held_out_starts
                    )
                    np.add.at(errors[index], subtrees.held_out, deltas)
            nonzero_rows = np.flatnonzero(errors.any(axis=0))
            yield to_record_batch(
                family_id, first.keys[nonzero_rows], errors.take(nonzero_rows, axis=1)
            )

    schema = ", ".join(
        ["family BIGINT, key BIGINT", *(f"{name} DOUBLE" for name in names)]
    )
    return blocks_df.mapInArrow(score_upper_trees, schema).unionByName(
        source_df.mapInArrow(score_subtrees, schema)
    )
