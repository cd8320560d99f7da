"""Scoring for forests too large to broadcast: subtrees stay in a table and rows are shuffled to them.

Trees are scored in batches, and only a running sum per row is kept between batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from platewear.learning import trees
from platewear.learning.bins import NO_SPLIT, Bins
from platewear.learning.partials import Batches, arrow_to_matrix
from platewear.learning.stored_model import INPUTS_COL, PREDICTION_COL
from platewear.operators.frames import union_all
from platewear.workspace import RollingCheckpoint, materialize

NO_PART = -1

_SUBTREE_LOOKUP_SCHEMA = "part BIGINT, start BIGINT, row BIGINT, binned ARRAY<INT>"
_LOOKUP_OVERHEAD_BYTES = 64


class LargeForestModel(trees.TreeEnsembleModel):
    """A forest whose ``nodes`` array holds only the upper trees.

    The ``subtrees`` table stores the ``nodes`` of each ``part``. If upper-tree leaf ``i`` continues
    into a subtree, its value is 0 and the subtree is rooted at node ``starts[i]`` of ``parts[i]``.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = dataset.sparkSession
        indexed_df = materialize(
            dataset.withColumn("_row", monotonically_increasing_id())
        )
        model_bc = spark.sparkContext.broadcast(self.arrays)
        bins = Bins.from_arrays(self.arrays)
        bytes_per_tree = max(1, indexed_df.count()) * (
            _LOOKUP_OVERHEAD_BYTES + 4 * len(bins.columns)
        )
        trees_per_batch = max(1, trees.get_max_wave_bytes(spark) // bytes_per_tree)
        checkpoint = RollingCheckpoint()
        carryover_dfs = []
        for roots in batched(self.arrays["roots"], trees_per_batch):
            values_df = union_all(
                [self._values_below(indexed_df, model_bc, bins, roots), *carryover_dfs]
            )
            carryover_dfs = [
                checkpoint.advance(
                    values_df.groupBy("_row").agg(F.sum("value").alias("value"))
                )
            ]
        subtree_sums_df = carryover_dfs[0].withColumnRenamed("value", "_below")
        subtree_contribution = float(self.arrays["factor"]) * coalesce("_below", lit(0))
        prediction = self.prediction(spark, col(INPUTS_COL)) + subtree_contribution
        scored_df = indexed_df.join(subtree_sums_df, "_row", "left").withColumn(
            PREDICTION_COL, prediction
        )
        return scored_df.drop("_row", "_below")

    def _values_below(
        self,
        indexed_df: DataFrame,
        model_bc: Broadcast,
        bins: Bins,
        roots: Sequence[int],
    ) -> DataFrame:
        """Return the subtree leaf ``value`` that each ``_row`` reaches in each of the given trees."""
        nodes = self.arrays["nodes"]
        frontier = np.array(roots)
        reachable_parts = []
        while len(frontier):
            reachable_parts.extend(self.arrays["parts"][frontier].tolist())
            left = nodes["left"][frontier[nodes["cell"][frontier] != NO_SPLIT]]
            frontier = np.append(left, left + 1)
        part_ids = set(reachable_parts) - {NO_PART} or {NO_PART}
        subtrees_df = self.tables["subtrees"].filter(
            col("part").between(min(part_ids), max(part_ids))
        )
        return (
            indexed_df.select("_row", INPUTS_COL)
            .mapInArrow(
                lambda batches: _route_to_subtrees(batches, model_bc.value, roots),
                _SUBTREE_LOOKUP_SCHEMA,
            )
            .unionByName(subtrees_df, allowMissingColumns=True)
            .repartition("part")
            .sortWithinPartitions("part", col("nodes").isNull())
            .mapInArrow(
                lambda batches: _compute_leaf_values(batches, bins),
                "_row BIGINT, value DOUBLE",
            )
        )


def _route_to_subtrees(
    batches: Batches, model: Mapping[str, np.ndarray], roots: Sequence[int]
) -> Batches:
    bins = Bins.from_arrays(model)
    for batch in batches:
        binned = bins.encode(arrow_to_matrix(batch[INPUTS_COL]))
        offsets = np.arange(len(batch) + 1) * binned.shape[1]
        binned_lists = pa.ListArray.from_arrays(
            offsets, binned.ravel().astype(np.int32)
        )
        for root in roots:
            leaves = trees.find_tree_leaves(model["nodes"], root, bins, binned)
            part_ids = model["parts"][leaves]
            starts = model["starts"][leaves]
            lookups = {
                "part": part_ids,
                "start": starts,
                "row": batch["_row"],
                "binned": binned_lists,
            }
            yield pa.record_batch(lookups).filter(part_ids != NO_PART)


def _compute_leaf_values(batches: Batches, bins: Bins) -> Batches:
    """Yield the leaf value for each subtree lookup.

    Each part's nodes are sorted before its lookups, so only one part is held in memory at a time.
    """
    nodes = None
    for batch in batches:
        node_rows = np.flatnonzero(batch["nodes"].is_valid())
        for start, stop in pairwise(
            np.unique([0, *node_rows, *(node_rows + 1), len(batch)])
        ):
            chunk = batch[start:stop]
            if chunk["nodes"][0].is_valid:
                nodes = np.frombuffer(chunk["nodes"][0].as_py(), trees.NODE_DTYPE)
                continue
            start_nodes = chunk["start"].to_numpy()
            binned = arrow_to_matrix(chunk["binned"])
            leaves = trees.find_leaves(
                nodes, start_nodes, bins, binned, np.arange(len(chunk))
            )
            yield pa.record_batch(
                {"_row": chunk["row"], "value": nodes["value"][leaves]}
            )
