"""Connected components of an edge list with 64-bit node IDs.

The graph is contracted until the remaining edges fit in one task (Łącki, Mirrokni and Włodarczyk,
2018): each node is mapped to its neighbour with the lowest random priority, and nodes with the same
target are merged. Each step removes a constant fraction of the nodes, regardless of graph diameter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, struct, xxhash64

from platewear.llm.tables import join_lookup
from platewear.workspace import materialize

MAX_EDGES_PER_TASK = 1_000_000


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets containing ``a[i]`` and ``b[i]``, labelling each set by its lowest index."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for each endpoint of edges ``(a, b)``, where ``a != b``.

    A component's ID is one of its node IDs. No task receives more than ``task_links`` edges.
    """
    edges, node_mappings = materialize(edges), []
    while edges.count() > task_links:
        node_mappings.append(
            materialize(_find_min_neighbours(edges, step=len(node_mappings)))
        )
        edges = materialize(_contract_edges(edges, node_mappings[-1]))
    components = materialize(
        edges.repartition(1).mapInArrow(
            _find_local_components, "node BIGINT, component BIGINT"
        )
    )
    for mapping in reversed(node_mappings):
        joined = join_lookup(
            mapping, components.withColumnRenamed("node", "name"), "name", "node"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(component, name) AS component")
        )
    return components


def _find_min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(endpoint, lit(step)), col(endpoint).alias("name"))
            for endpoint in "ab"
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lowest")
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["name"].alias("name"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookup = mapping.withColumnRenamed("node", "a")
    swapped = materialize(
        join_lookup(edges, lookup, "a", "b").selectExpr("b AS a", "name AS b")
    )
    contracted = join_lookup(swapped, lookup, "a", "b").filter("name != b")
    return contracted.selectExpr(
        "least(name, b) AS a", "greatest(name, b) AS b"
    ).distinct()


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *endpoint_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
