"""Approximate maximum inner product search (MIPS) over learned partitions.

Each row is stored in the partition that the router ranks highest for it. A query probes its
top-ranked partitions and is scored exactly against their rows. The number of probes is calibrated
on the data against a brute-force search of all rows.

Partitions are split into row and query tiles, so task memory stays bounded under skew, even if one
partition holds a third of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number

from platewear.functions.randomness import DEFAULT_SEED
from platewear.llm.learned_partitions import PartitionRouter
from platewear.llm.tables import bounded_sample, broadcast_model, column, uniform_hash
from platewear.llm.texts import arrow_schema, concat_ranges
from platewear.operators.frames import create_small_df
from platewear.session import get_shuffle_partitions
from platewear.workspace import materialize

_ROUTED_SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>, parts ARRAY<INT>"
_HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE, part INT"
_VECTORS_PER_BATCH = 128


@dataclass(frozen=True)
class IndexBuilder:
    """Configures and builds a vector index.

    The router is fitted in memory on at most ``sample_rows`` rows. It has ``parts`` partitions, or
    fewer if the sample cannot supply ``sample_rows_per_part`` rows for each. At most
    ``calibration_queries`` rows are searched by brute force to find how many probes reach
    ``target_recall`` on the top ``neighbours`` results. Each task compares about ``tile_values``
    vector components from each side.
    """

    neighbours: int = 20
    target_recall: float = 0.95
    parts: int = 128
    sample_rows: int = 16_384
    sample_rows_per_part: int = 32
    graph_degree: int = 15
    calibration_queries: int = 200
    tile_values: int = 1 << 19
    id_column: str = "vec_id"
    vector_column: str = "embedding"
    seed: int = DEFAULT_SEED

    def build(self, embeddings: DataFrame) -> VectorIndex:
        """Index every :meth:`usable` row. Empty input produces an index that returns no results."""
        spark = embeddings.sparkSession
        rows = materialize(self.usable(embeddings))
        count, dim = rows.selectExpr("count(*)", "nvl(max(size(vector)), 1)").first()
        sample = bounded_sample(
            rows, uniform_hash(["id"], "router", self.seed), self.sample_rows, count
        )
        points = np.unique(_to_matrix(sample.toArrow()["vector"], dim), axis=0)
        num_partitions = min(self.parts, len(points) // self.sample_rows_per_part)
        router = PartitionRouter(np.zeros((dim, 1)), np.zeros(1))
        if num_partitions > 1:
            router = PartitionRouter.fit(
                points, num_partitions, self.graph_degree, self.seed
            )
        router_bc = broadcast_model(spark, router)
        index = VectorIndex(
            self,
            router_bc,
            _route_vectors(rows, router_bc, 1),
            len(router.biases),
            recall=1.0,
        )
        sample_hash = uniform_hash(["id"], "calibration", self.seed)
        return index.calibrated(
            bounded_sample(rows, sample_hash, self.calibration_queries, count)
        )

    def usable(self, embeddings: DataFrame) -> DataFrame:
        """Return the ``id`` and ``vector`` of rows that are valid as candidates or queries.

        Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or
        non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
        vector. Shorter vectors are treated as zero-padded.
        """
        rows = embeddings.select(
            column(self.id_column).cast("bigint").alias("id"),
            column(self.vector_column).cast("array<double>").alias("vector"),
        )
        is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        valid_df = rows.filter(
            f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
        )
        return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned vector index, with ``recall`` calibrated at ``probes`` partitions per query."""

    settings: IndexBuilder
    router: Broadcast
    rows: DataFrame
    probes: int
    recall: float

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top matches.

        ``queries`` has the same columns as the indexed table. The row with the query's own id is
        excluded. The score is the double-precision inner product; ties are broken by lowest id.
        """
        hits = self._nearest(self.settings.usable(queries), self.probes)
        return hits.select("query_id", "rank", "vec_id", "score")

    def calibrated(self, queries: DataFrame) -> VectorIndex:
        """Return the index with the fewest probes that reach target recall on a few usable rows."""
        queries = materialize(queries)
        router = self.router.value
        exact_hits = (
            self._nearest(queries, len(router.biases))
            .select("query_id", "part")
            .toArrow()
        )
        if not len(exact_hits):
            return self
        query_table = queries.toArrow().sort_by("id")
        probe_ranks = (
            router.ranked(
                _to_matrix(query_table["vector"], len(router.weights))
            ).argsort(axis=1)
            + 1
        )
        query_idx = np.searchsorted(
            query_table["id"].to_numpy(), exact_hits["query_id"].to_numpy()
        )
        required_probes = probe_ranks[query_idx, exact_hits["part"].to_numpy()]
        probes = int(
            np.quantile(required_probes, self.settings.target_recall, method="higher")
        )

        # Ensure enough candidates even for a query routed to the smallest partitions.
        sizes = np.zeros(len(router.biases), np.int64)
        for part, size in _count_rows_per_partition(self.rows).items():
            sizes[part] = size
        insufficient_probes = int(
            (np.cumsum(np.sort(sizes)) <= self.settings.neighbours).sum()
        )
        probes = min(max(probes, insufficient_probes + 1), len(sizes))
        return replace(
            self, probes=probes, recall=float((required_probes <= probes).mean())
        )

    def _nearest(self, queries: DataFrame, probes: int) -> DataFrame:
        spark = queries.sparkSession
        k = self.settings.neighbours
        dim = len(self.router.value.weights)
        schema = arrow_schema(_HITS_SCHEMA)
        routed_df = _route_vectors(queries, self.router, probes)
        tile_size = max(1, self.settings.tile_values // dim)
        row_counts = _count_rows_per_partition(self.rows)
        query_counts = _count_rows_per_partition(routed_df)
        tiles = [
            (
                part,
                math.ceil(row_counts[part] / tile_size),
                math.ceil(query_counts[part] / tile_size),
            )
            for part in row_counts.keys() & query_counts.keys()
        ]
        tiles = broadcast(
            create_small_df(spark, tiles, "part INT, row_tiles INT, query_tiles INT")
        )

        def group_by_tile(vectors: DataFrame, side: str, other_side: str):
            tiled_df = (
                _explode_partitions(vectors)
                .join(tiles, "part")
                .selectExpr(
                    "id",
                    "vector",
                    "part",
                    f"int(pmod(xxhash64(id), {side}_tiles)) AS {side}_tile",
                    f"explode(sequence(0, {other_side}_tiles - 1)) AS {other_side}_tile",
                )
            )
            keys = ["part", "row_tile", "query_tile"]
            return tiled_df.repartition(get_shuffle_partitions(spark), *keys).groupBy(
                *keys
            )

        def search_tile(rows: pa.Table, query_table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _top_k_in_tile(rows, query_table, dim, k), schema
            )

        cogrouped = group_by_tile(self.rows, "row", "query").cogroup(
            group_by_tile(routed_df, "query", "row")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        hits = cogrouped.applyInArrow(search_tile, _HITS_SCHEMA).withColumn(
            "rank", rank
        )
        return hits.filter(col("rank") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``dim`` components.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    truncated = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(truncated), dim))
    indices = concat_ranges(
        np.arange(len(truncated)) * dim,
        np.asarray(pc.list_value_length(truncated), np.int64),
    )
    matrix.ravel()[indices] = pc.list_flatten(truncated)
    return matrix


def _route_vectors(vectors: DataFrame, router: Broadcast, probes: int) -> DataFrame:
    return materialize(
        vectors.mapInArrow(partial(_route_batches, router, probes), _ROUTED_SCHEMA)
    )


def _route_batches(
    router: Broadcast, probes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranked_parts = router.value.ranked(
            _to_matrix(batch["vector"], len(router.value.weights))
        )
        top_parts = ranked_parts[:, :probes].astype(np.int32).ravel()
        parts = pa.ListArray.from_arrays(np.arange(len(batch) + 1) * probes, top_parts)
        yield batch.append_column("parts", parts)


def _explode_partitions(routed_df: DataFrame) -> DataFrame:
    return routed_df.selectExpr("id", "vector", "explode(parts) AS part")


def _count_rows_per_partition(routed_df: DataFrame) -> dict[int, int]:
    return dict(_explode_partitions(routed_df).groupBy("part").count().collect())


def _top_k_in_tile(
    rows: pa.Table, query_table: pa.Table, dim: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k``: shortlist by matrix product, then rescore in a fixed sum order.

    Rounding error in a matrix product varies by position, which would break ties arbitrarily.
    """
    if not len(rows):
        return
    row_ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows["vector"], dim)
    effective_k = min(k, len(rows))
    relative_error = 4 * dim * np.finfo(float).eps
    for batch in query_table.to_batches(_VECTORS_PER_BATCH):
        query_ids, queries = batch["id"].to_numpy(), _to_matrix(batch["vector"], dim)
        is_not_self = query_ids[:, None] != row_ids
        approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
        tolerance = relative_error * (np.abs(queries) @ np.abs(vectors).max(axis=0))
        threshold = (
            np.partition(approx_scores, -effective_k, axis=1)[:, -effective_k]
            - tolerance
        )
        query_idx, row_idx = np.nonzero(
            is_not_self & ~(approx_scores < threshold[:, None])
        )
        scores = sum(q[query_idx] * v[row_idx] for q, v in zip(queries.T, vectors.T))
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": row_ids[row_idx[top_k]],
                "score": scores[top_k],
                "part": pa.repeat(rows["part"][0], len(top_k)),
            }
        )
