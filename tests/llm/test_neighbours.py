"""Test the learned nearest-neighbour index against a brute-force search."""

import math
from dataclasses import replace

import numpy as np
import pytest

from platewear.llm import learned_partitions, queries
from platewear.llm.neighbours import IndexBuilder
from tests.building import table
from tests.comparing import records
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"
RNG = np.random.default_rng(4)
POINTS = np.repeat(RNG.normal(size=(16, 12)), 50, axis=0) + RNG.normal(
    0, 0.2, (800, 12)
)


def find_neighbours_brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    def dot_product(a, b) -> float:
        return float(np.cumsum([x * y for x, y in zip(a, b)])[-1])

    neighbours = []
    for query_id in query_ids:
        scores = [
            (-dot_product(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        neighbours += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbours


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    expected_hits = {(query_id, *hit) for query_id, _, *hit in expected}
    return len(
        {(query_id, *hit) for query_id, _, *hit in actual} & expected_hits
    ) / len(expected_hits)


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = learned_partitions.normalize_vectors(POINTS)
    graph = learned_partitions.build_knn_graph(points, 10)
    partition_ids = learned_partitions.partition_graph(
        points, graph, 8, np.random.default_rng(0)
    )
    assert np.bincount(partition_ids).tolist() == [100] * 8
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(POINTS.tolist()))
    embeddings = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = IndexBuilder(parts=16, sample_rows=600, calibration_queries=60).build(
        embeddings
    )
    actual = records(index.search(embeddings.filter("vec_id % 20 = 0")))
    assert (index.rows.count(), len(actual)) == (800, 40 * 20)
    assert index.probes <= 5 and index.recall >= 0.95
    assert (
        recall(actual, find_neighbours_brute_force(vectors, range(0, 800, 20), 20))
        > 0.9
    )


def test_probing_all_partitions_is_exact_with_duplicate_vectors(spark, many_slices):
    vectors = {n: POINTS[0 if n % 3 == 0 else n].tolist() for n in range(300)}
    embeddings = table(spark, EMBEDDINGS_SCHEMA, vectors.items())
    index = IndexBuilder(parts=4, tile_values=12 * 25, calibration_queries=5).build(
        embeddings
    )
    actual = replace(index, probes=4).search(embeddings.filter("vec_id % 10 = 0"))
    assert records(actual) == find_neighbours_brute_force(
        vectors, range(0, 300, 10), 20
    )


def test_ignores_invalid_vectors(spark):
    valid_vectors = {
        1: [1.0, 2.0],
        2: [-3.0, 1e30],
        3: [1.0, 2.0],
        4: [0.5],
        5: [1e-30, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, start=10),
        (None, [9.0, 9.0]),
        (1, valid_vectors[1]),
        (4, [7.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "id", "vector", "part", "score"
    )
    actual = IndexBuilder().build(embeddings).search(embeddings)
    assert records(actual) == find_neighbours_brute_force(
        valid_vectors, valid_vectors, 20
    )


def test_empty_index_returns_no_neighbours(spark):
    index = IndexBuilder().build(table(spark, EMBEDDINGS_SCHEMA, []))
    assert (
        index.search(table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 2.0])])).collect() == []
    )


def test_job_meets_recall_target(spark, data_dir):
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = dict(embeddings.select("vec_id", "embedding").collect())
    actual = records(queries.nearest_neighbours(spark, data_dir))
    expected = find_neighbours_brute_force(
        vectors, [n for n in vectors if n % 20 == 0], 20
    )
    assert len(actual) == len(expected)
    measured_recall = recall([row[:4] for row in actual], expected)
    assert measured_recall >= 0.9
    assert actual[0][-1] == pytest.approx(measured_recall, abs=0.04)
