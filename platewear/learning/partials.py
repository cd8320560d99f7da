"""Shuffle and merge partial NumPy results computed per partition.

A DataFrame of *partials* has a small integer ``key`` and a ``payload`` of pickled arrays.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

Batches = Iterator[pa.RecordBatch]
Partial = tuple[int, Any]

# The treeAggregate depth is chosen so that each tree node merges about this many partials.
FAN_IN = 16

# A Python worker's imported libraries exceed this object count; a task creates far fewer objects.
_GC_FREEZE_THRESHOLD = 30_000


def arrow_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_partials(
    rows: DataFrame, func: Callable[[Batches], Iterable[Partial]]
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return its partials as a DataFrame."""

    def map_partition(batches: Batches) -> Batches:
        _freeze_gc_objects()
        for key, value in func(batches):
            payload = pickle.dumps(value, pickle.HIGHEST_PROTOCOL)
            yield pa.record_batch(
                {
                    "key": pa.array([key], pa.int64()),
                    "payload": pa.array([payload], pa.binary()),
                }
            )

    return rows.mapInArrow(map_partition, "key BIGINT, payload BINARY")


def _freeze_gc_objects() -> None:
    """Exclude library objects from the post-task full GC, which takes longer than a short task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def preserialize(func: Callable) -> Callable:
    """Pickle ``func`` once, so a loop of short jobs does not serialize it again for every job."""
    serialized = cloudpickle.dumps(func)
    return lambda *args: pickle.loads(serialized)(*args)


def read_partials(batches: Batches) -> Iterator[Partial]:
    """Deserialize the partials in a partition's Arrow batches."""
    for batch in batches:
        for key, payload in zip(batch["key"].to_pylist(), batch["payload"]):
            yield key, pickle.loads(payload.as_buffer())


def reduce_by_key(
    partials: DataFrame,
    keys: int,
    sources: int,
    merge: Callable[[Any, Any], Any],
    finish: Callable[[int, Any], Any] = lambda key, value: value,
) -> dict[int, Any]:
    """Merge partials from ``sources`` partitions by key, apply ``finish`` and collect the results.

    Multiple keys are reduced in parallel. A single key, with at most one partial per partition,
    would leave all merging to one task, so it uses tree aggregation instead. A single-level tree
    is collected through Arrow, which avoids a second Python worker per task.
    """
    if keys > 1:
        num_partitions = min(
            keys, max(sources, partials.sparkSession.sparkContext.defaultParallelism)
        )
        merged_rdd = partials.rdd.mapValues(pickle.loads).reduceByKey(
            merge, num_partitions
        )
        results = merged_rdd.map(lambda pair: (pair[0], finish(*pair))).collectAsMap()
        merged_rdd.cleanShuffleDependencies()
        return results

    def merge_dicts(left: dict, right: dict) -> dict:
        merged = {
            key: merge(left[key], right[key]) for key in left.keys() & right.keys()
        }
        return left | right | merged

    def deserialize(row: Row) -> dict:
        return {row.key: pickle.loads(row.payload)}

    if sources <= FAN_IN:
        collected = read_partials(partials.toArrow().to_batches())
        totals = reduce(merge_dicts, ({key: value} for key, value in collected), {})
    else:
        depth = math.ceil(math.log(sources, FAN_IN))
        totals = partials.rdd.map(deserialize).treeAggregate(
            {}, merge_dicts, merge_dicts, depth
        )
    return {key: finish(key, value) for key, value in totals.items()}
