"""Build the capture index for a set of archives using an external merge sort.

Tasks read the archives and sort their captures into *runs* of bounded size. The captures are then
range partitioned, and each task merges its slice of every run with a loser tree (Knuth, The Art of
Computer Programming, section 5.4.1). Partitioning uses the full sort key, so the captures of a
single URL can span many tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, spark_partition_id

from platewear.llm.texts import arrow_schema
from platewear.llm.warc import CAPTURE_SCHEMA, Capture, read_captures
from platewear.operators.frames import create_small_df
from platewear.session import get_shuffle_partitions
from platewear.workspace import materialize

Item = TypeVar("Item")

ORDER = Capture._fields[:5]
CAPTURES_PER_TASK = 100_000

_RUN_SCHEMA = f"run BIGINT, place BIGINT, {CAPTURE_SCHEMA}"
_MERGED_SCHEMA = f"place BIGINT, capture_no BIGINT, changed BOOLEAN, {CAPTURE_SCHEMA}"
_ROWS_PER_BATCH = 10_000


def build_capture_histories(
    manifest_df: DataFrame, task_captures: int = CAPTURES_PER_TASK
) -> DataFrame:
    """Index every capture in the archives of ``manifest_df``, in URL key and timestamp order.

    ``position`` is the 0-based global index and ``capture_no`` the 1-based index per URL key.
    ``changed`` is true for a URL's first capture and whenever the payload differs from the previous
    one. Ties are broken by record ID, and duplicates are kept. An empty manifest produces no rows.
    ``task_captures`` is the approximate number of captures per task; it does not affect the result.
    """
    num_archives, num_records = manifest_df.agg(
        count("*"), expr("nvl(sum(records), 0)")
    ).first()
    num_partitions = get_shuffle_partitions(manifest_df.sparkSession)
    num_tasks = max(num_partitions, math.ceil(num_records / task_captures))
    sort_runs = partial(_build_sorted_runs, task_captures, arrow_schema(_RUN_SCHEMA))
    runs_df = manifest_df.repartition(max(1, min(num_archives, num_tasks))).mapInArrow(
        sort_runs, _RUN_SCHEMA
    )
    merged_df = (
        materialize(runs_df)
        .repartitionByRange(num_tasks, *ORDER)
        .sortWithinPartitions("archive", "run", "place")
        .mapInArrow(partial(_merge_range, arrow_schema(_MERGED_SCHEMA)), _MERGED_SCHEMA)
    )
    return _reconcile_range_boundaries(
        materialize(merged_df.withColumn("range", spark_partition_id()))
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per item per tree level.

    Each internal node stores the run that lost its comparison. After the winning run emits an item,
    its next item is compared only with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if sorts_before(b, a) else (a, b)
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _build_sorted_runs(
    run_captures: int, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
        for run_id, run in enumerate(batched(read_captures(archive), run_captures)):
            rows = (
                (run_id, position, *capture)
                for position, capture in enumerate(sorted(run))
            )
            yield from _to_record_batches(rows, schema)


def _merge_range(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    runs = defaultdict(list)
    for run_id, _, *fields in rows:
        capture = Capture(*fields)
        runs[capture.archive, run_id].append(capture)
    return _to_record_batches(_with_history(merge_runs(list(runs.values()))), schema)


def _with_history(captures: Iterable[Capture]) -> Iterator[tuple]:
    previous, capture_no = None, 0
    for position, capture in enumerate(captures):
        is_first = previous is None or previous.url_key != capture.url_key
        capture_no = 1 if is_first else capture_no + 1
        changed = is_first or previous.payload_digest != capture.payload_digest
        yield position, capture_no, changed, *capture
        previous = capture


def _reconcile_range_boundaries(merged_df: DataFrame) -> DataFrame:
    """Carry counters and digests across range boundaries. Collects one fixed-size row per range."""
    boundary_expr = "struct(sha2(url_key, 256) AS url, capture_no, payload_digest)"
    boundaries_df = merged_df.groupBy("range").agg(
        count("*"),
        expr("sha2(min(url_key), 256)"),
        expr(f"max_by({boundary_expr}, place)"),
    )
    range_offsets, row_offset, (prev_url, prev_count, prev_digest) = (
        [],
        0,
        (None, 0, None),
    )
    for range_id, num_rows, first_url, last in sorted(boundaries_df.collect()):
        prev_count, prev_digest = (
            (prev_count, prev_digest) if first_url == prev_url else (0, None)
        )
        range_offsets.append((range_id, row_offset, prev_count, prev_digest))
        prev_count = last.capture_no + (
            prev_count if last.capture_no == num_rows else 0
        )
        row_offset = row_offset + num_rows
        prev_url = last.url
        prev_digest = last.payload_digest
    ddl = "range INT, before BIGINT, seen BIGINT, last_digest STRING"
    joined_df = merged_df.join(
        broadcast(create_small_df(merged_df.sparkSession, range_offsets, ddl)), "range"
    )
    return joined_df.selectExpr(
        "before + place AS position",
        *Capture._fields,
        "capture_no + IF(capture_no = place + 1, seen, 0) AS capture_no",
        "changed AND NOT (place = 0 AND payload_digest <=> last_digest) AS changed",
    )
