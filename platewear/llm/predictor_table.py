"""A distributed table of bit predictors for every context in a corpus.

Slots are partitioned by key into *stripes*, and windows into *shards* (the ``share`` column). The
number of each scales with the data to keep them small. A shard requests only the slots its windows
need, once per slot, so no process holds the whole table and frequent contexts do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from platewear.learning.splits import splitmix64
from platewear.llm import context_mixing
from platewear.llm.context_mixing import EVENT_DTYPE, SLOT_DTYPE, BitPredictors
from platewear.session import get_shuffle_partitions
from platewear.workspace import materialize

_WINDOWS_PER_STRIPE = 25_000
_WINDOWS_PER_SHARE = 400_000
_ROWS_PER_LOT = 4096


@dataclass(frozen=True)
class PredictorTable:
    """A checkpointed table of serialized ``slots``, one row per ``stripe``."""

    orders: Sequence[int]
    stripes: DataFrame
    stripe_count: int

    @classmethod
    def count(cls, windows: DataFrame, orders: Sequence[int]) -> PredictorTable:
        """Aggregate bit counts from a checkpointed table of ``count`` per distinct ``window``."""
        window_count = windows.count()
        stripe_count = max(1, math.ceil(window_count / _WINDOWS_PER_STRIPE))

        def partition_events(shard: pa.Table) -> pa.Table:
            shard_windows = shard["window"].to_numpy()
            counts = shard["count"].to_numpy()
            events = (
                context_mixing.build_nibble_events(shard_windows, counts, order)
                for order in orders
            )
            return pa.Table.from_pylist(
                [
                    {"stripe": stripe, "events": payload}
                    for order_events in events
                    for stripe, payload in _partition_by_stripe(
                        order_events, order_events["key"], stripe_count
                    )
                ]
            )

        shards = _grouped(_assign_shards(windows, window_count), "share")
        events_by_stripe = _grouped(
            shards.applyInArrow(partition_events, "stripe BIGINT, events BINARY"),
            "stripe",
        )
        stripes = events_by_stripe.applyInArrow(
            _build_stripe, "stripe BIGINT, slots BINARY"
        )
        return cls(orders, materialize(stripes), stripe_count)

    def apply(
        self,
        windows: DataFrame,
        func: Callable[[pa.Table, BitPredictors], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard of checkpointed, distinct ``windows`` and its predictors."""
        shards = _assign_shards(windows, windows.count())
        return self._on_shares(
            shards, lambda shard: shard["window"].to_numpy(), func, schema
        )

    def totals(
        self,
        window_lists: DataFrame,
        cost_fn: Callable[[BitPredictors, np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Return the ``total`` of ``cost_fn`` for each ``row`` with non-empty ``windows``.

        ``window_lists`` must be checkpointed. Adjacent rows form a batch (the ``lot`` column),
        which deduplicates its windows and sends one request per shard. A shard computes each
        window's cost once and reuses it across batches.
        """
        window_lists = window_lists.filter("size(windows) > 0").selectExpr(
            "*", f"row div {_ROWS_PER_LOT} AS lot"
        )
        shard_count = _num_shards(
            window_lists.selectExpr("nvl(sum(size(windows)), 0)").first()[0]
        )

        def build_cost_requests(lot: pa.Table) -> pa.Table:
            batch_id = lot["lot"][0].as_py()
            unique_windows = _sorted_unique(_flatten_windows(lot))
            return pa.Table.from_pylist(
                [
                    {"share": shard_id, "lot": batch_id, "windows": payload}
                    for shard_id, payload in _partition_by_stripe(
                        unique_windows, splitmix64(unique_windows), shard_count
                    )
                ]
            )

        def get_requested_windows(shard: pa.Table) -> np.ndarray:
            return _sorted_unique(_deserialize_array(shard["windows"], np.int64))

        def compute_costs(shard: pa.Table, predictors: BitPredictors) -> pa.Table:
            unique_windows = get_requested_windows(shard)
            costs = cost_fn(predictors, unique_windows).astype(float)
            requests = (
                np.frombuffer(payload, np.int64)
                for payload in shard["windows"].to_pylist()
            )
            serialized_costs = [
                costs[np.searchsorted(unique_windows, windows)].tobytes()
                for windows in requests
            ]
            return shard.drop_columns("share").append_column(
                "costs", pa.array(serialized_costs)
            )

        batches = _grouped(window_lists, "lot")
        requests_df = materialize(
            batches.applyInArrow(
                build_cost_requests, "share BIGINT, lot BIGINT, windows BINARY"
            )
        )
        schema = "lot BIGINT, windows BINARY, costs BINARY"
        responses = _grouped(
            self._on_shares(requests_df, get_requested_windows, compute_costs, schema),
            "lot",
        )
        return batches.cogroup(responses).applyInArrow(
            _sum_per_row, "row BIGINT, total DOUBLE"
        )

    def _on_shares(
        self,
        rows: DataFrame,
        get_windows: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, BitPredictors], pa.Table],
        schema: str,
    ) -> DataFrame:
        orders = self.orders
        stripe_count = self.stripe_count

        def build_slot_requests(shard: pa.Table) -> pa.Table:
            shard_id = shard["share"][0].as_py()
            shard_windows = get_windows(shard)
            keys = np.concatenate(
                [
                    _sorted_unique(context_mixing.compute_slot_keys(shard_windows, k))
                    for k in orders
                ]
            )
            return pa.Table.from_pylist(
                [
                    {"stripe": stripe, "share": shard_id, "keys": payload}
                    for stripe, payload in _partition_by_stripe(
                        keys, keys, stripe_count
                    )
                ]
            )

        def process_shard(shard: pa.Table, answers: pa.Table) -> pa.Table:
            return func(
                shard,
                BitPredictors.of(
                    orders, _deserialize_array(answers["slots"], SLOT_DTYPE)
                ),
            )

        shards = _grouped(rows, "share")
        requests_df = shards.applyInArrow(
            build_slot_requests, "stripe BIGINT, share BIGINT, keys BINARY"
        )
        cogrouped = _grouped(requests_df, "stripe").cogroup(
            _grouped(self.stripes, "stripe")
        )
        responses_df = cogrouped.applyInArrow(
            partial(_look_up_slots, orders), "share BIGINT, slots BINARY"
        )
        return shards.cogroup(_grouped(responses_df, "share")).applyInArrow(
            process_shard, schema
        )


def _num_shards(windows: int) -> int:
    return max(1, math.ceil(windows / _WINDOWS_PER_SHARE))


def _assign_shards(windows: DataFrame, window_count: int) -> DataFrame:
    return windows.selectExpr(
        "*", f"pmod(xxhash64(window), {_num_shards(window_count)}) AS share"
    )


def _flatten_windows(lot: pa.Table) -> np.ndarray:
    return pc.list_flatten(lot["windows"]).to_numpy()


def _sum_per_row(lot: pa.Table, answers: pa.Table) -> pa.Table:
    indices = pc.index_in(
        _flatten_windows(lot),
        pa.array(_deserialize_array(answers["windows"], np.int64)),
    )
    costs = _deserialize_array(answers["costs"], float)[indices.to_numpy()]
    lengths = pc.list_value_length(lot["windows"]).to_numpy()
    totals = np.add.reduceat(costs, np.cumsum(lengths) - lengths)
    return pa.table({"row": lot["row"], "total": totals})


def _grouped(rows: DataFrame, key: str) -> GroupedData:
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), key).groupBy(key)


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    return np.sort(pa.array(keys.ravel()).unique().to_numpy())


def _partition_by_stripe(
    values: np.ndarray, keys: np.ndarray, count: int
) -> Iterator[tuple[int, bytes]]:
    stripes = keys % count
    order = np.argsort(stripes, kind="stable")
    stripe_ids, starts = np.unique(stripes[order], return_index=True)
    return zip(
        stripe_ids.tolist(),
        (part.tobytes() for part in np.split(values[order], starts[1:])),
    )


def _deserialize_array(parcels: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parcels.to_pylist()), dtype)


def _build_stripe(parcels: pa.Table) -> pa.Table:
    slots = context_mixing.aggregate_slots(
        _deserialize_array(parcels["events"], EVENT_DTYPE)
    )
    return pa.table({"stripe": parcels["stripe"][:1], "slots": [slots.tobytes()]})


def _look_up_slots(
    orders: Sequence[int], asked: pa.Table, stripe: pa.Table
) -> pa.Table:
    predictors = BitPredictors.of(
        orders, _deserialize_array(stripe["slots"], SLOT_DTYPE)
    )
    matched_slots = (
        predictors.slots(np.frombuffer(keys, np.int64))
        for keys in asked["keys"].to_pylist()
    )
    payloads = pa.array([slots.tobytes() for slots in matched_slots], pa.binary())
    return pa.table({"share": asked["share"], "slots": payloads})
