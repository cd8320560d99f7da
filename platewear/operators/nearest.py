"""Exact k-nearest-neighbour search within groups, without an all-pairs comparison.

Each group's distinct points are sorted along a Z-order curve and split into tiles. Distances within
a tile give an upper bound on its search radius. Only tiles whose bounding boxes fall within that
radius are compared; they are found by a top-down search over progressively smaller tile ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewear.functions.sql import to_agg_columns, array
from platewear.operators.ordering import add_group_row_numbers
from platewear.operators.skew import find_hot_keys, salted_join
from platewear.workspace import materialize

# Distances are rounded to this many decimals for ranking. Ties are broken by the smaller key.
DISTANCE_DECIMALS = 9

_TILE_POINTS = 512
_RUN_BITS = 4
_Z_ORDER_BITS = 60


def find_nearest_within_groups(
    rows: DataFrame, dimensions: int, count: int
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each row within its group.

    ``rows`` must have a unique ``key``, a non-null ``group`` and a ``point``: an array of
    ``dimensions`` values, which should be roughly standardized to keep the tiles compact.

    Returns ``key``, ``place`` (1-based rank), ``other_key`` and the Euclidean ``distance``.
    """
    # Adding 0 normalizes -0.0 to 0.0, so that equal points serialize to the same JSON.
    rows = rows.selectExpr("key", "group", "transform(point, x -> x + 0D) AS point")
    rows = materialize(rows.selectExpr("*", "to_json(struct(group, point)) AS spot"))
    tiles_df = _tiles(rows, dimensions, count + 1)
    pairs_df = (
        _find_candidate_tile_pairs(tiles_df, dimensions)
        .join(
            tiles_df.selectExpr("group", "tile AS a", "spots", "points", "reaches"),
            ["group", "a"],
        )
        .join(
            tiles_df.selectExpr("group", "tile AS b", "points AS others", "keys"),
            ["group", "b"],
        )
    )
    ddl = "spot STRING, rounded DOUBLE, other_key BIGINT, distance DOUBLE"
    neighbours_expr = "sort_array(collect_list(struct(turn, other_key, distance)))"
    neighbours_df = (
        pairs_df.mapInArrow(partial(_top_k_in_tile_pairs, count + 1), ddl)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY spot ORDER BY rounded, other_key) AS turn",
        )
        .filter(f"turn <= {count + 1}")
        .groupBy("spot")
        .agg(*to_agg_columns({"found": neighbours_expr}))
    )
    neighbours_excluding_self = (
        f"slice(filter(found, hit -> hit.other_key != key), 1, {count})"
    )
    return (
        salted_join(
            rows, neighbours_df, "spot", find_hot_keys(rows, "spot"), spread_by="key"
        )
        .selectExpr("key", f"posexplode({neighbours_excluding_self}) AS (offset, hit)")
        .selectExpr("key", "offset + 1 AS place", "hit.other_key", "hit.distance")
    )


def _tiles(rows: DataFrame, dimensions: int, wanted: int) -> DataFrame:
    """Group the distinct points into tiles.

    Each point keeps its ``wanted`` smallest keys and the search radius that covers that many keys
    within its tile.
    """
    distinct_points_df = (
        rows.selectExpr(
            "*", "row_number() OVER (PARTITION BY spot ORDER BY key) AS turn"
        )
        .filter(f"turn <= {wanted}")
        .groupBy("spot", "group", "point")
        .agg(*to_agg_columns({"keys": "collect_list(key)"}))
        .selectExpr("*", f"{_z_order_sql(dimensions)} AS curve")
    )
    tile_aggs = {
        "members": "collect_list(struct(spot, point, keys))",
        "low": array(f"min(point[{axis}])" for axis in range(dimensions)),
        "high": array(f"max(point[{axis}])" for axis in range(dimensions)),
    }
    tile_count = f"ceil(size / {max(_TILE_POINTS, 2 * wanted)})"
    tiles_df = (
        add_group_row_numbers(
            distinct_points_df, ["group"], ["curve", "point"], "place", "size"
        )
        .selectExpr("*", f"(place - 1) * {tile_count} DIV size AS tile")
        .groupBy("group", "tile")
        .agg(*to_agg_columns(tile_aggs))
        .selectExpr(
            "*", "members.spot AS spots", "members.point AS points", "members.keys"
        )
        .drop("members")
    )
    schema = tiles_df.selectExpr("*", "CAST(NULL AS ARRAY<DOUBLE>) AS reaches").schema
    return materialize(tiles_df.mapInArrow(partial(_with_search_radii, wanted), schema))


def _z_order_sql(dimensions: int) -> str:
    bits = min(_Z_ORDER_BITS // dimensions, 30)
    cell = (
        f"bigint((atan(point[step % {dimensions}]) / pi() + 0.5D) * {(1 << bits) - 1})"
    )
    bit = f"getbit({cell}, {bits - 1} - int(step DIV {dimensions}))"
    return f"aggregate(sequence(0, {bits * dimensions - 1}), 0L, (code, step) -> 2 * code + {bit})"


def _find_candidate_tile_pairs(tiles_df: DataFrame, dimensions: int) -> DataFrame:
    """Return the tile pairs where ``b`` may contain a nearest neighbour of a point in ``a``."""
    axes = range(dimensions)
    last_tile = tiles_df.selectExpr("nvl(max(tile), 0)").first()[0]
    bbox = f"""struct({array(f"min(low[{axis}])" for axis in axes)} AS low,
        {array(f"max(high[{axis}])" for axis in axes)} AS high, max(array_max(reaches)) AS reach)"""
    gaps = (
        f"greatest(x.low[{i}] - y.high[{i}], y.low[{i}] - x.high[{i}], 0)" for i in axes
    )
    within_radius = f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)}) <= x.reach"
    pairs_df = tiles_df.selectExpr("group", "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, last_tile.bit_length(), _RUN_BITS)):
        ranges_df = tiles_df.selectExpr("*", f"tile >> {shift} AS run").groupBy(
            "group", "run"
        )
        ranges_df = ranges_df.agg(*to_agg_columns({"box": bbox})).selectExpr(
            "*", f"run >> {_RUN_BITS}"
        )
        pairs_df = (
            pairs_df.join(ranges_df.toDF("group", "run_a", "x", "a"), ["group", "a"])
            .join(ranges_df.toDF("group", "run_b", "y", "b"), ["group", "b"])
            .filter(within_radius)
            .selectExpr("group", "run_a AS a", "run_b AS b")
        )
    return pairs_df


def _pairwise_distances(
    points: list, candidates: list, keys: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point-by-key distance matrix and the keys, both in ascending key order."""
    flat_keys = np.concatenate(keys)
    key_coords = np.repeat(candidates, list(map(len, keys)), axis=0)[
        np.argsort(flat_keys)
    ]
    return np.linalg.norm(np.array(points)[:, None] - key_coords, axis=2), np.sort(
        flat_keys
    )


def _iter_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, dict]]:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            yield row, row.to_pylist()[0]


def _with_search_radii(
    wanted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, tile in _iter_rows(batches):
        distances, _ = _pairwise_distances(tile["points"], tile["points"], tile["keys"])
        radii = (
            np.sort(distances, axis=1)[:, :wanted].max(axis=1)
            + 2 * 10.0**-DISTANCE_DECIMALS
        )
        yield row.append_column("reaches", pa.array([radii]))


def _top_k_in_tile_pairs(
    wanted: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, pair in _iter_rows(batches):
        distances, keys = _pairwise_distances(
            pair["points"], pair["others"], pair["keys"]
        )
        top_k = np.argsort(distances.round(DISTANCE_DECIMALS), axis=1, stable=True)[
            :, :wanted
        ]
        distances = np.take_along_axis(distances, top_k, axis=1)
        within_radius = distances <= np.array(pair["reaches"])[:, None]
        yield pa.record_batch(
            {
                "spot": pa.array(pair["spots"]).take(within_radius.nonzero()[0]),
                "rounded": distances[within_radius].round(DISTANCE_DECIMALS),
                "other_key": keys[top_k[within_radius]],
                "distance": distances[within_radius],
            }
        )
