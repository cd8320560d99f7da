"""Distributed row numbering that avoids shuffling a table or a large group into a single task.

The table is range partitioned into *slices* of similar size. A row number is the position within
the slice plus the row counts of the preceding slices, which requires only one count per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from platewear.functions.sql import to_agg_columns, array, quote
from platewear.workspace import materialize, release_shuffles

SLICE_COLUMN = "_slice"
SEQUENCE_COLUMN = "_sequence"

_SLICE_EXTENT = {"_size": "count(*)", "_last": f"max({SEQUENCE_COLUMN})"}


def sort_into_slices(
    df: DataFrame, order_by: Sequence[str], release: bool = False
) -> DataFrame:
    """Sort by ``order_by``, nulls last, and add ``SLICE_COLUMN`` and ``SEQUENCE_COLUMN``.

    Both increase with the sort order; ``SEQUENCE_COLUMN`` is unique, and consecutive within a
    slice. Ties are distributed by source partition ID, so even a run of duplicates is split across
    slices. Range bounds are resampled on each evaluation, so the result is checkpointed. If
    ``release`` is set, the upstream shuffle files are deleted immediately.
    """
    sort_keys = [asc_nulls_last(quote(name)) for name in order_by]
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            f"monotonically_increasing_id() AS {SEQUENCE_COLUMN}",
        )
    )
    materialized_df = materialize(sorted_df)
    if release:
        release_shuffles(sorted_df)
    return materialized_df


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add 1-based row numbers by ``order_by``. Return the sorted DataFrame and its row count."""
    sliced_df = sort_into_slices(df, order_by)
    offsets, row_count = {}, 0
    for slice_id, size, last_sequence in sorted(
        sliced_df.groupBy(SLICE_COLUMN).agg(*to_agg_columns(_SLICE_EXTENT)).collect()
    ):
        row_count += size
        offsets[slice_id] = row_count - last_sequence
    offsets_expr = array(
        f"{offsets.get(slice_id, 0)}L"
        for slice_id in range(max(offsets, default=0) + 1)
    )
    row_number_expr = (
        f"{SEQUENCE_COLUMN} + {offsets_expr}[{SLICE_COLUMN}] AS {quote(output_col)}"
    )
    return sliced_df.selectExpr(row_number_expr, *map(quote, df.columns)), row_count


def add_group_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    size_col: str,
) -> DataFrame:
    """Add 1-based row numbers by ``order_by`` within each group, along with the group size.

    Group keys must not be null. If ``group_cols`` is empty, the whole table is one group.
    """
    if not group_cols:
        numbered_df, row_count = add_row_numbers(df, order_by, output_col)
        return numbered_df.selectExpr("*", f"{row_count}L AS {quote(size_col)}")
    sliced_df = sort_into_slices(df, [*group_cols, *order_by])
    window = f"PARTITION BY {', '.join(map(quote, group_cols))}"
    offsets_df = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(*to_agg_columns(_SLICE_EXTENT))
        .selectExpr(
            *map(quote, group_cols),
            SLICE_COLUMN,
            f"sum(_size) OVER ({window} ORDER BY {SLICE_COLUMN}) - _last AS _shift",
            f"sum(_size) OVER ({window}) AS {quote(size_col)}",
        )
    )
    return sliced_df.join(offsets_df, [*group_cols, SLICE_COLUMN]).selectExpr(
        f"{SEQUENCE_COLUMN} + _shift AS {quote(output_col)}",
        *map(quote, df.columns),
        quote(size_col),
    )


def take_top_n(
    df: DataFrame, order_by: Sequence[str], n: int, output_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with 1-based row numbers.

    The ``order_by`` expressions must not evaluate to null.
    """
    sort_keys = [f"{expr} AS _key{i}" for i, expr in enumerate(order_by)]
    entry = f"struct({', '.join(sort_keys)}, struct(*) AS record)"
    return (
        df.selectExpr(f"{entry} AS entry")
        .orderBy("entry")
        .limit(n)
        .selectExpr("array_sort(collect_list(entry)) AS entries")
        .selectExpr("posexplode(entries) AS (offset, entry)")
        .selectExpr(f"offset + 1 AS {quote(output_col)}", "entry.record.*")
    )
