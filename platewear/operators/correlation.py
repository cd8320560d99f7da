"""Pearson correlations between columns with missing values.

Nulls are handled by pairwise deletion: each pair of columns uses the rows where both are non-null.
MLlib's ``Correlation`` requires complete rows, and SQL's ``corr`` fails on a constant column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewear.functions.sql import to_agg_columns, double, quote
from platewear.operators.frames import (
    unpivot_columns,
    column_name,
    numeric_columns,
    create_small_df,
)
from platewear.operators.ordering import take_top_n

# Columns with a sample variance at or below this threshold are treated as constant.
MIN_VARIANCE = 1e-10

_BOTH_NOT_NULL = "FILTER (WHERE x IS NOT NULL AND y IS NOT NULL)"
_PEARSON_AGGREGATES = {
    "r": f"""CASE WHEN min(x) {_BOTH_NOT_NULL} < max(x) {_BOTH_NOT_NULL} AND min(y) {_BOTH_NOT_NULL} < max(y) {_BOTH_NOT_NULL}
        THEN try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x))) END""",
    "pair_count": "regr_count(y, x)",
}

# Statistics per column pair: row count, means, centred sums of products, minima and maxima.
_MOMENTS = ("n", "x", "y", "xx", "yy", "xy", "low_x", "low_y", "high_x", "high_y")


def top_correlations(df: DataFrame, label_col: str, top_n: int = 15) -> DataFrame:
    """Return the non-constant numeric columns most correlated with ``label_col``.

    The label column itself is included.
    """
    columns = numeric_columns(df)
    correlations_df = (
        unpivot_columns(df, columns, "DOUBLE", f"double({quote(label_col)}) AS y")
        .withColumnRenamed("value", "x")
        .groupBy("column_no")
        .agg(
            *to_agg_columns(
                {
                    **_PEARSON_AGGREGATES,
                    "variance": "IF(min(x) < max(x), var_samp(x), 0)",
                }
            )
        )
        .filter(f"variance > {double(MIN_VARIANCE)}")
    )
    order_by = ["coalesce(-round(abs(r), 9), 1)", "column_no"]
    return take_top_n(correlations_df, order_by, top_n).selectExpr(
        f"{column_name(columns)} AS column_name", "place", "r", "pair_count"
    )


def correlation_triangle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the lower triangle of the correlation matrix, including the diagonal.

    The result is empty if fewer than two columns are given.
    """
    if len(columns) < 2:
        ddl = "column_a STRING, column_b STRING, r DOUBLE, pair_count BIGINT"
        return create_small_df(df.sparkSession, [], ddl)
    values_df = df.selectExpr(
        *(f"double({quote(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    ddl = ", ".join(["a BIGINT, b BIGINT", *(f"{name} DOUBLE" for name in _MOMENTS)])

    def mean_deviation_sql(mean_col: str) -> str:
        over = "OVER (PARTITION BY a, b)"
        return f"{mean_col} - try_divide(sum(n * {mean_col}) {over}, sum(n) {over}) AS d{mean_col}"

    pooled_aggs = {
        "r": """CASE WHEN min(low_x) < max(high_x) AND min(low_y) < max(high_y) THEN try_divide(
            sum(xy + n * dx * dy), sqrt(sum(xx + n * dx * dx)) * sqrt(sum(yy + n * dy * dy))
        ) END""",
        "pair_count": "sum(bigint(n))",
    }
    return (
        values_df.mapInArrow(partial(_partition_moments, len(columns)), ddl)
        .selectExpr("*", mean_deviation_sql("x"), mean_deviation_sql("y"))
        .groupBy("a", "b")
        .agg(*to_agg_columns(pooled_aggs))
        .selectExpr(
            f"{column_name(columns, 'a')} AS column_a",
            f"{column_name(columns, 'b')} AS column_b",
            "IF(a = b AND r IS NOT NULL, 1D, r) AS r",
            "pair_count",
        )
    )


def top_correlation_triangle(
    df: DataFrame, label_col: str, top_n: int = 15
) -> DataFrame:
    """Return pairwise correlations of the :func:`top_correlations` columns. Scans ``df`` twice."""
    top_columns = (
        top_correlations(df, label_col, top_n).select("place", "column_name").collect()
    )
    return correlation_triangle(df, [name for _, name in sorted(top_columns)])


def _partition_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition of any size into one row of ``_MOMENTS`` per column pair."""
    a, b = np.tril_indices(width)

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        not_null = np.array([column.is_valid() for column in batch.columns])
        values = np.array([column.fill_null(0) for column in batch.columns])
        pairs = (
            values[[*pair]].compress(not_null[[*pair]].all(axis=0), 1)
            for pair in zip(a, b)
        )
        return np.column_stack(list(map(_moments, pairs)))

    empty_moments = np.column_stack([_moments(np.zeros((2, 0)))] * len(a))
    totals = reduce(_merge_moments, map(compute_batch_moments, batches), empty_moments)
    yield pa.record_batch({"a": a, "b": b, **dict(zip(_MOMENTS, totals))})


def _moments(pair: np.ndarray) -> np.ndarray:
    means = pair.sum(axis=1) / max(pair.shape[1], 1)
    x, y = pair - means[:, None]
    extrema = [*pair.min(axis=1, initial=np.inf), *pair.max(axis=1, initial=-np.inf)]
    return np.array([len(x), *means, x @ x, y @ y, x @ y, *extrema])


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sets of moments for all column pairs (Chan, Golub and LeVeque, 1979)."""
    counts, means, products, mins, maxes = np.split(
        np.stack([first, second]), [1, 3, 6, 8], axis=1
    )
    (dx, dy), weight = means[1] - means[0], counts[1] / np.maximum(sum(counts), 1)
    correction = np.array([dx * dx, dy * dy, dx * dy]) * counts[0] * weight
    pooled = [sum(counts), means[0] + weight * [dx, dy], sum(products) + correction]
    return np.vstack([*pooled, mins.min(axis=0), maxes.max(axis=0)])
