"""Exact statistics for a numeric distribution: moments, quartiles, histogram, box and Q-Q plots.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module counts
the values first and range partitions the sorted counts, so it scales to groups of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row

from platewear.functions.normal import normal_quantile
from platewear.functions.sql import to_agg_columns, double, to_select_exprs, quote
from platewear.operators.frames import (
    unpivot_columns,
    attach_column_names,
    create_small_df,
)
from platewear.operators.ordering import (
    SEQUENCE_COLUMN,
    SLICE_COLUMN,
    add_row_numbers,
    sort_into_slices,
)

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
HISTOGRAM_BINS = 30

# Box plot fences lie this many IQRs beyond the quartiles. The tolerance absorbs rounding errors.
FENCE_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

_STATS_EXPRESSIONS = {
    "value_count": "n",
    "null_count": "nulls",
    "mean": "IF(low = high, low, mean)",
    "variance": "CASE WHEN n < 2 THEN NULL WHEN low = high THEN 0D ELSE m2 * n / (n - 1) END",
    "min": "low",
    "max": "high",
    "mode": "mode",
    "skewness": """CASE WHEN n < 3 THEN NULL WHEN low = high THEN 0D
        ELSE try_divide(m3, pow(m2, 1.5D)) * sqrt(n * (n - 1D)) / (n - 2) END""",
    "kurtosis": """CASE WHEN n < 4 THEN NULL WHEN low = high THEN 0D
        ELSE ((n + 1) * (try_divide(m4, m2 * m2) - 3) + 6) * (n - 1) / ((n - 2D) * (n - 3)) END""",
}


def value_counts(rows: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Count each value per group and sort the counts into slices. Group keys must not be null."""
    df = rows.selectExpr(quote(group_col), f"double({quote(value_col)}) AS value")
    return sort_into_slices(
        df.groupBy(group_col, "value").count(), [group_col, "value"], release=True
    )


def _with_ranks(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Add the group's ``n`` and ``mean``, and ``first_rank`` (the number of smaller values)."""
    window = f"PARTITION BY {quote(group_col)}"
    slice_aggs = {
        "size": "sum(IF(value IS NULL, 0, count))",
        "mass": "sum(count * value)",
    }
    slices_df = (
        counts_df.groupBy(group_col, SLICE_COLUMN)
        .agg(*to_agg_columns(slice_aggs))
        .selectExpr(
            quote(group_col),
            SLICE_COLUMN,
            f"sum(size) OVER ({window} ORDER BY {SLICE_COLUMN}) - size AS before",
            f"sum(size) OVER ({window}) AS n",
            f"try_divide(sum(mass) OVER ({window}), sum(size) OVER ({window})) AS mean",
        )
    )
    first_rank = f"before + sum(count) OVER ({window}, {SLICE_COLUMN} ORDER BY {SEQUENCE_COLUMN}) - count"
    return counts_df.join(slices_df, [group_col, SLICE_COLUMN]).selectExpr(
        "*", f"{first_rank} AS first_rank"
    )


def cut_points(counts_df: DataFrame, group_col: str, num_bins: int) -> DataFrame:
    """Return up to ``num_bins`` inclusive upper bounds of equal-frequency bins per group.

    The minimum is always a cut point and the maximum never is, so any non-constant group is split.
    """
    crosses_boundary = (
        f"first_rank * {num_bins} div n < (first_rank + count) * {num_bins} div n"
    )
    return (
        _with_ranks(counts_df, group_col)
        .filter(f"first_rank + count < n AND (first_rank = 0 OR {crosses_boundary})")
        .select(quote(group_col), "value")
    )


def describe(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Compute exact summary statistics for each group of :func:`value_counts`.

    Returns ``value_count``, ``null_count``, ``mean``, sample ``variance``, ``min``, ``max``,
    ``mode`` (the smallest on ties), bias-corrected ``skewness`` and excess ``kurtosis``, linearly
    interpolated quartiles, and the box plot's ``fence_low`` and ``fence_high``.
    """
    aggs = {
        "n": "max(n)",
        "nulls": "sum(IF(value IS NULL, count, 0))",
        "mean": "max(mean)",
        "low": "min(value)",
        "high": "max(value)",
        "mode": "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL)",
        **{
            f"m{k}": f"try_divide(sum(count * pow(value - mean, {k})), max(n))"
            for k in (2, 3, 4)
        },
        **{name: _quantile_sql(probability) for name, probability in QUARTILES.items()},
    }
    fence_offset = f"{FENCE_IQR_MULTIPLIER}D * (q75 - q25)"
    return (
        _with_ranks(counts_df, group_col)
        .groupBy(group_col)
        .agg(*to_agg_columns(aggs))
        .selectExpr(
            quote(group_col),
            *to_select_exprs(_STATS_EXPRESSIONS),
            *QUARTILES,
            f"q25 - {fence_offset} AS fence_low",
            f"q75 + {fence_offset} AS fence_high",
        )
    )


def _quantile_sql(probability: float) -> str:
    position = f"{probability}D * (n - 1)"
    lower = f"max(IF(first_rank <= floor({position}), value, NULL))"
    upper = f"max(IF(first_rank <= ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def describe_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run :func:`describe` on all ``columns`` in a single pass, keyed by ``column_name``."""
    return _describe_column_counts(_column_value_counts(rows, columns), columns)


def _column_value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return value_counts(unpivot_columns(rows, columns, "DOUBLE"), "column_no", "value")


def _describe_column_counts(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stats_df = attach_column_names(describe(counts_df, "column_no"), columns)
    return stats_df.fillna(0, ["value_count", "null_count"])


def outlier_side(value: str, fence_low: str, fence_high: str) -> str:
    """Return SQL giving ``'low'`` or ``'high'`` for a value outside the fences, otherwise null."""
    return f"""CASE WHEN {value} < {fence_low} - {double(FENCE_TOLERANCE)} THEN 'low'
        WHEN {value} > {fence_high} + {double(FENCE_TOLERANCE)} THEN 'high' END"""


class Distribution:
    """The distribution of one column. All statistics share a single scan of the input."""

    def __init__(self, rows: DataFrame, column: str):
        self._spark = rows.sparkSession
        self._column = column
        self._counts = _column_value_counts(rows, [column])

    @cached_property
    def figures(self) -> Row:
        """The column's summary statistics, as computed by :func:`describe`."""
        return _describe_column_counts(self._counts, [self._column]).first()

    def summary(self) -> DataFrame:
        """Return one row with counts, mean, dispersion, quartiles, mode, skewness and kurtosis."""
        stats, name = self.figures, self._column
        has_values = stats.value_count > 0
        values = {
            f"{name}_mean": stats.mean,
            f"{name}_std": None if stats.variance is None else stats.variance**0.5,
            f"{name}_variance": stats.variance,
            f"{name}_min": stats.min,
            f"{name}_max": stats.max,
            f"{name}_range": stats.max - stats.min if has_values else None,
            **{quartile: stats[quartile] for quartile in QUARTILES},
            f"{name}_mode": stats.mode,
            f"{name}_skewness": stats.skewness,
            f"{name}_kurtosis": stats.kurtosis,
        }
        record = (
            stats.value_count + stats.null_count,
            stats.null_count,
            *values.values(),
        )
        stats_ddl = ", ".join(f"{quote(column)} DOUBLE" for column in values)
        return create_small_df(
            self._spark, [record], f"row_count BIGINT, null_count BIGINT, {stats_ddl}"
        )

    def histogram(self, bins: int = HISTOGRAM_BINS) -> DataFrame:
        """Count values in equal-width bins.

        The last bin includes its upper edge. A constant column uses a total range of one unit.
        """
        low, high = self._counts.selectExpr("min(value)", "max(value)").first()
        bins_df = self._spark.range(1, 1 if low is None else bins + 1, numPartitions=1)
        if low is not None and low == high:
            low, high = low - 0.5, high + 0.5
        start = double(low)
        span = f"({double(high)} - {double(low)})"
        bin_expr = (
            f"least(1 + floor(try_divide({bins} * (value - {start}), {span})), {bins})"
        )
        bin_counts_df = (
            self._counts.filter("value IS NOT NULL")
            .selectExpr(f"{bin_expr} AS id", "count")
            .groupBy("id")
            .agg(*to_agg_columns({"value_count": "sum(count)"}))
        )
        return bins_df.join(bin_counts_df, "id", "left").selectExpr(
            "int(id) AS bin",
            f"{start} + (id - 1) * {span} / {bins} AS bin_low",
            f"{start} + id * {span} / {bins} AS bin_high",
            "coalesce(value_count, 0) AS value_count",
        )

    def box(self) -> DataFrame:
        """Return one row of box plot statistics: quartiles, whiskers and outlier counts.

        Whiskers extend to the most extreme values inside the fences.
        """
        q25, q50, q75, low, high = (
            double(self.figures[name])
            for name in [*QUARTILES, "fence_low", "fence_high"]
        )
        box_exprs = {
            "q25": q25,
            "q50": q50,
            "q75": q75,
            "whisker_low": f"least(min(value) FILTER (WHERE side IS NULL), {q25})",
            "whisker_high": f"greatest(max(value) FILTER (WHERE side IS NULL), {q75})",
            "outliers_low": "coalesce(sum(count) FILTER (WHERE side = 'low'), 0)",
            "outliers_high": "coalesce(sum(count) FILTER (WHERE side = 'high'), 0)",
            "outlier_count": "coalesce(sum(count) FILTER (WHERE side IS NOT NULL), 0)",
        }
        flagged_df = self._counts.selectExpr(
            "*", f"{outlier_side('value', low, high)} AS side"
        )
        return flagged_df.selectExpr(*to_select_exprs(box_exprs))


def normal_quantiles(rows: DataFrame, column: str) -> DataFrame:
    """Return the sorted non-null values with ``row_no`` and the theoretical ``normal_quantile``.

    Plotting positions are the order statistic medians of Filliben (1975).
    """
    values_df = rows.select(quote(column)).filter(f"{quote(column)} IS NOT NULL")
    ranked_df, count = add_row_numbers(values_df, [column], "row_no")
    last_position = double(0.5 ** (1 / max(count, 1)))
    position = f"""CASE row_no WHEN {count} THEN {last_position} WHEN 1 THEN 1 - {last_position}
        ELSE (row_no - 0.3175D) / ({count} + 0.365D) END"""
    return ranked_df.selectExpr("*", f"{position} AS _position").selectExpr(
        "row_no", quote(column), f"{normal_quantile('_position')} AS normal_quantile"
    )


def fit_qq_line(quantiles_df: DataFrame, column: str) -> dict[str, float | None]:
    """Fit a least-squares line to the Q-Q points and return ``qq_slope`` and ``qq_intercept``."""
    regression_aggs = {
        "qq_slope": f"regr_slope({quote(column)}, normal_quantile)",
        "qq_intercept": f"regr_intercept({quote(column)}, normal_quantile)",
    }
    return quantiles_df.selectExpr(*to_select_exprs(regression_aggs)).first().asDict()
