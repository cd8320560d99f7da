"""Single-pass, fixed-memory approximate profiling for tables too large to profile exactly.

Each task builds small mergeable sketches, so neither skewed groups nor high-cardinality columns
increase the shuffle size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from platewear.functions.sql import to_agg_columns, array, double, quote
from platewear.operators.distribution import QUARTILES
from platewear.operators.frames import (
    unpivot_columns,
    column_name,
    numeric_columns,
    attach_column_names,
    text_columns,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
_QUARTILE_EXPRESSIONS = [
    f"estimates[{index}] AS {name}" for index, name in enumerate(QUARTILES)
]


def _quartile_sketch(value_expr: str, rank_error: float) -> str:
    probabilities = array(map(double, QUARTILES.values()))
    return (
        f"percentile_approx({value_expr}, {probabilities}, {math.ceil(2 / rank_error)})"
    )


def column_quartiles(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each numeric column's quartiles to within a relative rank error of ``rank_error``."""
    columns = numeric_columns(df)
    agg_exprs = {
        "values": "count(value)",
        "estimates": _quartile_sketch("value", rank_error),
    }
    stats_df = (
        unpivot_columns(df, columns, "DOUBLE")
        .groupBy("column_no")
        .agg(*to_agg_columns(agg_exprs))
    )
    return attach_column_names(stats_df, columns).selectExpr(
        "column_name", "coalesce(values, 0) AS value_count", *_QUARTILE_EXPRESSIONS
    )


def approx_group_quartiles(
    df: DataFrame, group_column: str, value_column: str, rank_error: float = 0.01
) -> DataFrame:
    """Compute the exact count, min and max, and approximate quartiles, for each group.

    Rows with a null group or value are ignored.
    """
    agg_exprs = {
        "value_count": "count(*)",
        f"{value_column}_min": f"min({quote(value_column)})",
        f"{value_column}_max": f"max({quote(value_column)})",
        "estimates": _quartile_sketch(quote(value_column), rank_error),
    }
    return (
        df.filter(
            f"{quote(group_column)} IS NOT NULL AND {quote(value_column)} IS NOT NULL"
        )
        .groupBy(quote(group_column))
        .agg(*to_agg_columns(agg_exprs))
        .selectExpr("*", *_QUARTILE_EXPRESSIONS)
        .drop("estimates")
    )


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Compute exact non-null and null counts and an approximate distinct count per text column."""
    columns = text_columns(df)
    agg_exprs = {
        "value_count": "count(value)",
        "null_count": "count(*) - count(value)",
        "level_estimate": f"hll_sketch_estimate(hll_sketch_agg(value, {_DISTINCT_SKETCH_BITS}))",
    }
    stats_df = (
        unpivot_columns(df, columns, "STRING")
        .groupBy("column_no")
        .agg(*to_agg_columns(agg_exprs))
    )
    return attach_column_names(stats_df, columns).drop("column_no").fillna(0)


def approx_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find the frequent values of each text column.

    Returns every value whose relative frequency is at least ``min_support``, and none below half
    of it. The sketch tracks enough values to keep its counting error below ``min_support / 20``.
    """
    columns = text_columns(df)
    num_candidates = math.ceil(2 / min_support)
    agg_exprs = {
        "row_count": "count(*)",
        "levels": f"approx_top_k(value, {num_candidates}, {50 * num_candidates})"
        " FILTER (WHERE value IS NOT NULL)",
    }
    return (
        unpivot_columns(df, columns, "STRING")
        .groupBy("column_no")
        .agg(*to_agg_columns(agg_exprs))
        .selectExpr(
            f"{column_name(columns)} AS column_name",
            "inline(levels) AS (level_text, count_estimate)",
            "row_count",
        )
        .filter(f"count_estimate >= {double(0.75 * min_support)} * row_count")
    )
