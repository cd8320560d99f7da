"""Table-level profiling: shape, null counts, column statistics and scatter plot data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewear.functions.sql import to_agg_columns, array, to_select_exprs, quote, text
from platewear.operators.distribution import QUARTILES, describe_columns
from platewear.operators.frames import column_name, numeric_columns, text_columns
from platewear.operators.ordering import take_top_n


def count_columns_by_type(df: DataFrame) -> dict[str, int]:
    """Return the total, numeric and text column counts. Booleans count only toward the total."""
    return {
        "column_count": len(df.columns),
        "numeric_columns": len(numeric_columns(df)),
        "text_columns": len(text_columns(df)),
    }


def summarize_table(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the :func:`count_columns_by_type` results."""
    counts = {name: str(count) for name, count in count_columns_by_type(df).items()}
    return df.selectExpr("count(*) AS row_count", *to_select_exprs(counts))


def column_reduction_percent(
    before_df: DataFrame, after_df: DataFrame, label: str
) -> float | None:
    """Return the percentage of columns removed by feature selection, excluding the label."""
    features_before, features_after = (
        len(set(df.columns) - {label}) for df in (before_df, after_df)
    )
    return 100 * (1 - features_after / features_before) if features_before else None


def top_null_columns(df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the numeric columns with the most nulls, breaking ties by column order."""
    columns = numeric_columns(df)
    null_counts_expr = array(f"count(*) - count({quote(name)})" for name in columns)
    null_counts_df = df.selectExpr(
        "count(*) AS row_count", f"CAST({null_counts_expr} AS ARRAY<BIGINT>) AS nulls"
    ).selectExpr("row_count", "posexplode(nulls) AS (column_no, null_count)")
    return take_top_n(null_counts_df, ["-null_count", "column_no"], limit).selectExpr(
        "place",
        f"{column_name(columns)} AS column_name",
        "null_count",
        "try_divide(100D * null_count, row_count) AS missing_pct",
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max and exact quartiles per numeric column."""
    return describe_columns(df, numeric_columns(df)).selectExpr(
        "column_name",
        "value_count",
        "null_count",
        "mean AS mean_value",
        "sqrt(variance) AS std_value",
        "min AS min_value",
        "max AS max_value",
        *QUARTILES,
    )


def choose_scatter_column(df: DataFrame, label: str) -> str | None:
    """Return the first numeric column other than the label, for use as the scatter plot x-axis."""
    return next((name for name in numeric_columns(df) if name != label), None)


def scatter_points(df: DataFrame, x_column: str, label: str) -> DataFrame:
    """Return each distinct non-null (x, label) point with its row count."""
    return (
        df.selectExpr(f"{quote(x_column)} AS x_value", quote(label))
        .filter(f"x_value IS NOT NULL AND {quote(label)} IS NOT NULL")
        .groupBy("x_value", quote(label))
        .agg(*to_agg_columns({"point_count": "count(*)"}))
        .selectExpr(f"{text(x_column)} AS x_column", "*")
    )
