"""Jobs that profile the processed table, computing exact or approximate statistics for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewear.features import columns
from platewear.features.columns import LABEL
from platewear.features.tables import full_table, build_point_in_time_table
from platewear.functions.sql import double, to_select_exprs
from platewear.operators import correlation, profiling, sketches
from platewear.operators.distribution import Distribution, fit_qq_line, normal_quantiles
from platewear.sources.tables import RawTables
from platewear.workspace import materialize

NUMERIC_COLUMNS = tuple(
    name
    for name in columns.FULL_TABLE_COLUMNS
    if name not in (*columns.STRING_COLUMNS, "repair")
)


def _build_processed_table(
    spark: SparkSession, data_dir: str, *column_names: str
) -> DataFrame:
    return full_table(RawTables.read(spark, data_dir), column_names)


def _load_labelled_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    df = build_point_in_time_table(
        RawTables.read(spark, data_dir), [LABEL, *columns.STRING_COLUMNS]
    )
    return df.filter(f"{LABEL} IS NOT NULL")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the processed table's row count and column counts by type."""
    return profiling.summarize_table(
        _build_processed_table(spark, data_dir, *columns.FULL_TABLE_COLUMNS)
    )


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize thickness: counts, mean, dispersion, quartiles, mode, skewness and kurtosis."""
    return Distribution(_build_processed_table(spark, data_dir, LABEL), LABEL).summary()


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a thickness histogram with 30 equal-width bins."""
    return Distribution(
        _build_processed_table(spark, data_dir, LABEL), LABEL
    ).histogram()


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for thickness: quartiles, whiskers and outlier counts."""
    return Distribution(_build_processed_table(spark, data_dir, LABEL), LABEL).box()


def normal_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points and fitted line for a normal Q-Q plot of thickness."""
    points_df = normal_quantiles(
        materialize(_build_processed_table(spark, data_dir, LABEL)), LABEL
    )
    line_exprs = {
        name: double(value) for name, value in fit_qq_line(points_df, LABEL).items()
    }
    return points_df.selectExpr("*", *to_select_exprs(line_exprs))


def most_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten numeric columns with the highest null rate."""
    return profiling.top_null_columns(
        _build_processed_table(spark, data_dir, *NUMERIC_COLUMNS)
    )


def numeric_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profiling.profile_numeric_columns(
        _build_processed_table(spark, data_dir, *NUMERIC_COLUMNS)
    )


def target_correlation_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 numeric columns most strongly correlated with thickness."""
    return correlation.top_correlations(
        _build_processed_table(spark, data_dir, *NUMERIC_COLUMNS), LABEL
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the columns most correlated with thickness."""
    df = materialize(_build_processed_table(spark, data_dir, *NUMERIC_COLUMNS))
    return correlation.top_correlation_triangle(df, LABEL)


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of thickness against the first numeric column, ``element_id``."""
    df = _build_processed_table(spark, data_dir, "element_id", LABEL)
    return profiling.scatter_points(
        df, profiling.choose_scatter_column(df, LABEL), LABEL
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric column."""
    return sketches.column_quartiles(
        _build_processed_table(spark, data_dir, *NUMERIC_COLUMNS)
    )


def approx_thickness_quartiles_by_tank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate thickness quartiles for each tank."""
    return sketches.approx_group_quartiles(
        _build_processed_table(spark, data_dir, "tank_id", LABEL), "tank_id", LABEL
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality (one-hot encoding width) over the labelled rows."""
    return sketches.profile_cardinality(_load_labelled_text_columns(spark, data_dir))


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values of each string column that occur in roughly 1% or more of labelled rows."""
    return sketches.approx_frequent_values(_load_labelled_text_columns(spark, data_dir))
