"""Feature selection jobs for thickness prediction: individual steps and the full pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import repeat

from pyspark.sql import DataFrame, SparkSession

from platewear.features import columns
from platewear.features.columns import LABEL
from platewear.features.tables import build_point_in_time_table
from platewear.functions.sql import to_select_exprs
from platewear.learning import selection
from platewear.learning.candidates import (
    CandidateFeatures,
    get_feature_columns,
    get_source_columns,
    build_standardized_expr,
)
from platewear.learning.settings import RunSettings
from platewear.operators.indicators import encode_indicators, indicator_dictionary
from platewear.operators.sampling import with_fold
from platewear.sources.csv_files import write_csv
from platewear.sources.tables import RawTables
from platewear.workspace import materialize, materialize_by_column, output_path

CANDIDATE_COLUMNS = get_feature_columns(
    columns.POINT_IN_TIME_COLUMNS, excluded=[LABEL, *columns.FREE_TEXT_COLUMNS]
)
NUMERIC_CANDIDATE_COLUMNS = [
    name for name in CANDIDATE_COLUMNS if name not in columns.STRING_COLUMNS
]

# Default encoded features for single-model jobs.
DEFAULT_FEATURES = (
    "repair",
    "r_part_roof",
    "r_part_wall",
    "diameter",
    "fluidCorr_high",
    "maxWallT",
    "tank_age",
    "prev_delta",
    "days_since_prev_measurement",
    "defect_volume",
    "delta_mean_elem",
)
KEYS = ("id", "element_id")


def columns_behind(features: Sequence[str]) -> list[str]:
    """Map encoded features to their source columns in the point-in-time table."""
    return get_source_columns(
        features, columns.POINT_IN_TIME_COLUMNS, columns.STRING_COLUMNS
    )


def build_final_table(
    raw_tables: RawTables,
    features: Sequence[str] = DEFAULT_FEATURES,
    *extra_columns: str,
) -> DataFrame:
    """Return the keys, label, feature source columns and ``extra_columns`` for all rows."""
    required_columns = [*KEYS, LABEL, *columns_behind(features), *extra_columns]
    return build_point_in_time_table(raw_tables, list(dict.fromkeys(required_columns)))


def build_candidates(
    df: DataFrame,
    features: Sequence[str] = CANDIDATE_COLUMNS,
    settings: RunSettings = RunSettings(),
) -> CandidateFeatures:
    """Build candidate features from the labelled rows of a materialized point-in-time table."""
    labelled_df = df.filter(f"{LABEL} IS NOT NULL").select("id", LABEL, *features)
    folds_df = with_fold(labelled_df, "id", LABEL, settings.folds, settings.seed)
    return CandidateFeatures(folds_df, "id", LABEL, features, settings)


def _materialize_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    df = build_point_in_time_table(
        RawTables.read(spark, data_dir), ["id", LABEL, *features]
    )
    return materialize_by_column(df)


def _load_candidates(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = CANDIDATE_COLUMNS,
    settings: RunSettings = RunSettings(),
) -> CandidateFeatures:
    return build_candidates(
        _materialize_features(spark, data_dir, features), features, settings
    )


def dummy_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each string value in the labelled rows as its indicator index.

    The indicator dictionary is written to ``output``.
    """
    df = (
        _materialize_features(spark, data_dir, columns.STRING_COLUMNS)
        .filter(f"{LABEL} IS NOT NULL")
        .drop(LABEL)
    )
    dictionary_df = indicator_dictionary(df, columns.STRING_COLUMNS)
    dictionary_df.write.parquet(
        output_path(spark, output, "indicators"), mode="overwrite"
    )
    return encode_indicators(df, "id", dictionary_df)


def selection_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate features with their imputation and scaling statistics."""
    return _load_candidates(spark, data_dir).table.drop("is_indicator", "level")


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with numeric features median-imputed and standardized."""
    candidates = _load_candidates(spark, data_dir, NUMERIC_CANDIDATE_COLUMNS)
    scaled_exprs = {
        candidate.feature: build_standardized_expr(candidate)
        for candidate in candidates.listed
    }
    return candidates.rows.selectExpr("id", LABEL, *to_select_exprs(scaled_exprs))


def variance_filter(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Flag low-variance candidate features."""
    return _load_candidates(spark, data_dir, settings=settings).variance_verdicts()


def correlation_filter(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Flag candidates that pass the variance filter but correlate strongly with an earlier one."""
    candidates = _load_candidates(spark, data_dir, settings=settings)
    indices = range(len(candidates.varying))
    retained_indices = set(candidates.uncorrelated())
    return candidates.report(
        indices,
        max_abs_r=("DOUBLE", candidates.closeness),
        kept=("BOOLEAN", [index in retained_indices for index in indices]),
    )


def select_lasso(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Select features with non-zero coefficients in a cross-validated lasso."""
    candidates = _load_candidates(spark, data_dir, settings=settings)
    indices = candidates.uncorrelated()
    lasso_result = selection.choose_by_lasso(candidates.training, indices)
    return candidates.report(
        indices,
        coefficient=("DOUBLE", lasso_result.coefficients),
        selected=(
            "BOOLEAN",
            [coefficient != 0 for coefficient in lasso_result.coefficients],
        ),
        alpha_max=("DOUBLE", repeat(lasso_result.alpha_max)),
        alpha=("DOUBLE", repeat(lasso_result.alpha)),
        cv_mse=("DOUBLE", repeat(lasso_result.cv_mse)),
    )


def select_forest(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Select the top features by random forest feature importance."""
    candidates = _load_candidates(spark, data_dir, settings=settings)
    indices = candidates.uncorrelated()
    forest = replace(selection.RANKING_FOREST, seed=settings.seed)
    importances, ranks = selection.rank_by_forest(candidates.training, indices, forest)
    return candidates.report(
        indices,
        importance=("DOUBLE", importances),
        place=("INT", ranks),
        selected=("BOOLEAN", [rank <= settings.feature_count for rank in ranks]),
    )


def select_rfe(
    spark: SparkSession, data_dir: str, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Select numeric features by recursive feature elimination (RFE) with a random forest."""
    candidates = _load_candidates(spark, data_dir, NUMERIC_CANDIDATE_COLUMNS, settings)
    indices = candidates.uncorrelated()
    forest = replace(selection.ELIMINATION_FOREST, seed=settings.seed)
    results = selection.eliminate(
        candidates.training, indices, settings.feature_count, forest
    )
    return candidates.report(
        indices,
        dropped_in_round=("INT", [result.step for result in results]),
        importance=("DOUBLE", [result.importance for result in results]),
        selected=("BOOLEAN", [result.step is None for result in results]),
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Filter the candidates, run three selection methods and return the voting results.

    The label and the source columns of the selected features are written to ``output``.
    """
    df = _materialize_features(spark, data_dir, CANDIDATE_COLUMNS)
    votes_df = selection.select_by_vote(build_candidates(df, settings=settings))
    final_df = df.select(LABEL, *get_selected_columns(votes_df))
    write_csv(final_df, output_path(spark, output, "final_csv"))
    return votes_df


def get_selected_columns(votes_df: DataFrame) -> list[str]:
    """Return the source columns of the features selected in ``votes_df``, in table order."""
    source_columns = {
        row.source_column for row in votes_df.filter("selected").collect()
    }
    return [name for name in columns.POINT_IN_TIME_COLUMNS if name in source_columns]


def project_selected(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    features: Sequence[str] = DEFAULT_FEATURES,
) -> DataFrame:
    """Write and return the final table for a given list of encoded features."""
    final_df = materialize(build_final_table(RawTables.read(spark, data_dir), features))
    write_csv(final_df, output_path(spark, output, "final_csv"))
    return final_df
