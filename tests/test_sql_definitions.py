"""Test that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from platewear.plans import (
    attributes,
    attributes_sql,
    augmentation,
    augmentation_sql,
    documents,
    documents_sql,
    exports,
    exports_sql,
    feature_tables,
    feature_tables_sql,
    forecasts,
    forecasts_sql,
    modelling,
    modelling_sql,
    profiles,
    profiles_sql,
    selection,
    selection_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
    wear,
    wear_sql,
)
from tests.comparing import assert_same_rows, run_sql

DEFINITIONS = {
    attributes.tank_attributes: attributes_sql.TANK_ATTRIBUTES,
    attributes.load_block_stats: attributes_sql.LOAD_BLOCK_STATS,
    attributes.soil_layer_stats: attributes_sql.SOIL_LAYER_STATS,
    attributes.diagnostic_stats: attributes_sql.DIAGNOSTIC_STATS,
    attributes.element_attributes: attributes_sql.ELEMENT_ATTRIBUTES,
    attributes.activity_fields: attributes_sql.ACTIVITY_FIELDS,
    attributes.measurement_fields: attributes_sql.MEASUREMENT_FIELDS,
    attributes.clean_measurements: attributes_sql.CLEAN_MEASUREMENTS,
    feature_tables.measurement_context: feature_tables_sql.MEASUREMENT_CONTEXT,
    feature_tables.measurement_features: feature_tables_sql.MEASUREMENT_FEATURES,
    feature_tables.feature_table_full: feature_tables_sql.FEATURE_TABLE_FULL,
    feature_tables.feature_table_prior: feature_tables_sql.FEATURE_TABLE_PRIOR,
    feature_tables.feature_table_compact: feature_tables_sql.FEATURE_TABLE_COMPACT,
    feature_tables.stage_reload: feature_tables_sql.STAGE_RELOAD,
    wear.corrosion_history: wear_sql.CORROSION_HISTORY,
    wear.corrosion_history_compact: wear_sql.CORROSION_HISTORY_COMPACT,
    wear.history_differences: wear_sql.HISTORY_DIFFERENCES,
    wear.element_stats: wear_sql.ELEMENT_STATS,
    wear.sort_history: wear_sql.SORT_HISTORY,
    wear.fastest_thinning_elements: wear_sql.FASTEST_THINNING_ELEMENTS,
    wear.tank_year_summary: wear_sql.TANK_YEAR_SUMMARY,
    forecasts.similar_tank_forecast: forecasts_sql.SIMILAR_TANK_FORECAST,
    forecasts.similar_tanks: forecasts_sql.SIMILAR_TANKS,
    forecasts.forecast_backtest: forecasts_sql.FORECAST_BACKTEST,
    wear.thickness_outliers_by_tank: wear_sql.THICKNESS_OUTLIERS_BY_TANK,
    wear.remaining_life: wear_sql.REMAINING_LIFE,
    wear.inspection_findings: wear_sql.INSPECTION_FINDINGS,
    wear.cleaning_funnel: wear_sql.CLEANING_FUNNEL,
    documents.source_key_audit: documents_sql.SOURCE_KEY_AUDIT,
    documents.json_error_rows: documents_sql.JSON_ERROR_ROWS,
    documents.json_schema_discovery: documents_sql.JSON_SCHEMA_DISCOVERY,
    documents.json_flatten: documents_sql.JSON_FLATTEN,
    documents.json_child_table: documents_sql.JSON_CHILD_TABLE,
    documents.normalize_tables: documents_sql.NORMALIZE_TABLES,
    exports.csv_infer_types: exports_sql.CSV_INFER_TYPES,
    exports.csv_scan_tolerant: exports_sql.CSV_SCAN_TOLERANT,
    exports.coerce_keys: exports_sql.COERCE_KEYS,
    exports.csv_exports_to_features: exports_sql.CSV_EXPORTS_TO_FEATURES,
    exports.csv_exports_to_compact: exports_sql.CSV_EXPORTS_TO_COMPACT,
    exports.csv_round_trip: exports_sql.CSV_ROUND_TRIP,
    profiles.table_overview: profiles_sql.TABLE_OVERVIEW,
    profiles.target_summary: profiles_sql.TARGET_SUMMARY,
    profiles.target_histogram: profiles_sql.TARGET_HISTOGRAM,
    profiles.box_stats: profiles_sql.BOX_STATS,
    profiles.most_missing_columns: profiles_sql.MOST_MISSING_COLUMNS,
    profiles.numeric_column_profile: profiles_sql.NUMERIC_COLUMN_PROFILE,
    profiles.target_correlation_topk: profiles_sql.TARGET_CORRELATION_TOPK,
    profiles.correlation_matrix: profiles_sql.CORRELATION_MATRIX,
    profiles.scatter_pairs: profiles_sql.SCATTER_PAIRS,
    selection.dummy_encode: selection_sql.DUMMY_ENCODE,
    selection.selection_candidates: selection_sql.SELECTION_CANDIDATES,
    selection.impute_and_standardize: selection_sql.IMPUTE_AND_STANDARDIZE,
    selection.variance_filter: selection_sql.VARIANCE_FILTER,
    selection.project_selected: selection_sql.PROJECT_SELECTED,
    modelling.holdout_split: modelling_sql.HOLDOUT_SPLIT,
    modelling.impute_from_train: modelling_sql.IMPUTE_FROM_TRAIN,
    modelling.preprocess_features: modelling_sql.PREPROCESS_FEATURES,
    augmentation.augment_gate: augmentation_sql.AUGMENT_GATE,
    streams.stream_csv_exports: streams_sql.LOAD_LOG,
    streams.stream_ingest_measurements: streams_sql.INGESTED_MEASUREMENTS,
    streams.stream_enrich_measurements: streams_sql.ENRICHED_MEASUREMENTS,
    streams.stream_element_stats: wear_sql.ELEMENT_STATS,
    streams.stream_corrosion_history: wear_sql.CORROSION_HISTORY_WITHOUT_COPIES,
    streams.stream_latest_thickness: streams_sql.LATEST_THICKNESS,
    streams.stream_monthly_thickness: streams_sql.MONTHLY_THICKNESS,
    updates.merge_measurement_updates: updates_sql.MERGED_MEASUREMENTS,
    updates.refresh_feature_table: updates_sql.REFRESHED_FEATURE_TABLE,
}

# These jobs are also checked on the generated tables; the rest reuse the same transformations.
MAIN_JOBS = [
    feature_tables.feature_table_full,
    feature_tables.feature_table_prior,
    feature_tables.feature_table_compact,
    exports.csv_exports_to_features,
    documents.normalize_tables,
    profiles.numeric_column_profile,
    selection.dummy_encode,
    forecasts.similar_tank_forecast,
    forecasts.similar_tanks,
    wear.thickness_outliers_by_tank,
]


@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_sql_on_edge_cases_with_many_partitions(
    spark, odd_dir, many_slices, job
):
    expected = run_sql(DEFINITIONS[job], odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, odd_dir), expected)


@pytest.mark.parametrize("job", MAIN_JOBS)
def test_job_matches_sql_on_generated_tables(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(DEFINITIONS[job], data_dir))
