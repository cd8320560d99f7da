"""Streaming jobs that process all available files in a data directory and return their table.

``output`` stores a job's tables and checkpoints. Rerunning a job with the same ``output``
resumes after the last completed batch and processes any new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewear.features.columns import LABEL
from platewear.functions.sql import double
from platewear.learning.evaluation import compute_split_metrics
from platewear.learning.models import get_model_features
from platewear.plans.modelling import default_experiment, load_or_fit_model
from platewear.sources.schemas import (
    ELEMENTS,
    EXPORT_LINES,
    MEASUREMENT_UPDATES,
    MEASUREMENTS,
)
from platewear.sources.tables import RawTables, read_table
from platewear.streaming import enrichment, ingestion, monitoring, summaries
from platewear.streaming.arrivals import backfill
from platewear.workspace import output_path


def stream_csv_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load export lines into four typed tables, and return the load log."""
    output = output_path(spark, output, "loaded_exports")
    lines = backfill(spark, data_dir, EXPORT_LINES, output)
    return ingestion.load_exports(lines, output).catch_up()


def stream_ingest_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and store valid measurements, and quarantine invalid ones."""
    output = output_path(spark, output, "ingested")
    measurements = backfill(spark, data_dir, MEASUREMENTS, output)
    return ingestion.ingest_measurements(measurements, output).catch_up()


def stream_enrich_measurements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich measurements with element, tank and inspection attributes and row-level features."""
    output = output_path(spark, output, "enriched")
    measurements = backfill(spark, data_dir, MEASUREMENTS, output)
    raw_tables = RawTables.read(spark, data_dir)
    return enrichment.enrich_measurements(measurements, raw_tables, output).catch_up()


def stream_element_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each element's thickness statistics."""
    output = output_path(spark, output, "element_statistics")
    measurements = backfill(spark, data_dir, MEASUREMENTS, output)
    return summaries.track_element_statistics(measurements, output).catch_up()


def stream_corrosion_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update wear rates, recomputing them when measurements arrive out of order."""
    output = output_path(spark, output, "wear")
    measurements = backfill(spark, data_dir, MEASUREMENTS, output)
    return enrichment.track_wear(measurements, output).catch_up()


def stream_latest_thickness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest known thickness of each element."""
    output = output_path(spark, output, "latest_thickness")
    measurements = backfill(spark, data_dir, MEASUREMENTS, output)
    return summaries.track_latest_thickness(measurements, output).catch_up()


def stream_monthly_thickness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate thickness and defect statistics by tank and month."""
    output = output_path(spark, output, "monthly_thickness")
    measurements = backfill(spark, data_dir, MEASUREMENTS, output)
    elements_df = read_table(spark, data_dir, ELEMENTS)
    return summaries.track_monthly_thickness(
        measurements, elements_df, output
    ).catch_up()


def stream_predict_missing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict missing thickness for incoming measurements using the model in ``model_dir``.

    If no model is given, a ridge model is fitted before the first batch and saved with the stream.
    """
    output = output_path(spark, output, "streamed_predictions")
    model = load_or_fit_model(spark, data_dir, model_dir, f"{output}/model")
    measurements = backfill(spark, data_dir, MEASUREMENTS, output)
    raw_tables = RawTables.read(spark, data_dir)
    return enrichment.predict_arrivals(
        measurements, raw_tables, model, output
    ).catch_up()


def stream_prediction_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute error metrics for the model in ``model_dir`` on each export of measurement updates.

    ``rmse_val`` is the baseline: the model's RMSE on the validation split of ``data_dir``.
    If no model is given, a ridge model is fitted before the first batch and saved with the stream.
    """
    output = output_path(spark, output, "prediction_monitor")
    model = load_or_fit_model(spark, data_dir, model_dir, f"{output}/model")
    scored_df = default_experiment(
        spark, data_dir, *get_model_features(model)
    ).score_labelled(model)
    rmse_val = compute_split_metrics(scored_df, LABEL).first().rmse_val
    updates = backfill(spark, data_dir, MEASUREMENT_UPDATES, output)
    job = monitoring.monitor_predictions(
        updates, RawTables.read(spark, data_dir), model, output
    )
    return job.catch_up().selectExpr("*", f"{double(rmse_val)} AS rmse_val")
