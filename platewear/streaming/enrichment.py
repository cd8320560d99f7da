"""Enrich streaming measurements with dimension attributes, wear features and predictions.

The joins and windows run inside ``foreachBatch`` as ordinary batch queries, with the same skew
handling for hot element keys. Each micro-batch reads only the table buckets it needs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from platewear.features import history
from platewear.features.columns import THICKNESS_SERIES_COLUMNS, WEAR_FEATURES
from platewear.features.parsing import parse_clean_measurements
from platewear.features.tables import (
    full_table,
    build_point_in_time_table,
    get_required_tables,
)
from platewear.functions.sql import to_agg_columns
from platewear.learning import models
from platewear.operators.skew import find_hot_keys, salted_join
from platewear.sources.keyed_table import AppendTable, KeyedTable
from platewear.sources.schemas import JOINS, MEASUREMENTS
from platewear.sources.tables import RawTables
from platewear.streaming.arrivals import StreamingJob, deduplicate_stream
from platewear.streaming.static import StaticTables
from platewear.workspace import materialize

_ENRICHED_SCHEMA = """id BIGINT, element_id BIGINT, created_at TIMESTAMP_NTZ, delta DOUBLE,
    tank_id BIGINT, r_part STRING, diameter DOUBLE, tankType STRING, activityType STRING,
    measurement_year INT, tank_age INT, has_defect INT, defect_volume DOUBLE"""
_WEAR_SCHEMA = """id BIGINT, element_id BIGINT, created_at TIMESTAMP_NTZ, delta DOUBLE,
    prev_delta DOUBLE, days_since_prev_measurement BIGINT, corrosion_rate DOUBLE"""
_PREDICTION_SCHEMA = (
    "id BIGINT, element_id BIGINT, created_at TIMESTAMP_NTZ, prediction DOUBLE"
)


def enrich_measurements(
    measurements_df: DataFrame, raw_tables: RawTables, folder: str
) -> StreamingJob:
    """Append each clean measurement with its element, tank, inspection and row features."""
    schema = StructType.fromDDL(_ENRICHED_SCHEMA)
    table = AppendTable(measurements_df.sparkSession, f"{folder}/table", schema)
    static_tables = StaticTables(measurements_df.sparkSession, raw_tables, JOINS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(full_table(static_tables.around(batch_df), schema.names), batch_id)

    return StreamingJob(
        parse_clean_measurements(measurements_df), folder, write_batch, table.read
    )


def track_wear(measurements_df: DataFrame, folder: str) -> StreamingJob:
    """Upsert wear features per measurement. A late measurement also updates the one after it."""
    series_df = parse_clean_measurements(measurements_df).select(
        *THICKNESS_SERIES_COLUMNS
    )
    spark = series_df.sparkSession
    schema = StructType.fromDDL(_WEAR_SCHEMA)
    table = KeyedTable(spark, f"{folder}/table", ["id"], schema, bucket_by="element_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            _compute_wear_updates(materialize(table.read(near=batch_df)), batch_df),
            version=batch_id,
        )

    return StreamingJob(series_df, folder, write_batch, table.read)


def _compute_wear_updates(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return new rows and existing rows whose wear features are changed by the batch.

    Each element's history is recomputed from its earliest measurement in the batch, with the
    preceding stored measurement as a lookback row. In-order data is therefore cheap to process.
    """
    sort_key = "struct(created_at, id)"
    wear_expr = f"struct({', '.join(WEAR_FEATURES)})"
    lower_bounds_df = materialize(
        batch_df.groupBy("element_id").agg(
            *to_agg_columns({"start": f"min({sort_key})"})
        )
    )
    history_df = salted_join(
        existing_df,
        lower_bounds_df,
        "element_id",
        find_hot_keys(existing_df, "element_id"),
        "id",
    )
    lookback_df = history.get_latest_per_element(
        history_df.filter(f"{sort_key} < start"), "delta"
    )
    affected_df = history_df.filter(f"{sort_key} >= start")
    affected_df = affected_df.selectExpr(
        *THICKNESS_SERIES_COLUMNS, f"{wear_expr} AS stored_wear"
    )
    series_df = materialize(
        affected_df.unionByName(batch_df, allowMissingColumns=True)
        .groupBy(*THICKNESS_SERIES_COLUMNS)
        .agg(
            *to_agg_columns(
                {"stored_wear": "first(stored_wear, true)", "lead_in": "false"}
            )
        )
        .unionByName(
            lookback_df.selectExpr("*", "true AS lead_in"), allowMissingColumns=True
        )
    )
    return (
        history.apply_per_element(
            series_df, find_hot_keys(series_df, "element_id"), history.add_wear
        )
        .filter(f"NOT lead_in AND NOT stored_wear <=> {wear_expr}")
        .select(*THICKNESS_SERIES_COLUMNS, *WEAR_FEATURES)
    )


def predict_arrivals(
    measurements_df: DataFrame, raw_tables: RawTables, model: PipelineModel, folder: str
) -> StreamingJob:
    """Append one prediction per id for incoming clean measurements with a null thickness.

    Dimension attributes and measurement history come from ``raw_tables``.
    """
    spark = measurements_df.sparkSession
    schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    table = AppendTable(spark, f"{folder}/table", schema)
    required_columns = [*THICKNESS_SERIES_COLUMNS, *models.get_model_features(model)]
    static_tables = StaticTables(
        spark,
        raw_tables.distinct(),
        [MEASUREMENTS, *get_required_tables(required_columns)],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = static_tables.history_of(batch_df).join(
            batch_df, "id", "left_anti"
        )
        features_df = build_point_in_time_table(
            static_tables.around(materialize(history_df.unionByName(batch_df))),
            required_columns,
        )
        scoring_df = features_df.filter("delta IS NULL").join(
            batch_df, "id", "left_semi"
        )
        table.append(models.score(model, scoring_df).select(*schema.names), batch_id)

    unlabelled_df = parse_clean_measurements(measurements_df).filter("delta IS NULL")
    return StreamingJob(
        deduplicate_stream(unlabelled_df, "id"), folder, write_batch, table.read
    )
