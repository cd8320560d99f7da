"""Apply incremental exports of new and corrected measurements to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from platewear.features.tables import build_point_in_time_table
from platewear.functions.sql import to_agg_columns
from platewear.operators.skew import semi_join
from platewear.sources.keyed_table import KeyedTable
from platewear.sources.schemas import MEASUREMENT_UPDATES, MEASUREMENTS
from platewear.sources.tables import RawTables
from platewear.workspace import materialize


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the most recently exported version of each measurement."""
    row_struct = f"struct({', '.join(MEASUREMENT_UPDATES.columns)})"
    return (
        updates.groupBy("id")
        .agg(*to_agg_columns({"latest": f"max_by({row_struct}, exported_at)"}))
        .select("latest.*")
    )


def build_initial_measurements(measurements: DataFrame) -> DataFrame:
    """Build the initial measurement table, deduplicated by id, with the outcome ``'kept'``."""
    return measurements.dropDuplicates(["id"]).selectExpr(
        "*", "CAST(NULL AS TIMESTAMP_NTZ) AS exported_at", "'kept' AS outcome"
    )


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Upsert measurements that are missing from ``table`` or newer than the stored version.

    ``outcome`` records whether an id was inserted by an update or was in the initial load, so the
    merge is idempotent and independent of the order in which exports are applied.
    """
    stored_df = table.read().selectExpr(
        "id", "exported_at AS stored_at", "outcome AS stored_outcome"
    )
    outcome_expr = (
        "IF(stored_outcome IN ('kept', 'updated'), 'updated', 'inserted') AS outcome"
    )
    table.upsert(
        get_latest_versions(updates)
        .join(stored_df.join(updates, "id", "left_semi"), "id", "left")
        .filter("stored_at IS NULL OR exported_at > stored_at")
        .selectExpr(*MEASUREMENT_UPDATES.columns, outcome_expr)
    )


def refresh_features(
    features: KeyedTable, measurements: KeyedTable, raw: RawTables
) -> None:
    """Incrementally refresh a stored point-in-time table from the upserts to ``measurements``.

    Only affected elements are recomputed: each changed measurement's current element and the one
    recorded for it in ``features``. The result is written with the version of the last upsert, so
    the next refresh completes an interrupted one, even if more upserts have arrived since.
    """
    last_applied_version = max(features.upserts(), default=-1)
    pending_versions = [
        version for version in measurements.upserts() if version > last_applied_version
    ]
    if not pending_versions:
        return
    changed_ids = materialize(measurements.keys_changed_by(pending_versions))
    current_df = measurements.read().select(*MEASUREMENTS.columns)
    changed_df = materialize(current_df.join(changed_ids, "id", "left_semi"))
    stale_df = materialize(
        features.read().select("id", "element_id").join(changed_ids, "id", "semi")
    )
    affected_element_ids = changed_df.select("element_id").union(
        stale_df.select("element_id")
    )
    related_df = semi_join(
        current_df, affected_element_ids, "element_id", spread_by="id"
    )
    affected_df = materialize(
        related_df.unionByName(changed_df.filter("element_id IS NULL"))
    )
    deletes_df = stale_df.join(
        build_point_in_time_table(raw.with_measurements(changed_df), ["id"]),
        "id",
        "left_anti",
    )
    features.upsert(
        build_point_in_time_table(raw.with_measurements(affected_df)),
        deletes_df,
        version=pending_versions[-1],
    )
