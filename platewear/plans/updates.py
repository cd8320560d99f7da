"""Incremental table updates from new exports. Interrupted jobs can safely be rerun."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewear.features import columns, updates
from platewear.features.tables import build_point_in_time_table
from platewear.session import run_concurrently
from platewear.sources.keyed_table import KeyedTable
from platewear.sources.schemas import MEASUREMENT_UPDATES, MEASUREMENTS
from platewear.sources.tables import CheckpointedTables, read_table
from platewear.workspace import output_path


def merge_measurement_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected measurements into the measurement table stored at ``output``."""
    return _build_merged_table(spark, data_dir, output).read()


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the point-in-time feature table at ``output`` for elements affected by updates.

    Merged measurements are stored alongside it, so exports can arrive individually in any order.
    """
    raw_tables = CheckpointedTables.read(spark, data_dir)
    table = KeyedTable(spark, output_path(spark, output, "features"), ["id"])
    steps = {"measurements": partial(_build_merged_table, spark, data_dir, output)}
    if not table.exists():
        steps["features"] = partial(table.create, build_point_in_time_table(raw_tables))
    updates.refresh_features(
        table, run_concurrently(spark, steps)["measurements"], raw_tables
    )
    return table.read().selectExpr("id", *columns.MAIN_COLUMNS)


def _build_merged_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> KeyedTable:
    table = KeyedTable(spark, output_path(spark, output, "measurements"), ["id"])
    if not table.exists():
        table.create(
            updates.build_initial_measurements(
                read_table(spark, data_dir, MEASUREMENTS)
            )
        )
    updates.merge_updates(table, read_table(spark, data_dir, MEASUREMENT_UPDATES))
    return table
