"""Jobs that build the feature tables and their intermediate datasets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from platewear.features import columns, tables
from platewear.features.context import ROW_FEATURES
from platewear.operators.frames import empty_text_as_null, union_all
from platewear.sources.csv_files import write_csv
from platewear.sources.schemas import RAW_TABLES
from platewear.sources.stages import Stages
from platewear.sources.tables import RawTables, compute_raw_fingerprint
from platewear.workspace import materialize, output_path

log = logging.getLogger(__name__)

CONTEXT_COLUMNS = (
    "id",
    "element_id",
    "activity_id",
    "created_at",
    "delta",
    "tank_id",
    "tag",
    "r_part",
    "diameter",
    "yearStart",
    "tankType",
    "tank_id_activity",
    "activityType",
)


def measurement_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean measurements to their element, tank and inspection, keeping unmatched rows."""
    return tables.full_table(RawTables.read(spark, data_dir), CONTEXT_COLUMNS)


def measurement_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar fields, tank age and defect size for each clean measurement."""
    return tables.full_table(RawTables.read(spark, data_dir), ["id", *ROW_FEATURES])


def feature_table_full(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the 67-column processed table, write it as CSV and return its main columns."""
    raw = RawTables.read(spark, data_dir)
    return write_processed_table(raw, output_path(spark, output, "processed_csv"))


def write_processed_table(raw: RawTables, output: str) -> DataFrame:
    """Write the full table sorted by element and time, log its size and return its main columns."""
    df = materialize(
        tables.full_table(raw, [*columns.FULL_TABLE_COLUMNS, "created_at", "id"])
    )
    sorted_df = df.withColumn("origin", spark_partition_id()).orderBy(
        asc_nulls_last("element_id"), "created_at", "id", "origin"
    )
    write_csv(sorted_df.drop("created_at", "id", "origin"), output)

    input_counts_df = union_all(
        raw.stored(table).selectExpr(f"'{table.name}' AS name", "count(*) AS rows")
        for table in RAW_TABLES
    )
    log.info("Rows read: %s", dict(input_counts_df.collect()))
    stats_df = df.selectExpr("count(*)", "min(delta)", "max(delta)", "avg(delta)")
    count, *thickness_stats = stats_df.first()
    log.info(
        "Wrote %d rows and %d columns to %s",
        count,
        len(columns.FULL_TABLE_COLUMNS),
        output,
    )
    log.info("Thickness: least %s, greatest %s, mean %s", *thickness_stats)
    return df.selectExpr(*columns.MAIN_COLUMNS)


def feature_table_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the point-in-time training table.

    To avoid target leakage, a row's features never use its own thickness. Downstream jobs get all
    68 columns from :func:`platewear.features.tables.build_point_in_time_table`.
    """
    return tables.build_point_in_time_table(
        RawTables.read(spark, data_dir), ["id", *columns.MAIN_COLUMNS]
    )


def feature_table_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the 31-column table of labelled measurements with in-range thickness.

    The four parsed inputs remain registered as temporary views for follow-up SQL queries.
    """
    raw = RawTables.read(spark, data_dir)
    tables.register_parsed_views(raw)
    return write_compact_table(raw, output_path(spark, output, "compact_csv"))


def write_compact_table(raw: RawTables, output: str) -> DataFrame:
    """Write the compact table as CSV and return it."""
    df = materialize(tables.build_compact_table(raw))
    write_csv(df, output)
    return df


def stage_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the processed stage from ``output``, building it first if it is missing or stale."""
    stages = Stages(
        spark,
        output_path(spark, output, "stages"),
        compute_raw_fingerprint(spark, data_dir),
    )
    processed_df = stages.load_or_build(
        "processed", lambda: tables.full_table(RawTables.read(spark, data_dir))
    )
    return empty_text_as_null(processed_df).selectExpr(*columns.MAIN_COLUMNS)
