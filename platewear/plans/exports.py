"""CSV jobs that ingest dirty exports and write files that round-trip losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewear.features.parsing import parse_activities
from platewear.plans.feature_tables import write_compact_table, write_processed_table
from platewear.sources import exports
from platewear.sources.csv_files import read_csv, write_csv
from platewear.sources.schemas import ACTIVITIES
from platewear.sources.tables import RawTables
from platewear.workspace import output_path


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each exported file's schema, taking names from its header and types from all values."""
    return exports.infer_column_types(exports.read_export_lines(spark, data_dir))


def csv_scan_tolerant(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return well-formed records as strings and write malformed lines to ``rejected_lines``."""
    validated_df = exports.validate_lines(exports.read_export_lines(spark, data_dir))
    exports.rejected_lines(validated_df).write.parquet(
        output_path(spark, output, "rejected_lines"), mode="overwrite"
    )
    return validated_df.filter("well_formed").selectExpr(
        *exports.FILE_KEY_COLUMNS,
        "fields[0] AS field_1",
        "fields[1] AS field_2",
        "IF(size(fields) > 3, fields[2], NULL) AS field_3",
        "element_at(fields, -1) AS document",
    )


def coerce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw join key value in the exports with its parsed integer, or null if invalid."""
    return exports.count_raw_key_values(
        exports.validate_lines(exports.read_export_lines(spark, data_dir))
    )


def csv_exports_to_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the processed table from the union of all CSV exports in a directory.

    Invalid keys become null. Malformed lines are skipped and written to ``skipped_lines``.
    """
    raw_tables = exports.read_exported_tables(
        spark, data_dir, output_path(spark, output, "skipped_lines")
    )
    return write_processed_table(
        raw_tables, output_path(spark, output, "processed_csv")
    )


def csv_exports_to_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the compact table from the four CSV files, or a directory of such exports.

    Invalid keys become null. Malformed lines are skipped and written to ``skipped_lines``.
    """
    raw_tables = exports.read_exported_tables(
        spark, data_dir, output_path(spark, output, "skipped_lines")
    )
    return write_compact_table(raw_tables, output_path(spark, output, "compact_csv"))


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the inspections, with their JSON and free text, as CSV and read them back."""
    output = output_path(spark, output, "activities_csv")
    activities_df = parse_activities(
        RawTables.read(spark, data_dir).activities, ACTIVITIES.document
    )
    export_df = activities_df.select(*ACTIVITIES.columns, "activity_description")
    write_csv(export_df, output)
    return read_csv(spark, output, export_df.schema)
