"""Jobs that compute thickness history and report element and tank condition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewear.features import columns, condition, history
from platewear.features.parsing import IS_CLEAN, parse_clean_measurements
from platewear.features.tables import full_table, build_parsed_views
from platewear.operators.ordering import add_row_numbers
from platewear.sources.csv_files import write_csv
from platewear.sources.tables import RawTables
from platewear.workspace import materialize, output_path

_INSPECTION_FINDINGS = f"""
WITH per_element AS (
    SELECT activity_id, element_id, count(*) AS readings, min(delta) AS delta_min,
        count(defect_H) AS defects, count_if(repair = 'true') AS repairs
    FROM {{measurements_parsed}}
    WHERE {IS_CLEAN}
    GROUP BY activity_id, element_id
), per_tank AS (
    SELECT activity_id, tank_id, sum(readings) AS readings, count(element_id) AS elements,
        min(delta_min) AS delta_min, sum(defects) AS defects, sum(repairs) AS repairs
    FROM per_element LEFT JOIN {{elements_parsed}} USING (element_id)
    GROUP BY activity_id, tank_id
)
SELECT a.id AS activity_id, a.tank_id, a.activityType,
    coalesce(sum(readings), 0) AS reading_count,
    coalesce(sum(elements), 0) AS element_count,
    min(delta_min) AS delta_min,
    coalesce(sum(defects), 0) AS defect_count,
    coalesce(sum(repairs), 0) AS repair_count,
    coalesce(sum(readings) FILTER (WHERE t.tank_id != a.tank_id), 0) AS other_tank_count
FROM {{activities_parsed}} a LEFT JOIN per_tank t ON t.activity_id = a.id
GROUP BY a.id, a.tank_id, a.activityType
"""


def corrosion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean measurements with per-element previous thickness, elapsed days and wear rate."""
    return history.build_wear_history(RawTables.read(spark, data_dir))


def corrosion_history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wear from labelled rows only, using strict timestamp parsing and calendar days."""
    return history.build_compact_wear_history(RawTables.read(spark, data_dir))


def history_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that differ between the full and compact wear histories."""
    return condition.find_history_mismatches(RawTables.read(spark, data_dir))


def element_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thickness statistics and observed lifetime for each element."""
    measurements_df = parse_clean_measurements(
        RawTables.read(spark, data_dir).measurements
    )
    return history.element_statistics(measurements_df)


def sort_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sort clean measurements by element and timestamp, add row numbers and export to CSV."""
    measurements_df = parse_clean_measurements(
        RawTables.read(spark, data_dir).even_measurements()
    )
    parsed_df = materialize(measurements_df.select(*columns.THICKNESS_SERIES_COLUMNS))
    sorted_df, _ = add_row_numbers(
        parsed_df, ["element_id", "created_at", "id"], "row_no"
    )
    write_csv(sorted_df, output_path(spark, output, "history_csv"))
    return sorted_df


def fastest_thinning_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's top three elements by latest thinning rate, with tank age at that time."""
    return condition.rank_fastest_thinning(RawTables.read(spark, data_dir))


def tank_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize thickness, defects, repairs and worst wear rate by tank and year."""
    required_columns = [
        "tank_id",
        "measurement_year",
        "tank_age",
        "element_id",
        "delta",
        "corrosion_rate",
        "has_defect",
        "repair",
    ]
    return condition.summarize_yearly_condition(
        full_table(RawTables.read(spark, data_dir), required_columns)
    )


def thickness_outliers_by_tank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements outside their tank's interquartile range (IQR) fences."""
    required_columns = ["id", "tank_id", "element_id", "delta"]
    return condition.find_outliers_by_tank(
        full_table(RawTables.read(spark, data_dir), required_columns)
    )


def remaining_life(
    spark: SparkSession,
    data_dir: str,
    replacement_rise: float = condition.REPLACEMENT_RISE_THRESHOLD,
) -> DataFrame:
    """Estimate years until each wall and bottom plate reaches its tank's minimum allowed thickness.

    An increase of over ``replacement_rise`` mm between measurements counts as a plate replacement.
    """
    return condition.estimate_remaining_life(
        RawTables.read(spark, data_dir), replacement_rise
    )


def inspection_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each inspection's measurements and findings, and count tank ID mismatches."""
    views = build_parsed_views(RawTables.read(spark, data_dir).distinct())
    return spark.sql(_INSPECTION_FINDINGS, **views)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw measurements dropped by each cleaning rule and those retained."""
    return history.count_cleaning_outcomes(RawTables.read(spark, data_dir).measurements)
