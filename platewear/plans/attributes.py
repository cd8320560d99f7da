"""Jobs that parse the raw tables' JSON documents into typed columns, one row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewear.features import columns, parsing
from platewear.sources.tables import RawTables


def _read_tanks(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_tanks(RawTables.read(spark, data_dir).tanks)


def tank_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's design attributes: size, start year, fluid, steel and temperatures."""
    return _read_tanks(spark, data_dir).select(
        "tank_id", "org_id", *columns.TANK_DESIGN_COLUMNS
    )


def load_block_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's load statistics: min and max fill level, amplitude and total cycles."""
    return _read_tanks(spark, data_dir).select("tank_id", *columns.TANK_LOAD_COLUMNS)


def soil_layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's soil statistics: layer count, temperatures, and peat and salinity flags."""
    return _read_tanks(spark, data_dir).select("tank_id", *columns.TANK_SOIL_COLUMNS)


def diagnostic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tank's rejection limits and minimum allowed wall and bottom thicknesses."""
    return _read_tanks(spark, data_dir).select("tank_id", *columns.TANK_LIMIT_COLUMNS)


def element_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location, test method and weld attributes of each element."""
    return parsing.parse_elements(RawTables.read(spark, data_dir).elements)


def activity_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the description, type and subtype of each inspection."""
    return parsing.parse_activities(RawTables.read(spark, data_dir).activities)


def measurement_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all measurements into typed columns, including those with blank or malformed JSON."""
    return parsing.parse_measurements(RawTables.read(spark, data_dir).measurements)


def clean_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements with a valid timestamp and a positive or null thickness."""
    return parsing.parse_clean_measurements(
        RawTables.read(spark, data_dir).measurements
    )
