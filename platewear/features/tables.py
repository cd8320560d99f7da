"""Builders for the three feature tables.

* The **full** table contains every clean measurement, including duplicates, for analysis.
* The **point-in-time** table has one row per measurement and uses only past data, for training.
* The **compact** table contains plausible labelled measurements and their main attributes.

Request only the columns you need: joins and windows that they do not depend on are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from platewear.features import columns, history, parsing
from platewear.features.context import (
    join_elements_with_tanks,
    join_activities,
    with_row_features,
)
from platewear.operators.frames import empty_text_as_null, with_expressions
from platewear.operators.skew import salted_join
from platewear.operators.timelines import Timeline
from platewear.sources.schemas import (
    ACTIVITIES,
    ELEMENTS,
    MEASUREMENTS,
    TANKS,
    DocumentTable,
)
from platewear.sources.tables import RawTables

# Output columns that require a join with each table.
_COLUMNS_BY_TABLE = {
    ELEMENTS: (*columns.ELEMENT_COLUMNS, *columns.TANK_COLUMNS, "tank_age"),
    TANKS: (*columns.TANK_COLUMNS, "tank_age"),
    ACTIVITIES: columns.ACTIVITY_COLUMNS,
}


def full_table(
    raw: RawTables, wanted: Sequence[str] = columns.FULL_TABLE_COLUMNS
) -> DataFrame:
    """Return every clean measurement with its context, wear features and element statistics.

    Nothing is deduplicated: duplicate elements, tanks and inspections fan out their measurements
    before history is computed. ``id``, ``activity_id`` and ``created_at`` can also be requested.
    """
    raw = raw.ready_to_multiply()
    element_details = join_elements_with_tanks(raw)

    def prepare_readings(readings: DataFrame) -> DataFrame:
        return _prune_columns(join_activities(readings, raw), wanted)

    def derive_features(df: DataFrame, timeline: Timeline) -> DataFrame:
        return history.add_full_history(
            timeline.with_details(df, element_details), timeline
        )

    return _build_feature_table(
        raw, wanted, element_details, prepare_readings, derive_features
    )


def build_point_in_time_table(
    raw: RawTables,
    wanted: Sequence[str] = columns.POINT_IN_TIME_COLUMNS,
    use_full_history: bool = False,
) -> DataFrame:
    """Return one row per clean measurement, with history from its element's earlier readings only.

    Raw tables are deduplicated and empty strings become null. With ``use_full_history``, history
    is computed as in the full table, which leaks each row's own thickness into its features.
    """
    raw, element_details, required_tables = (
        raw.distinct(),
        None,
        get_required_tables(wanted),
    )
    raw.prefetch(*required_tables)
    if ELEMENTS in required_tables:
        elements = raw.parsed(ELEMENTS, parsing.parse_elements)
        element_details = empty_text_as_null(
            join_elements_with_tanks(raw) if TANKS in required_tables else elements
        )
    add_history = (
        history.add_full_history if use_full_history else history.add_prior_history
    )

    def prepare_readings(readings: DataFrame) -> DataFrame:
        readings = (
            join_activities(readings, raw)
            if ACTIVITIES in required_tables
            else readings
        )
        return empty_text_as_null(_prune_columns(readings, wanted))

    def derive_features(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = add_history(df, timeline)
        return (
            df
            if element_details is None
            else timeline.with_details(df, element_details)
        )

    return _build_feature_table(
        raw, wanted, element_details, prepare_readings, derive_features
    )


def get_required_tables(wanted: Sequence[str]) -> list[DocumentTable]:
    """Return the tables that must be joined to the measurements for the ``wanted`` columns."""
    return [
        table
        for table, table_columns in _COLUMNS_BY_TABLE.items()
        if _contains_any(wanted, table_columns)
    ]


def _contains_any(wanted: Sequence[str], names: Sequence[str]) -> bool:
    return not set(wanted).isdisjoint(names)


def _prune_columns(readings: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Drop unused columns explicitly, as Spark cannot prune through the hot-key checkpoint."""
    required_columns = {
        *columns.THICKNESS_SERIES_COLUMNS,
        *columns.DEFECT_SIZE_COLUMNS,
        *wanted,
    }
    return readings.drop(
        *(name for name in readings.columns if name not in required_columns)
    )


def _build_feature_table(
    raw: RawTables,
    wanted: Sequence[str],
    element_details: DataFrame | None,
    prepare_readings: Callable[[DataFrame], DataFrame],
    derive_features: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Prepare the clean measurements, then add ``element_details`` and any requested history.

    Elements are joined last so that the join and the history windows share one shuffle, and the
    many tank columns are never shuffled with the large table.
    """
    df = history.clean_readings(raw)
    if _contains_any(wanted, (*columns.WEAR_FEATURES, *columns.ELEMENT_STATISTICS)):
        df = history.apply_per_element(
            df, raw.hot(ELEMENTS), derive_features, prepare_readings
        )
    elif element_details is None:
        df = prepare_readings(df)
    else:
        df = salted_join(
            prepare_readings(df),
            element_details,
            "element_id",
            raw.hot(ELEMENTS),
            "id",
            "left",
        )
    return with_row_features(df, wanted).selectExpr(*wanted)


def build_compact_table(raw: RawTables) -> DataFrame:
    """Return plausible labelled measurements with calendar-day wear and main attributes.

    Keys are omitted. History is computed before the joins, so duplicate elements, tanks and
    inspections only duplicate output rows. ``tank_age`` is null if the tank has no start year.
    """
    raw = raw.ready_to_multiply()
    element_details = join_elements_with_tanks(raw)

    def derive_features(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_details(
            history.add_compact_wear(df, timeline), element_details
        )

    labelled_df = raw.parsed(MEASUREMENTS, parsing.parse_labelled_measurements)
    wear_df = history.apply_per_element(labelled_df, raw.hot(ELEMENTS), derive_features)
    return join_activities(wear_df, raw).selectExpr(
        "delta",
        "year(created_at) AS measurement_year",
        "try_subtract(year(created_at), yearStart) AS tank_age",
        "days_since_prev_measurement",
        "corrosion_rate",
        *columns.DEFECT_SIZE_COLUMNS,
        "repair",
        *columns.DEFECT_STRING_COLUMNS,
        *columns.ELEMENT_STRING_COLUMNS,
        "diameter",
        "beltQuantity AS belt_quantity",
        *columns.TANK_STRING_COLUMNS,
        "maxWallT AS max_wall_temp",
        "minWallT AS min_wall_temp",
        *columns.ACTIVITY_STRING_COLUMNS,
    )


def build_parsed_views(raw: RawTables) -> dict[str, DataFrame]:
    """Return the four typed input tables by name. ``repair`` is a string, as in the compact table."""

    def parse_measurements(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        parsed_df = parsing.parse_measurements(df, "doc", *passthrough_columns)
        return with_expressions(parsed_df, {"repair": parsing.REPAIR_TEXT}).drop("doc")

    return {
        "tanks_parsed": raw.parsed(TANKS, parsing.parse_tanks),
        "elements_parsed": raw.parsed(ELEMENTS, parsing.parse_elements),
        "activities_parsed": raw.parsed(ACTIVITIES, parsing.parse_activities),
        "measurements_parsed": raw.parsed(MEASUREMENTS, parse_measurements),
    }


def register_parsed_views(raw: RawTables) -> None:
    """Register the tables from :func:`build_parsed_views` as temporary views for ``spark.sql``."""
    for name, df in build_parsed_views(raw).items():
        df.createOrReplaceTempView(name)
