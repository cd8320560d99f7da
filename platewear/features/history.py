"""Per-element thickness history features: wear between readings and running statistics.

Readings are ordered by timestamp, then id. Wear rates are in mm per day; negative means thinning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from platewear.features import columns
from platewear.features.parsing import (
    parse_clean_measurements,
    parse_labelled_measurements,
    parse_measurements,
)
from platewear.functions.sql import to_agg_columns, array, to_select_exprs
from platewear.functions.values import calendar_days, elapsed_days, zoned_time
from platewear.operators.look_backs import PrecedingSummary, Lag, Summary, summary
from platewear.operators.skew import HotKeys
from platewear.operators.timelines import Timeline, apply_over_timelines
from platewear.sources.schemas import ELEMENTS, MEASUREMENTS
from platewear.sources.tables import RawTables

ORDER = ("created_at", "id")

# Exclusive bounds, in mm, for a valid thickness in the compact table.
VALID_THICKNESS_RANGE = (0, 100)

_READING_STRUCT = "struct(created_at, delta)"
_STATISTIC_EXPRS = {
    "delta_mean_elem": "IF(stats.least = stats.greatest, stats.least, stats.mean)",
    "delta_std_elem": """CASE WHEN stats.count < 2 THEN NULL
        WHEN stats.least = stats.greatest THEN 0D
        ELSE sqrt(stats.variance * stats.count / (stats.count - 1)) END""",
    "delta_min_elem": "stats.least",
    "delta_max_elem": "stats.greatest",
    "measurement_count": "stats.count",
    "first_measurement_year": "year(stats.first)",
    "last_measurement_year": "year(stats.last)",
    "element_lifetime": "year(stats.last) - year(stats.first)",
}


def apply_per_element(
    readings: DataFrame,
    hot_keys: HotKeys,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform``, such as :func:`add_wear`, to each element's ordered readings."""
    return apply_over_timelines(
        readings, "element_id", ORDER, hot_keys, transform, prepare
    )


def add_wear(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the previous thickness, the whole days elapsed since that reading and the wear rate.

    The lag does not skip unlabelled readings, so the reading after one has a null rate. Readings
    with a null ``element_id`` get null history features.
    """
    return _with_history_features(
        timeline.look_back(readings, previous=Lag(_READING_STRUCT)),
        _build_wear_exprs(elapsed_days),
    )


def add_full_history(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Add wear features and statistics over all of the element's readings, including later ones."""
    df = timeline.look_back(
        readings, previous=Lag(_READING_STRUCT), stats=Summary("delta", "created_at")
    )
    return _with_history_features(
        df, {**_build_wear_exprs(elapsed_days), **_STATISTIC_EXPRS}
    )


def add_prior_history(readings: DataFrame, timeline: Timeline) -> DataFrame:
    """Add point-in-time history features, excluding the current thickness to avoid target leakage.

    The rate is that of the previous reading, and the statistics cover earlier readings only.
    """
    df = timeline.look_back(
        readings,
        previous=Lag(_READING_STRUCT),
        second_previous=Lag(_READING_STRUCT, 2),
        stats=PrecedingSummary("delta", "created_at"),
    )
    rate_expr = _build_rate_expr(elapsed_days, "second_previous", "previous")
    return _with_history_features(
        df,
        {
            **_build_wear_exprs(elapsed_days),
            "corrosion_rate": rate_expr,
            **_STATISTIC_EXPRS,
        },
    )


def add_compact_wear(labelled: DataFrame, timeline: Timeline) -> DataFrame:
    """Add wear features using calendar days, then filter to the valid thickness range.

    Null timestamps sort last, and readings with a null ``element_id`` form one series. Out-of-range
    readings are dropped after the lag is computed, so they still affect the next reading.
    """
    low, high = VALID_THICKNESS_RANGE
    df = timeline.look_back(labelled, previous=Lag(_READING_STRUCT))
    df = df.selectExpr("*", *to_select_exprs(_build_wear_exprs(calendar_days)))
    return df.drop("previous").filter(f"delta > {low} AND delta < {high}")


def _build_wear_exprs(count_days: Callable[[str, str], str]) -> dict[str, str]:
    return {
        "prev_delta": "previous.delta",
        "days_since_prev_measurement": count_days("previous.created_at", "created_at"),
        "corrosion_rate": _build_rate_expr(count_days, "previous", _READING_STRUCT),
    }


def _build_rate_expr(
    count_days: Callable[[str, str], str], earlier: str, later: str
) -> str:
    days_expr = count_days(f"{earlier}.created_at", f"{later}.created_at")
    return f"CASE WHEN {days_expr} > 0 THEN ({later}.delta - {earlier}.delta) / {days_expr} END"


def _with_history_features(df: DataFrame, feature_exprs: dict[str, str]) -> DataFrame:
    masked_exprs = {
        name: f"IF(element_id IS NULL, NULL, {expr})"
        for name, expr in feature_exprs.items()
    }
    return df.selectExpr("*", *to_select_exprs(masked_exprs)).drop(
        "previous", "second_previous", "stats"
    )


def clean_readings(raw: RawTables) -> DataFrame:
    """Return parsed measurements with a valid timestamp and a positive or null thickness."""
    return raw.parsed(MEASUREMENTS, parse_clean_measurements)


def build_wear_history(raw: RawTables) -> DataFrame:
    """Return the keys, timestamp, thickness and wear features of each clean measurement."""
    readings = clean_readings(raw).select(*columns.THICKNESS_SERIES_COLUMNS)
    return apply_per_element(readings, raw.hot(ELEMENTS), add_wear)


def build_compact_wear_history(raw: RawTables) -> DataFrame:
    """Build the compact wear history from labelled readings, with strict timestamp parsing."""
    labelled = raw.parsed(MEASUREMENTS, parse_labelled_measurements)
    readings = labelled.select(*columns.THICKNESS_SERIES_COLUMNS)
    return apply_per_element(readings, raw.hot(ELEMENTS), add_compact_wear)


def element_statistics(readings: DataFrame) -> DataFrame:
    """Compute thickness statistics and observed lifetime per element (batch or streaming)."""
    return (
        readings.filter("element_id IS NOT NULL")
        .groupBy("element_id")
        .agg(*to_agg_columns({"stats": summary("delta", "created_at")}))
        .selectExpr("element_id", *to_select_exprs(_STATISTIC_EXPRS))
    )


def get_latest_per_element(readings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest reading per element, including ``extra_cols`` (batch or streaming)."""
    fields = ["created_at", "id", *extra_cols]
    return (
        readings.filter("element_id IS NOT NULL")
        .groupBy("element_id")
        .agg(*to_agg_columns({"latest": f"max(struct({', '.join(fields)}))"}))
        .select(
            "element_id",
            *(f"latest.{name}" for name in ["id", "created_at", *extra_cols]),
        )
    )


def count_cleaning_outcomes(measurements: DataFrame) -> DataFrame:
    """Count the raw rows kept, and those dropped by each rule, for the full and compact histories.

    A dropped row is attributed to the first rule it fails.
    """
    low, high = VALID_THICKNESS_RANGE
    rules = {
        "full": """WHEN created_at IS NULL THEN 'bad_time' WHEN delta <= 0 THEN 'not_positive'
            WHEN delta IS NULL THEN 'kept_unlabelled'""",
        "compact": f"""WHEN delta IS NULL THEN 'unlabelled' WHEN delta <= {low} THEN 'not_positive'
            WHEN delta >= {high} THEN 'too_thick'
            WHEN {zoned_time("doc.createdAt")} IS NULL THEN 'kept_untimed'""",
    }
    outcomes_expr = array(
        f"""struct('{name}' AS history,
            CASE WHEN doc IS NULL THEN 'unusable_document' {when_clauses} ELSE 'kept' END AS outcome)"""
        for name, when_clauses in rules.items()
    )
    outcomes_df = parse_measurements(measurements, "doc").selectExpr(
        f"inline({outcomes_expr})"
    )
    return outcomes_df.groupBy("history", "outcome").agg(
        *to_agg_columns({"row_count": "count(*)"})
    )
