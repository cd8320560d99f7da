"""DuckDB SQL equivalents of the jobs in :mod:`platewear.plans.feature_tables`."""

from platewear.features import columns
from platewear.plans.attributes_sql import (
    ACTIVITY_FIELDS,
    CLEAN_MEASUREMENTS,
    ELEMENT_ATTRIBUTES,
    MEASUREMENT_DETAILS,
    TANK_DETAILS,
)


def override_tables(query: str, **overrides: str) -> str:
    """Wrap ``query`` in CTEs that shadow the named raw tables."""
    ctes = ", ".join(f"{name} AS ({subquery})" for name, subquery in overrides.items())
    return f"WITH {ctes} SELECT * FROM ({query})"


def with_deduplicated_tables(query: str, *tables: str) -> str:
    """Wrap ``query`` in CTEs that deduplicate the given tables."""
    return override_tables(
        query, **{name: f"SELECT DISTINCT * FROM {name}" for name in tables}
    )


def whole_days_between(start: str, end: str) -> str:
    """Return SQL for the number of complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def element_statistics(over: str = "") -> str:
    """Return SQL for the eight per-element statistics, as aggregates or window functions."""
    return f"""
        avg(delta) {over} AS delta_mean_elem,
        stddev_samp(delta) {over} AS delta_std_elem,
        min(delta) {over} AS delta_min_elem,
        max(delta) {over} AS delta_max_elem,
        count(delta) {over} AS measurement_count,
        min(year(created_at)::INTEGER) {over} AS first_measurement_year,
        max(year(created_at)::INTEGER) {over} AS last_measurement_year,
        last_measurement_year - first_measurement_year AS element_lifetime"""


def with_wear(query: str) -> str:
    """Add wear features and ``turn``, the chronological row number per element, to ``query``."""
    return f"""
    WITH ordered AS (
        SELECT *, row_number() OVER (PARTITION BY element_id ORDER BY created_at, id) AS turn
        FROM ({query})
    )
    SELECT *,
        CASE WHEN element_id IS NOT NULL THEN lag(delta) OVER w END AS prev_delta,
        CASE WHEN element_id IS NOT NULL THEN {whole_days_between("lag(created_at) OVER w", "created_at")}
            END AS days_since_prev_measurement,
        (delta - prev_delta) / nullif(days_since_prev_measurement, 0) AS corrosion_rate
    FROM ordered WINDOW w AS (PARTITION BY element_id ORDER BY turn)"""


def _join_context(measurements_sql: str) -> str:
    return f"""
    SELECT m.*, e.* EXCLUDE (element_id), t.* EXCLUDE (tank_id),
        a.tank_id AS tank_id_activity, a.* EXCLUDE (id, tank_id)
    FROM ({measurements_sql}) m
    LEFT JOIN ({ELEMENT_ATTRIBUTES}) e ON e.element_id = m.element_id
    LEFT JOIN ({TANK_DETAILS}) t ON t.tank_id = e.tank_id
    LEFT JOIN ({ACTIVITY_FIELDS}) a ON a.id = m.activity_id"""


def _empty_as_null(names: tuple[str, ...]) -> str:
    return ", ".join(
        f"nullif({n}, '') AS {n}" if n in columns.STRING_COLUMNS else n for n in names
    )


ROWS_IN_CONTEXT = f"""
SELECT *,
    year(created_at)::INTEGER AS measurement_year,
    month(created_at)::INTEGER AS measurement_month,
    quarter(created_at)::INTEGER AS measurement_quarter,
    (created_at::DATE - DATE '2000-01-01')::INTEGER AS days_since_epoch,
    coalesce(measurement_year - yearStart, 5) AS tank_age,
    (defect_H IS NOT NULL)::INTEGER AS has_defect,
    coalesce(defect_H * defect_L * defect_W, 0) AS defect_volume
FROM ({_join_context(CLEAN_MEASUREMENTS)})"""

MEASUREMENT_CONTEXT = f"""
SELECT id, element_id, activity_id, created_at, delta, tank_id, tag, r_part, diameter, yearStart,
    tankType, tank_id_activity, activityType
FROM ({ROWS_IN_CONTEXT})"""

MEASUREMENT_FEATURES = f"""
SELECT id, measurement_year, measurement_month, measurement_quarter, days_since_epoch, tank_age,
    has_defect, defect_volume
FROM ({ROWS_IN_CONTEXT})"""

PROCESSED_TABLE = f"""
WITH worn AS MATERIALIZED ({with_wear(ROWS_IN_CONTEXT)})
SELECT {", ".join(columns.FULL_TABLE_COLUMNS)}
FROM worn
LEFT JOIN (SELECT element_id, {element_statistics()} FROM worn GROUP BY element_id)
    USING (element_id)"""

FEATURE_TABLE_FULL = (
    f"SELECT {', '.join(columns.MAIN_COLUMNS)} FROM ({PROCESSED_TABLE})"
)

PRIOR_TABLE = with_deduplicated_tables(
    f"""
    WITH worn AS MATERIALIZED ({with_wear(ROWS_IN_CONTEXT)})
    SELECT {_empty_as_null(columns.POINT_IN_TIME_COLUMNS)}, created_at
    FROM (
        SELECT * REPLACE (lag(corrosion_rate) OVER w AS corrosion_rate),
            {element_statistics("OVER w")}
        FROM worn WHERE element_id IS NOT NULL
        WINDOW w AS (PARTITION BY element_id ORDER BY turn
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        UNION ALL BY NAME
        SELECT * FROM worn WHERE element_id IS NULL
    )""",
    "tanks",
    "tank_elements",
    "activities",
    "element_data",
)

FEATURE_TABLE_PRIOR = (
    f"SELECT id, {', '.join(columns.MAIN_COLUMNS)} FROM ({PRIOR_TABLE})"
)

STAGE_RELOAD = f"SELECT {_empty_as_null(columns.MAIN_COLUMNS)} FROM ({PROCESSED_TABLE})"

COMPACT_WEAR = f"""
SELECT * REPLACE (strict_time AS created_at),
    lag(delta) OVER w AS prev_delta,
    strict_time::DATE - (lag(strict_time) OVER w)::DATE AS days_since_prev_measurement,
    (delta - prev_delta) / nullif(days_since_prev_measurement, 0) AS corrosion_rate
FROM ({MEASUREMENT_DETAILS})
WHERE delta IS NOT NULL
WINDOW w AS (PARTITION BY element_id ORDER BY strict_time NULLS LAST, id)
QUALIFY delta > 0 AND delta < 100"""

FEATURE_TABLE_COMPACT = f"""
SELECT delta, year(created_at)::INTEGER AS measurement_year,
    measurement_year - yearStart AS tank_age, days_since_prev_measurement, corrosion_rate,
    defect_H, defect_L, defect_W, repair_text AS repair, defectKind, defectType, geometryDefect,
    r_part, r_subpart, controlType, weldFinish, weldMethod, weldType,
    diameter, beltQuantity AS belt_quantity, tankType, tankFluid, fluidCorr, steelGradeWall,
    baseType, roof_type, maxWallT AS max_wall_temp, minWallT AS min_wall_temp,
    activity_description, activityType, act_subtype
FROM ({_join_context(COMPACT_WEAR)})"""
