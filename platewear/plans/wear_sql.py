"""DuckDB reference queries for :mod:`platewear.plans.wear`."""

from platewear.plans.attributes_sql import (
    ACTIVITY_FIELDS,
    CLEAN_MEASUREMENTS,
    ELEMENT_ATTRIBUTES,
    MEASUREMENT_DETAILS,
    TANK_ATTRIBUTES,
    documents,
    json_number,
)
from platewear.plans.feature_tables_sql import (
    COMPACT_WEAR,
    MEASUREMENT_CONTEXT,
    PROCESSED_TABLE,
    element_statistics,
    with_wear,
    with_deduplicated_tables,
)

_HISTORY_COLUMNS = """id, element_id, created_at, delta, prev_delta, days_since_prev_measurement,
    corrosion_rate"""

CORROSION_HISTORY = f"SELECT {_HISTORY_COLUMNS} FROM ({with_wear(CLEAN_MEASUREMENTS)})"

CORROSION_HISTORY_WITHOUT_COPIES = with_deduplicated_tables(
    CORROSION_HISTORY, "element_data"
)

CORROSION_HISTORY_COMPACT = f"SELECT {_HISTORY_COLUMNS} FROM ({COMPACT_WEAR})"

HISTORY_DIFFERENCES = with_deduplicated_tables(
    f"""
    SELECT coalesce(f.id, c.id) AS id, coalesce(f.element_id, c.element_id) AS element_id,
        CASE WHEN c.id IS NULL THEN 'full_only'
            WHEN f.id IS NULL THEN 'compact_only'
            WHEN f.days_since_prev_measurement IS DISTINCT FROM c.days_since_prev_measurement
                THEN 'days'
            WHEN f.prev_delta IS DISTINCT FROM c.prev_delta THEN 'previous' END AS difference,
        f.days_since_prev_measurement AS days_full, c.days_since_prev_measurement AS days_compact,
        f.corrosion_rate AS rate_full, c.corrosion_rate AS rate_compact
    FROM ({CORROSION_HISTORY}) f FULL JOIN ({CORROSION_HISTORY_COMPACT}) c ON f.id = c.id
    WHERE difference IS NOT NULL""",
    "element_data",
)

ELEMENT_STATS = f"""
SELECT element_id, {element_statistics()}
FROM ({CLEAN_MEASUREMENTS}) WHERE element_id IS NOT NULL GROUP BY element_id"""

SORT_HISTORY = f"""
SELECT row_number() OVER (ORDER BY element_id NULLS LAST, created_at, id) AS row_no,
    id, element_id, created_at, delta
FROM ({CLEAN_MEASUREMENTS})"""

FASTEST_THINNING_ELEMENTS = f"""
WITH latest AS (
    SELECT * FROM ({CORROSION_HISTORY_WITHOUT_COPIES}) WHERE corrosion_rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT tank_id,
    row_number() OVER (PARTITION BY tank_id ORDER BY corrosion_rate, element_id)::INTEGER AS place,
    element_id, id, created_at, delta, corrosion_rate,
    coalesce(year(created_at) - yearStart, 5)::INTEGER AS tank_age
FROM latest
JOIN (SELECT DISTINCT * FROM ({ELEMENT_ATTRIBUTES})) USING (element_id)
LEFT JOIN (SELECT DISTINCT * FROM ({TANK_ATTRIBUTES})) USING (tank_id)
WHERE corrosion_rate < 0 AND tank_id IS NOT NULL
QUALIFY place <= 3"""

TANK_YEAR_SUMMARY = f"""
SELECT tank_id, measurement_year, any_value(tank_age) AS tank_age, count(*) AS row_count,
    count(delta) AS labelled_count, count(DISTINCT element_id) AS element_count,
    min(delta) AS delta_min, avg(delta) AS delta_mean, min(corrosion_rate) AS rate_min,
    sum(has_defect)::BIGINT AS defect_count, count(*) FILTER (repair) AS repair_count
FROM ({PROCESSED_TABLE}) WHERE tank_id IS NOT NULL GROUP BY tank_id, measurement_year"""

THICKNESS_OUTLIERS_BY_TANK = f"""
WITH readings AS MATERIALIZED (
    SELECT * FROM ({MEASUREMENT_CONTEXT}) WHERE tank_id IS NOT NULL AND delta IS NOT NULL
), fences AS (
    SELECT tank_id, quantile_cont(delta, 0.25) AS q25, quantile_cont(delta, 0.75) AS q75,
        q25 - 1.5 * (q75 - q25) AS fence_low, q75 + 1.5 * (q75 - q25) AS fence_high
    FROM readings GROUP BY tank_id
)
SELECT DISTINCT id, tank_id, element_id, delta, fence_low, fence_high,
    CASE WHEN delta < fence_low THEN 'low' ELSE 'high' END AS side
FROM readings JOIN fences USING (tank_id)
WHERE fence_low - delta > 1e-9 OR delta - fence_high > 1e-9"""

_RING_LIMIT_CASES = " ".join(
    f"WHEN {ring} THEN {json_number(f'diagnosticData.minDeltaWall{ring}')}"
    for ring in range(1, 13)
)

REMAINING_LIFE = with_deduplicated_tables(
    f"""
    WITH rises AS (
        SELECT *, delta - lag(delta) OVER (PARTITION BY element_id ORDER BY created_at, id) AS rise
        FROM ({CLEAN_MEASUREMENTS}) WHERE delta < 100
    ), current_plates AS (
        SELECT * FROM rises
        QUALIFY count(*) FILTER (round(rise, 9) > 1) OVER (
            PARTITION BY element_id ORDER BY created_at, id
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) = 0
    ), trends AS (
        SELECT element_id, count(*) AS reading_count, max(created_at) AS last_time,
            last(delta ORDER BY created_at, id) AS last_delta,
            CASE WHEN count(DISTINCT created_at::DATE) > 1
                THEN round(365.25 * regr_slope(delta, created_at::DATE - DATE '2000-01-01'), 12)
            END AS yearly_change
        FROM current_plates GROUP BY element_id
    )
    SELECT element_id, tank_id, r_part,
        CASE r_part WHEN 'bottom' THEN {json_number("diagnosticData.minDeltaBottom")}
            WHEN 'wall' THEN CASE TRY_CAST(regexp_extract(r_subpart, '^belt_([0-9]+)$', 1) AS INT)
                {_RING_LIMIT_CASES} END
        END AS least_allowed,
        reading_count, last_time AS created_at, last_delta AS delta, yearly_change,
        CASE WHEN last_delta <= least_allowed THEN 0
            WHEN yearly_change < 0 THEN (last_delta - least_allowed) / -yearly_change
        END AS years_left
    FROM trends JOIN ({ELEMENT_ATTRIBUTES}) USING (element_id)
    JOIN {documents("tanks")} USING (tank_id)
    WHERE least_allowed IS NOT NULL""",
    "tanks",
    "tank_elements",
    "element_data",
)

INSPECTION_FINDINGS = with_deduplicated_tables(
    f"""
    SELECT a.id AS activity_id, a.tank_id, activityType, count(m.id) AS reading_count,
        count(DISTINCT m.element_id) AS element_count, min(delta) AS delta_min,
        count(defect_H) AS defect_count, count(*) FILTER (repair) AS repair_count,
        count(*) FILTER (e.tank_id <> a.tank_id) AS other_tank_count
    FROM ({ACTIVITY_FIELDS}) a
    LEFT JOIN ({CLEAN_MEASUREMENTS}) m ON m.activity_id = a.id
    LEFT JOIN tank_elements e ON e.element_id = m.element_id
    GROUP BY a.id, a.tank_id, activityType""",
    "activities",
    "tank_elements",
    "element_data",
)

CLEANING_FUNNEL = f"""
WITH checked AS (
    SELECT *, id NOT IN (
        SELECT id FROM element_data
        WHERE CASE WHEN json_valid(obj) THEN json_type(obj) = 'OBJECT' END) AS unusable
    FROM ({MEASUREMENT_DETAILS})
)
SELECT history, outcome, count(*) AS row_count
FROM (
    SELECT 'full' AS history, CASE WHEN unusable THEN 'unusable_document'
        WHEN created_at IS NULL THEN 'bad_time' WHEN delta IS NULL THEN 'kept_unlabelled'
        WHEN delta > 0 THEN 'kept' ELSE 'not_positive' END AS outcome
    FROM checked
    UNION ALL
    SELECT 'compact', CASE WHEN unusable THEN 'unusable_document'
        WHEN delta IS NULL THEN 'unlabelled' WHEN delta <= 0 THEN 'not_positive'
        WHEN delta >= 100 THEN 'too_thick' WHEN strict_time IS NULL THEN 'kept_untimed'
        ELSE 'kept' END
    FROM checked
) GROUP BY history, outcome"""
