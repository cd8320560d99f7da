"""DuckDB reference queries for the final tables of :mod:`platewear.plans.streams`."""

from platewear.plans.attributes_sql import CLEAN_MEASUREMENTS
from platewear.plans.exports_sql import KEY_CELLS, KNOWN_FILE_LINES, key_value
from platewear.plans.feature_tables_sql import ROWS_IN_CONTEXT

LOAD_LOG = f"""
SELECT export_id, file_name,
    count(*) FILTER (line_no > 1 AND well_formed) AS accepted_count,
    count(*) FILTER (line_no > 1 AND NOT well_formed) AS rejected_count,
    count(*) FILTER (line_id IN (
        SELECT line_id FROM ({KEY_CELLS}) WHERE {key_value("raw_text")} IS NULL)) AS null_key_count
FROM ({KNOWN_FILE_LINES}) GROUP BY export_id, file_name"""

INGESTED_MEASUREMENTS = f"SELECT DISTINCT * FROM ({CLEAN_MEASUREMENTS})"

ENRICHED_MEASUREMENTS = f"""
SELECT id, element_id, created_at, delta, tank_id, r_part, diameter, tankType, activityType,
    measurement_year, tank_age, has_defect, defect_volume
FROM ({ROWS_IN_CONTEXT})"""

LATEST_THICKNESS = f"""
SELECT element_id, id, created_at, delta
FROM ({CLEAN_MEASUREMENTS}) WHERE element_id IS NOT NULL AND delta IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY created_at DESC, id DESC) = 1"""

MONTHLY_THICKNESS = f"""
SELECT tank_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS row_count,
    count(*) - count(delta) AS null_count, count(defect_H) AS defect_count,
    min(delta) AS delta_min, avg(delta) AS delta_mean, max(delta) AS delta_max
FROM ({INGESTED_MEASUREMENTS})
JOIN (SELECT DISTINCT element_id, tank_id FROM tank_elements) USING (element_id)
WHERE tank_id IS NOT NULL GROUP BY tank_id, month_start"""
