"""DuckDB reference queries for :mod:`platewear.plans.updates`."""

from platewear.plans.feature_tables_sql import FEATURE_TABLE_PRIOR, override_tables

MERGED_MEASUREMENTS = """
SELECT *, CASE WHEN exported_at IS NULL THEN 'kept'
    WHEN id IN (SELECT id FROM element_data) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (SELECT * FROM element_data UNION ALL BY NAME SELECT * FROM element_data_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST) = 1"""

REFRESHED_FEATURE_TABLE = override_tables(
    FEATURE_TABLE_PRIOR,
    element_data=f"SELECT id, element_id, activity_id, obj FROM ({MERGED_MEASUREMENTS})",
)
