"""DuckDB reference queries for the exact results of :mod:`platewear.plans.selection`."""

from platewear.features import columns
from platewear.plans.feature_tables_sql import PRIOR_TABLE
from platewear.plans.profiles_sql import cells

_NUMERIC_COLUMNS = [
    name
    for name in columns.FULL_TABLE_COLUMNS
    if name
    not in (
        *columns.STRING_COLUMNS,
        "delta",
        "element_id",
        "tank_id",
        "tank_id_activity",
    )
]

_ENCODING_CTES = f"""
labelled AS MATERIALIZED (SELECT * FROM ({PRIOR_TABLE}) WHERE delta IS NOT NULL),
texts AS ({cells("FROM labelled", columns.STRING_COLUMNS, "VARCHAR", carried="id")}),
levels AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY column_no, value NULLS LAST) - 1 AS indicator
    FROM (SELECT column_no, column_name, value FROM texts
          UNION SELECT column_no, column_name, NULL FROM texts)
),
numbers AS (
    SELECT *, coalesce(value, median(value) OVER (PARTITION BY column_no)) AS filled
    FROM ({cells("FROM labelled", _NUMERIC_COLUMNS, "DOUBLE", carried="id, delta")})
),
candidate_cells AS (
    SELECT id, column_no::INTEGER AS position, column_name AS feature,
        column_name AS source_column, value, filled
    FROM numbers
    UNION ALL
    SELECT id, position, column_name || '_' || coalesce(l.value, 'nan'), column_name,
        (t.value IS NOT DISTINCT FROM l.value)::DOUBLE AS hot, hot
    FROM texts t JOIN (
        SELECT *, ({len(_NUMERIC_COLUMNS)} + row_number() OVER (ORDER BY indicator))::INTEGER AS position
        FROM levels WHERE column_name NOT IN ('tag', 'activity_description')
    ) l USING (column_name)
)"""


def _build_pivot_exprs(value_column: str, column_names) -> str:
    return ", ".join(
        f"max({value_column}) FILTER (column_name = '{name}') AS {name}"
        for name in column_names
    )


DUMMY_ENCODE = f"""
WITH {_ENCODING_CTES}
SELECT id, {_build_pivot_exprs("indicator", columns.STRING_COLUMNS)}
FROM (
    SELECT id, t.column_name, indicator
    FROM texts t JOIN levels l ON t.column_no = l.column_no AND t.value IS NOT DISTINCT FROM l.value
) GROUP BY id"""

SELECTION_CANDIDATES = f"""
WITH {_ENCODING_CTES}
SELECT position, feature, source_column, count(*) - count(value) AS null_count,
    median(value) AS fill_value, avg(filled) AS mean_value, stddev_pop(filled) AS std_value
FROM candidate_cells GROUP BY ALL"""

IMPUTE_AND_STANDARDIZE = f"""
WITH {_ENCODING_CTES}
SELECT id, delta, {_build_pivot_exprs("scaled", _NUMERIC_COLUMNS)}
FROM (
    SELECT *, CASE WHEN min(filled) OVER w = max(filled) OVER w THEN 0
        ELSE (filled - avg(filled) OVER w) / stddev_pop(filled) OVER w END AS scaled
    FROM numbers WINDOW w AS (PARTITION BY column_no)
) GROUP BY id, delta"""

VARIANCE_FILTER = f"""
WITH {_ENCODING_CTES},
variances AS (
    SELECT position, feature, source_column, var_samp(filled) AS sample_variance
    FROM candidate_cells GROUP BY ALL
)
SELECT *, sample_variance IS NOT NULL AND CASE
    WHEN count(*) FILTER (sample_variance > 0.05) OVER () >= 5 THEN sample_variance > 0.05
    ELSE row_number() OVER (ORDER BY sample_variance DESC NULLS LAST, position) <= 20 END AS kept
FROM variances"""

PROJECT_SELECTED = f"""
SELECT id, element_id, delta, repair, r_part, diameter, fluidCorr, maxWallT, tank_age, prev_delta,
    days_since_prev_measurement, defect_volume, delta_mean_elem
FROM ({PRIOR_TABLE})"""
