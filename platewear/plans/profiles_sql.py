"""DuckDB SQL equivalents of the jobs in :mod:`platewear.plans.profiles` with exact results."""

from collections.abc import Sequence

from platewear.plans.feature_tables_sql import PROCESSED_TABLE
from platewear.plans.profiles import NUMERIC_COLUMNS


def cells(query: str, columns: Sequence[str], sql_type: str, carried: str) -> str:
    """Return SQL to unpivot ``columns`` into ``column_no`` (1-based), ``column_name`` and ``value``."""
    values = ", ".join(f"{name}::{sql_type}" for name in columns)
    return f"""
    SELECT {carried}, unnest(range(1, {len(columns) + 1})) AS column_no,
        unnest({list(columns)}) AS column_name, unnest([{values}]) AS value
    FROM ({query})"""


def _pearson(x: str, y: str) -> str:
    return f"""CASE WHEN min({x} + 0 * {y}) < max({x} + 0 * {y})
        AND min({y} + 0 * {x}) < max({y} + 0 * {x}) THEN corr({x}, {y}) END"""


_NUMERIC_CELLS = cells(
    f"SELECT *, row_number() OVER () AS row_key FROM ({PROCESSED_TABLE})",
    NUMERIC_COLUMNS,
    "DOUBLE",
    carried="row_key, delta",
)
_THICKNESS = f"SELECT delta FROM ({PROCESSED_TABLE}) WHERE delta IS NOT NULL"

TABLE_OVERVIEW = f"""
SELECT (SELECT count(*) FROM ({PROCESSED_TABLE})) AS row_count, count(*)::INTEGER AS column_count,
    (count(*) FILTER (column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')))::INTEGER AS numeric_columns,
    (count(*) FILTER (column_type = 'VARCHAR'))::INTEGER AS text_columns
FROM (DESCRIBE {PROCESSED_TABLE})"""

TARGET_SUMMARY = f"""
SELECT count(*) AS row_count, count(*) - count(delta) AS null_count, avg(delta) AS delta_mean,
    stddev_samp(delta) AS delta_std, var_samp(delta) AS delta_variance, min(delta) AS delta_min,
    max(delta) AS delta_max, delta_max - delta_min AS delta_range,
    quantile_cont(delta, 0.25) AS q25, quantile_cont(delta, 0.5) AS q50,
    quantile_cont(delta, 0.75) AS q75,
    first(delta ORDER BY copies DESC, delta) AS delta_mode,
    CASE WHEN count(delta) > 2 AND delta_range = 0 THEN 0 ELSE skewness(delta) END
        AS delta_skewness,
    CASE WHEN count(delta) > 3 AND delta_range = 0 THEN 0 ELSE kurtosis(delta) END
        AS delta_kurtosis
FROM (SELECT delta, count(delta) OVER (PARTITION BY delta) AS copies FROM ({PROCESSED_TABLE}))"""

TARGET_HISTOGRAM = f"""
WITH thickness AS MATERIALIZED ({_THICKNESS}),
ends AS (
    SELECT CASE WHEN min(delta) = max(delta) THEN 0.5 ELSE 0 END AS pad,
        min(delta) - pad AS lo, max(delta) + pad AS hi
    FROM thickness HAVING count(*) > 0
), binned AS (
    SELECT least(1 + floor(30 * (delta - (SELECT lo FROM ends)) / (SELECT hi - lo FROM ends)), 30)
        AS bin, count(*) AS filled
    FROM thickness GROUP BY 1
)
SELECT bin::INTEGER AS bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low,
    lo + bin * (hi - lo) / 30 AS bin_high, coalesce(filled, 0) AS value_count
FROM (SELECT unnest(range(1, 31)) AS bin, lo, hi FROM ends) LEFT JOIN binned USING (bin)"""

BOX_STATS = f"""
WITH checked AS (
    SELECT delta, quantile_cont(delta, [0.25, 0.5, 0.75]) OVER () AS q,
        q[1] - 1.5 * (q[3] - q[1]) - delta > 1e-9 AS low,
        delta - (q[3] + 1.5 * (q[3] - q[1])) > 1e-9 AS high
    FROM ({_THICKNESS})
)
SELECT min(q[1]) AS q25, min(q[2]) AS q50, min(q[3]) AS q75,
    least(min(delta) FILTER (NOT low), q25) AS whisker_low,
    greatest(max(delta) FILTER (NOT high), q75) AS whisker_high,
    count(*) FILTER (low) AS outliers_low, count(*) FILTER (high) AS outliers_high,
    outliers_low + outliers_high AS outlier_count
FROM checked"""

MOST_MISSING_COLUMNS = f"""
SELECT row_number() OVER (ORDER BY count(value), column_no)::INTEGER AS place, column_name,
    count(*) - count(value) AS null_count, 100 * null_count / count(*) AS missing_pct
FROM ({_NUMERIC_CELLS}) GROUP BY column_no, column_name QUALIFY place <= 10"""

NUMERIC_COLUMN_PROFILE = f"""
SELECT column_name, count(value) AS value_count, count(*) - count(value) AS null_count,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    max(value) AS max_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75
FROM ({_NUMERIC_CELLS}) GROUP BY column_name"""

_TOP_CORRELATIONS = f"""
SELECT column_name,
    row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, column_no)::INTEGER AS place,
    r, pair_count
FROM (
    SELECT column_no, column_name, {_pearson("value", "delta")} AS r,
        count(value + delta) AS pair_count
    FROM cells GROUP BY column_no, column_name HAVING var_samp(value) > 1e-10
) QUALIFY place <= 15"""

TARGET_CORRELATION_TOPK = f"WITH cells AS ({_NUMERIC_CELLS}) {_TOP_CORRELATIONS}"

CORRELATION_MATRIX = f"""
WITH cells AS MATERIALIZED ({_NUMERIC_CELLS}),
chosen AS MATERIALIZED (
    SELECT row_key, column_name, place, value FROM cells JOIN ({_TOP_CORRELATIONS}) USING (column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b, {_pearson("a.value", "b.value")} AS r,
    count(a.value + b.value) AS pair_count
FROM chosen a JOIN chosen b ON a.row_key = b.row_key AND a.place >= b.place
WHERE (SELECT max(place) FROM chosen) > 1
GROUP BY column_a, column_b"""

SCATTER_PAIRS = f"""
SELECT 'element_id' AS x_column, element_id AS x_value, delta, count(*) AS point_count
FROM ({PROCESSED_TABLE}) WHERE element_id IS NOT NULL AND delta IS NOT NULL GROUP BY ALL"""
