"""DuckDB reference queries for the exact results of :mod:`platewear.plans.augmentation`."""

from platewear.plans.feature_tables_sql import PRIOR_TABLE

AUGMENT_GATE = f"""
SELECT scope, tank_id, row_count, labelled_count, delta_mean, delta_std,
    flat OR row_count < 100 AS stage_runs, flat AS adds_rows,
    CASE WHEN flat THEN labelled_count // 5 ELSE 0 END AS synthetic_count
FROM (
    SELECT CASE grouping(tank_id) WHEN 1 THEN 'table' ELSE 'tank' END AS scope, tank_id,
        count(*) AS row_count, count(delta) AS labelled_count, avg(delta) AS delta_mean,
        stddev_samp(delta) AS delta_std, coalesce(delta_std < 0.01, false) AS flat
    FROM ({PRIOR_TABLE}) GROUP BY ROLLUP (tank_id)
) WHERE scope = 'table' OR tank_id IS NOT NULL"""
