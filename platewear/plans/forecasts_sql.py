"""DuckDB SQL equivalents of the jobs in :mod:`platewear.plans.forecasts`."""

from platewear.plans.attributes_sql import TANK_ATTRIBUTES
from platewear.plans.feature_tables_sql import (
    PRIOR_TABLE,
    whole_days_between,
    with_deduplicated_tables,
)

_ROWS_WITH_ELEMENT = f"SELECT * FROM ({PRIOR_TABLE}) WHERE element_id IS NOT NULL"


def _build_peer_forecast_sql(readings_sql: str) -> str:
    return f"""
WITH readings AS MATERIALIZED ({readings_sql}),
lifetimes AS (
    SELECT element_id, tankType, tankFluid, r_part,
        last(delta ORDER BY created_at, id) - first(delta ORDER BY created_at, id) AS change,
        {whole_days_between("min(created_at)", "max(created_at)")} AS span
    FROM readings WHERE delta IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT tankType, tankFluid, r_part, sum(change) / sum(span) AS peer_rate
    FROM lifetimes WHERE span > 0 GROUP BY ALL
), known AS (
    SELECT *, last_value(delta IGNORE NULLS) OVER w AS last_delta,
        max(CASE WHEN delta IS NOT NULL THEN created_at END) OVER w AS last_time
    FROM readings WINDOW w AS (PARTITION BY element_id ORDER BY created_at, id)
)
SELECT id, element_id, last_delta, {whole_days_between("last_time", "created_at")} AS days_ahead,
    peer_rate, last_delta + peer_rate * days_ahead AS forecast
FROM known k LEFT JOIN rates r
    ON k.tankType IS NOT DISTINCT FROM r.tankType AND k.tankFluid IS NOT DISTINCT FROM r.tankFluid
    AND k.r_part IS NOT DISTINCT FROM r.r_part
WHERE delta IS NULL"""


SIMILAR_TANK_FORECAST = _build_peer_forecast_sql(_ROWS_WITH_ELEMENT)

_MASKED_READINGS = "SELECT * REPLACE (IF(id IN (SELECT id FROM hidden), NULL, delta) AS delta) FROM placed"

FORECAST_BACKTEST = f"""
WITH placed AS MATERIALIZED ({_ROWS_WITH_ELEMENT}), hidden AS MATERIALIZED (
    SELECT id, delta FROM placed WHERE delta IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY element_id ORDER BY created_at DESC, id DESC) = 1
)
SELECT element_id, id, delta, last_delta, days_ahead, peer_rate, forecast,
    forecast - delta AS forecast_error, last_delta - delta AS carry_error,
    count(forecast) OVER () AS compared_count,
    avg(abs(forecast_error)) OVER () AS forecast_mae,
    avg(abs(carry_error)) FILTER (forecast IS NOT NULL) OVER () AS carry_mae,
    sqrt(avg(forecast_error ** 2) OVER ()) AS forecast_rmse,
    sqrt(avg(carry_error ** 2) FILTER (forecast IS NOT NULL) OVER ()) AS carry_rmse
FROM ({_build_peer_forecast_sql(_MASKED_READINGS)}) JOIN hidden USING (id)
WHERE last_delta IS NOT NULL"""

_SIMILARITY_COLUMNS = ("diameter", "yearStart", "beltQuantity", "maxWallT", "minWallT")
_IMPUTE_EXPRS = ", ".join(
    f"coalesce({c}, median({c}) OVER ())::DOUBLE AS {c}" for c in _SIMILARITY_COLUMNS
)
_SCALE_EXPRS = ", ".join(
    f"{c} / nullif(stddev_pop({c}) OVER (), 0) AS {c}" for c in _SIMILARITY_COLUMNS
)
_DISTANCE_EXPR = (
    "sqrt("
    + " + ".join(f"coalesce(a.{c} - b.{c}, 0) ** 2" for c in _SIMILARITY_COLUMNS)
    + ")"
)

SIMILAR_TANKS = with_deduplicated_tables(
    f"""
    WITH scaled AS MATERIALIZED (
        SELECT * REPLACE ({_SCALE_EXPRS}) FROM (SELECT * REPLACE ({_IMPUTE_EXPRS}) FROM ({TANK_ATTRIBUTES}))
    )
    SELECT a.tank_id,
        row_number() OVER (PARTITION BY a.tank_id ORDER BY round({_DISTANCE_EXPR}, 9), b.tank_id)::INT
            AS place,
        b.tank_id AS similar_tank_id, {_DISTANCE_EXPR} AS distance
    FROM scaled a JOIN scaled b ON a.tank_id <> b.tank_id
        AND a.tankType IS NOT DISTINCT FROM b.tankType
        AND a.tankFluid IS NOT DISTINCT FROM b.tankFluid
    QUALIFY place <= 5""",
    "tanks",
)
