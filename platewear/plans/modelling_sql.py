"""DuckDB SQL equivalents of the jobs in :mod:`platewear.plans.modelling` with exact results."""

from platewear.plans.attributes_sql import CLEAN_MEASUREMENTS
from platewear.plans.selection_sql import PROJECT_SELECTED

_NUMERIC_COLUMNS = (
    "diameter",
    "maxWallT",
    "tank_age",
    "prev_delta",
    "days_since_prev_measurement",
    "defect_volume",
    "delta_mean_elem",
)
_CATEGORICAL_COLUMNS = ("r_part", "fluidCorr")

HOLDOUT_SPLIT = f"""
SELECT id, delta,
    CASE WHEN delta IS NULL THEN 'predict'
        WHEN row_number() OVER (ORDER BY delta IS NULL, digest, id)
            <= ceil(count(delta) OVER () / 5)
        THEN 'validation' ELSE 'train' END AS split,
    CASE WHEN delta IS NOT NULL THEN (('0x' || digest[:8])::BIGINT % 5)::INTEGER END AS fold
FROM (SELECT DISTINCT id, delta, md5('42:' || id) AS digest FROM ({CLEAN_MEASUREMENTS}))"""

_IMPUTE_EXPRS = ", ".join(
    [
        *(
            f"coalesce({c}, median({c}::DOUBLE) FILTER (delta IS NOT NULL) OVER (), 0) AS {c}"
            for c in _NUMERIC_COLUMNS
        ),
        *(f"coalesce({c}, 'missing') AS {c}" for c in _CATEGORICAL_COLUMNS),
    ]
)

IMPUTE_FROM_TRAIN = f"""
SELECT id, split, p.* EXCLUDE (id, element_id) REPLACE ({_IMPUTE_EXPRS})
FROM ({PROJECT_SELECTED}) p JOIN (SELECT id, split FROM ({HOLDOUT_SPLIT})) USING (id)"""

_SCALE_EXPRS = ", ".join(
    f"""({c} - (SELECT avg({c}) FROM train)) / (
        SELECT CASE WHEN min({c}) = max({c}) THEN 1 ELSE stddev_pop({c}) END FROM train) AS {c}"""
    for c in _NUMERIC_COLUMNS
)
_INDEX_EXPRS = ", ".join(
    f"list_position((SELECT list(DISTINCT {c} ORDER BY {c}) FROM train), {c}) - 1 AS {c}_index"
    for c in _CATEGORICAL_COLUMNS
)

PREPROCESS_FEATURES = f"""
WITH filled AS MATERIALIZED ({IMPUTE_FROM_TRAIN}),
train AS (SELECT * FROM filled WHERE split = 'train')
SELECT id, split, delta, {_SCALE_EXPRS}, repair::INTEGER AS repair, {_INDEX_EXPRS}
FROM filled WHERE EXISTS (SELECT * FROM train)"""
