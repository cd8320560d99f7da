"""Enrich measurements with element, tank and inspection attributes that need no history.

All joins are left joins: unmatched rows are kept, and duplicate join keys fan out. Spark chooses
each join strategy based on input size.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from platewear.features import columns
from platewear.features.parsing import parse_activities, parse_elements, parse_tanks
from platewear.functions.sql import to_select_exprs
from platewear.operators.skew import salted_join
from platewear.sources.schemas import ACTIVITIES, ELEMENTS, TANKS
from platewear.sources.tables import RawTables

# Reference date for day counts, and the fallback age in years for tanks without a start year.
EPOCH = "2000-01-01"
DEFAULT_TANK_AGE = 5

ROW_FEATURES = {
    "measurement_year": "year(created_at)",
    "measurement_month": "month(created_at)",
    "measurement_quarter": "quarter(created_at)",
    "days_since_epoch": f"datediff(created_at, DATE '{EPOCH}')",
    "tank_age": f"coalesce(try_subtract(year(created_at), yearStart), {DEFAULT_TANK_AGE})",
    "has_defect": "int(defect_H IS NOT NULL)",
    "defect_volume": " * ".join(
        f"coalesce({size_col}, 0D)" for size_col in columns.DEFECT_SIZE_COLUMNS
    ),
}


def join_elements_with_tanks(
    raw: RawTables, tanks: DataFrame | None = None
) -> DataFrame:
    """Left join elements to ``tanks``, which defaults to the parsed tank attributes."""
    tanks = raw.parsed(TANKS, parse_tanks).drop("org_id") if tanks is None else tanks
    elements = raw.parsed(ELEMENTS, parse_elements)
    return salted_join(elements, tanks, "tank_id", raw.hot(TANKS), "element_id", "left")


def join_activities(readings: DataFrame, raw: RawTables) -> DataFrame:
    """Left join readings to inspections, whose ``tank_id`` is renamed to ``tank_id_activity``."""
    activities = raw.parsed(ACTIVITIES, parse_activities).withColumnsRenamed(
        {"id": "activity_id", "tank_id": "tank_id_activity"}
    )
    return salted_join(
        readings, activities, "activity_id", raw.hot(ACTIVITIES), "id", "left"
    )


def with_row_features(
    df: DataFrame, feature_cols: Collection[str] = columns.FULL_TABLE_COLUMNS
) -> DataFrame:
    """Add the calendar, tank age and defect features listed in ``feature_cols``."""
    return df.selectExpr(
        "*",
        *to_select_exprs(
            {name: expr for name, expr in ROW_FEATURES.items() if name in feature_cols}
        ),
    )
