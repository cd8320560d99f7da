"""Parse the JSON document in each raw table into typed columns.

Parsing preserves all rows. Null, blank, malformed and non-object documents are treated as empty.
Leaf fields are read as strings and then cast, so quoted numbers are accepted and values of the
wrong type become null. Any ``carried`` input columns are passed through after the parsed columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from platewear.features import columns
from platewear.functions.arrays import array_mean, array_sum
from platewear.functions.documents import parse_document
from platewear.functions.sql import array, pushdown_barrier, to_select_exprs
from platewear.functions.values import number, utc_time, whole_number, zoned_time

# A clean measurement has a valid timestamp and a positive or null thickness.
IS_CLEAN = "created_at IS NOT NULL AND (delta IS NULL OR delta > 0)"

# The repair flag of the parsed ``doc`` as a raw string, defaulting to 'false'.
REPAIR_TEXT = "coalesce(doc.repair, 'false')"

# The minimum allowed thickness is recorded for each of the first twelve belts (wall plate rings).
WALL_LIMITS = tuple(f"minDeltaWall{belt}" for belt in range(1, 13))
_INSTALL_LIMITS = ("rejDintK", "rejFound", "rejWallDev")


def _leaves(names: Iterable[str]) -> str:
    return ", ".join(f"{name}: STRING" for name in names)


def _with_parsed_document(
    raw_df: DataFrame, json_col: str, schema_ddl: str
) -> DataFrame:
    return raw_df.selectExpr("*", f"{parse_document(json_col, schema_ddl)} AS doc")


def _texts(field_mapping: dict[str, str]) -> dict[str, str]:
    """Build string column expressions from document fields, replacing nulls with empty strings."""
    return {
        column: f"coalesce(doc.{field}, '')" for column, field in field_mapping.items()
    }


_TANK_FIELDS = f"""
    {_leaves(["name", "d", "yearStart", "beltQuantity", "maxWallT", "minWallT"])},
    {_leaves(columns.TANK_STRING_COLUMNS)},
    loadBlocks: ARRAY<STRUCT<{_leaves(["H_max_j", "H_min_j", "load_cycle_quantity"])}>>,
    soilLayers: ARRAY<STRUCT<{_leaves(["soilType", "soilSalinity", "baseSoilT"])}>>,
    installData: STRUCT<{_leaves(_INSTALL_LIMITS)}>,
    diagnosticData: STRUCT<{_leaves([*WALL_LIMITS, "minDeltaBottom", "rejIncreaseDevK"])}>
"""


def parse_tanks(tanks: DataFrame, *carried: str) -> DataFrame:
    """Parse each tank's design attributes and summarize its loads, soil and thickness limits."""

    def parse_numeric_array(array_expr: str, parser=number) -> str:
        return f"array_compact(transform({array_expr}, leaf -> {parser('leaf')}))"

    array_exprs = {
        "highs": parse_numeric_array("doc.loadBlocks.H_max_j"),
        "lows": parse_numeric_array("doc.loadBlocks.H_min_j"),
        "cycles": parse_numeric_array(
            "doc.loadBlocks.load_cycle_quantity", whole_number
        ),
        "temperatures": parse_numeric_array("doc.soilLayers.baseSoilT"),
        "walls": parse_numeric_array(
            array(f"doc.diagnosticData.{name}" for name in WALL_LIMITS)
        ),
    }
    attribute_exprs = {
        "diameter": number("doc.d"),
        "yearStart": whole_number("doc.yearStart", "INT"),
        "beltQuantity": whole_number("doc.beltQuantity", "INT"),
        **{name: f"doc.{name}" for name in columns.TANK_STRING_COLUMNS},
        "maxWallT": number("doc.maxWallT"),
        "minWallT": number("doc.minWallT"),
        "load_h_max": "array_max(highs)",
        "load_h_min": "array_min(lows)",
        "load_amplitude": "array_max(highs) - array_min(lows)",
        "load_cycles_total": array_sum("cycles"),
        "load_blocks_count": "coalesce(array_size(doc.loadBlocks), 0)",
        "soil_layers_count": "coalesce(array_size(doc.soilLayers), 0)",
        "soil_min_temp": "array_min(temperatures)",
        "soil_avg_temp": array_mean("temperatures"),
        "soil_has_peat": "IF(array_contains(doc.soilLayers.soilType, 'peat'), 1, 0)",
        "soil_has_salted": "IF(array_contains(doc.soilLayers.soilSalinity, 'salted'), 1, 0)",
        **{name: number(f"doc.installData.{name}") for name in _INSTALL_LIMITS},
        "min_delta_wall_avg": array_mean("walls"),
        "min_delta_wall_min": "array_min(walls)",
        "min_delta_bottom": number("doc.diagnosticData.minDeltaBottom"),
        "rejIncreaseDevK": number("doc.diagnosticData.rejIncreaseDevK"),
    }
    return (
        _with_parsed_document(tanks, "obj", _TANK_FIELDS)
        .selectExpr("*", *to_select_exprs(array_exprs))
        .selectExpr("tank_id", "org_id", *to_select_exprs(attribute_exprs), *carried)
    )


def parse_soil_layers(tanks: DataFrame) -> DataFrame:
    """Explode tanks into one row per soil layer, with the tank's key, name and diameter."""
    return (
        _with_parsed_document(tanks, "obj", _TANK_FIELDS)
        .selectExpr(
            "tank_id",
            "doc.name",
            f"{number('doc.d')} AS d",
            "posexplode(doc.soilLayers) AS (layer_index, layer)",
        )
        .selectExpr(
            "tank_id",
            "layer_index",
            "name",
            "d",
            "layer.soilType",
            "layer.soilSalinity",
            f"{number('layer.baseSoilT')} AS baseSoilT",
        )
    )


def parse_thickness_limits(tanks: DataFrame, *carried: str) -> DataFrame:
    """Parse each tank's minimum allowed thickness: ``wall_limits`` by belt and ``bottom_limit``."""
    wall_limits_expr = array(
        number(f"doc.diagnosticData.{name}") for name in WALL_LIMITS
    )
    limit_exprs = {
        "wall_limits": wall_limits_expr,
        "bottom_limit": number("doc.diagnosticData.minDeltaBottom"),
    }
    parsed_df = _with_parsed_document(tanks, "obj", _TANK_FIELDS)
    return parsed_df.selectExpr("tank_id", *to_select_exprs(limit_exprs), *carried)


def parse_elements(elements: DataFrame, *carried: str) -> DataFrame:
    """Parse each element's location on the tank, test method and weld attributes."""
    field_mapping = {name: name for name in columns.ELEMENT_STRING_COLUMNS}
    field_mapping.update(r_part="rPart", r_subpart="rSubpart")
    return _with_parsed_document(
        elements, "obj", _leaves(field_mapping.values())
    ).selectExpr(
        "element_id",
        "tank_id",
        "tag",
        *to_select_exprs(_texts(field_mapping)),
        *carried,
    )


def parse_activities(activities: DataFrame, *carried: str) -> DataFrame:
    """Parse each inspection's description, type and subtype; pass through ``carried`` columns."""
    field_mapping = {name: name for name in columns.ACTIVITY_STRING_COLUMNS}
    field_mapping.update(activity_description="description")
    return _with_parsed_document(
        activities, "obj_new", _leaves(field_mapping.values())
    ).selectExpr("id", "tank_id", *to_select_exprs(_texts(field_mapping)), *carried)


def parse_measurements(
    measurements: DataFrame, *carried: str, compact: bool = False
) -> DataFrame:
    """Parse each measurement's timestamp, thickness and defect; pass through ``carried`` columns.

    In ``compact`` mode, timestamps must have a ``T`` separator and a time zone, and ``repair``
    remains a string.
    """
    schema_ddl = _leaves(
        ["createdAt", "delta", "H", "L", "W", "repair", *columns.DEFECT_STRING_COLUMNS]
    )
    parse_timestamp = zoned_time if compact else utc_time
    filter_col_exprs = {
        "created_at": parse_timestamp("doc.createdAt"),
        "delta": number("doc.delta"),
    }
    detail_exprs = {
        **{f"defect_{dimension}": number(f"doc.{dimension}") for dimension in "HLW"},
        "repair": REPAIR_TEXT if compact else "doc.repair <=> 'true'",
        **_texts({name: name for name in columns.DEFECT_STRING_COLUMNS}),
    }
    return _with_parsed_document(measurements, "obj", schema_ddl).selectExpr(
        "id",
        "element_id",
        "activity_id",
        pushdown_barrier(filter_col_exprs),
        *to_select_exprs(detail_exprs),
        *carried,
    )


def parse_clean_measurements(measurements: DataFrame, *carried: str) -> DataFrame:
    """Parse measurements and keep those with a valid timestamp and a positive or null thickness."""
    return parse_measurements(measurements, *carried).filter(IS_CLEAN)


def parse_labelled_measurements(measurements: DataFrame, *carried: str) -> DataFrame:
    """Parse measurements in compact mode and keep those with a non-null thickness."""
    return parse_measurements(measurements, *carried, compact=True).filter(
        "delta IS NOT NULL"
    )
