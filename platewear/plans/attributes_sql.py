"""DuckDB reference queries for :mod:`platewear.plans.attributes`."""


def documents(table: str, column: str = "obj") -> str:
    """Build a subquery that adds ``doc``: the JSON object in ``column``, or else an empty object."""
    return f"""(
        SELECT *, CASE WHEN NOT coalesce(json_valid({column}), false) THEN '{{}}'
            WHEN json_type({column}) = 'OBJECT' THEN {column} ELSE '{{}}' END::JSON AS doc
        FROM {table})"""


def is_decimal(text_expr: str) -> str:
    """Build a predicate that checks whether ``text_expr`` is a decimal number."""
    return rf"regexp_full_match({text_expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def json_text(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts the string at a JSON path."""
    return f"json_extract_string({doc}, '$.{path}')"


def json_number(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts the finite number at a JSON path, or null."""
    text_expr = json_text(path, doc)
    number_expr = f"TRY_CAST(trim({text_expr}) AS DOUBLE)"
    return f"CASE WHEN {is_decimal(text_expr)} AND isfinite({number_expr}) THEN {number_expr} END"


def json_integer(path: str, doc: str = "doc", sql_type: str = "INTEGER") -> str:
    """Build an expression that extracts the integer at a JSON path, or null."""
    number_expr = json_number(path, doc)
    return f"CASE WHEN {number_expr} % 1 = 0 THEN TRY_CAST({number_expr} AS {sql_type}) END"


def json_array_items(path: str) -> str:
    """Build an expression that lists the array items at a path in ``doc``; empty for non-arrays."""
    return f"json_extract(doc, '$.{path}[*]')"


def _text_or_empty(*names: str) -> str:
    return ", ".join(f"coalesce({json_text(name)}, '') AS {name}" for name in names)


_DESIGN_COLUMNS = f"""
    {json_number("d")} AS diameter,
    {json_integer("yearStart")} AS yearStart,
    {json_integer("beltQuantity")} AS beltQuantity,
    {json_text("tankType")} AS tankType,
    {json_text("tankFluid")} AS tankFluid,
    {json_text("fluidCorr")} AS fluidCorr,
    {json_text("steelGradeWall")} AS steelGradeWall,
    {json_text("baseType")} AS baseType,
    {json_text("roof_type")} AS roof_type,
    {json_number("maxWallT")} AS maxWallT,
    {json_number("minWallT")} AS minWallT"""

_LOAD_COLUMNS = f"""
    list_max([{json_number("H_max_j", "b")} FOR b IN {json_array_items("loadBlocks")}]) AS load_h_max,
    list_min([{json_number("H_min_j", "b")} FOR b IN {json_array_items("loadBlocks")}]) AS load_h_min,
    load_h_max - load_h_min AS load_amplitude,
    list_sum([{json_integer("load_cycle_quantity", "b", "BIGINT")}
        FOR b IN {json_array_items("loadBlocks")}])::BIGINT AS load_cycles_total,
    len({json_array_items("loadBlocks")})::INTEGER AS load_blocks_count"""

_SOIL_COLUMNS = f"""
    len({json_array_items("soilLayers")})::INTEGER AS soil_layers_count,
    list_min([{json_number("baseSoilT", "s")} FOR s IN {json_array_items("soilLayers")}]) AS soil_min_temp,
    list_avg([{json_number("baseSoilT", "s")} FOR s IN {json_array_items("soilLayers")}]) AS soil_avg_temp,
    list_contains([{json_text("soilType", "s")} FOR s IN {json_array_items("soilLayers")}], 'peat')::INTEGER
        AS soil_has_peat,
    list_contains([{json_text("soilSalinity", "s")} FOR s IN {json_array_items("soilLayers")}],
        'salted')::INTEGER AS soil_has_salted"""

_WALL_COLUMNS = ", ".join(
    json_number(f"diagnosticData.minDeltaWall{ring}") for ring in range(1, 13)
)
_LIMIT_COLUMNS = f"""
    {json_number("installData.rejDintK")} AS rejDintK,
    {json_number("installData.rejFound")} AS rejFound,
    {json_number("installData.rejWallDev")} AS rejWallDev,
    list_avg([{_WALL_COLUMNS}]) AS min_delta_wall_avg,
    list_min([{_WALL_COLUMNS}]) AS min_delta_wall_min,
    {json_number("diagnosticData.minDeltaBottom")} AS min_delta_bottom,
    {json_number("diagnosticData.rejIncreaseDevK")} AS rejIncreaseDevK"""

TANK_ATTRIBUTES = f"SELECT tank_id, org_id, {_DESIGN_COLUMNS} FROM {documents('tanks')}"
LOAD_BLOCK_STATS = f"SELECT tank_id, {_LOAD_COLUMNS} FROM {documents('tanks')}"
SOIL_LAYER_STATS = f"SELECT tank_id, {_SOIL_COLUMNS} FROM {documents('tanks')}"
DIAGNOSTIC_STATS = f"SELECT tank_id, {_LIMIT_COLUMNS} FROM {documents('tanks')}"
TANK_DETAILS = f"SELECT tank_id, {_DESIGN_COLUMNS}, {_LOAD_COLUMNS}, {_SOIL_COLUMNS}, {_LIMIT_COLUMNS} FROM {documents('tanks')}"

ELEMENT_ATTRIBUTES = f"""
SELECT element_id, tank_id, tag,
    coalesce({json_text("rPart")}, '') AS r_part,
    coalesce({json_text("rSubpart")}, '') AS r_subpart,
    {_text_or_empty("controlType", "weldFinish", "weldMethod", "weldType")}
FROM {documents("tank_elements")}"""

ACTIVITY_FIELDS = f"""
SELECT id, tank_id, coalesce({json_text("description")}, '') AS activity_description,
    {_text_or_empty("activityType", "act_subtype")}
FROM {documents("activities", "obj_new")}"""

_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)(?:([T ])((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?"
    r"(Z|([+-])(\d\d):?([0-5]\d))?)?$"
)

# Measurements with both lenient and strict timestamps, plus ``repair`` as a string.
MEASUREMENT_DETAILS = f"""
WITH split AS (
    SELECT *, regexp_extract({json_text("createdAt")}, '{_TIMESTAMP_PATTERN}',
        ['day', 'gap', 'clock', 'fraction', 'zone', 'sign', 'hours', 'minutes']) AS t
    FROM {documents("element_data")}
), local AS (
    SELECT *,
        TRY_CAST(trim(t.day || ' ' || t.clock || left(t.fraction, 7)) AS TIMESTAMP) AS local_time,
        coalesce(TRY_CAST(t.hours AS INTEGER) * 60 + TRY_CAST(t.minutes AS INTEGER), 0)
            * CASE t.sign WHEN '-' THEN -1 ELSE 1 END AS east
    FROM split
)
SELECT id, element_id, activity_id,
    CASE WHEN abs(east) <= 1080 THEN local_time - to_minutes(east) END AS created_at,
    {json_number("delta")} AS delta,
    {json_number("H")} AS defect_H,
    {json_number("L")} AS defect_L,
    {json_number("W")} AS defect_W,
    coalesce({json_text("repair")} = 'true', false) AS repair,
    {_text_or_empty("defectKind", "defectType", "geometryDefect")},
    CASE WHEN t.gap = 'T' AND t.zone <> '' THEN created_at END AS strict_time,
    coalesce({json_text("repair")}, 'false') AS repair_text
FROM local"""

MEASUREMENT_FIELDS = (
    f"SELECT * EXCLUDE (strict_time, repair_text) FROM ({MEASUREMENT_DETAILS})"
)

CLEAN_MEASUREMENTS = f"""
SELECT * FROM ({MEASUREMENT_FIELDS}) WHERE created_at IS NOT NULL AND coalesce(delta > 0, true)"""
