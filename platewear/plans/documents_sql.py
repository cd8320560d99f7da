"""DuckDB reference queries for :mod:`platewear.plans.documents`."""

from platewear.plans.attributes_sql import (
    documents,
    json_array_items,
    json_number,
    json_text,
)
from platewear.sources.schemas import RAW_TABLES, TANKS

_JSON_TYPE = """CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    ELSE 'number' END"""


def _union_all(statements) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _foreign_key_audit_sql(
    table: str, primary_key: str, foreign_key: str, target_table: str, target_key: str
) -> str:
    orphan_filter = f"FILTER (r.{foreign_key} IS NOT NULL AND copies IS NULL)"
    return f"""
    SELECT '{table}.{foreign_key}' AS link, count(*) AS row_count,
        count(*) - count(DISTINCT r.{primary_key}) AS repeated_rows,
        count(*) FILTER (r.{foreign_key} IS NULL) AS null_rows,
        count(*) {orphan_filter} AS orphan_rows, count(DISTINCT r.{foreign_key}) {orphan_filter} AS orphan_keys,
        count(*) FILTER (copies > 1) AS multiplied_rows,
        coalesce(sum(coalesce(copies, 1)), 0)::BIGINT AS joined_rows
    FROM {table} r
    LEFT JOIN (SELECT {target_key} AS found, count(*) AS copies FROM {target_table} GROUP BY 1)
        ON found = r.{foreign_key}"""


def _values(source_sql: str, enter_arrays: bool) -> str:
    """Build a query for all values nested in ``doc``, with ``row_key``, ``path`` and ``json_type``."""
    container_types = "'OBJECT', 'ARRAY'" if enter_arrays else "'OBJECT'"
    return f"""
    WITH RECURSIVE found(row_key, path, value) AS (
        SELECT row_key, NULL::VARCHAR, doc FROM ({source_sql})
        UNION ALL
        SELECT row_key,
            CASE WHEN json_type(f.value) = 'ARRAY' THEN f.path || '[]'
                ELSE concat_ws('.', f.path, child.key) END,
            coalesce(child.value, 'null'::JSON)
        FROM (SELECT * FROM found WHERE json_type(value) IN ({container_types})) f, json_each(f.value) child
    )
    SELECT *, {_JSON_TYPE} AS json_type FROM found WHERE path IS NOT NULL"""


def _leaves(source_sql: str, scalar_columns: list[str]) -> str:
    return f"""
    SELECT * REPLACE (CASE WHEN path IN {tuple(scalar_columns)} THEN path || '_json' ELSE path END AS path)
    FROM ({_values(source_sql, enter_arrays=False)}) WHERE json_type <> 'object'"""


def _numbered_documents_sql(table: str, json_column: str) -> str:
    return f"SELECT *, row_number() OVER () AS row_key FROM {documents(table, json_column)}"


def _flat_column_counts_sql(
    output_name: str,
    table: str,
    scalar_columns: list[str],
    json_column: str,
    keep: str = "true",
) -> str:
    scalar_counts_sql = _union_all(
        f"SELECT '{c}' AS column_name, count(nullif({c}::VARCHAR, '')) AS filled_count FROM {table}"
        for c in scalar_columns
    )
    return f"""
    SELECT '{output_name}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count,
        filled_count
    FROM ({scalar_counts_sql} UNION ALL
        SELECT path, count(nullif(value ->> '$', ''))
        FROM ({_leaves(_numbered_documents_sql(table, json_column), scalar_columns)}) WHERE {keep} GROUP BY path)"""


SOURCE_KEY_AUDIT = _union_all(
    [
        _foreign_key_audit_sql(
            "element_data", "id", "element_id", "tank_elements", "element_id"
        ),
        _foreign_key_audit_sql("element_data", "id", "activity_id", "activities", "id"),
        _foreign_key_audit_sql(
            "tank_elements", "element_id", "tank_id", "tanks", "tank_id"
        ),
        _foreign_key_audit_sql("activities", "id", "tank_id", "tanks", "tank_id"),
    ]
)

JSON_ERROR_ROWS = _union_all(rf"""
    SELECT '{t.name}' AS table_name, {t.key} AS row_id, {t.document} AS document, count(*) AS copies
    FROM {t.name} WHERE regexp_matches({t.document}, '\S') AND NOT json_valid({t.document})
    GROUP BY ALL""" for t in RAW_TABLES)

JSON_SCHEMA_DISCOVERY = _union_all(
    f"""
    SELECT '{t.name}' AS table_name, path, json_type, count(*) AS value_count,
        count(DISTINCT row_key) AS row_count
    FROM ({_values(_numbered_documents_sql(t.name, t.document), enter_arrays=True)}) GROUP BY ALL"""
    for t in RAW_TABLES
)

_TANK_DOCUMENTS = f"SELECT tank_id AS row_key, doc FROM {documents('tanks')}"

JSON_FLATTEN = f"""
SELECT row_key AS tank_id, path, json_type,
    CASE WHEN json_type IN ('string', 'boolean') THEN value ->> '$' END AS text_value,
    CASE WHEN json_type = 'number' THEN value::DOUBLE END AS number_value,
    CASE WHEN json_type = 'array' THEN json_array_length(value)::INTEGER END AS array_length
FROM ({_leaves(_TANK_DOCUMENTS, ["tank_id", "org_id"])})"""

_SOIL_LAYERS = f"""(
    SELECT tank_id, (generate_subscripts({json_array_items("soilLayers")}, 1) - 1)::INTEGER AS layer_index,
        {json_text("name")} AS name, {json_number("d")} AS d, unnest({json_array_items("soilLayers")}) AS layer
    FROM {documents("tanks")})"""

JSON_CHILD_TABLE = f"""
SELECT * EXCLUDE (layer), {json_text("soilType", "layer")} AS soilType,
    {json_text("soilSalinity", "layer")} AS soilSalinity,
    {json_number("baseSoilT", "layer")} AS baseSoilT
FROM {_SOIL_LAYERS}"""

_LAYER_COLUMNS = _flat_column_counts_sql(
    "tank_soilLayers", _SOIL_LAYERS, ["tank_id", "layer_index", "name", "d"], "layer"
)

NORMALIZE_TABLES = _union_all(
    [
        *(
            _flat_column_counts_sql(
                f"{t.export_name}_flat",
                t.name,
                list(t.columns)[:-1],
                t.document,
                keep=(
                    "split_part(path, '.', 1) <> 'soilLayers'" if t is TANKS else "true"
                ),
            )
            for t in RAW_TABLES
        ),
        f"SELECT * FROM ({_LAYER_COLUMNS}) WHERE row_count > 0",
    ]
)
