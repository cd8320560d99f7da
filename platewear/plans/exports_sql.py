"""DuckDB SQL equivalents of the jobs in :mod:`platewear.plans.exports`."""

from platewear.plans.attributes_sql import documents, is_decimal, json_text
from platewear.plans.feature_tables_sql import (
    FEATURE_TABLE_COMPACT,
    FEATURE_TABLE_FULL,
    override_tables,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*)'


def key_value(text: str) -> str:
    """Return SQL that parses ``text`` as an exact 64-bit integer, or NULL if it is not one.

    The decimal point is shifted with string operations to avoid losing precision.
    """
    int_part = rf"regexp_extract({text}, '^ *[+-]?([0-9]*)', 1)"
    digits = rf"({int_part} || regexp_extract({text}, '\.([0-9]*)', 1))"
    exponent = (
        f"coalesce(TRY_CAST(regexp_extract({text}, '[eE](.*)', 1) AS INTEGER), 0)"
    )
    int_length = f"least(greatest(len({int_part}) + {exponent}, 0), 1000)::INTEGER"
    sign = f"CASE WHEN trim({text}) LIKE '-%' THEN '-0' ELSE '0' END"
    return f"""CASE WHEN {is_decimal(text)} AND trim(substr({digits}, {int_length} + 1), '0') = ''
        THEN TRY_CAST({sign} || rpad({digits}, {int_length}, '0') AS BIGINT) END"""


_SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
        nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)
    ] END AS fields
FROM (
    SELECT *, CASE WHEN line_no = 1 AND starts_with(line_text, chr(65279)) THEN line_text[2:]
        ELSE line_text END AS line
    FROM export_lines
)"""

KNOWN_FILE_LINES = f"""
SELECT *, coalesce(len(fields) = width, false) AS well_formed
FROM ({_SPLIT_LINES})
JOIN (VALUES ('tank.csv', 3), ('Activity.csv', 3), ('element.csv', 4), ('ElementData.csv', 4))
    widths(file_name, width) USING (file_name)"""

_VALID_RECORDS = f"SELECT * FROM ({KNOWN_FILE_LINES}) WHERE well_formed AND line_no > 1"

KEY_CELLS = f"""
SELECT line_id, file_name, column_name, coalesce(fields[place], '') AS raw_text
FROM ({_VALID_RECORDS})
JOIN (VALUES ('tank.csv', 'tank_id', 1), ('element.csv', 'element_id', 1),
    ('element.csv', 'tank_id', 2), ('ElementData.csv', 'element_id', 2),
    ('ElementData.csv', 'Activity_id', 3), ('Activity.csv', 'id', 1), ('Activity.csv', 'tank_id', 2)
) join_keys(file_name, column_name, place) USING (file_name)"""

CSV_INFER_TYPES = f"""
WITH cells AS MATERIALIZED (
    SELECT export_id, file_name, line_no, len(fields) AS width,
        generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS cell
    FROM ({_SPLIT_LINES})
)
SELECT export_id, file_name, position, coalesce(h.cell, '') AS column_name,
    CASE WHEN count(r.cell) = 0 THEN 'string'
        WHEN count(r.cell) = count(TRY_CAST(r.cell AS BIGINT))
            FILTER (regexp_full_match(r.cell, ' *[+-]?[0-9]+ *')) THEN 'bigint'
        WHEN count(r.cell) = count(*) FILTER ({is_decimal("r.cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(r.line_no) AS record_count, count(r.line_no) - count(r.cell) AS empty_count
FROM (SELECT * FROM cells WHERE line_no = 1) h
LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1) r USING (export_id, file_name, width, position)
GROUP BY export_id, file_name, position, h.cell"""

CSV_SCAN_TOLERANT = f"""
SELECT export_id, file_name, fields[1] AS field_1, fields[2] AS field_2,
    CASE WHEN width = 4 THEN fields[3] END AS field_3, fields[width] AS document
FROM ({_VALID_RECORDS})"""

COERCE_KEYS = f"""
SELECT file_name, column_name, raw_text, {key_value("raw_text")} AS key_value,
    count(*) AS record_count
FROM ({KEY_CELLS}) GROUP BY file_name, column_name, raw_text"""


def _select_records(
    file_name: str, key_columns: list[str], string_columns: list[str]
) -> str:
    select_list = ", ".join(
        f"{key_value(f'fields[{i}]') if name in key_columns else f'fields[{i}]'} AS {name}"
        for i, name in enumerate([*key_columns, *string_columns], start=1)
    )
    return (
        f"SELECT {select_list} FROM ({_VALID_RECORDS}) WHERE file_name = '{file_name}'"
    )


_EXPORTED_TABLES = {
    "tanks": _select_records("tank.csv", ["tank_id", "org_id"], ["obj"]),
    "tank_elements": _select_records(
        "element.csv", ["element_id", "tank_id"], ["tag", "obj"]
    ),
    "element_data": _select_records(
        "ElementData.csv", ["id", "element_id", "activity_id"], ["obj"]
    ),
    "activities": _select_records("Activity.csv", ["id", "tank_id"], ["obj_new"]),
}

CSV_EXPORTS_TO_FEATURES = override_tables(FEATURE_TABLE_FULL, **_EXPORTED_TABLES)

CSV_EXPORTS_TO_COMPACT = override_tables(FEATURE_TABLE_COMPACT, **_EXPORTED_TABLES)

CSV_ROUND_TRIP = f"""
SELECT id, tank_id, nullif(obj_new, '') AS obj_new,
    nullif({json_text("description")}, '') AS activity_description
FROM {documents("activities", "obj_new")}"""
