"""SQL expressions for parsing JSON documents, with or without a known schema.

Documents are parsed as ``VARIANT``, which accepts only strict JSON, returns no partial results for
truncated input and distinguishes an array from a string that looks like one.
"""

from __future__ import annotations

_VARIANT_MAP_TYPE = "MAP<STRING, VARIANT>"
_VARIANT_ARRAY_TYPE = "ARRAY<VARIANT>"
_EMPTY_VALUES_EXPR = "CAST(array() AS ARRAY<STRUCT<path: STRING, value: VARIANT>>)"


def parse_document(text: str, fields: str) -> str:
    """Parse the given struct fields from a JSON object. Any other input gives a null struct."""
    return f"try_cast(try_parse_json({text}) AS STRUCT<{fields}>)"


def is_malformed(text: str, parsed: str | None = None) -> str:
    """Check whether ``text`` is neither blank nor valid JSON.

    If the text has already been parsed, pass its variant as ``parsed`` to avoid parsing it again.
    """
    return (
        rf"({parsed or f'try_parse_json({text})'} IS NULL AND {text} RLIKE r'(?U)\S')"
    )


def json_type(value: str) -> str:
    """Return the JSON type of a variant: object, array, string, number, boolean or null."""
    return f"""coalesce(
        try_element_at(
            map('OBJE', 'object', 'ARRA', 'array', 'STRI', 'string', 'BOOL', 'boolean',
                'VOID', 'null'),
            left(schema_of_variant({value}), 4)),
        'number')"""


def flatten_document(text: str, enter_arrays: bool, parsed: str | None = None) -> str:
    """Flatten a JSON object into a ``(path, value)`` pair for every value below the root.

    Field names are joined with dots, and array items append ``[]``. The breadth-first traversal
    expands one level per step; the number of opening brackets in the text bounds the step count.
    If the text has already been parsed, pass its variant as ``parsed`` to avoid parsing it again.
    """
    parsed = parsed or f"try_parse_json({text})"
    top_level = f"""coalesce(
        transform(map_entries(try_cast({parsed} AS {_VARIANT_MAP_TYPE})),
                  member -> named_struct('path', member.key, 'value', member.value)),
        {_EMPTY_VALUES_EXPR})"""
    object_members = f"""transform(map_entries(try_cast(node.value AS {_VARIANT_MAP_TYPE})),
        member -> named_struct(
            'path', concat(node.path, '.', member.key), 'value', member.value))"""
    array_items = f"""transform(try_cast(node.value AS {_VARIANT_ARRAY_TYPE}),
        item -> named_struct('path', concat(node.path, '[]'), 'value', item))"""
    children = f"coalesce({object_members}, {array_items if enter_arrays else 'NULL'}, {_EMPTY_VALUES_EXPR})"
    stripped_text = (
        f"replace(replace({text}, '{{'), '[')"
        if enter_arrays
        else f"replace({text}, '{{')"
    )
    bracket_count = f"octet_length({text}) - octet_length({stripped_text})"
    return f"""aggregate(
        array_repeat(0, coalesce({bracket_count} - 1, 0)),
        array({top_level}),
        (levels, step) -> IF(
            size(element_at(levels, -1)) = 0,
            levels,
            concat(levels, array(flatten(transform(element_at(levels, -1), node -> {children}))))),
        levels -> flatten(levels))"""
