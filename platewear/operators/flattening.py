"""Flatten JSON documents with an unknown schema into relational tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from platewear.functions.arrays import category_index
from platewear.functions.documents import flatten_document, is_malformed, json_type
from platewear.functions.sql import (
    to_agg_columns,
    pushdown_barrier,
    to_select_exprs,
    quote,
    text,
)
from platewear.workspace import materialize

# Temporary VARIANT column holding the parsed document while a :class:`FlattenedTable` is built.
PARSED_COLUMN = "_parsed"


def malformed_documents(rows: DataFrame, key: str, json_col: str) -> DataFrame:
    """Return ``row_id``, ``document`` and ``copies`` for each non-blank, invalid JSON document."""
    return _deduplicate_with_counts(
        rows.filter(is_malformed(quote(json_col))), key, json_col
    )


def _deduplicate_with_counts(rows: DataFrame, key: str, json_col: str) -> DataFrame:
    return (
        rows.selectExpr(f"{quote(key)} AS row_id", f"{quote(json_col)} AS document")
        .groupBy("row_id", "document")
        .agg(*to_agg_columns({"copies": "count(*)"}))
    )


def profile_json_paths(rows: DataFrame, json_col: str) -> DataFrame:
    """Count the values and rows for each combination of path and JSON type in the documents."""
    typed_paths = f"""transform({flatten_document(quote(json_col), enter_arrays=True)},
        node -> concat({json_type("node.value")}, ' ', node.path))"""
    aggs = {"value_count": "sum(occurrences)", "row_count": "count(*)"}
    return (
        rows.selectExpr(pushdown_barrier({"found": typed_paths}))
        .selectExpr(
            """inline(transform(array_distinct(found), entry -> named_struct(
                'entry', entry, 'occurrences', size(found) - size(array_remove(found, entry)))))"""
        )
        .groupBy("entry")
        .agg(*to_agg_columns(aggs))
        .selectExpr(
            "substring(entry, instr(entry, ' ') + 1) AS path",
            "substring_index(entry, ' ', 1) AS json_type",
            *aggs,
        )
    )


def _leaves(
    json_col: str, reserved_names: Sequence[str], parsed: str | None = None
) -> str:
    """Return SQL for a document's non-object values, without descending into arrays.

    Paths that collide with ``reserved_names`` get a ``_json`` suffix.
    """
    is_reserved = f"node.path IN ({', '.join([*map(text, reserved_names), 'NULL'])})"
    return f"""transform(
        filter({flatten_document(quote(json_col), enter_arrays=False, parsed=parsed)},
               node -> try_cast(node.value AS STRUCT<>) IS NULL),
        node -> named_struct(
            'path', IF({is_reserved}, concat(node.path, '_json'), node.path), 'value', node.value))"""


def explode_json_leaves(rows: DataFrame, key: str, json_col: str) -> DataFrame:
    """Return one row per JSON leaf with its dotted path, type and value. Arrays aren't exploded."""
    passthrough_cols = [name for name in rows.columns if name != json_col]
    return (
        rows.selectExpr(quote(key), f"inline({_leaves(json_col, passthrough_cols)})")
        .selectExpr("*", f"{json_type('value')} AS json_type")
        .selectExpr(
            quote(key),
            "path",
            "json_type",
            "IF(json_type IN ('string', 'boolean'), string(value), NULL) AS text_value",
            "IF(json_type = 'number' AND abs(try_cast(value AS DOUBLE)) < double('Infinity'),"
            " try_cast(value AS DOUBLE), NULL) AS number_value",
            "array_size(try_cast(value AS ARRAY<VARIANT>)) AS array_length",
        )
    )


class ChildArray(NamedTuple):
    """A top-level array to explode into a child table.

    Each child row has the parent's ``key``, its ``index`` in the array, and the ``inherited``
    expressions evaluated against the parent's ``PARSED_COLUMN``.
    """

    field: str
    key: str
    index: str
    inherited: Mapping[str, str]


class FlattenedTable:
    """A table whose JSON documents are parsed once and materialized as leaf paths and values."""

    def __init__(self, rows: DataFrame, json_col: str, child: ChildArray | None = None):
        self._plain = [name for name in rows.columns if name != json_col]
        self._child = child
        leaves = _leaves(json_col, self._plain, PARSED_COLUMN)
        raw = quote(json_col)
        extra_exprs = {
            "_malformed": f"IF({is_malformed(raw, PARSED_COLUMN)}, {raw}, NULL)"
        }
        if child:
            is_child_path = (
                f"startswith(concat(leaf.path, '.'), {text(child.field + '.')})"
            )
            leaves = f"filter({leaves}, leaf -> NOT {is_child_path})"
            field = quote(child.field)
            items = (
                f"try_cast({PARSED_COLUMN} AS STRUCT<{field}: ARRAY<VARIANT>>).{field}"
            )
            item_leaves = _leaves(
                json_col, [child.key, child.index, *child.inherited], "_item"
            )
            extra_exprs["_items"] = (
                f"transform({items}, _item -> {_stringify_leaves(item_leaves)})"
            )
            extra_exprs["_inherited"] = (
                f"struct({', '.join(to_select_exprs(child.inherited))})"
            )
        parsed_df = rows.selectExpr(
            "*", pushdown_barrier({PARSED_COLUMN: f"try_parse_json({raw})"})
        )
        select_exprs = to_select_exprs(
            {**extra_exprs, "_leaves": _stringify_leaves(leaves)}
        )
        self._rows = materialize(
            parsed_df.selectExpr(*map(quote, self._plain), *select_exprs)
        )

    def table(self) -> DataFrame:
        """Return the parent table, with a string column per leaf path outside the child array.

        Strings preserve every value of a mixed-type path; arrays remain JSON. Paths are
        case-sensitive, so two column names may differ only in case.
        """
        return _pivot_leaves(self._rows, self._plain)

    def child_table(self) -> DataFrame:
        """Return one row per element of the child array, flattened as in :meth:`table`."""
        _, key, index, inherited = self._child
        explode_expr = f"posexplode(_items) AS ({quote(index)}, _leaves)"
        items_df = self._rows.selectExpr(quote(key), explode_expr, "_inherited.*")
        return _pivot_leaves(items_df, [key, index, *inherited])

    def malformed(self, key: str) -> DataFrame:
        """Return the invalid JSON documents, in the format of :func:`malformed_documents`."""
        return _deduplicate_with_counts(
            self._rows.filter("_malformed IS NOT NULL"), key, "_malformed"
        )


def _stringify_leaves(leaves: str) -> str:
    return f"transform({leaves}, leaf -> struct(leaf.path AS path, string(leaf.value) AS value))"


def _pivot_leaves(rows: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Pivot leaves into one column per path.

    Each leaf's column index is looked up once, and gaps between leaves are padded with nulls.
    """
    paths_df = rows.selectExpr("explode(_leaves.path)").distinct()
    paths = sorted(path for (path,) in paths_df.collect())
    column_index = category_index("leaf.path", paths)
    sorted_leaves = f"""sort_array(transform(filter(_leaves, leaf -> leaf.value IS NOT NULL),
        (leaf, turn) -> struct({column_index} AS place, turn, leaf.value AS value)))"""
    step = "leaf.place - nvl(get(_placed, turn - 1).place, 0)"
    padded = f"array_append(array_repeat(string(NULL), {step} - 1), leaf.value)"
    row_values = f"flatten(transform(_placed, (leaf, turn) -> IF({step} = 0, array(), {padded})))"
    quoted_cols = list(map(quote, passthrough_cols))
    return (
        rows.selectExpr(*quoted_cols, pushdown_barrier({"_placed": sorted_leaves}))
        .selectExpr(*quoted_cols, pushdown_barrier({"_cells": row_values}))
        .selectExpr(*quoted_cols, *(f"get(_cells, {i})" for i in range(len(paths))))
        .toDF(*passthrough_cols, *paths)
    )
