"""Jobs that profile, validate and flatten the raw tables without assuming a JSON schema."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewear.features.parsing import parse_soil_layers
from platewear.functions.sql import array, text
from platewear.functions.values import number
from platewear.operators import flattening
from platewear.operators.frames import column_name, union_all
from platewear.operators.links import audit_foreign_key
from platewear.session import session_settings, run_concurrently
from platewear.sources import files
from platewear.sources.csv_files import read_csv, write_csv
from platewear.sources.schemas import (
    ACTIVITIES,
    JOINS,
    RAW_TABLES,
    TANKS,
    DocumentTable,
)
from platewear.sources.tables import RawTables
from platewear.workspace import output_path

log = logging.getLogger(__name__)

# Foreign keys of the raw tables, as (table, column, referenced table).
FOREIGN_KEYS = (
    *((table, column, target) for target, (table, column) in JOINS.items()),
    (ACTIVITIES, "tank_id", TANKS),
)

_TANK_STRUCT = (
    f"try_cast({flattening.PARSED_COLUMN} AS STRUCT<name: STRING, d: STRING>)"
)
SOIL_LAYERS = flattening.ChildArray(
    "soilLayers",
    "tank_id",
    "layer_index",
    {"name": f"{_TANK_STRUCT}.name", "d": number(f"{_TANK_STRUCT}.d")},
)


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each foreign key of the raw tables for nulls, orphans and join fan-out."""
    raw_tables = RawTables.read(spark, data_dir)
    return union_all(
        audit_foreign_key(
            raw_tables.stored(table),
            table.key,
            column,
            raw_tables.stored(target),
            target.key,
        ).selectExpr(f"'{table.name}.{column}' AS link", "*")
        for table, column, target in FOREIGN_KEYS
    )


def json_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed JSON document in the raw tables, with its table name and row ID."""
    raw_tables = RawTables.read(spark, data_dir)
    return union_all(
        flattening.malformed_documents(
            raw_tables[table], table.key, table.document
        ).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in RAW_TABLES
    )


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every JSON path in the raw tables, with its observed types and their counts."""
    raw_tables = RawTables.read(spark, data_dir)
    return union_all(
        flattening.profile_json_paths(raw_tables[table], table.document).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in RAW_TABLES
    )


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each tank document into dotted leaf paths and their values."""
    tanks_df = RawTables.read(spark, data_dir).tanks
    return flattening.explode_json_leaves(tanks_df, TANKS.key, TANKS.document)


def json_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per soil layer, with its tank's key, name and diameter."""
    return parse_soil_layers(RawTables.read(spark, data_dir).tanks)


def normalize_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each raw table with its JSON flattened to columns, and soil layers as a child table.

    Writes one CSV directory per table, plus ``malformed_documents``, under ``output``. Returns the
    row and non-null counts of every column, read back from the written files. If there are no soil
    layers, their table is skipped, or overwritten with an empty one if an earlier run created it.
    """
    output = output_path(spark, output, "normalized")
    raw_tables = RawTables.read(spark, data_dir)

    def flatten_table(table: DocumentTable) -> flattening.FlattenedTable:
        child_array = SOIL_LAYERS if table is TANKS else None
        return flattening.FlattenedTable(raw_tables[table], table.document, child_array)

    def write_flattened_table(
        table_name: str, build_df: Callable[[], DataFrame], skip_if_empty: bool = False
    ) -> DataFrame | None:
        flattened_df = build_df()
        path = f"{output}/{table_name}"
        should_include = not (skip_if_empty and flattened_df.isEmpty())
        if should_include or files.exists(spark, path):
            write_csv(flattened_df, path)
        if not should_include:
            return None
        counts_df = _count_non_nulls(spark, path, flattened_df.columns)
        return counts_df.selectExpr(f"{text(table_name)} AS table_name", "*")

    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        flattened_tables = run_concurrently(
            spark, {table: partial(flatten_table, table) for table in RAW_TABLES}
        )
        malformed_df = union_all(
            flattened.malformed(table.key).selectExpr(
                f"'{table.name}' AS table_name", "*"
            )
            for table, flattened in flattened_tables.items()
        )
        write_steps = [
            *(
                partial(write_flattened_table, f"{t.export_name}_flat", flattened.table)
                for t, flattened in flattened_tables.items()
            ),
            partial(
                write_flattened_table,
                f"tank_{SOIL_LAYERS.field}",
                flattened_tables[TANKS].child_table,
                skip_if_empty=True,
            ),
            partial(write_csv, malformed_df, f"{output}/malformed_documents"),
        ]
        write_results = run_concurrently(spark, dict(enumerate(write_steps)))
    log.info("Malformed documents are listed in %s/malformed_documents", output)
    return union_all(
        counts_df for counts_df in write_results.values() if counts_df is not None
    )


def _count_non_nulls(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    aliases = [f"cell{index}" for index in range(len(columns))]
    df = read_csv(spark, path, ", ".join(f"{alias} STRING" for alias in aliases))
    return (
        df.selectExpr(
            "count(*) AS row_count",
            f"{array(f'count({alias})' for alias in aliases)} AS filled",
        )
        .selectExpr("row_count", "posexplode(filled) AS (column_no, filled_count)")
        .selectExpr(
            f"{column_name(columns)} AS column_name", "row_count", "filled_count"
        )
    )
