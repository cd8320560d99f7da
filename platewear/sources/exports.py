"""Read and validate CSV exports that may contain malformed lines.

An export is a folder of CSV files with one record per line. Lines are validated independently, so
a truncated line or stray quote never corrupts adjacent records, and files of any size are read in
parallel. Spark's CSV reader is not used here because it silently repairs stray quotes and skips
blank lines, whereas every line must be either accepted or rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from platewear.functions.sql import (
    to_agg_columns,
    array,
    pushdown_barrier,
    to_select_exprs,
)
from platewear.functions.values import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    matches,
    whole_number,
)
from platewear.sources import files
from platewear.sources.csv_files import split_lines
from platewear.sources.schemas import EXPORT_LINES, RAW_TABLES, DocumentTable
from platewear.sources.tables import (
    RawTables,
    read_table,
    spread,
    table_path,
    build_cast_exprs,
)
from platewear.workspace import materialize

FILE_KEY_COLUMNS = ["export_id", "file_name"]


def read_export_lines(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> DataFrame:
    """Return one row per export line: ``export_id``, ``file_name``, ``line_no``, ``line_text``.

    ``folder`` contains either the exports themselves, each in a folder whose path serves as its id,
    or their lines archived in the ``export_lines`` table. If ``file_name`` is given, only files
    with that name are read.
    """
    if files.exists(spark, table_path(folder, EXPORT_LINES)):
        archive_df = read_table(spark, folder, EXPORT_LINES)
        return spread(
            archive_df.filter(col("file_name") == file_name)
            if file_name
            else archive_df
        )
    text_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=file_name or "*.csv"
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS sequence",
        "value AS line_text",
    )
    # A file scan preserves line order within a block, so cumulative counts give line numbers.
    block_offsets_df = (
        lines_df.groupBy("path", "block")
        .agg(*to_agg_columns({"size": "count(*)", "last": "max(sequence)"}))
        .selectExpr(
            "path",
            "block",
            "sum(size) OVER (PARTITION BY path ORDER BY block) - last AS shift",
        )
    )
    return lines_df.join(block_offsets_df, ["path", "block"]).selectExpr(
        "regexp_replace(path, '/[^/]*$', '') AS export_id",
        "substring_index(path, '/', -1) AS file_name",
        "sequence + shift AS line_no",
        "line_text",
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return the data lines of the four known files, adding ``fields`` and ``well_formed``."""
    field_count_cases = " ".join(
        f"WHEN '{t.file_name}' THEN {len(t.columns)}" for t in RAW_TABLES
    )
    is_known_file = col("file_name").isin([table.file_name for table in RAW_TABLES])
    return split_lines(lines_df.filter(is_known_file).filter("line_no > 1")).selectExpr(
        "*", f"size(fields) <=> CASE file_name {field_count_cases} END AS well_formed"
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source file and line number."""
    return validated_df.filter("NOT well_formed").select(
        *FILE_KEY_COLUMNS, "line_no", "line_text"
    )


def parse_records(
    validated_df: DataFrame, table: DocumentTable, *passthrough_columns: str
) -> DataFrame:
    """Return the well-formed records for ``table``, cast to its schema."""
    field_exprs = [f"fields[{position}]" for position in range(len(table.columns))]
    return validated_df.filter(
        f"well_formed AND file_name = '{table.file_name}'"
    ).selectExpr(
        *passthrough_columns, pushdown_barrier(build_cast_exprs(table, field_exprs))
    )


def read_exported_tables(
    spark: SparkSession, folder: str, rejects_dir: str
) -> RawTables:
    """Load the well-formed records of all exports. Each table scans only its own files.

    Malformed lines are written under ``rejects_dir``, in one Parquet table per source table.
    """

    def load_table(table: DocumentTable) -> DataFrame:
        field_exprs = [
            f"get(fields, {position})" for position in range(len(table.columns))
        ]
        validated_df = materialize(
            validate_lines(
                read_export_lines(spark, folder, table.file_name)
            ).selectExpr(
                *FILE_KEY_COLUMNS,
                "line_no",
                "well_formed",
                "IF(well_formed, NULL, line_text) AS line_text",
                *to_select_exprs(build_cast_exprs(table, field_exprs)),
            )
        )
        rejected_lines(validated_df).write.parquet(
            f"{rejects_dir}/{table.export_name}", mode="overwrite"
        )
        return validated_df.filter("well_formed").select(*table.columns)

    return RawTables(load_table)


def _build_join_keys_expr() -> str:
    """Build a SQL array of ``(column_name, raw_text)`` for a well-formed line's join keys."""
    cases = []
    for table in RAW_TABLES:
        keys_expr = array(
            f"struct('{table.header_name(name)}' AS column_name,"
            f" coalesce(get(fields, {position}), '') AS raw_text)"
            for position, name in enumerate(table.columns)
            if name in table.join_keys
        )
        cases.append(f"WHEN '{table.file_name}' THEN {keys_expr}")
    return f"CASE file_name {' '.join(cases)} END"


def count_raw_key_values(validated_df: DataFrame) -> DataFrame:
    """Return each distinct raw join key value with its parsed integer and record count."""
    return (
        validated_df.filter("well_formed")
        .selectExpr("file_name", f"inline({_build_join_keys_expr()})")
        .groupBy("file_name", "column_name", "raw_text")
        .count()
        .selectExpr(
            "file_name",
            "column_name",
            "raw_text",
            *to_select_exprs(
                {"key_value": whole_number("raw_text"), "record_count": "count"}
            ),
        )
    )


def compute_load_counts(lines_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Count accepted, rejected and null-key lines per file. Header-only files get zero counts."""
    is_known_file = col("file_name").isin([table.file_name for table in RAW_TABLES])
    headers_df = (
        lines_df.filter(is_known_file).filter("line_no <= 1").select(*FILE_KEY_COLUMNS)
    )
    has_null_key = f"exists({_build_join_keys_expr()}, cell -> {whole_number('cell.raw_text')} IS NULL)"
    count_exprs = {
        "accepted_count": "count_if(well_formed)",
        "rejected_count": "count_if(NOT well_formed)",
        "null_key_count": f"count_if(well_formed AND {has_null_key})",
    }
    return (
        validated_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(*to_agg_columns(count_exprs))
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file's header.

    Column statistics are aggregated per file and field count before the join with the headers, so
    a file of any size contributes only a few rows to the join.
    """

    def explode_fields(df: DataFrame) -> DataFrame:
        return split_lines(df).selectExpr(
            *FILE_KEY_COLUMNS,
            "size(fields) AS width",
            "posexplode(fields) AS (offset, cell)",
        )

    text_without_bom = regexp_replace("line_text", "\\A\ufeff", "")
    headers_df = explode_fields(
        lines_df.filter("line_no = 1").withColumn("line_text", text_without_bom)
    )
    type_rank_expr = f"""CASE
        WHEN cell IS NULL THEN NULL
        WHEN {matches("cell", INTEGER_PATTERN)} AND try_cast(cell AS BIGINT) IS NOT NULL THEN 1
        WHEN {matches("cell", DECIMAL_PATTERN)} THEN 2
        ELSE 3
    END"""
    agg_exprs = {
        "breadth": f"max({type_rank_expr})",
        "records": "count(*)",
        "filled": "count(cell)",
    }
    join_keys = [*FILE_KEY_COLUMNS, "width", "offset"]
    stats_df = (
        explode_fields(lines_df.filter("line_no != 1"))
        .groupBy(*join_keys)
        .agg(*to_agg_columns(agg_exprs))
    )
    return headers_df.join(stats_df, join_keys, "left").selectExpr(
        *FILE_KEY_COLUMNS,
        "offset + 1 AS position",
        "coalesce(cell, '') AS column_name",
        "CASE breadth WHEN 1 THEN 'bigint' WHEN 2 THEN 'double' ELSE 'string' END AS inferred_type",
        "coalesce(records, 0) AS record_count",
        "coalesce(records - filled, 0) AS empty_count",
    )
