"""Read and write standard CSV: a header per file, minimal quoting, quotes escaped by doubling."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewear.functions.sql import pushdown_barrier
from platewear.workspace import output_path

log = logging.getLogger(__name__)

# By default Spark escapes with backslashes, trims whitespace and drops microseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Matches a field and its trailing comma: quoted with inner quotes doubled, or no commas or quotes.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,"]*+),'


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with one CSV per partition. Nulls and empty strings are left blank."""
    writer = rows.write.options(
        **_CSV_OPTIONS, emptyValue="", timestampNTZFormat=_TIME_FORMAT
    )
    writer.csv(folder, mode="overwrite")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read CSV with support for multiline fields. Empty fields become null.

    Without a schema, columns are named from the header and are strings unless ``infer_types``
    is set. Multiline CSV is not splittable, so large tables should be supplied as many files.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, inferSchema=infer_types
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``fields`` array of unquoted values, or null if malformed."""
    unquote_expr = """IF(startswith(cell, '"'),
        replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    fields_expr = f"""CASE WHEN array_join(cells, ',') = line_text
        THEN transform(cells, cell -> IF(cell IN ('', '""'), NULL, {unquote_expr})) END"""
    cells_expr = f"regexp_extract_all(concat(line_text, ','), r'{_FIELD_PATTERN}', 1)"
    return lines_df.selectExpr("*", f"{cells_expr} AS cells").selectExpr(
        *lines_df.columns, pushdown_barrier({"fields": fields_expr})
    )


def read_csv_lines(
    spark: SparkSession, path: str, columns: Sequence[str], rejects_path: str
) -> DataFrame:
    """Read ``columns`` as strings from a CSV file with a header and one record per line.

    The file is scanned once, in parallel splits. Malformed lines do not affect other records and
    are written to the Parquet table at ``rejects_path``. Repeated header lines are skipped.
    """
    lines_df = spark.read.text(path)
    header_df = (
        lines_df.filter("_metadata.file_block_start = 0").limit(1).toDF("line_text")
    )
    header, fields = split_lines(header_df).first() or ("", None)
    if missing_columns := [name for name in columns if name not in (fields or [])]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    parsed_df = split_lines(
        lines_df.filter(lines_df.value != header).toDF("line_text")
    ).selectExpr(
        *(
            f"get(fields, {fields.index(name)}) AS cell{i}"
            for i, name in enumerate(columns)
        ),
        f"IF(size(fields) = {len(fields)}, NULL, line_text) AS line_text",
    )
    staging_path = output_path(spark, None, "csv_lines")
    parsed_df.write.parquet(staging_path)
    parsed_df = spark.read.schema(parsed_df.schema).parquet(staging_path)
    parsed_df.select("line_text").dropna().write.parquet(rejects_path, mode="overwrite")
    if rejected_count := spark.read.parquet(rejects_path).count():
        log.warning(
            "Skipped %d malformed lines of %s; they are in %s",
            rejected_count,
            path,
            rejects_path,
        )
    return parsed_df.filter("line_text IS NULL").drop("line_text").toDF(*columns)
