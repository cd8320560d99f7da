"""Helpers for selecting columns by type, reshaping DataFrames and creating small ones."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType, StructType

from platewear.functions.sql import array, to_select_exprs, quote, text


def _columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order. Booleans are excluded."""
    return _columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, StringType)


def boolean_columns(df: DataFrame) -> list[str]:
    """Return the boolean column names in schema order."""
    return _columns_of_type(df, BooleanType)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expressions."""
    return df.selectExpr(
        *to_select_exprs({**{name: quote(name) for name in df.columns}, **expressions})
    )


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is preserved."""
    return with_expressions(
        df,
        {
            name: f"IF({quote(name)} = '', NULL, {quote(name)})"
            for name in text_columns(df)
        },
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], sql_type: str, *id_exprs: str
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_no`` (0-based index in ``columns``) and ``value``.

    Grouping by ``column_no`` then summarises any number of columns with one small aggregate.
    """
    values = array(f"CAST({quote(name)} AS {sql_type})" for name in columns)
    return df.selectExpr(
        *id_exprs,
        f"posexplode(CAST({values} AS ARRAY<{sql_type}>)) AS (column_no, value)",
    )


def column_name(columns: Sequence[str], index_expr: str = "column_no") -> str:
    """Return SQL that maps an index in ``columns`` back to the column name."""
    return f"get(CAST({array(map(text, columns))} AS ARRAY<STRING>), int({index_expr}))"


def attach_column_names(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``column_name`` to statistics keyed by ``column_no``.

    Columns without statistics get a row of nulls.
    """
    names_df = create_small_df(
        stats_df.sparkSession, enumerate(columns), "column_no INT, column_name STRING"
    )
    return names_df.join(stats_df, "column_no", "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local records via Arrow, without starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    named_records = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(named_records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    return spark.createDataFrame([], schema).limit(0)
