"""Load the raw inspection tables from a data folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from platewear.functions.sql import to_select_exprs, quote
from platewear.functions.values import whole_number
from platewear.operators.skew import (
    HotKeys,
    repartition_hot_keys,
    find_hot_keys,
    null_safe_isin,
    find_hot_duplicates,
    replicate_rows,
)
from platewear.session import run_concurrently
from platewear.sources import files
from platewear.sources.csv_files import read_csv, read_csv_lines
from platewear.sources.schemas import (
    ACTIVITIES,
    ELEMENTS,
    JOINS,
    MEASUREMENTS,
    RAW_TABLES,
    TANKS,
    DocumentTable,
    Table,
)
from platewear.workspace import materialize, output_path

MULTI_LINE_SETTING = "spark.platewear.csvMultiLine"
REJECTS_SETTING = "spark.platewear.rejectsDir"

# Spark scans at least 4 MB per task, but parsing 128 KB of compressed JSON already justifies one.
_BYTES_PER_SCAN_TASK = 4 << 20
_BYTES_PER_PARSE_TASK = 128 << 10
_MAX_FILES_TO_REPARTITION = 16


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of ``table`` in ``data_dir``, either a Parquet file or a folder of them."""
    return f"{data_dir}/{table.name}.parquet"


def compute_raw_fingerprint(
    spark: SparkSession, data_dir: str, *settings: object
) -> str:
    """Compute the fingerprint (see :func:`files.origin`) of the raw tables and ``settings``."""
    paths = [table_path(data_dir, table) for table in RAW_TABLES]
    paths += [f"{data_dir}/{table.file_name}" for table in RAW_TABLES]
    return files.origin(spark, paths, *settings)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` and cast it to its declared schema, failing if a column is missing.

    The source is Parquet or, for the four raw tables, a CSV file with one record per line.
    Malformed CSV lines are written to ``skipped_lines`` under ``spark.platewear.rejectsDir``.
    With ``spark.platewear.csvMultiLine`` enabled, fields may span lines, but a single task reads
    the whole file.
    """
    path = table_path(data_dir, table)
    if isinstance(table, DocumentTable) and not files.exists(spark, path):
        csv_path = f"{data_dir}/{table.file_name}"
        if files.exists(spark, csv_path):
            return _read_csv_table(spark, csv_path, table)
    df = spark.read.parquet(path)
    _require_columns(df, table.columns, path)
    cast_exprs = {
        name: f"CAST({name} AS {sql_type})" for name, sql_type in table.columns.items()
    }
    return df.selectExpr(*to_select_exprs(cast_exprs))


def build_cast_exprs(
    table: DocumentTable, field_exprs: Iterable[str]
) -> dict[str, str]:
    """Build casts from string fields to the table's columns by position. Invalid ids become null."""
    return {
        name: whole_number(expr) if sql_type == "BIGINT" else expr
        for (name, sql_type), expr in zip(
            table.columns.items(), field_exprs, strict=True
        )
    }


def _read_csv_table(spark: SparkSession, path: str, table: DocumentTable) -> DataFrame:
    header = [table.header_name(column) for column in table.columns]
    if spark.conf.get(MULTI_LINE_SETTING, "false") == "true":
        csv_df = read_csv(spark, path)
        _require_columns(csv_df, header, path)
    else:
        rejects_dir = output_path(
            spark, spark.conf.get(REJECTS_SETTING, None), "skipped_lines"
        )
        csv_df = read_csv_lines(
            spark, path, header, f"{rejects_dir}/{table.export_name}"
        )
    return csv_df.selectExpr(
        *to_select_exprs(build_cast_exprs(table, map(quote, header)))
    )


def _require_columns(df: DataFrame, required: Iterable[str], path: str) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` for parallel parsing, only if its scan is too small to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if len(paths) > _MAX_FILES_TO_REPARTITION:
        return df
    total_bytes = sum(files.get_file_size(df.sparkSession, path) for path in paths)
    num_partitions = min(parallelism, total_bytes // _BYTES_PER_PARSE_TASK)
    if num_partitions <= 2 * (len(paths) + total_bytes // _BYTES_PER_SCAN_TASK):
        return df
    return df.repartition(num_partitions, *keys)


class RawTables:
    """The four raw tables, loaded lazily so that a job reads only those it needs."""

    def __init__(
        self, loader: Callable[[DocumentTable], DataFrame], keep_copies: bool = True
    ):
        self._load = cache(loader)
        self._loading = {table: Lock() for table in RAW_TABLES}
        self._keep_copies = keep_copies
        self._hot: dict[DocumentTable, HotKeys] = {}
        self._mass_copies = cache(
            lambda table: find_hot_duplicates(self.stored(table), table.key)
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawTables:
        """Return the raw tables stored in ``data_dir``."""
        return cls(lambda table: read_table(spark, data_dir, table))

    def stored(self, table: DocumentTable) -> DataFrame:
        """Return the plain table scan, for queries that do not parse JSON."""
        with self._loading[table]:
            return self._load(table)

    def __getitem__(self, table: DocumentTable) -> DataFrame:
        """Return a table, including duplicates, partitioned for JSON parsing."""
        return spread(self.stored(table))

    def parsed(
        self, table: DocumentTable, parse: Callable[..., DataFrame]
    ) -> DataFrame:
        """Return the table parsed with ``parse(df, *passthrough_columns)``.

        Deduplication, if enabled, runs by key after parsing, so that only the columns in use are
        shuffled. Rows with a null key are distinguished by a content hash.
        """
        if self._keep_copies:
            return parse(
                self.even_measurements() if table is MEASUREMENTS else self[table]
            )
        df = spread(self.stored(table), table.key)
        df = df.selectExpr("*", f"IF({table.key} IS NULL, xxhash64(*), 0) AS _content")
        dedup_keys = list(dict.fromkeys([table.key, *table.join_keys, "_content"]))
        return parse(df, "_content").dropDuplicates(dedup_keys).drop("_content")

    @property
    def tanks(self) -> DataFrame:
        """One row per exported tank."""
        return self[TANKS]

    @property
    def elements(self) -> DataFrame:
        """One row per exported plate, seam or fitting."""
        return self[ELEMENTS]

    @property
    def activities(self) -> DataFrame:
        """One row per exported inspection."""
        return self[ACTIVITIES]

    @property
    def measurements(self) -> DataFrame:
        """One row per exported thickness measurement."""
        return self[MEASUREMENTS]

    def even_measurements(self) -> DataFrame:
        """Return the measurements with heavily duplicated rows distributed across all partitions.

        Duplicates compress so well that one file split can hold any number of them. They can only
        occur in bulk for a hot element key, so the extra scan is skipped if there is none.
        """
        if not self.hot(ELEMENTS):
            return self.measurements
        return repartition_hot_keys(
            self.measurements, "id", find_hot_keys(self.stored(MEASUREMENTS), "id")
        )

    def hot(self, table: DocumentTable) -> HotKeys:
        """Return a dimension table's hot keys: those referenced by too many rows for one task."""
        if table not in self._hot:
            child_table, foreign_key = JOINS[table]
            self._hot[table] = find_hot_keys(self.stored(child_table), foreign_key)
        return self._hot[table]

    def prefetch(self, *tables: DocumentTable) -> None:
        """Load tables and detect their hot keys concurrently, ahead of a join."""
        tasks = [
            partial(func, table) for table in tables for func in (self.stored, self.hot)
        ]
        run_concurrently(SparkSession.active(), dict(enumerate(tasks)))

    def ready_to_multiply(self) -> RawTables:
        """Return tables that give the same join results without a large fan-out in one task.

        A heavily duplicated tank, element or inspection is deduplicated, and the rows that
        reference it are replicated instead. That makes it an ordinary hot key, which the skew-aware
        joins and windows distribute across tasks.
        """
        tasks = [
            partial(func, table)
            for table in JOINS
            for func in (self.hot, self._mass_copies)
        ]
        run_concurrently(SparkSession.active(), dict(enumerate(tasks)))
        if not (self._keep_copies and any(map(self._mass_copies, JOINS))):
            return self
        dfs = {table: self.stored(table) for table in RAW_TABLES}
        for table in (TANKS, ELEMENTS, ACTIVITIES):
            if hot_duplicates := find_hot_duplicates(dfs[table], table.key):
                (child_table, foreign_key), df = JOINS[table], dfs[table]
                is_duplicated = null_safe_isin(table.key, hot_duplicates)
                dfs[table] = df.filter(~is_duplicated).union(
                    df.filter(is_duplicated).distinct()
                )
                dfs[child_table] = materialize(
                    replicate_rows(dfs[child_table], foreign_key, hot_duplicates)
                )
        return type(self)(dfs.get)

    def distinct(self) -> RawTables:
        """Return the same tables, with :meth:`parsed` deduplicating overlapping exports."""
        return RawTables(self.stored, keep_copies=False)

    def with_measurements(self, measurements_df: DataFrame) -> RawTables:
        """Return the same dimension tables with ``measurements_df`` as the measurements table."""

        def load_table(table: DocumentTable) -> DataFrame:
            return measurements_df if table is MEASUREMENTS else self.stored(table)

        return RawTables(load_table, self._keep_copies)


class CheckpointedTables(RawTables):
    """Deduplicated tables for jobs that share the same tanks, elements and inspections.

    These three dimension tables are parsed once and checkpointed.
    """

    def __init__(self, loader: Callable[[DocumentTable], DataFrame]):
        super().__init__(loader, keep_copies=False)
        self._parsed: dict[tuple[DocumentTable, Callable], DataFrame] = {}

    def parsed(
        self, table: DocumentTable, parse: Callable[..., DataFrame]
    ) -> DataFrame:
        if table is MEASUREMENTS:
            return super().parsed(table, parse)
        if (table, parse) not in self._parsed:
            self._parsed[table, parse] = materialize(super().parsed(table, parse))
        return self._parsed[table, parse]

    def distinct(self) -> RawTables:
        return self

    def with_measurements(self, measurements_df: DataFrame) -> RawTables:
        tables = CheckpointedTables(super().with_measurements(measurements_df).stored)
        tables._parsed = self._parsed
        return tables


class ParsedTables(RawTables):
    """Tables that are already parsed and need no further deduplication."""

    def parsed(
        self, table: DocumentTable, parse: Callable[..., DataFrame]
    ) -> DataFrame:
        return self.stored(table)

    def distinct(self) -> RawTables:
        return self
