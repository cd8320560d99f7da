"""Streaming ingestion and validation of exports and measurements."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from platewear.features import columns
from platewear.features.parsing import IS_CLEAN, parse_measurements
from platewear.functions.sql import to_agg_columns
from platewear.session import run_concurrently
from platewear.sources import exports
from platewear.sources.keyed_table import AppendTable
from platewear.sources.schemas import MEASUREMENTS, RAW_TABLES
from platewear.streaming.arrivals import StreamingJob, deduplicate_stream


def load_exports(lines_df: DataFrame, folder: str) -> StreamingJob:
    """Append export lines to four typed tables, and malformed ones to ``rejected_lines``.

    The job's output table is the load log: accepted, rejected and null-key line counts per file.
    """
    spark = lines_df.sparkSession
    counts_df = exports.compute_load_counts(lines_df, exports.validate_lines(lines_df))
    load_log = AppendTable(spark, f"{folder}/load_log", counts_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = exports.validate_lines(batch_df)
        outputs = {
            table.name: exports.parse_records(validated_df, table)
            for table in RAW_TABLES
        }
        outputs["rejected_lines"] = exports.rejected_lines(validated_df)
        append_tasks = {
            name: partial(AppendTable(spark, f"{folder}/{name}").append, df, batch_id)
            for name, df in outputs.items()
        }
        run_concurrently(batch_df.sparkSession, append_tasks)
        load_log.append(exports.compute_load_counts(batch_df, validated_df), batch_id)

    def read_log() -> DataFrame:
        sum_exprs = {
            name: f"sum({name})"
            for name in counts_df.columns
            if name not in exports.FILE_KEY_COLUMNS
        }
        return (
            load_log.read()
            .groupBy(*exports.FILE_KEY_COLUMNS)
            .agg(*to_agg_columns(sum_exprs))
        )

    return StreamingJob(lines_df, folder, write_batch, read_log)


def ingest_measurements(measurements_df: DataFrame, folder: str) -> StreamingJob:
    """Deduplicate by id, then append clean rows to ``accepted`` and the rest to ``quarantine``."""
    parsed_df = parse_measurements(
        deduplicate_stream(measurements_df, "id"), MEASUREMENTS.document
    )
    schema = parsed_df.select(*columns.MEASUREMENT_COLUMNS).schema
    accepted_table = AppendTable(parsed_df.sparkSession, f"{folder}/accepted", schema)
    quarantine_table = AppendTable(parsed_df.sparkSession, f"{folder}/quarantine")
    reason_expr = "IF(created_at IS NULL, 'bad_time', 'not_positive') AS reason"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_table.append(
            batch_df.filter(IS_CLEAN).select(*columns.MEASUREMENT_COLUMNS), batch_id
        )
        rejected_df = batch_df.filter(f"NOT ({IS_CLEAN})")
        quarantine_table.append(
            rejected_df.selectExpr(*MEASUREMENTS.columns, reason_expr), batch_id
        )

    return StreamingJob(parsed_df, folder, write_batch, accepted_table.read)
