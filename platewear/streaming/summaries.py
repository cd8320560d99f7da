"""Streaming aggregations of measurements. Each micro-batch upserts only the rows it changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from platewear.features import history
from platewear.features.parsing import parse_clean_measurements
from platewear.functions.sql import to_agg_columns
from platewear.sources.buckets import MaterializedLookup
from platewear.sources.keyed_table import KeyedTable
from platewear.streaming.arrivals import StreamingJob, deduplicate_stream
from platewear.workspace import materialize


def _build_upsert_job(
    summary_df: DataFrame, key_columns: Sequence[str], output_dir: str
) -> StreamingJob:
    table = KeyedTable(
        summary_df.sparkSession, f"{output_dir}/table", key_columns, summary_df.schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, version=batch_id)

    return StreamingJob(
        summary_df, output_dir, write_batch, table.read, output_mode="update"
    )


def track_element_statistics(measurements: DataFrame, output_dir: str) -> StreamingJob:
    """Maintain running thickness statistics for each element."""
    statistics_df = history.element_statistics(parse_clean_measurements(measurements))
    return _build_upsert_job(statistics_df, ["element_id"], output_dir)


def track_latest_thickness(measurements: DataFrame, output_dir: str) -> StreamingJob:
    """Maintain each element's latest non-null thickness, by event time rather than arrival time."""
    labelled_df = parse_clean_measurements(measurements).filter("delta IS NOT NULL")
    return _build_upsert_job(
        history.get_latest_per_element(labelled_df, "delta"), ["element_id"], output_dir
    )


def track_monthly_thickness(
    measurements: DataFrame, elements: DataFrame, output_dir: str
) -> StreamingJob:
    """Maintain a thickness and defect profile per tank and reading month, ignoring duplicates.

    Each batch is pre-aggregated per element before joining ``elements``, so hot keys do not skew
    the join. The result is then merged into the existing monthly profiles.
    """
    key_columns = ["tank_id", "month_start"]
    readings = parse_clean_measurements(measurements).selectExpr(
        "id",
        "element_id",
        "trunc(date(created_at), 'MONTH') AS month_start",
        "1L AS row_count",
        "bigint(delta IS NULL) AS null_count",
        "bigint(defect_H IS NOT NULL) AS defect_count",
        *(f"delta AS delta_{stat}" for stat in ("min", "mean", "max")),
    )
    element_tanks_df = (
        elements.filter("tank_id IS NOT NULL")
        .select("element_id", "tank_id")
        .distinct()
    )
    tank_lookup = MaterializedLookup(element_tanks_df, "element_id")
    schema = _merge_profiles(
        readings.join(element_tanks_df, "element_id"), key_columns
    ).schema
    table = KeyedTable(
        readings.sparkSession,
        f"{output_dir}/table",
        key_columns,
        schema,
        bucket_by="tank_id",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_element_df = _merge_profiles(batch_df, ["element_id", "month_start"])
        batch_tanks_df = tank_lookup.matching(batch_df.select("element_id"))
        updates_df = materialize(
            _merge_profiles(
                per_element_df.join(batch_tanks_df, "element_id"), key_columns
            )
        )
        existing_df = table.read(near=updates_df).join(
            updates_df, key_columns, "left_semi"
        )
        table.upsert(
            _merge_profiles(existing_df.unionByName(updates_df), key_columns),
            version=batch_id,
        )

    return StreamingJob(
        deduplicate_stream(readings, "id"), output_dir, write_batch, table.read
    )


def _merge_profiles(profiles: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    labelled_count = "(row_count - null_count)"
    agg_exprs = {
        "row_count": "sum(row_count)",
        "null_count": "sum(null_count)",
        "defect_count": "sum(defect_count)",
        "delta_min": "min(delta_min)",
        "delta_mean": f"try_divide(sum(delta_mean * {labelled_count}), sum({labelled_count}))",
        "delta_max": "max(delta_max)",
    }
    return profiles.groupBy(*key_columns).agg(*to_agg_columns(agg_exprs))
