"""Monitor a saved model's prediction error on new and corrected measurements, per export."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from platewear.features import columns, history
from platewear.features.parsing import parse_measurements
from platewear.features.tables import build_point_in_time_table, get_required_tables
from platewear.functions.sql import to_agg_columns, to_select_exprs
from platewear.functions.values import elapsed_days
from platewear.learning import models
from platewear.operators.look_backs import PrecedingSummary, LastNonNull
from platewear.operators.skew import find_hot_keys
from platewear.operators.timelines import Timeline, apply_over_timelines
from platewear.sources.keyed_table import KeyedTable
from platewear.sources.schemas import MEASUREMENTS
from platewear.sources.tables import RawTables
from platewear.streaming.arrivals import StreamingJob, deduplicate_stream
from platewear.streaming.static import StaticTables
from platewear.workspace import materialize

_TOTALS_SCHEMA = """exported_at TIMESTAMP_NTZ, version_count BIGINT, scored_count BIGINT, errors DOUBLE,
    absolute_errors DOUBLE, squared_errors DOUBLE"""

# History features for a measurement version, excluding the stored reading that it ``replaces``.
_PREVIOUS_READING_EXPR = "IF(previous.id = id, second_previous.reading, previous)"
_ADJUSTED_COUNT_EXPR = "(stats.count - int(replaces IS NOT NULL))"
_HISTORY_EXPRS = {
    "prev_delta": f"{_PREVIOUS_READING_EXPR}.delta",
    "days_since_prev_measurement": elapsed_days(
        f"{_PREVIOUS_READING_EXPR}.created_at", "created_at"
    ),
    "measurement_count": f"IF(element_id IS NULL, NULL, {_ADJUSTED_COUNT_EXPR})",
    "delta_mean_elem": f"try_divide(stats.mean * stats.count - nvl(replaces, 0), {_ADJUSTED_COUNT_EXPR})",
}


def monitor_predictions(
    updates: DataFrame, raw_tables: RawTables, model: PipelineModel, output_dir: str
) -> StreamingJob:
    """Track each export's version count and the model's error metrics on its labelled versions.

    Each version is scored as if it were the only update applied to ``raw_tables``, so the result
    does not depend on arrival order. The supported history features are the previous thickness,
    the days since the previous measurement, and the count and mean of earlier thicknesses.
    """
    spark = updates.sparkSession
    features = models.get_model_features(model)
    other_features = [name for name in features if name not in _HISTORY_EXPRS]
    if unsupported := set(other_features) & {
        *columns.WEAR_FEATURES,
        *columns.ELEMENT_STATISTICS,
    }:
        raise ValueError(
            f"The monitor cannot supply the features {', '.join(sorted(unsupported))}"
        )
    static_tables = StaticTables(
        spark,
        raw_tables.distinct(),
        [MEASUREMENTS, *get_required_tables(other_features)],
    )
    table = KeyedTable(
        spark,
        f"{output_dir}/table",
        ["exported_at"],
        StructType.fromDDL(_TOTALS_SCHEMA),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = batch_df.filter("created_at IS NOT NULL AND delta > 0")
        versions_df = materialize(
            _with_history(labelled_df, static_tables.history_of(labelled_df))
        )
        features_df = build_point_in_time_table(
            static_tables.around(versions_df),
            ["exported_at", "delta", *other_features, "history"],
        )
        errors_df = models.score(
            model, features_df.select("*", "history.*")
        ).selectExpr(
            "exported_at",
            "1L AS scored_count",
            "prediction - delta AS errors",
            "abs(prediction - delta) AS absolute_errors",
            "pow(prediction - delta, 2) AS squared_errors",
        )
        counts_df = batch_df.selectExpr(
            "exported_at", "1L AS version_count", "0L AS scored_count"
        )
        existing_df = table.read().join(
            batch_df.select("exported_at").distinct(), "exported_at"
        )
        combined_df = existing_df.unionByName(counts_df, True).unionByName(
            errors_df, True
        )
        sum_columns = to_agg_columns(
            {name: f"sum({name})" for name in existing_df.columns[1:]}
        )
        table.upsert(
            combined_df.groupBy("exported_at").agg(*sum_columns), version=batch_id
        )

    def read_metrics() -> DataFrame:
        return table.read().selectExpr(
            "exported_at",
            "version_count",
            "scored_count",
            "try_divide(errors, scored_count) AS bias",
            "try_divide(absolute_errors, scored_count) AS mae",
            "sqrt(try_divide(squared_errors, scored_count)) AS rmse",
        )

    parsed_df = parse_measurements(
        deduplicate_stream(updates, "id", "exported_at"), "exported_at"
    )
    return StreamingJob(parsed_df, output_dir, write_batch, read_metrics)


def _with_history(versions_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Add a ``history`` struct to each version from stored readings, ignoring other versions."""
    original_df = stored_df.selectExpr(
        "id", "element_id", "created_at AS old_time", "delta AS old_delta"
    )
    probe_df = versions_df.join(original_df, ["id", "element_id"], "left").selectExpr(
        *columns.THICKNESS_SERIES_COLUMNS[:-1],
        f"struct({', '.join(versions_df.columns)}) AS version",
        "IF(old_time < created_at, old_delta, NULL) AS replaces",
    )
    series_df = materialize(
        stored_df.select(*columns.THICKNESS_SERIES_COLUMNS).unionByName(probe_df, True)
    )

    def add_look_back_columns(df: DataFrame, timeline: Timeline) -> DataFrame:
        reading_expr = "IF(version IS NULL, struct(id, created_at, delta), NULL)"
        stats = PrecedingSummary("delta", "created_at")
        df = timeline.look_back(df, previous=LastNonNull(reading_expr), stats=stats)
        previous_expr = "IF(version IS NULL, struct(previous AS reading), NULL)"
        return timeline.look_back(df, second_previous=LastNonNull(previous_expr))

    # A version with an unchanged timestamp sorts immediately before the reading that it replaces.
    order_by = [*history.ORDER, "is_stored"]
    hot_keys = find_hot_keys(series_df, "element_id")
    series_df = series_df.selectExpr("*", "version IS NULL AS is_stored")
    return (
        apply_over_timelines(
            series_df, "element_id", order_by, hot_keys, add_look_back_columns
        )
        .filter("NOT is_stored")
        .selectExpr(
            "version.*",
            f"struct({', '.join(to_select_exprs(_HISTORY_EXPRS))}) AS history",
        )
    )
