"""Reports on the saved stages of a run."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platewear.features.columns import LABEL
from platewear.features.tables import full_table
from platewear.learning import models
from platewear.operators import augmentation, correlation, profiling
from platewear.operators.distribution import Distribution, fit_qq_line, normal_quantiles
from platewear.operators.frames import create_small_df
from platewear.plans.selection import (
    DEFAULT_FEATURES,
    KEYS,
    columns_behind,
    build_final_table,
)
from platewear.session import run_concurrently
from platewear.sources.csv_files import write_csv
from platewear.sources.stages import Stages
from platewear.sources.tables import RawTables, compute_raw_fingerprint
from platewear.workspace import materialize, output_path

log = logging.getLogger(__name__)

# Columns that each stage stores only to identify its rows. They are excluded from reports.
_METADATA_COLUMNS = {
    "processed": ("id",),
    "augmented": (*KEYS, "draw_no", "split", "fold"),
    "final": (*KEYS, "draw_no", "split", "fold"),
}

# (metric name, subject, value). The subject is often an empty string.
Metric = tuple[str, str, float | None]


def profile_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build any missing stages in ``<output>/stages``, then run :func:`profile_saved_stages`."""
    stages = _ensure_stages(spark, data_dir, output, augment=False)
    return profile_saved_stages(spark, stages.folder)


def stage_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build any missing stages in ``<output>/stages``, then run :func:`report_saved_stages`."""
    stages = _ensure_stages(spark, data_dir, output, augment=True)
    return report_saved_stages(spark, stages.folder)


def _ensure_stages(
    spark: SparkSession, data_dir: str, output: str | None, augment: bool
) -> Stages:
    """Load or build the processed stage and a final stage with the default features."""
    stages = Stages(
        spark,
        output_path(spark, output, "stages"),
        compute_raw_fingerprint(spark, data_dir),
    )
    raw = RawTables.read(spark, data_dir)

    def build_final_stage() -> DataFrame:
        if not augment:
            return build_final_table(raw)
        df = materialize(build_final_table(raw))
        augmentation_plan = augmentation.plan_augmentation(df, LABEL).first()
        if augmentation_plan.adds_rows:
            df = augmentation.augmented(
                df, "id", LABEL, columns_behind(DEFAULT_FEATURES)
            )
        return stages.save("augmented", df) if augmentation_plan.stage_runs else df

    builders = {"processed": partial(full_table, raw), "final": build_final_stage}
    tasks = {
        name: partial(stages.load_or_build, name, build)
        for name, build in builders.items()
    }
    run_concurrently(spark, tasks)
    return stages


def _content(stages: Stages, name: str) -> DataFrame:
    return stages.load(name).drop(*_METADATA_COLUMNS[name])


def profile_saved_stages(
    spark: SparkSession, stages_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the metrics for a run's overview, thickness, correlation and selection charts.

    Returns one row per stage, metric and subject. The result is also written to ``output``
    (default: ``<stages_dir>/profile``).
    """
    stages = Stages(spark, stages_dir)
    tables = {name: _content(stages, name) for name in ("processed", "final")}
    tasks = {
        (stage, metric_fn): partial(metric_fn, df)
        for stage, df in tables.items()
        for metric_fn in (
            _compute_overview_metrics,
            _compute_thickness_metrics,
            _compute_normality_metrics,
        )
    }
    tasks["processed", _compute_correlation_metrics] = partial(
        _compute_correlation_metrics, tables["processed"]
    )
    records = [
        (stage, metric, subject, None if value is None else float(value))
        for (stage, _), metrics in run_concurrently(spark, tasks).items()
        for metric, subject, value in metrics
    ]
    reduction_pct = profiling.column_reduction_percent(
        tables["processed"], tables["final"], LABEL
    )
    records.append(("final", "reduction_pct", "", reduction_pct))
    schema = "stage STRING, metric STRING, subject STRING, metric_value DOUBLE"
    profile_df = create_small_df(spark, records, schema)
    write_csv(profile_df, output or stages.path("profile"))
    return profile_df


def _plain(values: dict) -> list[Metric]:
    return [(metric, "", value) for metric, value in values.items()]


def _compute_overview_metrics(rows: DataFrame) -> list[Metric]:
    null_stats = profiling.top_null_columns(rows).collect()
    return [
        *_plain(profiling.count_columns_by_type(rows)),
        *(("missing_pct", row.column_name, row.missing_pct) for row in null_stats),
    ]


def _compute_thickness_metrics(rows: DataFrame) -> list[Metric]:
    distribution = Distribution(rows, LABEL)
    box_df = distribution.box().select("whisker_low", "whisker_high", "outlier_count")
    return [
        *_plain(distribution.summary().first().asDict()),
        *_plain(box_df.first().asDict()),
        *(
            ("bin_count", str(row.bin), row.value_count)
            for row in distribution.histogram().collect()
        ),
    ]


def _compute_normality_metrics(rows: DataFrame) -> list[Metric]:
    return _plain(fit_qq_line(normal_quantiles(rows, LABEL), LABEL))


def _compute_correlation_metrics(rows: DataFrame) -> list[Metric]:
    pairs = correlation.top_correlation_triangle(rows, LABEL).collect()
    return [
        ("correlation", f"{pair.column_a},{pair.column_b}", pair.r) for pair in pairs
    ]


def report_saved_stages(
    spark: SparkSession,
    stages_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each saved stage's shape and thickness statistics. Log the saved model's type, if any.

    Histogram, box plot and scatter plot data is written to ``output`` (default:
    ``<stages_dir>/report``) for the augmented stage if present, otherwise for the processed stage.
    """
    stages = Stages(spark, stages_dir)
    names = [
        "processed",
        *filter(stages.saved_with("final").is_finished, ["augmented"]),
        "final",
    ]
    chart_stage = names[-2]

    def summarize_stage(name: str) -> tuple:
        df = _content(stages, name)
        distribution = Distribution(df, LABEL)
        if name == chart_stage:
            _write_charts(df, distribution, output or stages.path("report"))
        stats = distribution.figures
        column_count = len(df.columns)
        stddev = None if stats.variance is None else stats.variance**0.5
        shape = (stats.value_count + stats.null_count, column_count, column_count - 1)
        return name, *shape, stats.mean, stats.q50, stddev, stats.min, stats.max

    records = run_concurrently(
        spark, {name: partial(summarize_stage, name) for name in names}
    ).values()
    model_dir = model_dir or stages.path("model")
    if models.is_saved(spark, model_dir):
        log.info(
            "The saved model is of type %s",
            models.get_model_family(models.load_model(model_dir)),
        )
    schema = """stage STRING, row_count BIGINT, column_count INT, feature_count INT, delta_mean DOUBLE,
        delta_median DOUBLE, delta_std DOUBLE, delta_min DOUBLE, delta_max DOUBLE"""
    return create_small_df(spark, records, schema)


def _write_charts(rows: DataFrame, distribution: Distribution, output: str) -> None:
    write_csv(distribution.histogram(), f"{output}/histogram")
    write_csv(distribution.box(), f"{output}/box")
    x_column = profiling.choose_scatter_column(rows, LABEL)
    if x_column is not None:
        write_csv(profiling.scatter_points(rows, x_column, LABEL), f"{output}/scatter")
