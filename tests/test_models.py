"""Test models end to end: preprocessing, comparison, persistence, training and reports."""

import hashlib
import json
import logging
import math
from functools import partial

import numpy as np
import pytest

from platewear import cli
from platewear.learning import evaluation, models
from platewear.plans import modelling, profiles_sql, reports
from platewear.sources.csv_files import read_csv
from tests import odd_tables
from tests.building import table
from tests.comparing import records, run_sql


@pytest.fixture
def short_training(monkeypatch):
    """Reduce boosting and MLP training iterations for tests of the surrounding pipeline."""
    overrides = {
        "boosting": {"trees": 8, "learning_rate": 0.5},
        "attention_mlp": {"epochs": 3},
    }
    for family, params in overrides.items():
        monkeypatch.setitem(
            models.MODEL_FAMILIES,
            family,
            partial(models.MODEL_FAMILIES[family], **params),
        )


@pytest.fixture(scope="module")
def experiment(spark):
    df = spark.range(600).selectExpr(
        "id",
        "IF(id >= 570, NULL, 5 + id % 13 + 4 * int(id % 3 = 1) + sin(id)) AS delta",
        "IF(id % 40 = 0, NULL, int(id % 13)) AS `size.mm`",
        "CASE WHEN id >= 590 THEN 'unseen' WHEN id % 3 > 0 THEN 'it''s ' || id % 3 END AS kind",
        "IF(id % 9 = 0, NULL, id % 2 = 0) AS flag",
        "double(NULL) AS blank",
    )
    return models.Experiment(modelling.with_holdout(df), "id", "delta", df.columns[2:])


@pytest.mark.parametrize(
    "family", ["ridge", "tree", "forest", "boosting", "attention_mlp"]
)
def test_save_and_load_preserves_predictions(
    experiment, short_training, tmp_path, family
):
    fitted = experiment.fit(family)
    models.save_model(fitted, str(tmp_path))
    loaded = models.load_model(str(tmp_path))
    before, after = (
        records(models.score(model, experiment.rows).select("id", "prediction"))
        for model in (fitted, loaded)
    )
    assert (models.get_model_family(loaded), models.get_model_features(loaded)) == (
        family,
        experiment.features,
    )
    assert before == after
    assert len(after) == 600
    assert all(math.isfinite(prediction) for _, prediction in after)


def test_tree_predicts_mean_training_label_per_leaf(experiment):
    scored_df = models.score(
        experiment.fit("tree", max_depth=3), experiment.split("train")
    )
    leaves = np.array(scored_df.groupBy("prediction").avg("delta").collect())
    assert len(leaves) == 8
    assert leaves[:, 0] == pytest.approx(leaves[:, 1])


def test_compare_skips_failing_model(experiment, short_training):
    leaderboard, best_model = experiment.compare({"lasso": {"no_such_setting": 1}})
    *ranked, failed = leaderboard.orderBy(leaderboard.place.asc_nulls_last()).collect()
    assert (failed.model, failed.status) == ("lasso", "failed")
    assert (failed.rmse_val, failed.place, failed.best) == (None, None, False)
    assert "no_such_setting" in failed.error
    assert [row.place for row in ranked] == [1, 2, 3, 4, 5, 6]
    assert [row.rmse_val for row in ranked] == sorted(row.rmse_val for row in ranked)
    assert [row.model for row in ranked if row.best] == [
        models.get_model_family(best_model)
    ]
    assert ranked[0].mae_val < 0.5 * ranked[0].baseline_mae


def test_compare_raises_when_all_models_fail(experiment):
    with pytest.raises(RuntimeError, match="Every model failed"):
        experiment.compare(dict.fromkeys(models.MODEL_FAMILIES, {"no_such_setting": 1}))


def test_split_metrics_handle_perfect_fit_and_constant_labels(spark):
    def compute_metrics(*rows):
        scored_df = table(spark, "split STRING, y DOUBLE, prediction DOUBLE", rows)
        return tuple(evaluation.compute_split_metrics(scored_df, "y").first())

    perfect_fit = [("train", 2.0, 2 + 1e-12), ("train", 2.0, 2.0)]
    assert compute_metrics(*perfect_fit, ("validation", 1.0, 4.0)) == (
        2,
        1,
        3,
        3,
        0,
        0,
        1,
        math.inf,
    )
    imperfect_fit = [("train", 0.0, 1.0), ("train", 4.0, 3.0)]
    imperfect_fit += [("validation", 0.0, 2.0), ("validation", 8.0, 6.0)]
    assert compute_metrics(*imperfect_fit) == (2, 2, 2, 2, 0.75, 1, 0.75, 2)


def test_ridge_halves_baseline_mae_on_generated_tables(spark, data_dir):
    scored = modelling.fit_ridge(spark, data_dir).toPandas()
    train, validation = (
        scored[scored.split == name] for name in ("train", "validation")
    )
    mae = (validation.prediction - validation.delta).abs().mean()
    assert mae < 0.5 * (validation.delta - train.delta.mean()).abs().mean()
    metrics = (
        modelling.regression_metrics(spark, data_dir).where("model = 'ridge'").first()
    )
    assert (metrics.train_rows, metrics.mae_val) == (len(train), pytest.approx(mae))
    by_year = modelling.validation_error_by_year(spark, data_dir).toPandas()
    assert by_year.mae @ by_year.row_count == pytest.approx(mae * len(validation))


@pytest.fixture(scope="module")
def prepared(spark, data_dir):
    return modelling.default_experiment(spark, data_dir)


@pytest.mark.parametrize(
    "family", ["linear", "lasso", "tree", "forest", "boosting", "attention_mlp"]
)
def test_each_model_scores_all_labelled_rows_and_satisfies_invariants(
    spark, data_dir, prepared, monkeypatch, family
):
    monkeypatch.setattr(modelling, "default_experiment", lambda *_: prepared)
    scored = getattr(modelling, f"fit_{family}")(spark, data_dir).toPandas()
    train, validation = (
        scored[scored.split == name] for name in ("train", "validation")
    )
    assert (
        len(scored)
        == scored.id.nunique()
        == prepared.split("train", "validation").count()
    )
    baseline_mae = (validation.delta - train.delta.mean()).abs().mean()
    assert (validation.prediction - validation.delta).abs().mean() < 0.5 * baseline_mae
    if family in ("linear", "lasso", "tree"):
        assert train.prediction.mean() == pytest.approx(train.delta.mean())
    if family in ("tree", "forest"):
        assert scored.prediction.between(train.delta.min(), train.delta.max()).all()
    if family == "boosting":
        linear_train = (
            modelling.fit_linear(spark, data_dir).where("split = 'train'").toPandas()
        )
        assert (train.prediction - train.delta).std() < (
            linear_train.prediction - linear_train.delta
        ).std()


def test_predictions_include_min_max_and_mean(spark, odd_dir):
    scored = modelling.predict_missing(spark, odd_dir).toPandas()
    for statistic in ("min", "max", "mean"):
        expected = [scored.prediction.agg(statistic)] * len(scored)
        assert scored[f"prediction_{statistic}"].tolist() == pytest.approx(expected)
    assert (
        scored.prediction_min[0] < scored.prediction_mean[0] < scored.prediction_max[0]
    )


def test_all_models_beat_baseline_and_best_model_is_saved(spark, data_dir, tmp_path):
    leaderboard = modelling.model_leaderboard(spark, data_dir, str(tmp_path)).toPandas()
    assert leaderboard.model.tolist() == list(models.MODEL_FAMILIES)
    assert (leaderboard.mae_val < 0.5 * leaderboard.baseline_mae).all()
    saved_family = models.get_model_family(models.load_model(str(tmp_path)))
    assert saved_family == leaderboard.model[leaderboard.rmse_val.idxmin()]


@pytest.fixture(scope="module")
def flat_dir(tmp_path_factory) -> str:
    """Write a dataset with 50 constant-thickness readings and five unlabelled readings."""
    readings = [
        odd_tables.make_reading(n, n % 4, f"{1960 + n}-05-01", 6 if n < 50 else None)
        for n in range(55)
    ]
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("flat"), element_data=readings
    )


def test_stage_report_histogram_uses_augmented_stage_when_present(
    spark, flat_dir, tmp_path
):
    report_df = reports.stage_report(spark, flat_dir, str(tmp_path))
    assert records(
        report_df.select("stage", "row_count", "column_count", "delta_median")
    ) == [
        ("augmented", 65, 11, 6),
        ("final", 65, 11, 6),
        ("processed", 55, 67, 6),
    ]
    bins = read_csv(
        spark, f"{tmp_path}/stages/report/histogram", infer_types=True
    ).toPandas()
    assert (len(bins), bins.value_count.sum()) == (30, 60)


def test_stage_profile_matches_individual_profile_metrics(spark, odd_dir):
    metrics = {
        row[:3]: row[3] for row in reports.profile_stages(spark, odd_dir).collect()
    }
    (summary,) = run_sql(profiles_sql.TARGET_SUMMARY, odd_dir).to_pylist()
    expected = {(metric, ""): value for metric, value in summary.items()}
    for bin_number, _, _, count in records(
        run_sql(profiles_sql.TARGET_HISTOGRAM, odd_dir)
    ):
        expected["bin_count", str(bin_number)] = count
    for column_a, column_b, r, _ in records(
        run_sql(profiles_sql.CORRELATION_MATRIX, odd_dir)
    ):
        expected["correlation", f"{column_a},{column_b}"] = r
    assert {key: metrics["processed", *key] for key in expected} == pytest.approx(
        expected
    )
    count_metrics = ("column_count", "numeric_columns", "text_columns")
    assert [metrics["final", name, ""] for name in count_metrics] == [11, 8, 2]
    assert metrics["final", "reduction_pct", ""] == pytest.approx(100 * (1 - 10 / 66))


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)
    path_args = ["--model-dir", str(tmp_path), "--result", f"{tmp_path}/scores"]
    cli.main(["model_save_load", odd_dir, "--family", "lasso", *path_args])
    scores = spark.read.parquet(f"{tmp_path}/scores").toPandas()
    assert models.is_saved(spark, str(tmp_path))
    assert set(scores.model) == {"lasso"}
    assert (scores.prediction_before == scores.prediction_after).all()
