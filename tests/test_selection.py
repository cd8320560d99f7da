"""Tests for candidate features, feature filters and voting-based feature selection."""

import numpy as np
import pandas as pd
import pytest
from platewear.learning.candidates import (
    CandidateFeatures,
    is_identifier,
    get_source_columns,
)
from platewear.learning.models import Experiment
from platewear.learning.settings import RunSettings
from platewear.plans import feature_tables_sql, modelling
from platewear.plans import selection as jobs
from platewear.sources.csv_files import read_csv
from tests.building import table
from tests.comparing import records, run_sql
from tests.odd_tables import make_reading, write_tables


def make_candidates(
    spark, label, settings=RunSettings(), **features
) -> CandidateFeatures:
    ddl = "id BIGINT, fold INT, y DOUBLE, " + ", ".join(
        f"{name} DOUBLE" for name in features
    )
    data = np.column_stack([label, *features.values()]).tolist()
    df = table(spark, ddl, [(n, n % 5, *row) for n, row in enumerate(data)])
    return CandidateFeatures(df, "id", "y", list(features), settings)


def test_is_identifier_matches_id_only_as_whole_word():
    assert all(
        map(is_identifier, ["id", "tank_id", "tank_id_activity", "activityId", "OrgID"])
    )
    assert not any(map(is_identifier, ["tankFluid", "fluidCorr", "width", "idle"]))


def test_encoded_features_map_to_source_columns():
    names = ["f1", "f10", "part", "part_kind", "part_count"]
    string_cols = ["part", "part_kind"]
    assert get_source_columns(["part_kind_a", "f1"], names, string_cols) == [
        "f1",
        "part_kind",
    ]
    selected = ["part_count", "part_x", "part_y"]
    assert get_source_columns(selected, names, string_cols) == ["part", "part_count"]
    with pytest.raises(ValueError, match="f2"):
        get_source_columns(["f2"], names, string_cols)


def test_variance_filter_keeps_highest_variance_features_when_too_few_pass(spark):
    base = np.array([0.0, 0.001, 0.002])
    candidates = make_candidates(spark, base, **{f"f{n}": n * base for n in range(22)})
    assert records(
        candidates.variance_verdicts().where("NOT kept").select("feature")
    ) == [
        ("f0",),
        ("f1",),
    ]


def test_correlation_filter_matches_pandas_with_custom_threshold(spark, odd_dir):
    actual = jobs.correlation_filter(
        spark, odd_dir, RunSettings(correlation_threshold=0.9)
    )
    pdf = (
        run_sql(feature_tables_sql.PRIOR_TABLE, odd_dir)
        .to_pandas()
        .dropna(subset="delta")
    )
    non_empty = pdf[jobs.CANDIDATE_COLUMNS].dropna(axis=1, how="all")
    encoded = pd.get_dummies(non_empty, dummy_na=True).astype(float)
    imputed = encoded.where(
        encoded.notna(), np.tile(encoded.median(), (len(encoded), 1))
    )
    non_constant = imputed.loc[:, (imputed.nunique() > 1).to_numpy()]
    max_abs_corr = np.abs(np.tril(np.corrcoef(non_constant.T), -1)).max(axis=1)
    actual = actual.toPandas().sort_values("position")
    assert actual.feature.tolist() == non_constant.columns.tolist()
    assert actual.max_abs_r.fillna(0).tolist() == pytest.approx(max_abs_corr, abs=1e-9)
    assert actual.kept.tolist() == (max_abs_corr <= 0.9).tolist()


def test_high_cardinality_levels_are_not_rejected_or_merged(spark, tmp_path):
    kinds = [f"kind {n % 5000}" if n < 5400 else "deep" for n in range(5700)]
    readings = [
        make_reading(n, None, "2020-01-01", 9 - 5 * (kind == "deep"), defectKind=kind)
        for n, kind in enumerate(kinds)
    ]
    folder = write_tables(tmp_path, element_data=readings)
    assert jobs.correlation_filter(spark, folder).where("kept").count() == 5001
    votes = jobs.select_features(spark, folder, settings=RunSettings(feature_count=1))
    assert records(votes.where("selected").select("feature", "votes")) == [
        ("defectKind_deep", 2)
    ]

    df = spark.createDataFrame(pd.DataFrame({"id": range(5700), "kind": kinds}))
    df = df.selectExpr("*", "IF(kind = 'deep', 4D, 9D) AS delta")
    experiment = Experiment(modelling.with_holdout(df), "id", "delta", ["kind"])
    train_kinds = sorted({row.kind for row in experiment.split("train").collect()})
    codes = dict(
        df.selectExpr("kind", experiment.preprocessor.encoded()["kind_index"]).collect()
    )
    assert codes == dict.fromkeys(kinds) | {
        kind: index for index, kind in enumerate(train_kinds)
    }
    scored = experiment.score_labelled(experiment.fit("ridge"))
    assert scored.selectExpr("max(abs(prediction - delta))").first()[0] < 0.05


def test_final_table_contains_source_columns_of_selected_features(
    spark, odd_dir, tmp_path
):
    votes = jobs.select_features(spark, odd_dir, str(tmp_path))
    final_df = read_csv(spark, f"{tmp_path}/final_csv")
    assert votes.where("selected").count() >= 10
    assert final_df.columns == ["delta", *jobs.get_selected_columns(votes)]
    assert final_df.count() == jobs.project_selected(spark, odd_dir).count()


@pytest.mark.parametrize(
    "job", [jobs.select_lasso, jobs.select_forest, jobs.select_rfe]
)
def test_each_method_selects_previous_thickness(spark, data_dir, job):
    assert "prev_delta" in {
        row.feature for row in job(spark, data_dir).collect() if row.selected
    }
