"""Test condition reports and forecasts against hand-calculated results."""

from datetime import datetime

import numpy as np
import pytest

from platewear.features.forecasts import build_fleet_features
from platewear.learning import models
from platewear.operators import nearest
from platewear.plans import feature_tables, forecasts, modelling, wear
from platewear.sources.csv_files import read_csv
from platewear.sources.tables import RawTables
from tests.building import table
from tests.comparing import assert_same_rows, records
from tests.odd_tables import document, make_reading, write_tables

# Three elements, measured every four years (1,461 days).
THICKNESS_BY_ELEMENT = {1: [7, 6, 5, 10, 9, 8], 2: [9], 3: [12, 11.5, None, 9]}
READINGS = [
    (
        10 * element + n,
        element,
        50,
        document(createdAt=f"{2000 + 4 * n}-06-01", delta=delta, repair=n == 3),
    )
    for element, deltas in THICKNESS_BY_ELEMENT.items()
    for n, delta in enumerate(deltas)
]
WALL = document(rPart="wall", rSubpart="belt_1")
TABLES = {
    "tanks": [(5, 1, document(yearStart=1990, diagnosticData={"minDeltaWall1": 4}))],
    "tank_elements": [(element, 5, None, WALL) for element in (1, 2, 3, 4)],
    "activities": [(50, 6, document(activityType="full")), (51, 5, "{}")],
    "element_data": [
        *READINGS,
        READINGS[0],
        make_reading(90, 1, "never", 3),
        make_reading(91, 1, "2001-01-01", 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("plates"), **TABLES)


def assert_rows(df, expected: list[tuple]) -> None:
    assert records(df) == [pytest.approx(row) for row in expected]


def test_remaining_life_uses_readings_since_plate_replacement(
    spark, folder, many_slices
):
    remaining_life_df = wear.remaining_life(spark, folder)
    assert_rows(
        remaining_life_df.filter("element_id < 3").select(
            "element_id", "reading_count", "yearly_change", "years_left"
        ),
        [(1, 3, -0.25, 16), (2, 1, None, None)],
    )


def test_findings_deduplicate_readings_and_preserve_temp_views(spark, folder):
    feature_tables.feature_table_compact(spark, folder)
    assert records(wear.inspection_findings(spark, folder)) == [
        (50, 6, "full", 11, 3, 5, 0, 2, 11),
        (51, 5, "", 0, 0, None, 0, 0, 0),
    ]
    repairs_df = spark.sql(
        "SELECT repair, count(*) FROM measurements_parsed GROUP BY repair"
    )
    assert records(repairs_df) == [("false", 12), ("true", 2)]


def test_cleaning_funnel_counts_rows_under_first_failed_rule(spark, folder):
    assert records(wear.cleaning_funnel(spark, folder)) == [
        ("compact", "kept_untimed", 12),
        ("compact", "not_positive", 1),
        ("compact", "unlabelled", 1),
        ("full", "bad_time", 1),
        ("full", "kept", 11),
        ("full", "kept_unlabelled", 1),
        ("full", "not_positive", 1),
    ]


def test_backtest_excludes_latest_readings_from_peer_statistics(spark, folder):
    # The remaining readings change by +2 mm over four steps and -0.5 mm over one: 0.3 mm per step.
    backtest_df = forecasts.forecast_backtest(spark, folder)
    assert_rows(
        backtest_df.select(
            "id", "days_ahead", "forecast", "carry_error", "forecast_mae", "carry_mae"
        ),
        [(15, 1461, 9.3, 1, 2.2, 1.75), (33, 2922, 12.1, 2.5, 2.2, 1.75)],
    )


def test_fleet_features_are_computed_as_of_given_time(spark, folder):
    output_columns = [
        "element_id",
        "tank_age",
        "prev_delta",
        "days_since_prev_measurement",
        "delta_mean_elem",
    ]
    assert_rows(
        build_fleet_features(
            RawTables.read(spark, folder), datetime(2012, 6, 1), output_columns
        ),
        [
            (1, 22, 5, 1461, 6),
            (2, 22, 9, 4383, 9),
            (3, 22, 11.5, 2922, 11.75),
            (4, 22, None, None, None),
        ],
    )


def test_fleet_forecast_matches_predictions_for_unlabelled_readings(
    spark, folder, tmp_path
):
    model_dir = f"{tmp_path}/model"
    models.save_model(
        modelling.default_experiment(spark, folder).fit("ridge"), model_dir
    )
    forecast_df = forecasts.forecast_fleet_thickness(
        spark, folder, str(tmp_path), model_dir, time="2030-01-01T03:00+03:00"
    )
    unlabelled = [
        make_reading(100 + element, element, "2030-01-01", None)
        for element in (1, 2, 3, 4)
    ]
    future_dir = write_tables(
        tmp_path / "later", **{**TABLES, "element_data": READINGS + unlabelled}
    )
    expected_df = modelling.predict_missing(
        spark, future_dir, model_dir=model_dir
    ).filter("id > 100")
    assert_same_rows(
        *(df.select("element_id", "prediction") for df in (forecast_df, expected_df))
    )
    assert read_csv(spark, f"{tmp_path}/forecasts_csv").count() == 4


def test_nearest_neighbours_match_brute_force_and_prune_most_tile_pairs(
    spark, many_slices, monkeypatch
):
    monkeypatch.setattr(nearest, "_TILE_POINTS", 8)
    monkeypatch.setattr(nearest, "_RUN_BITS", 3)
    points = np.random.default_rng(5).normal(size=(600, 2)).round(1)
    points[::3] = points[0]
    groups = np.minimum(np.arange(600) // 2, 1) + (np.arange(600) == 599)
    df = table(
        spark,
        "key BIGINT, group INT, point ARRAY<DOUBLE>",
        zip(range(600), groups, points),
    )

    expected = []
    for key, distances in enumerate(np.linalg.norm(points[:, None] - points, axis=2)):
        order = np.argsort(distances.round(9), stable=True)
        neighbours = order[(groups[order] == groups[key]) & (order != key)][:3]
        expected += [
            (key, rank, idx, distances[idx]) for rank, idx in enumerate(neighbours, 1)
        ]
    assert_rows(nearest.find_nearest_within_groups(df, 2, 3), expected)

    tiles_df = nearest._tiles(
        df.selectExpr("*", "string(struct(group, point)) AS spot"), 2, 4
    )
    assert (
        nearest._find_candidate_tile_pairs(tiles_df, 2).count()
        < tiles_df.count() ** 2 / 2
    )
