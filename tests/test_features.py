"""Test parsing and history features against hand-calculated results."""

import pytest

from platewear.features import columns, history, parsing
from platewear.features.tables import (
    build_compact_table,
    full_table,
    build_point_in_time_table,
)
from tests.building import make_raw_tables
from tests.comparing import records
from tests.odd_tables import document, make_reading

SINGLE_ELEMENT_READINGS = [
    make_reading(1, 9, "2020-01-01T23:00:00+00:00", 10.0),
    make_reading(2, 9, "2020-01-02T01:00:00+00:00", 9.9),
    make_reading(3, 9, "2020-01-12T01:00:00+00:00", -1.0),
    make_reading(4, 9, "2020-01-22T01:00:00+00:00", 9.7),
    make_reading(5, 9, "2020-02-01T01:00:00+00:00", None),
    make_reading(6, 9, "2020-02-11T01:00:00+00:00", 9.5),
    make_reading(7, 9, "some day", 9.4),
    make_reading(8, 9, "2020-02-21T01:00:00+00:00", 150.0),
]


def assert_rows(df, expected: list[tuple]) -> None:
    assert records(df) == [pytest.approx(row) for row in expected]


def test_tank_summaries_skip_missing_values(spark):
    blocks = [
        {"H_max_j": 10, "H_min_j": 2, "load_cycle_quantity": 5},
        {"H_max_j": 12},
        {"H_min_j": 1, "load_cycle_quantity": "7"},
    ]
    layers = [
        {"soilType": "peat", "baseSoilT": -2},
        {"soilSalinity": "salted", "baseSoilT": 4},
        {},
    ]
    walls = {"minDeltaWall1": 4, "minDeltaWall12": 6, "minDeltaWall13": 1}
    tanks = [
        (1, 1, document(loadBlocks=blocks, soilLayers=layers, diagnosticData=walls)),
        (2, 1, document(loadBlocks=[{}], soilLayers=[{"soilType": "Peat"}])),
        (3, 1, None),
    ]
    parsed_df = parsing.parse_tanks(make_raw_tables(spark, tanks=tanks).tanks)
    assert_rows(
        parsed_df.select("tank_id", *columns.TANK_LOAD_COLUMNS),
        [
            (1, 12, 1, 11, 12, 3),
            (2, None, None, None, None, 1),
            (3, None, None, None, None, 0),
        ],
    )
    assert_rows(
        parsed_df.select("tank_id", *columns.TANK_SOIL_COLUMNS),
        [(1, 3, -2, 1, 1, 1), (2, 1, None, None, 0, 0), (3, 0, None, None, 0, 0)],
    )
    assert records(parsed_df.select("min_delta_wall_avg", "min_delta_wall_min"))[0] == (
        5,
        4,
    )


def test_full_history_counts_whole_days_and_keeps_unlabelled_rows(spark):
    df = history.build_wear_history(
        make_raw_tables(spark, element_data=SINGLE_ELEMENT_READINGS)
    )
    assert_rows(
        df.select("id", "days_since_prev_measurement", "corrosion_rate"),
        [
            (1, None, None),
            (2, 0, None),
            (4, 20, -0.01),
            (5, 10, None),
            (6, 10, None),
            (8, 10, 14.05),
        ],
    )


def test_compact_history_counts_calendar_days_and_filters_after_lag(spark):
    df = history.build_compact_wear_history(
        make_raw_tables(spark, element_data=SINGLE_ELEMENT_READINGS)
    )
    assert_rows(
        df.select("id", "days_since_prev_measurement", "corrosion_rate"),
        [(1, None, None), (2, 1, -0.1), (4, 10, 1.07), (6, 20, -0.01), (7, None, None)],
    )


def test_tables_have_expected_column_counts_and_orphans_get_default_age(spark):
    raw = make_raw_tables(spark, element_data=SINGLE_ELEMENT_READINGS)
    full_df = full_table(raw)
    compact_df = build_compact_table(raw)
    assert [
        len(df.columns) for df in (full_df, build_point_in_time_table(raw), compact_df)
    ] == [67, 68, 31]
    features = [
        "tank_age",
        "r_part",
        "measurement_count",
        "delta_mean_elem",
        "element_lifetime",
    ]
    assert_rows(full_df.select(*features).distinct(), [(5, None, 5, 37.82, 0)])
    assert_rows(compact_df.select("tank_age", "repair").distinct(), [(None, "false")])


def test_duplicate_elements_fan_out_rows_before_history_is_computed(spark):
    raw = make_raw_tables(
        spark,
        element_data=SINGLE_ELEMENT_READINGS[:2],
        tank_elements=[(9, 1, "a", "{}")] * 2,
    )
    output_columns = ["id", "prev_delta", "measurement_count"]
    assert_rows(
        full_table(raw, output_columns),
        [(1, 10, 4), (1, None, 4), (2, 9.9, 4), (2, 10, 4)],
    )
    assert_rows(
        build_point_in_time_table(raw, output_columns), [(1, None, 0), (2, 10, 1)]
    )


@pytest.mark.parametrize("hindsight", [False, True])
def test_target_leaks_into_features_only_with_hindsight(spark, many_slices, hindsight):
    def collect_history_through_id_4(delta):
        modified_reading = make_reading(4, 9, "2020-01-22T01:00:00+00:00", delta)
        raw = make_raw_tables(
            spark,
            element_data=[
                *SINGLE_ELEMENT_READINGS[:3],
                modified_reading,
                *SINGLE_ELEMENT_READINGS[4:],
            ],
        )
        output_columns = ["id", *columns.WEAR_FEATURES, *columns.ELEMENT_STATISTICS]
        return records(
            build_point_in_time_table(raw, output_columns, hindsight).filter("id <= 4")
        )

    assert (
        collect_history_through_id_4(9.7) != collect_history_through_id_4(55.0)
    ) == hindsight
