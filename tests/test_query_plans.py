"""Tests for the query plan properties required to scale on a large cluster."""

import re

import pytest

from platewear.features import history
from platewear.features.parsing import parse_clean_measurements
from platewear.features.tables import full_table, build_point_in_time_table
from platewear.operators import correlation, flattening
from platewear.plans import feature_tables_sql
from platewear.plans.documents import SOIL_LAYERS
from platewear.session import session_settings
from platewear.sources.tables import RawTables, CheckpointedTables
from platewear.workspace import materialize
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import make_reading, write_tables


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""

    def explain(df) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
        with session_settings(spark, settings):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_each_document_is_parsed_once(spark, data_dir, plan_of):
    readings = parse_clean_measurements(RawTables.read(spark, data_dir).measurements)
    assert plan_of(readings.filter("delta < 5")).count("parseJson") == 1


def test_flattening_parses_each_document_once(spark, data_dir, plan_of, monkeypatch):
    captured = []
    monkeypatch.setattr(
        flattening, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    flat = flattening.FlattenedTable(
        RawTables.read(spark, data_dir).tanks, "obj", SOIL_LAYERS
    )
    plans = map(
        plan_of,
        [*captured, flat.table(), flat.child_table(), flat.malformed("tank_id")],
    )
    assert [plan.split("Initial Plan")[0].count("parseJson") for plan in plans] == [
        1,
        0,
        0,
        0,
    ]


def test_deduplication_does_not_shuffle_json_documents(spark, data_dir, plan_of):
    plan = plan_of(build_point_in_time_table(RawTables.read(spark, data_dir)))
    nodes = [
        line for line in plan.splitlines() if re.search("Exchange|Aggregate", line)
    ]
    assert nodes
    assert not re.search(r"\bobj(_new)?#", "".join(nodes))


def test_checkpointed_tables_reparse_only_measurements(spark, odd_dir):
    raw = CheckpointedTables.read(spark, odd_dir)
    expected = build_point_in_time_table(RawTables.read(spark, odd_dir))
    actual = build_point_in_time_table(raw.with_measurements(raw.measurements))
    assert actual.inputFiles() == raw.measurements.inputFiles()
    assert_same_rows(actual, expected)


def test_correlations_do_not_explode_rows(spark, plan_of):
    df = spark.range(9).selectExpr("id AS a", "id % 2 AS b")
    assert "Generate" not in plan_of(correlation.correlation_triangle(df, ["a", "b"]))


def test_full_table_runs_in_jvm_and_shuffles_only_on_join_keys(
    spark, data_dir, plan_of
):
    plan = plan_of(full_table(RawTables.read(spark, data_dir)))
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))
    assert shuffle_keys == ["activity_id"] * 2 + ["element_id"] * 2 + ["tank_id"] * 2
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


def test_tables_without_requested_columns_are_not_scanned(spark, data_dir, plan_of):
    plan = plan_of(
        build_point_in_time_table(
            RawTables.read(spark, data_dir), ["id", "delta", "r_part"]
        )
    )
    assert (plan.count("FileScan"), plan.count("Window")) == (2, 0)


def test_hot_key_filter_is_pushed_down_to_scan(spark, odd_dir, many_slices, plan_of):
    plan = plan_of(full_table(RawTables.read(spark, odd_dir)))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "activity_id" in line
    ]
    assert scans
    assert all(
        re.search(r"PushedFilters: \[.*Not\(In\(element_id", scan) for scan in scans
    )


def test_hot_key_lookbacks_share_one_broadcast(spark, many_slices, plan_of):
    readings = spark.range(40).selectExpr(
        "id",
        "id DIV 30 AS element_id",
        "timestamp_seconds(id) AS created_at",
        "id / 2 AS delta",
    )
    plan = plan_of(
        history.apply_per_element(readings, {0: 0.75}, history.add_prior_history)
    )
    assert (plan.count("BroadcastExchange"), plan.count("Scan ExistingRDD")) == (1, 2)


def test_duplicates_in_one_file_are_spread_across_partitions(
    spark, tmp_path, many_slices
):
    unique = [make_reading(n, n, "2020-01-01", 5.0) for n in range(1, 1000)]
    folder = write_tables(
        tmp_path, element_data=unique + [make_reading(0, 1, "2021-01-01", 4.0)] * 3000
    )
    df = full_table(RawTables.read(spark, folder), ["id", "prev_delta"])
    by_partition = df.selectExpr("spark_partition_id() AS task", "prev_delta").groupBy(
        "task"
    )
    sizes = [size for _, size in by_partition.agg({"prev_delta": "count"}).collect()]
    assert sum(sizes) == 3000
    assert max(sizes) <= 1600


@pytest.mark.parametrize("repeated", ["tanks", "tank_elements", "activities"])
def test_join_fan_out_is_spread_across_partitions(
    spark, tmp_path, many_slices, repeated
):
    tables = {
        "tanks": [(5, 1, '{"d": 3}'), (6, 1, "{}")],
        "tank_elements": [(1, 5, "a", "{}"), (2, 6, "b", "{}")],
        "activities": [(8, 5, "{}"), (9, 5, "{}")],
        "element_data": [
            (n, n // 3 + 1, 8 + n // 3, make_reading(n, 1, f"202{n}-01-01", 9 - n)[3])
            for n in range(5)
        ],
    }
    tables[repeated] += tables[repeated][:1] * 402
    folder = write_tables(tmp_path, **tables)
    df = materialize(full_table(RawTables.read(spark, folder)))
    assert_same_rows(df, run_sql(feature_tables_sql.PROCESSED_TABLE, folder))
    sizes = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    assert max(size for _, size in sizes.collect()) < 0.45 * 3 * 403
