"""Test that skew-aware sorts, timelines and joins are correct and distribute hot keys."""

import random

import pytest

from platewear.operators import ordering, skew, timelines
from platewear.operators.look_backs import PrecedingSummary, Lag, LastNonNull, Summary
from platewear.session import session_settings
from tests.building import table
from tests.comparing import assert_same_rows, records


@pytest.fixture
def events(spark):
    """Build events with two hot keys (one null), long runs of null values and tied times."""
    rng = random.Random(3)
    rows = []
    for event_id in range(400):
        time = rng.choice([None, *range(30)])
        value = None if time in range(4, 22) else 1e6 + rng.random()
        rows.append(
            (rng.choice([1] * 6 + [None] * 3 + [event_id]), time, event_id, value)
        )
    return table(
        spark, "entity INT, time INT, number INT, value DOUBLE", rows
    ).repartition(5)


def get_max_partition_share(df, partition_expr: str) -> float:
    counts_df = df.selectExpr(f"{partition_expr} AS part").groupBy("part").count()
    sizes = [size for _, size in counts_df.collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_keys_returns_row_fractions(many_slices, events):
    assert skew.find_hot_keys(events, "entity") == pytest.approx(
        {1: 0.6, None: 0.3}, abs=0.06
    )
    assert skew.find_hot_keys(events, "number") == {}
    assert skew.find_hot_keys(events.filter("entity = 1"), "entity") == {1: 1.0}
    assert skew.find_hot_keys(events.limit(0), "entity") == {}


def test_salted_join_splits_many_hot_keys_across_partitions(spark, many_slices):
    df = spark.range(60_000).selectExpr("id", "id % 1500 AS key")
    hot_keys = skew.find_hot_keys(df, "key")
    joined_df = skew.salted_join(
        df, spark.range(1500).toDF("key"), "key", hot_keys, "id"
    )
    partition_counts_df = (
        joined_df.selectExpr("key", "spark_partition_id()")
        .distinct()
        .groupBy("key")
        .count()
    )
    assert len(hot_keys) == partition_counts_df.filter("count > 1").count() == 1500


def test_row_numbers_are_consecutive_with_nulls_last(many_slices, events):
    numbered_df, count = ordering.add_row_numbers(events, ["time", "number"], "place")
    expected = records(events.select("time", "number"))
    assert count == 400
    assert records(numbered_df.select("place", "time", "number")) == [
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    ]
    assert ordering.add_row_numbers(events.limit(0), ["time"], "place")[1] == 0


def test_group_row_numbers_match_window_function(many_slices, events):
    df = events.filter("entity IS NOT NULL")
    expected_df = df.selectExpr(
        "bigint(row_number() OVER (PARTITION BY entity ORDER BY number)) AS place",
        "*",
        "count(*) OVER (PARTITION BY entity) AS size",
    )
    numbered_df = ordering.add_group_row_numbers(
        df, ["entity"], ["number"], "place", "size"
    )
    assert_same_rows(numbered_df, expected_df)


def test_duplicate_rows_are_distributed_across_slices(spark, many_slices):
    duplicates_df = spark.range(4000, numPartitions=16).selectExpr(
        "id div 4000 AS same"
    )
    assert (
        get_max_partition_share(
            ordering.sort_into_slices(duplicates_df, ["same"]), ordering.SLICE_COLUMN
        )
        < 0.4
    )


@pytest.mark.parametrize("most_broadcast", [0, 1 << 20])
def test_sliced_timelines_match_unsliced(
    spark, many_slices, events, monkeypatch, most_broadcast
):
    monkeypatch.setattr(timelines, "_MOST_BROADCAST_BYTES", most_broadcast)
    details_df = table(
        spark, "entity INT, name STRING", [(1, "gauge"), (None, "nobody")]
    )

    def add_features(df, timeline):
        df = timeline.look_back(
            df,
            previous=Lag("struct(value)"),
            third=Lag("value", 3),
            whole=Summary("value", "time"),
            earlier=PrecedingSummary("value", "time"),
        )
        df = timeline.look_back(df, known=LastNonNull("value"))
        return timeline.with_details(df, details_df)

    def compute_features(hot_keys):
        df = timelines.apply_over_timelines(
            events, "entity", ["time", "number"], hot_keys, add_features
        )
        preceding_exprs = [
            f"earlier.{name} AS earlier_{name}"
            for name in df.select("earlier.*").columns
        ]
        scalar_columns = ["number", "name", "previous.value", "third", "known"]
        return df.selectExpr(*scalar_columns, "whole.*", *preceding_exprs)

    assert_same_rows(
        compute_features({1: 0.6, None: 0.3, 12345: 0.1}), compute_features({})
    )


def test_lag_spans_single_row_slices(spark, many_slices):
    sliced_df = ordering.sort_into_slices(
        spark.range(4).selectExpr("id", "id DIV 4 AS entity"), ["id"]
    )
    timeline = timelines.SlicedTimeline("entity", {0: 1.0})
    lagged_df = timeline.look_back(sliced_df, second=Lag("id", 2), third=Lag("id", 3))
    assert sliced_df.select(ordering.SLICE_COLUMN).distinct().count() == 4
    expected = [(0, None, None), (1, None, None), (2, 0, None), (3, 1, 0)]
    assert records(lagged_df.select("id", "second", "third")) == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_balances_partitions(
    spark, many_slices, events, how
):
    lookup_df = table(
        spark, "entity INT, name STRING", [(1, "a"), (1, "b"), (None, "c"), (7, "d")]
    )
    salted_df = skew.salted_join(
        events, lookup_df, "entity", {1: 0.6, None: 0.3}, "number", how
    )
    assert_same_rows(salted_df, events.join(lookup_df, "entity", how))
    assert get_max_partition_share(salted_df, "spark_partition_id()") < 0.45


def test_semi_join_ignores_duplicate_and_null_keys(spark, many_slices, events):
    keys_df = table(spark, "entity INT", [(1,), (1,), (None,)])
    matched_df = skew.semi_join(events, keys_df, "entity", spread_by="number")
    assert_same_rows(matched_df, events.filter("entity = 1"))


def test_semi_join_avoids_shuffle_for_small_key_set(spark, many_slices):
    df = spark.range(100).selectExpr("id", "id % 10 AS entity")
    matched_df = skew.semi_join(
        df, spark.range(2).toDF("entity"), "entity", spread_by="id"
    )
    assert len(matched_df.collect()) == 20
    assert (
        "hashpartitioning"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_semi_join_shuffles_above_broadcast_threshold(
    spark, many_slices, events, monkeypatch
):
    monkeypatch.setattr(skew, "_MOST_BROADCAST_KEY_BYTES", 0)
    keys_df = table(spark, "entity INT", [(1,), (1,), (None,)])
    with session_settings(
        spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "10m"}
    ):
        matched_df = skew.semi_join(events, keys_df, "entity", spread_by="number")
        matched_df.collect()
    assert "Broadcast" not in matched_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(matched_df, events.filter("entity = 1"))


def test_assert_same_rows_detects_small_differences(events):
    with pytest.raises(AssertionError):
        assert_same_rows(events, events.withColumn("value", events.value + 1e-5))
