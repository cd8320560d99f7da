"""Tests for distributions, correlations and sketches against NumPy reference results."""

from collections import Counter
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from platewear.operators import correlation, profiling, sketches
from platewear.operators.distribution import (
    Distribution,
    describe_columns,
    fit_qq_line,
    normal_quantiles,
)
from platewear.plans import feature_tables_sql, profiles
from tests.building import table
from tests.comparing import records, run_sql


def column(spark, values):
    return table(spark, "x DOUBLE", [(value,) for value in values])


def test_describe_matches_pandas_on_short_constant_and_empty_columns(
    spark, many_slices
):
    skewed = np.random.default_rng(0).gamma(2, size=60).round(1)
    series = [[], [3.0], [3.0, 1.0], [1.0, 2.0, 9.0], [0.1] * 7, skewed, skewed + 1e6]
    pdf = pd.DataFrame(
        {f"c{n}": pd.Series(s, dtype=float) for n, s in enumerate(series)}
    )
    data = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    df = table(spark, ", ".join(f"{name} DOUBLE" for name in pdf), data)
    actual = describe_columns(df, df.columns).toPandas().set_index("column_name")
    expected = {
        "value_count": pdf.count(),
        "null_count": pdf.isna().sum(),
        "mean": pdf.mean(),
        "variance": pdf.var(),
        "mode": pdf.mode().iloc[0],
        "skewness": pdf.skew(),
        "kurtosis": pdf.kurtosis(),
        "q25": pdf.quantile(0.25),
        "q50": pdf.median(),
        "q75": pdf.quantile(0.75),
    }
    for stat, values in expected.items():
        np.testing.assert_allclose(
            actual[stat][values.index], values, 0, 1e-8, err_msg=stat
        )


def test_constant_column_has_unit_range_and_empty_column_has_no_bins(spark):
    bins = records(Distribution(column(spark, [4.0, 4.0, None]), "x").histogram())
    assert (len(bins), bins[0][1], bins[-1][2], bins[15][3]) == (30, 3.5, 4.5, 2)
    empty_dist = Distribution(column(spark, [None]), "x")
    assert records(empty_dist.histogram()) == []
    assert records(empty_dist.box()) == [(None,) * 5 + (0, 0, 0)]
    assert records(empty_dist.summary()) == [(1, 1) + (None,) * 12]


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    box = Distribution(column(spark, [1.0, 100.0, 100.0, 100.0]), "x").box().first()
    assert (box.whisker_low, box.whisker_high, box.outliers_low) == (box.q25, 100, 1)


def test_normal_qq_matches_reference_computation(spark, odd_dir, many_slices):
    points = profiles.normal_qq(spark, odd_dir).toPandas().sort_values("row_no")
    count = len(points)
    positions = (np.arange(1, count + 1) - 0.3175) / (count + 0.365)
    positions[[0, -1]] = 1 - 0.5 ** (1 / count), 0.5 ** (1 / count)
    quantiles = [NormalDist().inv_cdf(position) for position in positions]
    assert points.row_no.tolist() == list(range(1, count + 1))
    assert points.delta.is_monotonic_increasing
    assert points.normal_quantile.tolist() == pytest.approx(quantiles, abs=1e-12)
    line = points[["qq_slope", "qq_intercept"]].drop_duplicates().values.ravel()
    assert line == pytest.approx(np.polyfit(quantiles, points.delta, 1))


def test_single_value_has_no_qq_line(spark):
    points = normal_quantiles(column(spark, [2.0, None]), "x")
    assert records(points) == [(1, 2.0, 0.0)]
    assert fit_qq_line(points, "x") == {"qq_slope": None, "qq_intercept": None}


def test_correlations_use_pairwise_complete_rows(spark):
    df = table(
        spark,
        "flat DOUBLE, y DOUBLE, apart DOUBLE, shifted BIGINT, gappy DOUBLE",
        [
            (0.1, 1.0, 5.0, 5_000_000_004, 1.0),
            (0.1, 2.0, 5.0, 5_000_000_003, None),
            (0.1, 3.0, None, 5_000_000_002, 3.0),
            (0.1, 4.0, None, 5_000_000_001, 2.0),
            (0.1, None, 7.0, 5_000_000_009, 8.0),
        ],
    )
    top_df = correlation.top_correlations(df, "y")
    assert records(top_df.select("place", "column_name", "r", "pair_count")) == [
        (1, "y", pytest.approx(1), 4),
        (2, "shifted", pytest.approx(-1), 4),
        (3, "gappy", pytest.approx(np.corrcoef([1, 3, 4], [1, 3, 2])[0, 1]), 3),
        (4, "apart", None, 2),
    ]
    assert records(correlation.correlation_triangle(df, ["y"])) == []


def test_empty_table_profile_still_lists_columns(spark):
    df = table(spark, "a INT, t STRING, b DOUBLE", [])
    assert records(profiling.top_null_columns(df)) == [
        (1, "a", 0, None),
        (2, "b", 0, None),
    ]
    assert records(sketches.column_quartiles(df)) == [
        (n, 0, None, None, None) for n in "ab"
    ]
    assert records(sketches.profile_cardinality(df)) == [("t", 0, 0, 0)]
    assert records(sketches.approx_frequent_values(df)) == []


@pytest.fixture(scope="module")
def large(spark):
    return spark.range(60_000, numPartitions=7).selectExpr(
        "IF(id % 3 = 0, 0, id % 50) AS part",
        "IF(id % 11 = 0, NULL, sin(id) * id) AS x",
        "IF(id % 7 = 0, NULL, string(id div 2)) AS many",
        "string(int(60000 / (1 + id * 7919 % 60000))) AS skewed",
        "string(NULL) AS blank",
    )


def assert_within_rank_error(estimates, values: pd.Series, rank_error: float) -> None:
    sorted_values = values.dropna().sort_values().values
    assert estimates.value_count == len(sorted_values)
    for name, q in {"q25": 0.25, "q50": 0.5, "q75": 0.75}.items():
        low, high = (
            int((q + sign * rank_error) * len(sorted_values)) + sign for sign in (-1, 1)
        )
        band = sorted_values[max(low, 0) : high + 1]
        assert (
            band[0] <= estimates[name] <= band[-1]
            if len(band)
            else estimates[name] is None
        )


def test_approx_quartiles_are_within_rank_error(large):
    pdf = large.toPandas()
    for estimates in sketches.column_quartiles(large).collect():
        assert_within_rank_error(estimates, pdf[estimates.column_name], 0.001)
    by_part = sketches.approx_group_quartiles(large, "part", "x").collect()
    assert len(by_part) == 50
    for estimates in by_part:
        assert_within_rank_error(estimates, pdf.x[pdf.part == estimates.part], 0.01)


def test_approx_cardinality_and_frequencies_are_within_error_bounds(large):
    pdf = large.toPandas()
    for row in sketches.profile_cardinality(large).collect():
        assert row.level_estimate == pytest.approx(
            pdf[row.column_name].nunique(), rel=0.05
        )
    counts = Counter(pdf.skewed)
    frequent = dict(
        sketches.approx_frequent_values(large)
        .drop("column_name", "row_count")
        .collect()
    )
    assert {level for level, count in counts.items() if count >= 600} <= set(frequent)
    for level, estimate in frequent.items():
        assert counts[level] >= 300
        assert estimate == pytest.approx(counts[level], abs=300)


def test_approx_quartiles_are_close_to_exact_on_edge_case_tables(spark, odd_dir):
    processed = run_sql(feature_tables_sql.PROCESSED_TABLE, odd_dir).to_pandas()
    by_column = profiles.approx_column_quartiles(spark, odd_dir).collect()
    by_tank = profiles.approx_thickness_quartiles_by_tank(spark, odd_dir).collect()
    assert len(by_column) >= 47 and len(by_tank) >= 4
    for estimates in by_column:
        assert_within_rank_error(estimates, processed[estimates.column_name], 0.001)
    for estimates in by_tank:
        assert_within_rank_error(
            estimates, processed.delta[processed.tank_id == estimates.tank_id], 0.01
        )


def test_approx_level_counts_are_close_to_exact_on_edge_case_tables(spark, odd_dir):
    labelled = (
        run_sql(feature_tables_sql.PRIOR_TABLE, odd_dir)
        .to_pandas()
        .dropna(subset="delta")
    )
    cardinalities = profiles.approx_level_counts(spark, odd_dir).collect()
    frequent = (
        profiles.approx_frequent_levels(spark, odd_dir).drop("row_count").collect()
    )
    assert len(cardinalities) >= 19 and len(frequent) >= 10
    for row in cardinalities:
        assert row.level_estimate == pytest.approx(
            labelled[row.column_name].nunique(), rel=0.05
        )
    for name, level, estimate in frequent:
        assert estimate == pytest.approx(Counter(labelled[name])[level], abs=1)
