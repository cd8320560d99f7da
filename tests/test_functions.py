"""Test scalar parsers and SQL expression helpers."""

from datetime import datetime
from statistics import NormalDist

import numpy as np
import pytest

from platewear.functions import arrays, documents, randomness, sql, values
from platewear.functions.normal import normal_quantile
from tests.building import evaluate
from tests.odd_tables import EDGE_CASE_TEXTS, INVALID_DOCUMENTS


def assert_parses(spark, expression: str, valid: dict, invalid: list) -> None:
    cases = {**valid, **dict.fromkeys([*invalid, None])}
    assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases


def test_number_accepts_only_decimal_notation(spark):
    valid = {"7": 7, " -7.5 ": -7.5, "+.5": 0.5, "5.": 5, "1E3": 1000, "1e-999": 0}
    invalid = [
        "",
        " ",
        "7,5",
        "7.5 mm",
        "NaN",
        "inf",
        "1f",
        "0x1p3",
        "1e999",
        "7\n",
        "٧",
        ".",
    ]
    assert_parses(spark, values.number("x"), valid, invalid)


def test_whole_number_never_rounds(spark):
    valid = {
        **dict.fromkeys(
            ["7", " 007", "+7", "7.0", "0.7e1", "700e-2", "7." + "0" * 60], 7
        ),
        **dict.fromkeys(["0", "-0.0", "0e999999999999"], 0),
        "9223372036854775807.0": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "9007199254740993.0": 2**53 + 1,
    }
    invalid = [
        "",
        "7.5",
        "7,0",
        "NaN",
        "9223372036854775808",
        "9223372036854775808.0",
        "1e19",
    ]
    invalid += [
        "7." + "0" * 30 + "1",
        "0." + "9" * 19,
        "1e-30",
        "1e-999999999",
        "1e999999999",
    ]
    assert_parses(spark, values.whole_number("x"), valid, invalid)
    assert_parses(
        spark, values.whole_number("x", "INT"), {"1987.0": 1987}, ["3000000000", "3e9"]
    )


def test_mixed_format_timestamps_are_parsed_to_utc(spark):
    valid = {
        "2020-03-08": datetime(2020, 3, 8),
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        "2020-01-01T01:00:00.1234567891+03:00": datetime(
            2019, 12, 31, 22, 0, 0, 123456
        ),
        "2020-01-01T23:00:00-0430": datetime(2020, 1, 2, 3, 30),
        "2020-01-01 18:00:00+18:00": datetime(2020, 1, 1),
        "1960-02-29T00:00:00.5Z": datetime(1960, 2, 29, 0, 0, 0, 500000),
    }
    invalid = [
        "",
        "2020",
        "2021-02-29",
        "2020-1-1",
        " 2020-01-01",
        "2020-01-01Z",
        "01.02.2020",
    ]
    invalid += [
        f"2020-01-01T{time_part}"
        for time_part in [
            "",
            "10:00",
            "24:00:00",
            "10:00:60",
            "10:00:00+18:01",
            "10:00:00+03:60",
        ]
    ]
    assert_parses(spark, values.utc_time("x"), valid, invalid)


def test_zoned_time_requires_t_separator_and_time_zone(spark):
    valid = {"2020-01-01T10:00:00Z": datetime(2020, 1, 1, 10)}
    invalid = ["2020-01-01", "2020-01-01T10:00:00", "2020-01-01 10:00:00Z"]
    assert_parses(spark, values.zoned_time("x"), valid, invalid)


def test_invalid_documents_parse_to_null_and_only_malformed_json_is_flagged(spark):
    parsed = evaluate(
        spark, documents.parse_document("x", "d: STRING"), INVALID_DOCUMENTS
    )
    assert parsed == [None] * len(INVALID_DOCUMENTS)
    malformed = evaluate(spark, documents.is_malformed("x"), INVALID_DOCUMENTS)
    assert [index for index, flag in enumerate(malformed) if flag] == [5, 6, 7]


def test_flatten_document_handles_deep_nesting(spark):
    nested = '{"a":' * 40 + "[[1]]" + "}" * 40
    flatten_expr = documents.flatten_document("x", enter_arrays=True)
    (paths,) = evaluate(spark, f"{flatten_expr}.path", [nested])
    assert len(paths) == 42
    assert paths[-1] == ".".join("a" * 40) + "[][]"


def test_sql_literals_round_trip(spark):
    numbers = [0.1 + 0.2, -5e-324, float("inf"), None]
    literals = [*map(sql.text, EDGE_CASE_TEXTS), *map(sql.double, numbers)]
    assert list(spark.range(1).selectExpr(*literals).first()) == [
        *EDGE_CASE_TEXTS,
        *numbers,
    ]


def test_category_index_handles_high_cardinality(spark):
    levels = [*sorted({"", "é", "🛢", "￮", '"\\', *map(str, range(300))}), None]
    inputs = [*levels, "absent", "🛢🛢"]
    assert evaluate(spark, arrays.category_index("x", levels), inputs) == [
        *range(1, 307),
        0,
        0,
    ]


def test_one_hot_encodes_known_levels_and_returns_zeros_for_unknown(spark):
    def one_hot(levels: list) -> str:
        return arrays.one_hot(arrays.category_index("x", levels), len(levels))

    encoded = evaluate(spark, one_hot(["a", "b", None]), ["a", "b", None, "c"])
    assert encoded == [[1, 0, 0], [0, 1, 0], [0, 0, 1], [0, 0, 0]]
    assert evaluate(spark, one_hot([]), ["a", None]) == [[], []]


def test_normal_quantile_matches_standard_library(spark):
    probs = [1e-300, 1e-13, 1e-5, 0.074, 0.076, 0.5, 0.9, 0.99, 1 - 1e-13]
    expected = [NormalDist().inv_cdf(prob) for prob in probs]
    assert evaluate(spark, normal_quantile("x"), probs, "DOUBLE") == pytest.approx(
        expected, 1e-14
    )


def test_keyed_noise_is_normal_and_independent_across_streams(spark):
    noise_exprs = [randomness.random_normal(["id"], stream, seed=1) for stream in "ab"]
    noise = np.array(spark.range(20_000).selectExpr(*noise_exprs).collect())
    assert noise.mean(axis=0) == pytest.approx([0, 0], abs=0.03)
    assert np.cov(noise.T) == pytest.approx(np.eye(2), abs=0.04)
    assert (noise**4).mean() == pytest.approx(3, abs=0.2)
