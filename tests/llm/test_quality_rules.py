"""Test the quality rules against reference counts and distances computed per document."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from platewear.llm import queries
from platewear.llm.quality_rules import QualityRules, jensen_shannon_distance
from platewear.llm.tables import BROADCAST_BYTES_SETTING
from platewear.session import session_settings
from tests.comparing import records
from tests.llm.corpus import (
    documents,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)

CLEAN_DOCS = [
    (n, make_prose(n, 50 + 4 * n, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 30)
]
JUNK_DOCS = [(100 + n, make_junk_text(n)) for n in range(6)] + [
    (110, make_prose(110, 400, "bb"), "aa")
]
BORDERLINE_DOCS = [
    (200, make_prose(200, 49)),
    (201, " ".join([make_prose(201, 25)] * 2 + [make_prose(202, 50)])),
    (202, " ".join([make_prose(201, 26)] * 2 + [make_prose(202, 50)])),
    (203, "go " * 60),
    (204, make_junk_text(0), None),
]
ROWS = CLEAN_DOCS + JUNK_DOCS + BORDERLINE_DOCS + make_edge_case_rows()


@pytest.fixture(scope="module")
def profiles(spark):
    return QualityRules().profiles(documents(spark, ROWS))


@pytest.fixture(scope="module")
def assessed(spark, profiles):
    df = with_conflicting_columns(
        documents(spark, ROWS), "kept", "N_WORDS", "profile", "language", "record"
    )
    return QualityRules().assess(df, profiles).collect()


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeat_starts = [
        i for i in range(len(words)) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def extract_metrics(row) -> tuple:
    names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return tuple(row[name] for name in names)


def test_base_metrics_match_reference(assessed):
    assert len(assessed) == len(ROWS)
    for row in assessed:
        assert extract_metrics(row) == compute_base_metrics(row.text)
        assert (row.char_distance is None) == (row.n_words < 50)
        assert (row.profile, row.record) == ("clash", "clash")


def test_keeps_clean_text_and_rejects_junk_and_wrong_language(assessed):
    kept_id_counts = Counter(row.doc_id for row in assessed if row.kept)
    assert kept_id_counts == Counter(
        [*range(60), 201, 9050, 9050, 9050, 9052, 9053, None]
    )


def test_null_language_uses_only_char_distance(assessed):
    null_lang_docs = {row.doc_id: row for row in assessed if row.lang is None}
    assert (null_lang_docs[9053].word_distance, null_lang_docs[204].word_distance) == (
        None,
        None,
    )
    assert null_lang_docs[9053].char_distance < 0.2 < null_lang_docs[204].char_distance


def test_profiles_count_words_of_all_passing_documents(profiles, assessed):
    profile = json.loads(dict(profiles.languages.collect())["bb"])

    def count_words(text: str) -> Counter:
        return Counter(word.lower().strip(".") for word in split_words(text))

    counts = sum(
        (count_words(text) for _, text, lang in CLEAN_DOCS if lang == "bb"), Counter()
    )
    top_words = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:20]
    assert list(zip(profile["word"], profile["count"])) == top_words
    assert profile["all_words"] == counts.total()

    def to_distribution(word_counts: Counter) -> list[float]:
        frequencies = [
            word_counts[word] / word_counts.total() for word in profile["word"]
        ]
        return [*frequencies, 1 - sum(frequencies)]

    row = next(row for row in assessed if row.doc_id == 1)
    pairs = list(zip(to_distribution(count_words(row.text)), to_distribution(counts)))
    divergence = sum(
        p * math.log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p
    )
    assert row.word_distance == pytest.approx(divergence**0.5)


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[6, 2, 0], [0, 0, 5], [0, 0, 0]]), np.array([3, 1, 0])
    )
    assert distances == pytest.approx([0, 1, np.nan], nan_ok=True)


def test_duplicates_do_not_skew_language_profile(spark, as_if_large):
    df = documents(
        spark, CLEAN_DOCS + [(1000 + n, make_junk_text(0)) for n in range(200)]
    )
    filtered_df = QualityRules().filter(with_conflicting_columns(df, "kept"))
    assert records(filtered_df.select("doc_id", "kept")) == [
        (n, "clash") for n in range(60)
    ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_profiles_deduplicate_texts_at_any_table_size(spark, profiles, broadcast_bytes):
    short_docs = [(1000 + n, f"note {n}") for n in range(4000)]
    with session_settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = QualityRules().profiles(
            documents(spark, ROWS + CLEAN_DOCS[:20] + short_docs)
        )
    assert dict(actual.languages.collect()) == dict(profiles.languages.collect())
    assert actual.all_classes.tolist() == profiles.all_classes.tolist()


def test_empty_input_returns_no_rows(spark):
    assert QualityRules().assess(documents(spark, [])).collect() == []


def test_quality_verdicts_query_agrees_with_labels(spark, data_dir):
    input_dfs = [
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    ]
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    rows = (
        verdicts_df.join(input_dfs[0], "doc_id").join(input_dfs[1], "doc_id").collect()
    )
    assert all(extract_metrics(row) == compute_base_metrics(row.text) for row in rows)
    assert (
        np.mean([row.kept == row.quality for row in rows if not row.base_failed]) > 0.95
    )
