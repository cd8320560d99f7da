"""Test unigram scores against brute force, and context mixing on invariants and held-out text."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from platewear.llm import context_mixing, language_model, predictor_table, queries
from platewear.llm.language_model import LanguageModel
from platewear.llm.unigrams import UnigramModel
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)

TRAINING_DOCS = [(n, make_prose(n, 200)) for n in range(150)]


def compute_unigram_scores(train_texts: list, eval_texts: list) -> list[tuple]:
    def tokenize(text):
        return [*split_words(text, lower=True), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for tokens in map(tokenize, eval_texts)
    ]


def extract_byte_windows(text: str | None) -> np.ndarray:
    padded = b"\n" * 5 + " ".join(split_words(text, lower=True)).encode() + b"\n"
    return np.array(
        [int.from_bytes(padded[end - 6 : end]) for end in range(6, len(padded) + 1)]
    )


def build_all_predictors(model: LanguageModel) -> context_mixing.BitPredictors:
    packed = b"".join(row.slots for row in model.predictors.stripes.collect())
    slots = np.frombuffer(packed, context_mixing.SLOT_DTYPE)
    return context_mixing.BitPredictors.of(model.predictors.orders, slots)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(predictor_table, "_WINDOWS_PER_STRIPE", 1000)
        return LanguageModel.fit(documents(spark, TRAINING_DOCS))


@pytest.fixture(scope="module")
def predictors(model):
    return build_all_predictors(model)


@pytest.mark.parametrize("frequent_words", [20, 100_000])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, frequent_words):
    rows = (
        TRAINING_DOCS[:20] + make_edge_case_rows() + [(2, "x" * 3000 + " unseen" * 50)]
    )
    corpus = with_conflicting_columns(
        documents(spark, rows), "word", "count", "row", "rare"
    )
    baseline = UnigramModel.fit(corpus, expr("doc_id % 2 = 1"))
    actual = baseline.score(
        corpus, {"id": col("doc_id")}, frequent_words=frequent_words
    )
    texts = [text for _, text, *_ in rows]
    expected = compute_unigram_scores(
        [text for i, text, *_ in rows if i and i % 2], texts
    )
    assert np.array(sorted(actual.drop("id").collect())) == pytest.approx(
        np.array(sorted(expected))
    )


def test_predictor_states_match_context_bit_counts(predictors):
    windows = np.concatenate([extract_byte_windows(text) for _, text in TRAINING_DOCS])
    sampled_windows = np.unique(windows)[::40]
    states = predictors.states(sampled_windows)[-1]
    matches = []
    for window, state in zip(sampled_windows, states[-1]):
        zeros, ones = (np.count_nonzero(windows == window & ~1 | bit) for bit in (0, 1))
        matches.append(state == context_mixing.to_states(np.array([[zeros, ones]]))[0])
    assert all(matches)


def test_unseen_contexts_have_no_counts(predictors):
    assert not predictors.states(extract_byte_windows(make_prose(1, 500, "bb"))[5:])[
        -1
    ].any()


def test_every_context_has_a_slot(model, predictors):
    windows = np.concatenate([extract_byte_windows(text) for _, text in TRAINING_DOCS])
    ngrams_by_order = [windows % 256 ** (order + 1) for order in predictors.orders]
    context_count = sum(
        len(np.unique(ngrams >> shift))
        for ngrams in ngrams_by_order
        for shift in (8, 4)
    )
    assert len(predictors.keys) == context_count
    assert (
        model.predictors.stripes.count()
        == math.ceil(len(np.unique(windows)) / 1000)
        > 1
    )


def test_next_byte_probabilities_sum_to_one(model, predictors):
    for context in (b"\n\n\n\n\n", b" taro", b"\xff\x00q~7"):
        windows = (int.from_bytes(context) << 8) + np.arange(256)
        bits = model.mixer.bits(predictors, windows)
        assert (2.0**-bits).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("frequent_windows", [0, 500, 1_000_000])
def test_score_is_sum_of_byte_log_probabilities(
    spark, model, predictors, monkeypatch, as_if_large, frequent_windows
):
    monkeypatch.setattr(predictor_table, "_WINDOWS_PER_SHARE", 2000)
    monkeypatch.setattr(language_model, "_SLAB_BYTES", 20_000)
    rows = make_edge_case_rows()
    corpus = with_conflicting_columns(
        documents(spark, rows), "score", "bits", "part", "row", "window"
    )
    scored_rows = model.score(corpus, frequent_windows=frequent_windows).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        bits = model.mixer.bits(predictors, extract_byte_windows(row.text))
        assert (row.n_bytes, row.bits_per_byte) == (
            len(bits),
            pytest.approx(bits.mean()),
        )
        assert row.score == pytest.approx(-bits.sum() * math.log10(2))


def test_scores_rare_windows_without_explode(spark, model, predictors, monkeypatch):
    monkeypatch.setattr(predictor_table, "_ROWS_PER_LOT", 3)
    monkeypatch.setattr(predictor_table, "_WINDOWS_PER_SHARE", 2000)
    duplicate_docs = documents(
        spark, [(n, make_prose(900 + n % 4, 30)) for n in range(40)]
    )
    scored_df = model.score(duplicate_docs, frequent_windows=0)
    assert "Generate" not in scored_df._jdf.queryExecution().executedPlan().toString()
    actual = sorted(scored_df.collect())
    assert [row.doc_id for row in actual] == list(range(40))
    expected = [
        model.mixer.bits(predictors, extract_byte_windows(row.text)).sum()
        for row in actual
    ]
    assert [row.bits for row in actual] == pytest.approx(expected)


def test_bits_per_byte_is_lower_for_in_domain_text_and_trained_mixer(spark, model):
    unseen = make_prose(777, 2000)
    shuffled = "".join(random.Random(0).sample(unseen, len(unseen)))
    corpus = documents(
        spark, enumerate([unseen, shuffled, make_prose(778, 2000, "bb")])
    )

    def compute_bits_per_byte(scorer) -> list[float]:
        return [row.bits_per_byte for row in sorted(scorer.score(corpus).collect())]

    in_domain_bpb, *out_of_domain_bpb = compute_bits_per_byte(model)
    # A generated word and its punctuation carry 9.8 bits of entropy and average 6.2 bytes.
    assert in_domain_bpb == pytest.approx(9.8 / 6.2, rel=0.04)
    assert min(out_of_domain_bpb) > 2 * in_domain_bpb
    assert (
        in_domain_bpb
        < compute_bits_per_byte(
            replace(model, mixer=context_mixing.Mixer.untrained(5))
        )[0]
    )


def test_model_is_independent_of_partitioning(spark, model, predictors, many_slices):
    refitted_model = LanguageModel.fit(
        documents(spark, TRAINING_DOCS[::-1]).repartition(3)
    )
    assert np.array_equal(build_all_predictors(refitted_model).table, predictors.table)
    assert np.array_equal(refitted_model.mixer.parameters, model.mixer.parameters)


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    empty_model = LanguageModel.fit(empty_df)
    assert empty_model.score(
        documents(spark, [(1, "abc")])
    ).first().bits_per_byte == pytest.approx(8)
    partial_scores = UnigramModel.fit(empty_df, lit(True)).score(
        empty_df, {"part": empty_model.frequent_part()}
    )
    assert empty_model.complete(partial_scores, "part").collect() == []


def test_job_excludes_held_out_documents_from_training(spark, data_dir):
    rows = sorted(spark.read.parquet(f"{data_dir}/documents.parquet").collect())
    held_out = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in rows]
    train_texts = [
        row.text for row, is_held_out in zip(rows, held_out) if not is_held_out
    ]
    actual = (
        queries.language_model_scores(spark, data_dir).toPandas().sort_values("doc_id")
    )
    expected = np.array(compute_unigram_scores(train_texts, [row.text for row in rows]))
    assert actual.held_out.tolist() == held_out
    assert actual[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        expected
    )
    assert set(actual.train_tokens) == {actual.n_tokens[~actual.held_out].sum()}
    train_bpb, held_out_bpb = actual.groupby("held_out").bits_per_byte.median()
    assert train_bpb < held_out_bpb < 3
