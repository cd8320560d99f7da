"""Test the convolutional toxicity classifier's gradients and its predictions on unseen texts.

The insults are made-up words.
"""

import numpy as np
import pyarrow as pa
import pytest

from platewear.llm import convnet, queries
from platewear.llm.convnet import Architecture, ConvNet
from platewear.llm.tables import uniform_hash
from platewear.llm.toxicity import ToxicityClassifier
from tests.building import table
from tests.comparing import records
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = {"aa": "Grumblax!", "bb": "snorgwit"}


def make_text_with_phrase(
    seed: int, phrase: str, language: str = "aa", words: int = 40
) -> str:
    tokens = split_words(make_prose(seed, words, language))
    tokens.insert(seed % (words + 1), phrase)
    return " ".join(tokens)


ROWS = [
    (n, make_text_with_phrase(n, INSULTS[lang] if n % 5 == 0 else "", lang), lang)
    for n, lang in enumerate(["aa", "aa", "bb"] * 200)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(450)] + [
        (7, None),
        (None, 1),
        (9000, 0),
        (5, 1),
    ]
    classifier = ToxicityClassifier(calibration_share=0.4, min_calibration=18)
    corpus_df = with_conflicting_columns(
        documents(spark, ROWS + make_edge_case_rows()), "label", "key", "language"
    )
    return classifier.fit(corpus_df, table(spark, LABELS_SCHEMA, labels))


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(convnet, "_WORDS_AT_ONCE", 7)
    rng = np.random.default_rng(3)
    architecture = Architecture(dimensions=2, filters=2)
    mask = np.arange(6) < np.repeat([2, 4, 6], 2)[:, None]
    embeddings = np.vstack([np.zeros(2), rng.normal(size=(9, 2))])
    parameters = [
        rng.normal(size=(6, 6)) * mask,
        rng.normal(size=6),
        rng.normal(size=19),
    ]
    network = ConvNet(architecture, np.arange(9), embeddings, *parameters)
    embedding_ids = rng.integers(10, size=(25, 3))
    word_counts = np.array([20, 0, 1, 4])
    labels = np.arange(4) % 2

    def estimate_gradient(parameter: np.ndarray, index: tuple) -> float:
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            parameter[index] += delta
            logits = network.log_odds(embedding_ids, word_counts)
            losses.append((np.logaddexp(0, logits) - labels * logits).sum())
        return (losses[0] - losses[1]) / 2e-6

    *gradients, used_ids, sparse_gradient = network.gradients(
        embedding_ids, word_counts, labels
    )
    embedding_gradient = np.zeros_like(embeddings)
    embedding_gradient[used_ids] = sparse_gradient
    for parameter, gradient in zip(
        [*parameters, embeddings], [*gradients, embedding_gradient]
    ):
        for index in zip(*parameter.nonzero()):
            assert gradient[index] == pytest.approx(
                estimate_gradient(parameter, index), abs=1e-5
            )


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    texts = [
        (
            make_text_with_phrase(n, "blue goat", words=8)
            if n % 2
            else f"goat {make_text_with_phrase(n, '', words=8)} blue"
        )
        for n in range(600)
    ]
    labels = np.arange(600) % 2
    network = ConvNet.fit(
        pa.array(texts[:500]), labels[:500], Architecture(), epochs=40, seed=1
    )
    assert (
        (network.probabilities(pa.array(texts[500:])) > 0.5) == labels[500:]
    ).mean() > 0.95


def test_k_max_pool_keeps_top_activations_per_segment():
    activations = np.array([[1.0, 5, 5, 2, 7, 0, 3], [4, 3, 2, 9, 1, 8, 8]])
    values, indices = convnet._k_max_pool(activations, np.array([0, 4, 5]), 2)
    assert values.tolist() == [
        [[5, 9], [5, 4]],
        [[7, 1], [-np.inf] * 2],
        [[3, 8], [0, 8]],
    ]
    assert indices.tolist() == [[[1, 3], [2, 0]], [[4, 4], [4, 4]], [[6, 5], [5, 6]]]


def test_learns_word_that_is_toxic_only_when_repeated(monkeypatch):
    texts = [
        " ".join(
            make_text_with_phrase(3 * n + k, "wibble" if k <= 2 * (n % 3) - 2 else "")
            for k in range(3)
        )
        for n in range(600)
    ]
    labels = (np.arange(600) % 3 == 2).astype(int)
    held_out_texts = pa.array(texts[500:])
    network = ConvNet.fit(
        pa.array(texts[:500]), labels[:500], Architecture(), epochs=40, seed=1
    )
    scores = network.probabilities(held_out_texts)
    assert ((scores > 0.7) == labels[500:]).mean() > 0.95
    monkeypatch.setattr(convnet, "_WORDS_AT_ONCE", 2)
    assert network.probabilities(held_out_texts[:6]) == pytest.approx(
        scores[:6], abs=1e-5
    )


def test_classifies_unseen_documents(spark, model):
    scored = model.score(documents(spark, ROWS[450:])).collect()
    assert all(
        row.flagged == (row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scored
    )


def test_calibrates_only_languages_with_enough_labels(model):
    assert records(model.thresholds) == [("aa", 0.7)]


def test_calibrated_threshold_maximizes_per_language_f1(spark):
    # The word is toxic in one language, but benign and more frequent in the other.
    rows = [
        (
            n,
            make_text_with_phrase(n, "wibble" if n % 2 else "", words=3),
            "bb" if n % 10 < 3 else "aa",
        )
        for n in range(800)
    ]
    labels = [(n, int(n % 2 and lang == "bb")) for n, _, lang in rows]
    classifier = ToxicityClassifier(calibration_share=0.5, default_threshold=0.99)
    fitted = classifier.fit(documents(spark, rows), table(spark, LABELS_SCHEMA, labels))
    scored_df = fitted.score(documents(spark, rows))
    calibration = scored_df.where(
        uniform_hash(["doc_id"], "calibration", classifier.seed) < 0.5
    )
    calibration = calibration.where("lang = 'bb'").toPandas()

    def f1(flagged) -> float:
        return (
            2
            * (calibration.doc_id[flagged] % 2).sum()
            / (flagged.sum() + (calibration.doc_id % 2).sum())
        )

    assert f1(calibration.flagged) == max(
        f1(calibration.score >= step / 100) for step in range(101)
    )
    assert f1(calibration.flagged) > 0.85 > f1(calibration.score >= 0.99)


def test_score_uses_full_text_and_ignores_metadata(spark, model):
    long_text = make_prose(1, 50_000)
    rows = [
        (1, long_text),
        (2, long_text + " grumblax"),
        (3, "snorgwit", "aa"),
        (4, "snorgwit", None, "x"),
    ]
    corpus_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), "score", "threshold", "record"
    )
    scored = model.score(corpus_df).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert scores[1] < 0.7 < scores[2]
    assert scores[3] == pytest.approx(scores[4])
    assert scores[9000] == scores[9001] == scores[9002] < 0.5
    assert len(scored) == len(rows + make_edge_case_rows())


def test_training_sample_respects_size_limits(spark, monkeypatch):
    original_fit, fit_calls = ConvNet.fit, []
    monkeypatch.setattr(
        ConvNet, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    labels_df = table(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(600)])
    ToxicityClassifier(max_per_class=20, max_sample_bytes=9000).fit(
        documents(spark, ROWS), labels_df
    )
    ((texts, sampled_labels, *_),) = fit_calls
    assert 8500 < sum(len(text.encode()) for text in texts.to_pylist()) <= 9000
    assert np.bincount(sampled_labels).max() <= 20


def test_model_fitted_on_empty_input_scores_one_half(spark):
    empty_model = ToxicityClassifier().fit(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert empty_model.score(documents(spark, [])).collect() == []
    assert records(
        empty_model.score(documents(spark, ROWS[:1])).select("score", "flagged")
    ) == [(0.5, False)]


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.001", "sf0.01")
    labels_df = spark.read.parquet(f"{larger_data_dir}/labels.parquet")
    scored_df = queries.toxicity_scores(spark, larger_data_dir)
    held_out_pdf = scored_df.where("held_out").join(labels_df, "doc_id").toPandas()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() > 0.75
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() < 0.03
