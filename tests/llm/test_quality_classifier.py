"""Test the co-trained quality classifier on documents with held-out labels."""

import numpy as np
import pytest

from platewear.llm import queries
from platewear.llm.logistic import LogisticModel, sigmoid
from platewear.llm.quality_classifier import CoTrainer
from tests.building import table
from tests.comparing import records
from tests.llm.corpus import (
    documents,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
ROWS = [
    (n, make_junk_text(n) if n % 4 == 0 else make_prose(n, 60 + n)) for n in range(300)
]
SEED_LABELS = [(n, int(n % 4 > 0)) for n in range(60)] + [
    (1, 1),
    (2, None),
    (None, 0),
    (123456, 0),
]
SETTINGS = CoTrainer(exchanges=2, confidence=0.9, max_pseudo_labelled=150)


@pytest.fixture(scope="module")
def corpus(spark):
    return with_conflicting_columns(
        documents(spark, ROWS + make_edge_case_rows()),
        "score",
        "page",
        "content",
        "label",
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return SETTINGS.fit(corpus, table(spark, LABELS_SCHEMA, SEED_LABELS))


def test_individual_and_combined_views_classify_unlabelled_documents(model, corpus):
    scored_pdf = model.score(corpus).where("doc_id BETWEEN 60 AND 299").toPandas()
    is_good = scored_pdf.doc_id % 4 > 0
    assert (scored_pdf.kept == is_good).all()
    for view_scores in (scored_pdf.content_score, scored_pdf.metadata_score):
        assert ((view_scores >= 0.5) == is_good).mean() > 0.97
    assert ((scored_pdf.score - is_good) ** 2).mean() < 0.01


def test_pseudo_label_counts_are_bounded(model):
    assert min(model.pseudo_labels.values()) > 50
    assert sum(model.pseudo_labels.values()) <= 2 * 150


def test_edge_case_rows_are_scored_and_filter_preserves_columns(model, corpus):
    edge_case_df = corpus.where("doc_id IS NULL OR doc_id >= 9000")
    scored = model.score(edge_case_df).collect()
    assert len(scored) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored)
    assert records(model.filter(edge_case_df).select("score")) == [("clash",)] * sum(
        r.kept for r in scored
    )


def test_model_is_independent_of_partitioning(spark, model, corpus):
    refitted = SETTINGS.fit(
        corpus.repartition(3), table(spark, LABELS_SCHEMA, SEED_LABELS[::-1])
    )
    assert refitted.views["content"].weights == pytest.approx(
        model.views["content"].weights
    )


def test_model_fitted_on_empty_input_keeps_all_documents(spark):
    empty_model = CoTrainer(exchanges=1).fit(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert empty_model.score(documents(spark, [])).collect() == []
    assert (
        records(empty_model.score(documents(spark, ROWS[:2])).select("score", "kept"))
        == [(0.5, True)] * 2
    )


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5)
    fitted = LogisticModel.fit(features, labels, penalty=0.1)
    assert [*fitted.weights, fitted.bias] == pytest.approx([2, -1, 0.5], abs=0.08)
    single_class_model = LogisticModel.fit(features[:8], np.ones(8), penalty=0.1)
    assert sigmoid(single_class_model.margins(features[:8])) == pytest.approx(
        0.9, abs=0.02
    )


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row.kept == row.quality for row in scored_df.collect()]) > 0.9
