"""A semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses a page's text, the other only its metadata. In each round both score all
unlabelled documents, and each trains on the other's high-confidence pseudo-labels. The two
calibrated predictions are then combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, concat, lit, xxhash64

from platewear.functions.randomness import DEFAULT_SEED
from platewear.llm import page_views
from platewear.llm.labels import prepare_binary_labels, sample_labels
from platewear.llm.logistic import LogisticModel, sigmoid
from platewear.llm.tables import bounded_sample, column, uniform_hash
from platewear.llm.texts import (
    WordBatch,
    compute_text_metrics,
    clean_text_column,
    to_bytes,
)
from platewear.workspace import materialize

_VIEW_WIDTHS = {
    "content": page_views.CONTENT_WIDTH,
    "metadata": page_views.METADATA_WIDTH,
}
_STUDENT_VIEW = {"content": "metadata", "metadata": "content"}
_PSEUDO_LABEL_SCHEMA = "page BIGINT, pupil STRING, label INT"
_SCORE_SCHEMA = "content_score DOUBLE, metadata_score DOUBLE, score DOUBLE"

_VIEW_PENALTY = 0.1
_CALIBRATION_PENALTY = 0.1
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier per view, and the weights that combine their log-odds."""

    views: Mapping[str, LogisticModel]
    combiner: LogisticModel
    pseudo_labels: Mapping[str, int]
    text_column: str
    origin_columns: Sequence[str]

    def columns(self, threshold: float = 0.5) -> dict[str, Column]:
        """Return the per-view and combined probabilities of good quality, and the ``kept`` flag."""
        inputs = _input_columns(self.text_column, self.origin_columns)
        scores = compute_text_metrics(self._scores, _SCORE_SCHEMA, *inputs)
        return {**scores, "kept": scores["score"] >= threshold}

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add :meth:`columns` to every row, including those with null, empty or long texts."""
        return documents.withColumns(self.columns(threshold))

    def filter(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return documents.filter(self.columns(threshold)["kept"])

    def _scores(self, texts: pa.Array, origins: pa.Array) -> dict[str, np.ndarray]:
        features = _extract_views(texts, origins)
        margins = {
            name: view.margins(features[name] / 255)
            for name, view in self.views.items()
        }
        combined = self.combiner.margins(np.column_stack(list(margins.values())))
        view_scores = {
            f"{name}_score": sigmoid(margin) for name, margin in margins.items()
        }
        return {**view_scores, "score": sigmoid(combined)}


@dataclass(frozen=True)
class CoTrainer:
    """Fits a :class:`QualityModel`.

    The classifiers are fitted in memory on a bounded sample: at most ``max_labelled`` labelled
    documents, plus at most ``max_pseudo_labelled`` in each of ``exchanges`` rounds. Pseudo-labels
    are sampled from all documents that a view classifies with probability ``confidence`` or more.
    ``origin_columns`` are the categorical metadata columns; null is a separate category.
    """

    exchanges: int = 3
    confidence: float = 0.95
    max_labelled: int = 12_000
    max_pseudo_labelled: int = 4_000
    id_column: str = "doc_id"
    text_column: str = "text"
    label_column: str = "quality"
    origin_columns: Sequence[str] = ("source", "lang")
    seed: int = DEFAULT_SEED

    def fit(self, documents: DataFrame, labels: DataFrame) -> QualityModel:
        """Train on ``labels`` (see :func:`prepare_binary_labels`) and all ``documents``.

        Documents are deduplicated by text and origin columns. With no labels or an empty table,
        the model scores every document 0.5, which passes the default threshold.
        """
        pages = self._pages(documents)
        binary_labels = prepare_binary_labels(labels, self.id_column, self.label_column)
        sampled_labels = broadcast(
            materialize(sample_labels(binary_labels, self.max_labelled, self.seed))
        )
        labelled = _collect_examples(
            pages.join(sampled_labels, "doc_id"), self.max_labelled
        )
        unlabelled = pages.join(sampled_labels, "doc_id", "anti")
        learners = {name: _ViewLearner(name, labelled) for name in _VIEW_WIDTHS}
        for round_index in range(self.exchanges):
            teachers = {
                name: learner.calibrated()[0] for name, learner in learners.items()
            }
            pseudo_labelled = self._pseudo_labelled(unlabelled, teachers, round_index)
            for learner in learners.values():
                learner.receive(pseudo_labelled)
        view_models, margins = zip(
            *(learner.calibrated() for learner in learners.values())
        )
        true_labels = labelled["label"].to_numpy()
        return QualityModel(
            dict(zip(learners, view_models)),
            LogisticModel.fit(
                np.column_stack(margins), true_labels, _CALIBRATION_PENALTY
            ),
            {name: len(learner.taught_labels) for name, learner in learners.items()},
            self.text_column,
            self.origin_columns,
        )

    def _pages(self, documents: DataFrame) -> DataFrame:
        """Materialize both views of every document to avoid rereading the texts in each round."""
        inputs = _input_columns(self.text_column, self.origin_columns)
        view_columns = compute_text_metrics(
            _serialize_views, "content BINARY, metadata BINARY", *inputs
        )
        features_df = documents.select(
            column(self.id_column), xxhash64(*inputs), *view_columns.values()
        )
        return materialize(features_df.toDF("doc_id", "page", *view_columns))

    def _pseudo_labelled(
        self,
        unlabelled: DataFrame,
        teachers: Mapping[str, LogisticModel],
        round_index: int,
    ) -> pa.Table:
        label_batches = partial(_generate_pseudo_labels, teachers, self.confidence)
        candidates = materialize(
            unlabelled.mapInArrow(label_batches, _PSEUDO_LABEL_SCHEMA).distinct()
        )
        sample_key = uniform_hash(
            ["page", "pupil"], f"exchange {round_index}", self.seed
        )
        sampled = bounded_sample(
            candidates, sample_key, self.max_pseudo_labelled, candidates.count()
        )
        return _collect_examples(
            unlabelled.join(broadcast(sampled), "page"), self.max_pseudo_labelled
        )


class _ViewLearner:
    """Trains one view on ground-truth labels and the other view's pseudo-labels."""

    def __init__(self, view: str, labelled: pa.Table):
        self._view = view
        self._features = _features(labelled, view)
        self._labels = labelled["label"].to_numpy()
        self._taught_features, self.taught_labels = self._features[:0], self._labels[:0]
        self._pages = labelled["page"].to_numpy()

    def receive(self, pseudo_labelled: pa.Table) -> None:
        """Add the pseudo-labels for this view, skipping pages already in its training set."""
        is_for_view = pseudo_labelled["pupil"].to_numpy() == self._view
        new_examples = pseudo_labelled.filter(
            is_for_view & ~np.isin(pseudo_labelled["page"].to_numpy(), self._pages)
        )
        self._taught_features = np.vstack(
            [self._taught_features, _features(new_examples, self._view)]
        )
        self.taught_labels = np.append(
            self.taught_labels, new_examples["label"].to_numpy()
        )
        self._pages = np.append(self._pages, new_examples["page"].to_numpy())

    def calibrated(self) -> tuple[LogisticModel, np.ndarray]:
        """Return the calibrated classifier and the out-of-fold log-odds of each labelled example.

        One model is fitted per held-out fold of the ground-truth examples. The models are averaged,
        then calibrated on their out-of-fold predictions with Platt scaling (Platt, 1999).
        """
        folds = np.argsort(np.argsort(self._labels, stable=True)) % _CALIBRATION_FOLDS
        margins, models = np.zeros((len(folds), 1)), []
        for fold in range(_CALIBRATION_FOLDS):
            features = np.vstack([self._features[folds != fold], self._taught_features])
            labels = np.append(self._labels[folds != fold], self.taught_labels)
            models.append(LogisticModel.fit(features, labels, _VIEW_PENALTY))
            margins[folds == fold, 0] = models[-1].margins(
                self._features[folds == fold]
            )
        calibrator = LogisticModel.fit(margins, self._labels, _CALIBRATION_PENALTY)
        weights = calibrator.weights[0] * np.mean(
            [model.weights for model in models], axis=0
        )
        bias = (
            calibrator.weights[0] * np.mean([model.bias for model in models])
            + calibrator.bias
        )
        return LogisticModel(weights, float(bias)), calibrator.margins(margins)


def _input_columns(
    text_column: str, origin_columns: Sequence[str]
) -> tuple[Column, Column]:
    origins = (
        concat(lit(f"{name}="), clean_text_column(name)) for name in origin_columns
    )
    return clean_text_column(text_column), array(*origins).cast("array<string>")


def _extract_views(texts: pa.Array, origins: pa.Array) -> dict[str, np.ndarray]:
    words = WordBatch.of(texts)
    return {
        "content": page_views.extract_content_features(texts, words),
        "metadata": page_views.extract_metadata_features(texts, words, origins),
    }


def _serialize_views(texts: pa.Array, origins: pa.Array) -> dict[str, list[bytes]]:
    return {
        name: [row.tobytes() for row in rows]
        for name, rows in _extract_views(texts, origins).items()
    }


def _features(pages: pa.Table, view: str) -> np.ndarray:
    feature_bytes, _ = to_bytes(pages[view].combine_chunks())
    return feature_bytes.reshape(-1, _VIEW_WIDTHS[view]) / np.float32(255)


def _collect_examples(pages: DataFrame, limit: int) -> pa.Table:
    distinct_pages = pages.drop("doc_id").distinct()
    return distinct_pages.orderBy("page", "label").limit(limit).toArrow()


def _generate_pseudo_labels(
    teachers: Mapping[str, LogisticModel],
    confidence: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, teacher in teachers.items():
            positive_prob = sigmoid(teacher.margins(_features(pa.table(batch), name)))
            is_confident = np.maximum(positive_prob, 1 - positive_prob) >= confidence
            yield pa.record_batch(
                {
                    "page": batch["page"].filter(is_confident),
                    "pupil": pa.repeat(_STUDENT_VIEW[name], is_confident.sum()),
                    "label": (positive_prob[is_confident] > 0.5).astype(np.int32),
                }
            )
