"""Toxicity scoring with a convolutional network and per-language decision thresholds.

The score depends only on the text. The language selects the threshold at which a document is
flagged, because the network's confidence varies across languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from platewear.functions.randomness import DEFAULT_SEED
from platewear.llm.convnet import Architecture, ConvNet
from platewear.llm.labels import prepare_binary_labels, sample_labels
from platewear.llm.tables import (
    broadcast_model,
    column,
    join_lookup,
    uniform_hash,
    unpack_record,
)
from platewear.llm.texts import compute_text_metrics, clean_text_column
from platewear.operators.frames import create_small_df, union_all
from platewear.workspace import materialize

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and a lookup table of ``threshold`` per calibrated ``language``.

    Calibration already scores the corpus, so the scores are kept in ``corpus_scores`` for reuse.
    """

    network: Broadcast
    thresholds: DataFrame
    corpus_scores: DataFrame
    settings: ToxicityClassifier

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), the language's ``threshold`` and ``flagged`` to every row.

        Long texts are not truncated. Null texts and null languages are treated as empty strings.
        A row is flagged when its score is greater than or equal to the threshold.
        """
        df = documents.select(
            struct("*"), clean_text_column(self.settings.language_column)
        )
        df = df.toDF("record", "language")
        score = _score(self.network, col("record")[self.settings.text_column])
        return unpack_record(
            join_lookup(df, self.thresholds, "language"), self._verdict(score)
        )

    def corpus_verdicts(self) -> DataFrame:
        """Return ``doc_id`` and the :meth:`score` columns of the fitted corpus without a rescan."""
        df = join_lookup(self.corpus_scores, self.thresholds, "language")
        return df.withColumns(self._verdict(col("score"))).drop("language")

    def _verdict(self, score: Column) -> dict[str, Column]:
        threshold = coalesce("threshold", lit(self.settings.default_threshold))
        return {"score": score, "threshold": threshold, "flagged": score >= threshold}


@dataclass(frozen=True)
class ToxicityClassifier:
    """Fits a :class:`ToxicityModel`.

    The network is trained in memory on a sample of untruncated labelled texts, capped at
    ``max_per_class`` per label and ``max_sample_bytes`` in total. A ``calibration_share`` fraction
    of the labels is held out. Thresholds are calibrated on *all* labelled documents outside the
    sample: each language gets the threshold that maximizes F1, with ties going to the one closest
    to ``default_threshold``. A language with fewer than ``min_calibration`` documents of either
    label falls back to the default.
    """

    architecture: Architecture = Architecture()
    epochs: int = 2
    max_per_class: int = 6_000
    max_sample_bytes: int = 48 << 20
    calibration_share: float = 0.1
    min_calibration: int = 10
    default_threshold: float = 0.7
    id_column: str = "doc_id"
    text_column: str = "text"
    language_column: str = "lang"
    label_column: str = "toxic"
    seed: int = DEFAULT_SEED

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the ``documents`` that have ``labels`` (see :func:`prepare_binary_labels`).

        Training examples are deduplicated. If no document is labelled, every score is 0.5.
        """
        df = documents.select(
            column(self.id_column),
            clean_text_column(self.text_column),
            clean_text_column(self.language_column),
        ).toDF("doc_id", "text", "language")
        all_labels = prepare_binary_labels(labels, self.id_column, self.label_column)
        train_labels = all_labels.filter(
            uniform_hash(["doc_id"], "calibration", self.seed) >= self.calibration_share
        )
        by_class = (train_labels.filter(col("label") == label) for label in (0, 1))
        sample = union_all(
            sample_labels(class_df, self.max_per_class, self.seed)
            for class_df in by_class
        )
        sample = broadcast(materialize(sample))
        network = broadcast_model(
            documents.sparkSession, self._train(df.join(sample, "doc_id"))
        )
        score = _score(network, col("text")).alias("score")
        scores = materialize(df.select("doc_id", "language", score))
        thresholds = self._calibrate(
            scores, materialize(all_labels.join(sample, "doc_id", "anti"))
        )
        return ToxicityModel(network, materialize(thresholds), scores, self)

    def _train(self, sample: DataFrame) -> ConvNet:
        texts = sample.select("text", "label").distinct()
        texts = materialize(
            texts.withColumn("key", xxhash64("text", "label", lit(self.seed)))
        )
        sizes = texts.select("key", octet_length("text")).orderBy("key")
        keys, remaining_bytes = [], self.max_sample_bytes
        for key, size in sizes.limit(2 * self.max_per_class).collect():
            if size <= remaining_bytes:
                keys.append((key,))
                remaining_bytes -= size
        keys_df = broadcast(create_small_df(sample.sparkSession, keys, "key BIGINT"))
        examples = texts.join(keys_df, "key").orderBy("key").toArrow()
        labels = examples["label"].to_numpy()
        return ConvNet.fit(
            examples["text"], labels, self.architecture, self.epochs, self.seed
        )

    def _calibrate(self, scores: DataFrame, labels: DataFrame) -> DataFrame:
        counts = (
            join_lookup(scores, labels, "doc_id", how="inner")
            .groupBy("language", floor(col("score") * _THRESHOLD_STEPS).alias("step"))
            .agg(F.sum("label").alias("toxic"), count("*").alias("documents"))
        )
        language_window = Window.partitionBy("language")
        has_min_samples = (
            least("all_toxic", expr("all_documents - all_toxic"))
            >= self.min_calibration
        )
        candidates = (
            counts.withColumn("all_toxic", F.sum("toxic").over(language_window))
            .withColumn("all_documents", F.sum("documents").over(language_window))
            .filter(has_min_samples)
            .withColumn("cut", explode(sequence(lit(0), "step")))
            .groupBy("language", (col("cut") / _THRESHOLD_STEPS).alias("threshold"))
            .agg(expr("2 * sum(toxic) / (sum(documents) + max(all_toxic)) AS f1"))
        )
        rank_key = struct(
            "f1", -F.abs(col("threshold") - self.default_threshold), "threshold"
        )
        return candidates.groupBy("language").agg(
            F.max(rank_key)["threshold"].alias("threshold")
        )


def _score(network: Broadcast, text: Column) -> Column:
    return compute_text_metrics(
        partial(_predict_probabilities, network),
        "score DOUBLE",
        clean_text_column(text),
    )["score"]


def _predict_probabilities(
    network: Broadcast, texts: pa.Array
) -> dict[str, np.ndarray]:
    return {"score": network.value.probabilities(texts)}
