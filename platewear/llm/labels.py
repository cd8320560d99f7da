"""Label preparation and sampling for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewear.llm.tables import bounded_sample, column, uniform_hash
from platewear.workspace import materialize


def prepare_binary_labels(
    labels: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return a checkpointed table with one ``doc_id`` and ``label`` (0 or 1) per labelled document.

    Rows with a null ID or label are dropped. Conflicting labels are resolved by majority vote,
    with ties going to 1.
    """
    binary_labels = labels.select(
        column(id_column).alias("doc_id"),
        (column(label_column).cast("int") > 0).alias("label"),
    )
    majority_label = expr("int(2 * count_if(label) >= count(*)) AS label")
    return materialize(binary_labels.dropna().groupBy("doc_id").agg(majority_label))


def sample_labels(labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Uniformly sample up to ``limit`` rows from :func:`prepare_binary_labels` for broadcasting."""
    return bounded_sample(
        labels, uniform_hash(["doc_id"], "labels", seed), limit, labels.count()
    )
