"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from platewear.learning.layout import FeatureLayout
from platewear.learning.training import TrainingSet
from platewear.operators.frames import create_small_df
from platewear.sources.tables import RawTables


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and the given rows."""
    return create_small_df(spark, rows, schema)


def evaluate(
    spark: SparkSession, expression: str, values: Sequence, data_type: str = "STRING"
) -> list:
    """Evaluate a SQL expression with column ``x`` set to each of ``values``, in input order."""
    df = table(spark, f"place INT, x {data_type}", enumerate(values)).repartition(2)
    return [value for _, value in sorted(df.selectExpr("place", expression).collect())]


def make_raw_tables(spark: SparkSession, **rows_by_table: list[tuple]) -> RawTables:
    """Build raw tables from the given rows. Unspecified tables are empty."""
    return RawTables(
        lambda source: table(spark, source.ddl, rows_by_table.get(source.name, []))
    )


def make_training_set(
    spark: SparkSession,
    features: np.ndarray,
    labels: np.ndarray,
    layout: FeatureLayout | None = None,
) -> TrainingSet:
    """Build a training set in which row ``n`` has key ``n`` and belongs to fold ``n % 5``."""
    records = [
        (n, n % 5, float(y), x)
        for n, (x, y) in enumerate(zip(features.tolist(), labels))
    ]
    df = table(spark, "n BIGINT, fold INT, y DOUBLE, x ARRAY<DOUBLE>", records)
    return TrainingSet(df, "n", "y", "x", layout or FeatureLayout(features.shape[1]))


def predictions(model, training_set: TrainingSet) -> np.ndarray:
    """Return the model's predictions for a :func:`make_training_set` result, in input order."""
    scored_df = model.transform(training_set.for_models()).select("key", "prediction")
    return np.array([prediction for _, prediction in sorted(scored_df.collect())])
