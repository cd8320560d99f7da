"""Base class for regressors whose fitted state is stored as NumPy arrays."""

from __future__ import annotations

import io
from abc import abstractmethod
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from platewear.learning.partials import arrow_to_matrix
from platewear.operators.frames import create_small_df
from platewear.sources import files
from platewear.sources.stages import Stages

# Model input columns: an array (see :class:`FeatureLayout`), and a vector for MLlib models.
INPUTS_COL = "model_inputs"
FEATURES_COL = "features"
PREDICTION_COL = "prediction"

_BYTES_PER_SAVED_ROW = 16 << 20


class StoredModel(Model, MLWritable, MLReadable):
    """Adds a ``prediction`` column from ``INPUTS_COL``. Can be saved in a ``PipelineModel``.

    State that is too large for ``arrays`` goes into ``tables``, which are never collected.
    """

    def __init__(self, family: str, **arrays: np.ndarray):
        super().__init__()
        self.family = str(family)
        self.arrays = arrays
        self.tables: dict[str, DataFrame] = {}

    @abstractmethod
    def prediction(self, spark: SparkSession, inputs: Column) -> Column:
        """Return the prediction column for an array column of model inputs."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            PREDICTION_COL, self.prediction(dataset.sparkSession, col(INPUTS_COL))
        )

    def predicted_in_batches(
        self,
        spark: SparkSession,
        inputs: Column,
        predict: Callable[[Mapping[str, np.ndarray], np.ndarray], np.ndarray],
    ) -> Column:
        """Apply ``predict(arrays, matrix)`` to each Arrow batch of ``inputs``."""
        broadcast_arrays = spark.sparkContext.broadcast(self.arrays)

        def score(batch: pa.Array) -> pa.Array:
            return pa.array(
                predict(broadcast_arrays.value, arrow_to_matrix(batch)), pa.float64()
            )

        return arrow_udf(score, "double")(inputs)

    def write(self) -> MLWriter:
        return _StoredModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StoredModelReader(cls)


class _StoredModelWriter(MLWriter):
    def __init__(self, model: StoredModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)
        archive = io.BytesIO()
        np.savez(archive, family=self._model.family, **self._model.arrays)
        archive.seek(0)
        chunks = enumerate(iter(lambda: archive.read(_BYTES_PER_SAVED_ROW), b""))
        chunks_df = create_small_df(self.sparkSession, chunks, "part INT, bytes BINARY")
        chunks_df.write.parquet(f"{path}/data")
        for name, table in self._model.tables.items():
            Stages(self.sparkSession, f"{path}/tables").save(name, table)


class _StoredModelReader(MLReader):
    def __init__(self, kind: type[StoredModel]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> StoredModel:
        chunks = sorted(self.sparkSession.read.parquet(f"{path}/data").collect())
        with np.load(io.BytesIO(b"".join(chunk.bytes for chunk in chunks))) as archive:
            model = self._kind(**archive)
        for name in files.list_finished_subfolders(self.sparkSession, f"{path}/tables"):
            model.tables[name] = Stages(self.sparkSession, f"{path}/tables").load(name)
        return model
