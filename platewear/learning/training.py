"""The encoded dataset that models are trained on."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platewear.functions.sql import to_agg_columns
from platewear.learning.bins import Bins
from platewear.learning.layout import FeatureLayout
from platewear.learning.moments import Moments
from platewear.learning.partials import (
    Batches,
    Partial,
    arrow_to_matrix,
    read_partials,
    reduce_by_key,
    to_partials,
)
from platewear.learning.stored_model import FEATURES_COL, INPUTS_COL
from platewear.operators.frames import union_all
from platewear.workspace import materialize, release_shuffles

_MOST_ROWS_PER_PARTITION = 1_000_000
_MERGE_COST_IN_ROWS = 2_000
_MOST_LANES = 64
_MIN_PASS_TASKS = 4
_MAX_ROWS_PER_PASS_TASK = 2_000_000

# Each shuffle wave rescans the source, so the number of waves is capped.
_WAVE_BYTES_PER_CORE = 16 << 20
_MAX_SHUFFLE_WAVES = 6
_ROW_OVERHEAD_BYTES = 32
_SCALAR_COLUMNS = ["key", "label", "fold"]


class TrainingSet:
    """Checkpointed labelled rows with ``key``, ``label``, ``fold`` and an ``inputs`` array.

    Partitioning and row order depend only on the keys, not on the cluster or the input files.
    Statistics shared by several models are computed once and cached.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str,
        inputs: str,
        layout: FeatureLayout,
        partitions: int | None = None,
    ):
        """Compute per-fold label statistics and checkpoint the rows.

        ``key`` (a unique integer), ``label`` and ``inputs`` (an array) are SQL expressions.
        ``partitions`` is derived from the row count by default. The neural network trains one
        learner per partition; no other model depends on the partition count.
        """
        self.spark = rows.sparkSession
        self.layout = layout
        agg_exprs = {
            "rows": "count(*)",
            "mean": f"avg({label})",
            "low": f"double(min({label}))",
            "high": f"double(max({label}))",
            "magnitudes": f"nvl(sum(floor(log2(abs({label})))), 0)",
        }
        fold_stats = rows.groupBy("fold").agg(*to_agg_columns(agg_exprs)).collect()
        self.folds = {stats.fold: stats for stats in sorted(fold_stats)}
        self.size = sum(stats.rows for stats in fold_stats)
        self.partitions = partitions or _choose_partition_count(self.size)
        self.rows = _checkpoint_by_key(
            rows.selectExpr("*", f"bigint({key}) AS _key"),
            ["_key AS key", f"double({label}) AS label", "fold", f"{inputs} AS inputs"],
            self.partitions,
            self.size
            * (_ROW_OVERHEAD_BYTES + 8 * (layout.numbers + len(layout.levels))),
        )
        self._moments, self._moments_lock = None, Lock()
        self._bins, self._bins_lock = None, Lock()

    def require_rows(self) -> None:
        """Raise ``ValueError`` if the training set is empty."""
        if not self.size:
            raise ValueError("There are no labelled training rows")

    def mean_label(self, excluded_fold: int | None = None) -> float:
        """Return the mean label, optionally excluding one fold."""
        self.require_rows()
        folds = [
            fold for fold_id, fold in self.folds.items() if fold_id != excluded_fold
        ]
        mean = sum(fold.rows * fold.mean for fold in folds) / sum(
            fold.rows for fold in folds
        )
        return min(
            max(mean, min(fold.low for fold in folds)), max(fold.high for fold in folds)
        )

    def fold_moments(self) -> dict[int, Moments]:
        """Return the moments of each non-empty fold, computed in a single pass."""
        with self._moments_lock:
            if self._moments is None:
                merged = reduce_by_key(
                    to_partials(
                        self.rows, partial(_compute_moments_by_fold, self.layout)
                    ),
                    keys=len(self.folds),
                    sources=self.partitions,
                    merge=lambda a, b: tuple(Moments(*a).merge(Moments(*b))),
                )
                self._moments = {
                    fold: Moments(*merged[fold]) for fold in sorted(merged)
                }
            return self._moments

    def moments(self) -> Moments:
        """Return the moments pooled over all rows."""
        self.require_rows()
        return Moments.pooled(self.fold_moments().values())

    def bins(self) -> Bins:
        """Return the candidate tree split thresholds for each feature."""
        if not self.layout.width:
            raise ValueError("There are no inputs to split on")
        with self._bins_lock:
            if self._bins is None:
                self._bins = Bins.fit(self.rows, "inputs", self.layout)
            return self._bins

    def without_fold(self, fold: int) -> TrainingSet:
        """Return a training set that excludes ``fold``."""
        remaining_df = self.rows.filter(f"fold != {fold}")
        return TrainingSet(
            remaining_df, "key", "label", "inputs", self.layout, self.partitions
        )

    def for_models(self) -> DataFrame:
        """Return the rows with the feature columns expected by regressors, including MLlib's."""
        self.require_rows()
        return with_inputs(self.rows, "inputs", self.layout).drop("inputs")

    @property
    def pass_tasks(self) -> int:
        """The task count for a short pass over the rows: one per core, or more for large inputs."""
        num_cores = max(self.spark.sparkContext.defaultParallelism, _MIN_PASS_TASKS)
        return min(
            self.partitions,
            num_cores * (1 + self.size // (num_cores * _MAX_ROWS_PER_PASS_TASK)),
        )

    def in_lanes(self, num_models: int) -> tuple[DataFrame, int]:
        """Return the rows replicated once per ``lane``, and the number of lanes.

        Each replica has ``pass_tasks`` partitions. With fewer partitions than cores, several tasks
        read the same partition and each processes its own subset of the models.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        num_tasks = self.pass_tasks
        df = self.rows.coalesce(num_tasks) if num_tasks < self.partitions else self.rows
        num_lanes = max(1, min(num_models, num_cores // num_tasks, _MOST_LANES))
        return (
            union_all(df.selectExpr("*", f"{n} AS lane") for n in range(num_lanes)),
            num_lanes,
        )


def with_inputs(rows: DataFrame, inputs: str, layout: FeatureLayout) -> DataFrame:
    """Add ``inputs`` as array and vector columns. Spark computes only the one that is read."""
    vector = array_to_vector(expr(layout.expanded_array(INPUTS_COL)))
    return rows.withColumn(INPUTS_COL, expr(inputs)).withColumn(FEATURES_COL, vector)


def _checkpoint_by_key(
    rows: DataFrame, columns: list[str], partitions: int, size: int
) -> DataFrame:
    """Checkpoint ``columns`` (``size`` bytes in total), hash partitioned and sorted by ``_key``.

    A large table is shuffled in waves of a few partitions and stored in a compressed columnar
    format, so the full table is never on disk in Spark's row format. The resulting partitions are
    the same either way.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_waves = min(
        math.ceil(size / (num_cores * _WAVE_BYTES_PER_CORE)),
        partitions // 2,
        _MAX_SHUFFLE_WAVES,
    )

    def sort_and_checkpoint(partitioned_df: DataFrame) -> DataFrame:
        sorted_df = partitioned_df.sortWithinPartitions("_key").selectExpr(*columns)
        output_df = (
            to_partials(sorted_df, _compress_batches) if num_waves > 1 else sorted_df
        )
        checkpoint_df = materialize(output_df)
        release_shuffles(output_df)
        return checkpoint_df

    if num_waves <= 1:
        return sort_and_checkpoint(rows.repartition(partitions, "_key"))
    partition_id = expr(f"pmod(hash(_key), {partitions})")
    checkpoints = []
    for start, end in pairwise(
        wave * partitions // num_waves for wave in range(num_waves + 1)
    ):
        wave_df = rows.filter(partition_id.between(start, end - 1))
        checkpoints.append(
            sort_and_checkpoint(
                wave_df.repartitionById(end - start, partition_id - start)
            )
        )
    return union_all(checkpoints).mapInArrow(
        _decompress_batches, rows.selectExpr(*columns).schema
    )


def _compress_batches(batches: Batches) -> Iterator[Partial]:
    """Serialize each batch to Parquet, with one column per feature."""
    for batch in batches:
        scalar_cols = {name: batch[name] for name in _SCALAR_COLUMNS}
        feature_cols = {
            str(i): values
            for i, values in enumerate(arrow_to_matrix(batch["inputs"]).T)
        }
        sink = pa.BufferOutputStream()
        pq.write_table(pa.table(scalar_cols | feature_cols), sink, compression="zstd")
        yield 0, sink.getvalue().to_pybytes()


def _decompress_batches(batches: Batches) -> Batches:
    for _, parquet_bytes in read_partials(batches):
        table = pq.ParquetFile(pa.BufferReader(parquet_bytes)).read(use_threads=False)
        values = np.array(
            [column.to_numpy() for column in table.columns[len(_SCALAR_COLUMNS) :]]
        )
        inputs = pa.ListArray.from_arrays(
            np.arange(len(table) + 1) * len(values), values.T.ravel()
        )
        yield from table.select(_SCALAR_COLUMNS).append_column(
            "inputs", inputs
        ).to_batches()


def _choose_partition_count(rows: int) -> int:
    """Scale the partition count with the square root of ``rows`` to balance task and merge time."""
    balanced_count = 2 ** round(math.log2(max(rows / _MERGE_COST_IN_ROWS, 1)) / 2)
    return max(balanced_count, math.ceil(rows / _MOST_ROWS_PER_PARTITION))


def _compute_moments_by_fold(
    layout: FeatureLayout, batches: Batches
) -> Iterator[Partial]:
    totals: dict[int, Moments] = {}
    for batch in batches:
        features = arrow_to_matrix(batch["inputs"])
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            moments = Moments.of(features[folds == fold], labels[folds == fold], layout)
            totals[fold] = totals[fold].merge(moments) if fold in totals else moments
    return ((fold, tuple(moments)) for fold, moments in totals.items())
