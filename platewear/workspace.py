"""Store intermediate results in a shared directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from platewear.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    A single-machine session without one gets a temporary folder. A cluster must name one, because
    a machine-local folder is neither visible to the executors nor safe from their loss.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platewear-"))
    return spark.sparkContext.getCheckpointDir()


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, or under a new shared directory if unset.

    Writing to this path overwrites only that entry, never ``output_dir`` or its other contents.
    """
    return f"{output_dir or f'{get_shared_folder(spark)}/platewear/{uuid.uuid4().hex}'}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, for reuse and to truncate the lineage."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize_by_column(rows: DataFrame) -> DataFrame:
    """Materialize a wide table as Parquet, using far less disk space than :func:`materialize`.

    Upstream shuffle files are deleted. Partitioning and row order are not preserved.
    """
    spark = rows.sparkSession
    path = output_path(spark, None, "rows")
    with session_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for repeated reads within the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def release_shuffles(rows: DataFrame) -> None:
    """Clean up the shuffle files of ``rows`` once it has been computed and is no longer needed.

    Otherwise they stay on disk until JVM garbage collection triggers their cleanup.
    """
    rows.rdd.cleanShuffleDependencies(blocking=True)


class RollingCheckpoint:
    """Checkpoint the state of an iterative job, keeping only the latest version on disk.

    When used as a context manager, it also deletes the final checkpoint on exit.
    """

    def __init__(self):
        self._newest: DataFrame | None = None

    def __enter__(self) -> RollingCheckpoint:
        return self

    def __exit__(self, *error: object) -> None:
        self._discard()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, then delete the previous checkpoint, which ``rows`` may depend on."""
        checkpoint_df = materialize(rows)
        release_shuffles(rows)
        self._discard()
        self._newest = checkpoint_df
        return checkpoint_df

    def _discard(self) -> None:
        """Delete only the checkpoint directory written by the last :meth:`advance` call."""
        checkpoint_df, self._newest = self._newest, None
        if checkpoint_df is not None:
            spark = checkpoint_df.sparkSession
            checkpoint_rdd = checkpoint_df._jdf.logicalPlan().rdd()
            path = spark._jvm.org.apache.hadoop.fs.Path(
                checkpoint_rdd.getCheckpointFile().get()
            )
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
