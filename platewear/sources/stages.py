"""Persisted intermediate tables that let an interrupted run resume."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewear.sources import files

log = logging.getLogger(__name__)


class Stages:
    """Named Parquet tables under one folder, each visible only once it is completely written."""

    def __init__(
        self, spark: SparkSession, folder: str, fingerprint: str | None = None
    ):
        """If ``fingerprint`` (see :func:`files.origin`) is given, reuse only matching stages."""
        self.spark = spark
        self.folder = folder
        self.origin = fingerprint

    def path(self, name: str) -> str:
        """Return the stage's output path."""
        return f"{self.folder}/{name}"

    def is_finished(self, name: str) -> bool:
        """Return whether the stage is complete and matches the input fingerprint, if one is set."""
        if self.origin and self.origin != files.read_fingerprint(
            self.spark, self.path(name)
        ):
            return False
        return files.is_finished(self.spark, self.path(name))

    def mark_finished(self, name: str) -> None:
        """Write the stage's input fingerprint and completion marker."""
        files.write_fingerprint(self.spark, self.path(name), self.origin)
        files.mark_finished(self.spark, self.path(name))

    def saved_with(self, name: str) -> Stages:
        """Return the stages in this folder that share the named stage's input fingerprint."""
        return Stages(
            self.spark, self.folder, files.read_fingerprint(self.spark, self.path(name))
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write the stage, overwriting any previous output, and read it back."""
        df.write.parquet(self.path(name), mode="overwrite")
        self.mark_finished(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def load(self, name: str) -> DataFrame:
        """Read a finished stage."""
        if not self.is_finished(name):
            raise FileNotFoundError(f"There is no finished stage at {self.path(name)}")
        return self.spark.read.parquet(self.path(name))

    def load_or_build(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse the stage if it is finished; otherwise build and save it."""
        if self.is_finished(name):
            log.info("Reusing the finished stage %s", self.path(name))
            return self.load(name)
        return self.save(name, build())
