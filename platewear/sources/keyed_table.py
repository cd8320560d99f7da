"""Parquet tables with atomic appends and upserts.

Each write goes to a new version folder and is committed by that folder's completion marker. An
interrupted write therefore leaves the table unchanged, and write cost scales with the size of the
change, not the size of the table. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewear.functions.sql import to_agg_columns, quote
from platewear.operators.frames import create_empty_df
from platewear.sources import files
from platewear.sources.buckets import BUCKET_COLUMN, BucketSpec, list_bucket_folders

# Reads slow down with every upsert, so compact into a new snapshot after this many.
UPSERTS_PER_SNAPSHOT = 100


class AppendTable:
    """An append-only table with idempotent batch writes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | None = None,
        buckets: BucketSpec | None = None,
    ):
        """If ``schema`` is given, a table that was never written reads as empty."""
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.buckets = buckets

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        names = files.list_finished_subfolders(self.spark, self.folder)
        return sorted(int(name.removeprefix("version=")) for name in names)

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed."""
        return files.is_finished(self.spark, self._path(version))

    def append(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as ``version``, unless that version is already committed."""
        if self.has(version):
            return
        if self.buckets:
            self.buckets.write(rows, self._path(version))
        else:
            rows.write.parquet(self._path(version), mode="overwrite")
        files.mark_finished(self.spark, self._path(version))

    def read(self) -> DataFrame:
        """Read all committed versions."""
        return self.read_versions(self.versions()).drop("version")

    def read_versions(
        self, versions: Sequence[int], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read ``versions`` with a ``version`` column, optionally pruned to ``bucket_ids``."""
        paths = list(map(self._path, versions))
        if self.buckets:
            paths = [
                bucket_dir
                for path in paths
                for bucket_dir in list_bucket_folders(self.spark, path, bucket_ids)
            ]
        if paths:
            df = self.spark.read.option("basePath", self.folder).parquet(*paths)
            return df.drop(BUCKET_COLUMN) if self.buckets else df
        if self.schema is None:
            raise FileNotFoundError(f"There is no finished table at {self.folder}")
        return create_empty_df(self.spark, self.schema).selectExpr("*", "0 AS version")

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"


class KeyedTable:
    """A merge-on-read table with one row per non-null key: a snapshot plus a change log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType | None = None,
        bucket_by: str | None = None,
    ):
        """If ``schema`` is given, a table that was never written reads as empty.

        A table with a schema can be bucketed by the ``bucket_by`` column, whose value must not
        change for a given key. The bucket count is fixed when the table is first opened.
        """
        self.key = list(key)
        self._buckets = (
            _get_or_create_bucket_spec(spark, folder, bucket_by) if bucket_by else None
        )
        changes_schema = schema and StructType(list(schema)).add("_removed", "boolean")
        self._snapshots = AppendTable(
            spark, f"{folder}/snapshots", schema, self._buckets
        )
        self._changes = AppendTable(
            spark, f"{folder}/changes", changes_schema, self._buckets
        )

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return bool(self._snapshots.versions() or self._changes.versions())

    def upserts(self) -> list[int]:
        """Return the committed upsert versions in ascending order."""
        return self._changes.versions()

    def keys_changed_by(self, versions: Sequence[int]) -> DataFrame:
        """Return the distinct keys upserted or deleted in the given versions."""
        return self._changes.read_versions(versions).select(*self.key).distinct()

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot."""
        if self.exists():
            raise FileExistsError(
                f"There already is a table at {self._snapshots.folder}"
            )
        self._snapshots.append(rows, 0)

    def upsert(
        self,
        rows: DataFrame,
        removed_keys: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and delete ``removed_keys``. Their keys must not overlap.

        A stream passes its batch id as ``version``, so that a replayed batch is ignored.
        """
        changes_df = rows.selectExpr("*", "false AS _removed")
        if removed_keys is not None:
            tombstones_df = removed_keys.selectExpr(
                *map(quote, self.key), "true AS _removed"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.append(
            changes_df, self._next_version() if version is None else version
        )
        if len(self._current_versions()[1]) >= UPSERTS_PER_SNAPSHOT:
            self.compact()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally pruned to the buckets that the rows in ``near`` map to.

        Only the change log is aggregated; the snapshot is just filtered with an anti join.
        """
        bucket_ids = None if near is None else self._buckets.touched_by(near)
        snapshot_versions, pending_versions = self._current_versions()
        if not pending_versions:
            return self._snapshots.read_versions(snapshot_versions, bucket_ids).drop(
                "version"
            )
        changes_df = self._changes.read_versions(pending_versions, bucket_ids)
        latest_df = changes_df
        if len(pending_versions) > 1:
            row_expr = f"struct({', '.join(map(quote, changes_df.columns))})"
            latest_df = (
                changes_df.groupBy(*self.key)
                .agg(*to_agg_columns({"_row": f"max_by({row_expr}, version)"}))
                .select("_row.*")
            )
        upserted_df = latest_df.filter("NOT _removed").drop("_removed", "version")
        if not snapshot_versions:
            return upserted_df
        snapshot_df = self._snapshots.read_versions(snapshot_versions, bucket_ids).drop(
            "version"
        )
        return upserted_df.unionByName(
            snapshot_df.join(changes_df.select(*self.key), self.key, "left_anti")
        )

    def compact(self) -> None:
        """Merge pending changes into a new snapshot that supersedes older versions."""
        self._snapshots.append(self.read(), self._next_version())

    def _current_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the uncompacted change versions."""
        snapshot_versions = self._snapshots.versions()[-1:]
        return snapshot_versions, [
            v
            for v in self._changes.versions()
            if v >= max(snapshot_versions, default=0)
        ]

    def _next_version(self) -> int:
        candidates = [version + 1 for version in self._changes.versions()]
        return max([0, *candidates, *self._snapshots.versions()])


def _get_or_create_bucket_spec(
    spark: SparkSession, folder: str, column: str
) -> BucketSpec:
    if saved_counts := files.list_finished_subfolders(spark, f"{folder}/buckets"):
        return BucketSpec(column, int(saved_counts[0]))
    bucket_spec = BucketSpec.configured(spark, column)
    files.mark_finished(spark, f"{folder}/buckets/{bucket_spec.count}")
    return bucket_spec
