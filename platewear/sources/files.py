"""Path utilities and completion markers for any file system that Spark supports."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"
_FINGERPRINT_MARKER_PREFIX = "_ORIGIN-"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme that Spark resolves."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` complete with a custom marker, since Spark's ``_SUCCESS`` can be disabled."""
    _touch(spark, f"{folder}/{FINISHED_MARKER}")


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_finished_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that have a completion marker."""
    return sorted(
        marker.split("/")[-2]
        for marker in matching(spark, f"{folder}/*/{FINISHED_MARKER}")
    )


def origin(spark: SparkSession, inputs: Iterable[str], *settings: object) -> str:
    """Compute a fingerprint of ``settings`` and each input's path, size and modification time."""
    components = [repr(settings)]
    for fs, hadoop_path in (_get_fs_and_path(spark, path) for path in inputs):
        if fs.exists(hadoop_path):
            status = fs.getFileStatus(hadoop_path)
            size = fs.getContentSummary(hadoop_path).getLength()
            components += [
                status.getPath().toString(),
                status.getModificationTime(),
                size,
            ]
    return hashlib.sha256(repr(components).encode()).hexdigest()[:32]


def write_fingerprint(spark: SparkSession, folder: str, digest: str | None) -> None:
    """Record the input fingerprint (see :func:`origin`) for ``folder``, if one is given."""
    if digest:
        _touch(spark, f"{folder}/{_FINGERPRINT_MARKER_PREFIX}{digest}")


def read_fingerprint(spark: SparkSession, folder: str) -> str | None:
    """Return the input fingerprint (see :func:`origin`) recorded for ``folder``, if any."""
    markers = matching(spark, f"{folder}/{_FINGERPRINT_MARKER_PREFIX}*")
    return markers[0].rpartition(_FINGERPRINT_MARKER_PREFIX)[2] if markers else None


def _touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()
