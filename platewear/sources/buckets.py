"""Parquet tables hash-partitioned on one column, so lookups read only the relevant buckets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from platewear.operators.frames import create_empty_df
from platewear.operators.skew import find_hot_keys, salted_join
from platewear.sources import files
from platewear.workspace import materialize, output_path

BUCKETS_SETTING = "spark.platewear.buckets"
DEFAULT_BUCKETS = 16
BUCKET_COLUMN = "bucket"


class BucketSpec(NamedTuple):
    """Hash partitioning on ``column`` into ``count`` bucket subdirectories."""

    column: str
    count: int

    @classmethod
    def configured(cls, spark: SparkSession, column: str) -> BucketSpec:
        """Create a spec with the bucket count from ``spark.platewear.buckets``."""
        return cls(column, int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))))

    def of_row(self) -> Column:
        """Return an expression that computes each row's bucket ID."""
        return pmod(xxhash64(self.column), lit(self.count))

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` by bucket, rebalancing to limit small files and split skewed buckets."""
        bucketed_df = rows.withColumn(BUCKET_COLUMN, self.of_row()).hint(
            "rebalance", BUCKET_COLUMN
        )
        sorted_df = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, self.column)
        sorted_df.write.partitionBy(BUCKET_COLUMN).parquet(path, mode="overwrite")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the distinct bucket IDs for the keys in ``rows``."""
        return [
            bucket_id
            for (bucket_id,) in rows.select(self.of_row()).distinct().collect()
        ]


def list_bucket_folders(
    spark: SparkSession, path: str, bucket_ids: Sequence[int] | None
) -> list[str]:
    """List the non-empty bucket directories under ``path``, limited to ``bucket_ids`` if given."""
    bucket_glob = "*" if bucket_ids is None else f"{{{','.join(map(str, bucket_ids))}}}"
    return files.matching(spark, f"{path}/{BUCKET_COLUMN}={bucket_glob}")


class MaterializedLookup:
    """A static lookup table that is materialized once and reused across micro-batches."""

    def __init__(self, rows: DataFrame, key: str):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = output_path(self._spark, None, "lookup")
        self._buckets = BucketSpec.configured(self._spark, key)
        self._buckets.write(rows.filter(col(key).isNotNull()), self._folder)
        self._hot = find_hot_keys(self._read(None), key)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key appears in the single-column ``keys_df``."""
        key = self._buckets.column
        distinct_keys_df = keys_df.toDF(key).distinct()
        df = self._read(self._buckets.touched_by(distinct_keys_df))
        matched_df = salted_join(
            df, distinct_keys_df, key, self._hot, spread_by=df.columns[0]
        )
        return materialize(matched_df.select(*df.columns))

    def _read(self, bucket_ids: Sequence[int] | None) -> DataFrame:
        paths = list_bucket_folders(self._spark, self._folder, bucket_ids)
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
