"""Hot key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from platewear.operators.frames import create_small_df
from platewear.session import get_shuffle_partitions
from platewear.workspace import materialize

HOT_KEY_ROWS_SETTING = "spark.platewear.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

# Maps each hot key, which may be null, to its estimated fraction of the rows.
HotKeys = Mapping[object, float]

_SAMPLED_ROWS_PER_HOT_KEY = 200
_MAX_INVERSE_KEY_FREQUENCY = 100_000
_MIN_SALTS = 32
_SALTS_PER_PARTITION = 4
_MOST_BROADCAST_KEY_BYTES = 8 << 20


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the keys whose row count exceeds ``spark.platewear.hotKeyRows``.

    A key below both a quarter of an average partition and 1/100,000 of the table cannot skew a
    shuffle and is excluded. This bounds the result size without omitting any key that can.

    Counts are estimated from a sample of the key column. The detected keys only affect how rows
    are distributed across tasks, never the query results.
    """
    max_hot_keys = max(
        _MAX_INVERSE_KEY_FREQUENCY,
        _SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
    )
    row_threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / row_threshold)
    key_counts_df = (
        rows.selectExpr(key)
        .sample(sample_fraction, seed=0)
        .rollup(key)
        .agg(expr("count(*) AS size"), expr("grouping_id() = 1 AS is_total"))
        .filter(f"size > {row_threshold * sample_fraction}")
    )
    top_counts = (
        key_counts_df.orderBy(desc("size"), desc("is_total"))
        .limit(1 + max_hot_keys)
        .collect()
    )
    frequencies = {row[0]: row.size / top_counts[0].size for row in top_counts[1:]}
    return {
        value: frequency
        for value, frequency in frequencies.items()
        if frequency * max_hot_keys >= 1
    }


def null_safe_isin(key: str, keys: Collection) -> Column:
    """Test whether column ``key`` is in ``keys``, which may include null. Never evaluates to null."""
    column = col(key)
    is_in_keys = column.isin([value for value in keys if value is not None])
    return (
        column.isNull() | is_in_keys
        if None in keys
        else column.isNotNull() & is_in_keys
    )


def repartition_hot_keys(rows: DataFrame, key: str, hot_keys: HotKeys) -> DataFrame:
    """Repartition hot key rows round-robin across all partitions. Other rows are not shuffled."""
    if not hot_keys:
        return rows
    is_hot = null_safe_isin(key, hot_keys)
    repartitioned_df = rows.filter(is_hot).repartition(
        get_shuffle_partitions(rows.sparkSession)
    )
    return rows.filter(~is_hot).unionByName(repartitioned_df)


def find_hot_duplicates(rows: DataFrame, key: str) -> dict[int, int]:
    """Return the row count of each non-null hot key whose rows are all exact duplicates."""
    hot_keys = [value for value in find_hot_keys(rows, key) if value is not None]
    if not hot_keys:
        return {}
    row_counts_df = (
        rows.filter(null_safe_isin(key, hot_keys)).groupBy(*rows.columns).count()
    )
    key_stats_df = row_counts_df.groupBy(key).agg(F.max("count"), F.count("*"))
    return {
        value: row_count
        for value, row_count, distinct_count in key_stats_df.collect()
        if distinct_count == 1
    }


def replicate_rows(rows: DataFrame, key: str, factors: Mapping[int, int]) -> DataFrame:
    """Replicate each row by its key's factor, if any, distributing the work over all partitions."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    has_factor = null_safe_isin(key, factors)
    factors_df = create_small_df(
        rows.sparkSession, factors.items(), f"{key} BIGINT, _factor BIGINT"
    )
    replicated_df = (
        rows.filter(has_factor)
        .join(broadcast(factors_df), key)
        .selectExpr(
            "*", f"explode(sequence(1, least(_factor, {num_partitions}))) AS _first"
        )
        .repartition(num_partitions)
        .selectExpr(
            *rows.columns,
            f"explode(sequence(_first, _factor, {num_partitions})) AS _copy",
        )
    )
    return rows.filter(~has_factor).unionByName(replicated_df.drop("_copy"))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join on ``key``, salting ``hot_keys`` to distribute their rows across tasks.

    Each hot key gets salts in proportion to its frequency, and its ``lookup_df`` rows are
    replicated once per salt. The salt is a hash of ``spread_by`` and the partition ID, so duplicate
    rows are distributed too.
    """
    if not hot_keys:
        return rows.join(lookup_df, key, how)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys_by_salt_count: dict[int, list] = {}
    for value, frequency in hot_keys.items():
        required_salts = max(
            _MIN_SALTS, frequency * num_partitions * _SALTS_PER_PARTITION
        )
        keys_by_salt_count.setdefault(
            2 ** math.ceil(math.log2(required_salts)), []
        ).append(value)
    salt_count = coalesce(
        *(
            when(null_safe_isin(key, keys), count)
            for count, keys in keys_by_salt_count.items()
        ),
        lit(1),
    )
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(spread_by, spark_partition_id()), salt_count)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` occurs in ``keys``. Either side may have duplicate keys.

    The join strategy is chosen up front from the size of the distinct keys. If Spark switched to a
    broadcast after shuffling ``rows``, a single task could end up reading most of the map output.
    """
    distinct_keys_df = materialize(keys.select(key).distinct())
    size_bytes = (
        distinct_keys_df.select(F.sum(octet_length(col(key).cast("string")))).first()[0]
        or 0
    )
    if size_bytes <= _MOST_BROADCAST_KEY_BYTES:
        matched_df = rows.join(broadcast(distinct_keys_df), key, "left_semi")
    else:
        matched_df = salted_join(
            rows,
            distinct_keys_df.hint("merge"),
            key,
            find_hot_keys(rows, key),
            spread_by,
        )
    return matched_df.select(*rows.columns)
