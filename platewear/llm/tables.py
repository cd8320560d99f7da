"""DataFrame helpers shared by corpus operators: lookup joins, prefix sums and bounded sampling."""

from __future__ import annotations

import math
import pickle
from collections.abc import Mapping, Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from platewear.functions.randomness import random_uniform
from platewear.functions.sql import quote
from platewear.operators.ordering import SEQUENCE_COLUMN, SLICE_COLUMN, sort_into_slices
from platewear.operators.skew import find_hot_keys, salted_join

BROADCAST_BYTES_SETTING = "spark.platewear.lookupBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 4 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def column(name: str) -> Column:
    """Return a column reference, quoting the name to allow special characters."""
    return col(quote(name))


def unpack_record(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``record`` struct and append ``new_columns``, replacing fields of the same name.

    Operators wrap their input in a struct to avoid name collisions with their internal columns.
    """
    retained_fields = [
        name
        for name in df.schema["record"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: col("record")[name] for name in retained_fields} | dict(
        new_columns
    )
    return df.select(*(value.alias(name) for name, value in columns.items()))


class _PickleByValue:
    """A wrapper that unpickles as its content, bundling the classes it uses from this package."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._content),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_column: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a checkpointed ``lookup`` table, avoiding skew on the join key.

    The lookup is broadcast if its measured size is within the threshold. Otherwise both sides are
    shuffled, and rows with hot keys are salted by partition and by ``salt_column``, if given.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    lookup_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    if lookup_bytes <= broadcast_threshold:
        return df.join(broadcast(lookup), key, how)
    return salted_join(df, lookup, key, find_hot_keys(df, key), salt_column or key, how)


def with_prefix_sum(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, the exclusive prefix sum of ``value_column``, and a unique ``row`` id.

    Sums are per group, and a group may span any number of tasks: each slice of the sorted table is
    summed independently, and only one subtotal per slice and group is propagated. Group keys must
    not be null.
    """
    slices = sort_into_slices(df, [*group_keys, *order_by])
    slice_window = Window.partitionBy(*group_keys).orderBy(SLICE_COLUMN)
    slice_offsets = (
        slices.groupBy(*group_keys, SLICE_COLUMN)
        .agg(F.sum(value_column).alias("_carried"))
        .withColumn("_carried", F.sum("_carried").over(slice_window) - col("_carried"))
    )
    running_sum = F.sum(value_column).over(
        Window.partitionBy(*group_keys, SLICE_COLUMN).orderBy(SEQUENCE_COLUMN)
    )
    return slices.join(slice_offsets, [*group_keys, SLICE_COLUMN]).select(
        *df.columns,
        (col("_carried") + running_sum - col(value_column)).alias(output_column),
        col(SEQUENCE_COLUMN).alias("row"),
    )


def uniform_hash(keys: Sequence[str], salt: str, seed: int) -> Column:
    """Hash a row's ``keys`` to a uniform value between 0 and 1, independent of partitioning."""
    return expr(random_uniform(keys, salt, seed))


def bounded_sample(
    df: DataFrame, sample_key: Column, limit: int, row_count: int
) -> DataFrame:
    """Sample up to ``limit`` of ``row_count`` rows, taking the lowest :func:`uniform_hash` keys.

    Rows are pre-filtered on ``sample_key`` within each partition, so the final sort processes only
    slightly more than ``limit`` rows regardless of the number of partitions.
    """
    sample_fraction = (limit + 6 * math.sqrt(limit) + 20) / max(row_count, 1)
    return df.filter(sample_key < sample_fraction).orderBy(sample_key).limit(limit)
