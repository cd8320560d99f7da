"""File stream sources and a job wrapper that writes micro-batches to a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from platewear.session import session_settings
from platewear.sources.schemas import Table
from platewear.sources.stages import Stages
from platewear.sources.tables import read_table, table_path
from platewear.workspace import materialize

BACKFILL_BATCHES = 3

# State has a row per element or measurement, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    folder: str,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Replay a stored table as a stream of roughly ``num_batches`` micro-batches.

    A micro-batch consists of whole files, so a single-file table is first split into several
    staging files under ``folder``. Rows added since a previous run are appended as new files.
    """
    source_df = read_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    input_files = source_df.inputFiles()
    if not all(f"/{table.name}.parquet/" in uri for uri in input_files):
        stages = Stages(spark, folder)
        num_partitions = num_batches * math.ceil(
            spark.sparkContext.defaultParallelism / 2
        )
        if not stages.is_finished("arrivals"):
            stages.save("arrivals", source_df.repartition(num_partitions))
        elif not (
            new_df := materialize(source_df.exceptAll(stages.load("arrivals")))
        ).isEmpty():
            new_df.write.parquet(stages.path("arrivals"), mode="append")
        path, input_files = (
            stages.path("arrivals"),
            stages.load("arrivals").inputFiles(),
        )
    return read_file_stream(
        spark, path, table, max(1, math.ceil(len(input_files) / num_batches))
    )


def deduplicate_stream(stream_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by ``keys``, however late the duplicates arrive.

    All rows for a key reach the state store in one task, so each Arrow batch is deduplicated before
    the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


class StreamingJob:
    """A streaming query with a ``foreachBatch`` sink and a reader for its output table."""

    def __init__(
        self,
        stream_df: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], None],
        read_output: Callable[[], DataFrame],
        output_mode: str = "append",
    ):
        self.read = read_output
        self._spark = stream_df.sparkSession
        # Materialize the batch first to commit all its state, even if a replay skips the write.
        self._writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{folder}/progress")
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(materialize(batch_df), batch_id)
            )
        )

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query. Takes the arguments of ``DataStreamWriter.trigger``."""
        with session_settings(self._spark, _ROCKSDB_STATE_CONFIG):
            return self._writer.trigger(
                **(trigger or {"processingTime": "0 seconds"})
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
