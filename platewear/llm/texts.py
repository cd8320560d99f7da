"""Vectorized text processing with Arrow and NumPy, in chunks of a few megabytes."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewear.functions.sql import quote

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‚‘’…–—·•、。，！？：；「」（）"
_ROWS_PER_TALLY = 1_500_000


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts, where text ``i`` has ``counts[i]`` words."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        counts = pc.list_value_length(word_lists).fill_null(0)
        return cls(word_lists.flatten(), counts.to_numpy().astype(np.int64))

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return ``(indices, dictionary)``."""
        return encode(self.values)

    def joined(self) -> pa.Array:
        """Rebuild each text by joining its words with a single space."""
        offsets = np.concatenate([[0], np.cumsum(self.counts)])
        word_lists = pa.LargeListArray.from_arrays(offsets, self.values)
        return pc.binary_join(word_lists, pa.scalar(" ", self.values.type))


def encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values`` and return ``(indices, dictionary)``."""
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.indices.to_numpy(), encoded.dictionary


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation and symbols."""
    return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)


def hash_to_buckets(values: pa.Array, num_buckets: int, seed: int = 0) -> np.ndarray:
    """Hash each string to a bucket index that is deterministic across processes."""
    encoded = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = map(xxhash.xxh3_64_intdigest, encoded, repeat(seed))
    return (
        np.fromiter(digests, np.uint64, len(values)) % np.uint64(num_buckets)
    ).astype(np.int64)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat UTF-8 buffer of non-null texts and its ``len(texts) + 1`` offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def histograms(
    row_indices: np.ndarray, bins: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Count ``(row, bin)`` pairs into a matrix with one histogram per row."""
    return np.bincount(
        row_indices * shape[1] + bins, minlength=shape[0] * shape[1]
    ).reshape(shape)


def byte_histograms(texts: pa.Array) -> np.ndarray:
    """Return a count matrix with one row per text and one column per byte value."""
    data, offsets = to_bytes(texts)
    return np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )


def clean_text_column(column: Column | str) -> Column:
    """Cast a column to valid UTF-8 text and replace nulls with empty strings."""
    text = col(quote(column)) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures a limit.

    The default batch holds 10,000 documents, and both the JVM and the Python worker keep buffers
    of that size.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def compute_chunk_slices(texts: pa.Array, chunk_bytes: int) -> list[slice]:
    """Return slices of about ``chunk_bytes`` each, without splitting any individual text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*chunk_starts, len(texts)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound memory usage."""
    for batch in batches:
        for chunk in compute_chunk_slices(batch["text"], chunk_bytes):
            yield batch[chunk]
        pa.default_memory_pool().release_unused()


def compute_text_metrics(
    metrics_fn: Callable[..., Mapping[str, Sequence]],
    ddl: str,
    *columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> dict[str, Column]:
    """Apply ``metrics_fn`` to chunks of ``columns`` and return the columns declared in ``ddl``.

    The first input column must be the text. A single call per chunk computes all metrics.
    """
    limit_arrow_batch_size(SparkSession.active())
    schema = arrow_schema(ddl)

    def compute_batch_metrics(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunk_metrics = (
            metrics_fn(texts[chunk], *(array[chunk] for array in extra_arrays))
            for chunk in compute_chunk_slices(texts, chunk_bytes)
        )
        batches = [
            pa.RecordBatch.from_pydict(metrics, schema) for metrics in chunk_metrics
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result = arrow_udf(compute_batch_metrics, StructType.fromDDL(ddl))(*columns)
    return {name: result[name] for name in schema.names}


def aggregate_counts(
    rows: DataFrame,
    count: Callable[[pa.RecordBatch], Iterable[Mapping[str, Sequence]]],
    ddl: str,
    keys: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``count`` to chunks of ``rows`` and sum the results grouped by ``keys``.

    Counts are pre-aggregated map-side, so hot keys do not skew the shuffle.
    """
    limit_arrow_batch_size(rows.sparkSession)
    schema = arrow_schema(ddl)
    sum_columns = [name for name in schema.names if name not in keys]

    def sum_by_key(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in sum_columns])
        renamed = sums.rename_columns({f"{name}_sum": name for name in sum_columns})
        return renamed.select(schema.names).to_batches(1 << 16)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in split_batches(batches, chunk_bytes):
            for chunk_counts in count(chunk):
                buffer.append(pa.Table.from_pydict(chunk_counts, schema))
                if sum(map(len, buffer)) >= _ROWS_PER_TALLY:
                    yield from sum_by_key(buffer)
                    buffer = []
        if buffer:
            yield from sum_by_key(buffer)

    partial_sums = rows.mapInArrow(count_partition, ddl).repartition(*keys)
    return partial_sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
