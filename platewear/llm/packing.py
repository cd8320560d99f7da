"""Pack documents into fixed-length training sequences by concatenating and splitting their tokens.

The first pass tokenizes each partition and counts its tokens. Prefix sums of those counts give
each partition's offset in a global token stream. The second pass splits each partition locally at
the global window boundaries. Only documents in a partition's two boundary windows are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, spark_partition_id

from platewear.llm.tables import broadcast_model, column
from platewear.llm.texts import (
    arrow_schema,
    split_batches,
    limit_arrow_batch_size,
    clean_text_column,
)
from platewear.llm.tokenizing import CachingTokenizer, read_tokenizer_json
from platewear.operators.frames import create_small_df
from platewear.workspace import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")
SEQUENCE_SCHEMA = """
    sequence_id BIGINT, n_tokens BIGINT, ids BINARY,
    pieces ARRAY<STRUCT<
        doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>
"""

_TOKENIZED_SCHEMA = "doc_id BIGINT, place BIGINT, doc_tokens BIGINT, ids BINARY"
_CHUNK_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SequencePacker:
    """Packs documents, each followed by ``end_id``, into sequences of ``length`` token ids.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. With ``special_tokens_as_text``,
    special token strings in the input are tokenized as ordinary text.
    """

    tokenizer_path: str | None = None
    length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    special_tokens_as_text: bool = False
    id_column: str = "doc_id"
    text_column: str = "text"

    def pack(self, documents: DataFrame) -> DataFrame:
        """Pack documents in storage order and return one row per sequence, numbered from 0.

        ``ids`` holds little-endian uint32 token ids, and ``n_tokens`` counts the non-padding ones.
        Only the last sequence can be short; it is padded unless its length is a power of two.
        ``pieces`` records document boundaries: each maps ``length`` tokens from ``start`` in the
        document to ``offset`` in the sequence.

        Null or empty text produces only ``end_id``. Long texts span multiple sequences. Every row
        is packed, including those with null or duplicate ids. Empty input produces no sequences.
        """
        if self.length < 1:
            raise ValueError("length must be at least 1")
        limit_arrow_batch_size(documents.sparkSession)
        tokenizer_json = read_tokenizer_json(self.tokenizer_path)
        tokenizer = CachingTokenizer(tokenizer_json, self.special_tokens_as_text)
        storage_dtype = np.min_scalar_type(max(tokenizer.id_limit, self.end_id))
        tokenizer_bc = broadcast_model(documents.sparkSession, tokenizer)
        texts = documents.select(
            column(self.id_column).cast("bigint").alias("doc_id"),
            clean_text_column(self.text_column).alias("text"),
        )
        tokenized_df = texts.mapInArrow(
            partial(self._tokenize, tokenizer_bc, storage_dtype), _TOKENIZED_SCHEMA
        )
        offsets_df = _assign_global_offsets(
            materialize(tokenized_df.withColumn("part", spark_partition_id()))
        )
        pack_fn = partial(self._cut, storage_dtype, arrow_schema(SEQUENCE_SCHEMA))
        local_df = self._own_windows(offsets_df)
        boundary_df = self._joint_windows(offsets_df)
        return local_df.mapInArrow(pack_fn, SEQUENCE_SCHEMA).unionByName(
            boundary_df.mapInArrow(pack_fn, SEQUENCE_SCHEMA)
        )

    def _tokenize(
        self,
        tokenizer: Broadcast,
        storage_dtype: np.dtype,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_offset = 0
        for chunk in split_batches(batches, _CHUNK_BYTES):
            ids, offsets = tokenizer.value.encode(chunk["text"])
            ids = np.insert(ids.astype(storage_dtype), offsets[1:], self.end_id)
            offsets = offsets + np.arange(len(offsets))
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            token_bytes = pa.Array.from_buffers(pa.large_binary(), len(chunk), buffers)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "place": chunk_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": token_bytes.cast(pa.binary()),
                }
            )
            chunk_offset += len(ids)

    def _own_windows(self, offsets_df: DataFrame) -> DataFrame:
        """Select documents that overlap windows fully contained in their partition."""
        length = self.length
        low = f"(part_start + {length - 1}) DIV {length} * {length}"
        return _filter_by_offset_range(
            offsets_df, low, f"part_end DIV {length} * {length}"
        )

    def _joint_windows(self, offsets_df: DataFrame) -> DataFrame:
        """Select documents that overlap partition-boundary windows, repartitioned by window."""
        length = self.length
        boundaries = (
            f"filter(array(part_start, part_end), border -> border % {length} != 0)"
        )
        windows = f"array_distinct(transform({boundaries}, border -> border - border % {length}))"
        rows = offsets_df.withColumn("window", explode(expr(windows)))
        rows = _filter_by_offset_range(rows, "window", f"window + {length}")
        return rows.repartition("low").sortWithinPartitions("low", "place")

    def _cut(
        self,
        storage_dtype: np.dtype,
        schema: pa.Schema,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows = groupby(
            self._pieces(storage_dtype, batches), key=lambda piece: piece[0]
        )
        sequences = (
            self._sequence(sequence_id, pieces) for sequence_id, pieces in windows
        )
        for batch in batched(sequences, max(1, _TOKENS_PER_BATCH // self.length)):
            yield pa.RecordBatch.from_pylist(list(batch), schema)

    def _pieces(
        self, storage_dtype: np.dtype, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, tuple, np.ndarray]]:
        """Yield the sequence id, boundary record and token ids of each piece in ``[low, high)``."""
        for batch in batches:
            for doc_id, doc_offset, low, high, token_bytes in zip(
                *batch.to_pydict().values()
            ):
                ids = np.frombuffer(token_bytes, storage_dtype)
                start = max(0, low - doc_offset)
                stop = min(len(ids), high - doc_offset)
                while start < stop:
                    sequence_id, offset = divmod(doc_offset + start, self.length)
                    length = min(stop - start, self.length - offset)
                    record = (doc_id, start, length, len(ids), offset)
                    yield sequence_id, record, ids[start : start + length]
                    start += length

    def _sequence(self, sequence_id: int, pieces: Iterable[tuple]) -> dict:
        _, records, token_arrays = zip(*pieces)
        n_tokens = sum(map(len, token_arrays))
        ids = np.full(
            n_tokens if n_tokens.bit_count() == 1 else self.length,
            self.pad_id,
            TOKEN_ID_DTYPE,
        )
        np.concatenate(token_arrays, out=ids[:n_tokens])
        return dict(
            sequence_id=sequence_id,
            n_tokens=n_tokens,
            ids=ids.tobytes(),
            pieces=records,
        )


def _assign_global_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global ones using prefix sums of partition token counts.

    Only 20 bytes per partition are collected and broadcast. Row order is preserved.
    """
    ranges, start = [], 0
    for partition_id, n_tokens in sorted(
        tokenized_df.groupBy("part").sum("doc_tokens").collect()
    ):
        ranges.append((partition_id, start, start + n_tokens))
        start += n_tokens
    ddl = "part INT, part_start BIGINT, part_end BIGINT"
    joined_df = tokenized_df.join(
        broadcast(create_small_df(tokenized_df.sparkSession, ranges, ddl)), "part"
    )
    return joined_df.withColumn("place", expr("part_start + place"))


def _filter_by_offset_range(offsets_df: DataFrame, low: str, high: str) -> DataFrame:
    rows = offsets_df.selectExpr(
        "doc_id", "place", f"{low} AS low", f"{high} AS high", "ids"
    )
    return rows.filter("place < high AND place + doc_tokens > low")
