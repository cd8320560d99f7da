"""Document scoring with a byte-level context-mixing language model.

Training covers every byte of the input texts, in three distributed steps:

1. Each task counts the distinct windows in its texts, and Spark aggregates them into one table.
2. The window counts are aggregated into bit predictors, stored as a table with a slot per context.
3. Each task streams over its partition of the windows and trains the mixer and the adaptive
   probability map online, using leave-one-out counts. The resulting parameters are averaged.

The model is frozen for scoring, so a text's score depends neither on other scored texts nor on how
the table is partitioned. Surprisal is broadcast only for a bounded number of frequent windows. The
remaining windows are scored in packed batches against the same predictors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
)

from platewear.llm.context_mixing import Mixer, BitPredictors, find_sorted_indices
from platewear.llm.predictor_table import PredictorTable
from platewear.llm.tables import column, unpack_record
from platewear.llm.texts import (
    WordBatch,
    encode,
    compute_text_metrics,
    concat_ranges,
    aggregate_counts,
    clean_text_column,
    to_bytes,
)
from platewear.workspace import materialize

NGRAM_ORDERS = (1, 2, 3, 4, 5)
MAX_FREQUENT_WINDOWS = 1_000_000

_END_MARKER = "\n"
_PREFIX_PADDING_BYTES = 7
_SLAB_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 1024
_PARTIAL_SCORE_SCHEMA = "n_bytes BIGINT, bits DOUBLE, rare ARRAY<BIGINT>"


@dataclass(frozen=True)
class LanguageModel:
    """A byte-level model of ASCII-lowercased, single-spaced text followed by an end marker."""

    windows: DataFrame
    predictors: PredictorTable
    mixer: Mixer

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        orders: Sequence[int] = NGRAM_ORDERS,
    ) -> LanguageModel:
        """Train on all rows, including duplicates. Empty input gives a model of 8 bits per byte.

        ``orders`` are two or more context lengths, from 0 to 7 bytes. Each context keeps its own
        counts, regardless of the number of contexts.
        """
        orders = sorted(set(orders))
        if len(orders) < 2 or orders[0] < 0 or orders[-1] > _PREFIX_PADDING_BYTES:
            raise ValueError(
                f"Give at least two orders from 0 to {_PREFIX_PADDING_BYTES}"
            )
        texts = documents.select(clean_text_column(text_column).alias("text"))
        count_windows = partial(_count_windows, orders[-1])
        schema = "window BIGINT, count BIGINT"
        windows = materialize(
            aggregate_counts(texts, count_windows, schema, ["window"], _SLAB_BYTES)
        )
        predictors = PredictorTable.count(windows, orders)
        return cls(windows, predictors, _train_mixer(windows, predictors))

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        frequent_windows: int = MAX_FREQUENT_WINDOWS,
    ) -> DataFrame:
        """Add ``n_bytes`` (after normalisation), ``bits``, ``bits_per_byte`` and ``score`` columns.

        The score is the log10 probability of the full text, without truncation. A null text or one
        with no words is scored as just the end marker. ``frequent_windows`` affects only the query
        plan.
        """
        partial_score = self.frequent_part(text_column, frequent_windows)
        return self._with_rare_part(documents.select(struct("*"), partial_score))

    def frequent_part(
        self, text_column: str = "text", frequent_windows: int = MAX_FREQUENT_WINDOWS
    ) -> Column:
        """Compute a partial :meth:`score` from frequent windows, so the text can be dropped."""
        surprisal = self._costs(materialize(self._frequent(frequent_windows))).toArrow()
        arrays = [values.to_numpy() for values in surprisal.sort_by("window").columns]
        frequent = self.windows.sparkSession.sparkContext.broadcast(arrays)
        score_batch = partial(_score_frequent, frequent, self.predictors.orders[-1])
        metrics = compute_text_metrics(
            score_batch,
            _PARTIAL_SCORE_SCHEMA,
            clean_text_column(text_column),
            chunk_bytes=_SLAB_BYTES,
        )
        return struct(*(value.alias(name) for name, value in metrics.items()))

    def complete(self, rows: DataFrame, partial_score_column: str) -> DataFrame:
        """Replace a :meth:`frequent_part` column with the final :meth:`score` columns."""
        record = struct(
            *(column(name) for name in rows.columns if name != partial_score_column)
        )
        return self._with_rare_part(rows.select(record, column(partial_score_column)))

    def _with_rare_part(self, partially_scored: DataFrame) -> DataFrame:
        rows = partially_scored.toDF("record", "part")
        rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
        rare_windows = rows.selectExpr("row", "part.rare AS windows")
        rare_bits = self.predictors.totals(
            rare_windows, partial(_compute_surprisal, self.mixer)
        )
        bits = expr("part.bits + nvl(rare_bits, 0)")
        scores = {
            "n_bytes": col("part.n_bytes"),
            "bits": bits,
            "bits_per_byte": bits / col("part.n_bytes"),
            "score": -bits * math.log10(2),
        }
        return unpack_record(
            rows.join(rare_bits.toDF("row", "rare_bits"), "row", "left"), scores
        )

    def _frequent(self, limit: int) -> DataFrame:
        """Return up to ``limit`` of the most frequent windows, taking only whole frequency bins."""
        frequency_bin = floor(4 * log2("count"))
        min_bin, num_windows = math.inf, 0
        for bin_id, count in sorted(
            self.windows.groupBy(frequency_bin).count().collect()
        )[::-1]:
            num_windows += count
            if num_windows <= limit:
                min_bin = bin_id
        return self.windows.filter(frequency_bin >= min_bin).select("window")

    def _costs(self, windows: DataFrame) -> DataFrame:
        """Compute surprisal (``bits``) for a checkpointed table of distinct ``window`` values."""
        mixer = self.mixer

        def score_partition(partition: pa.Table, predictors: BitPredictors) -> pa.Table:
            sorted_windows = np.sort(partition["window"].to_numpy())
            return pa.table(
                {
                    "window": sorted_windows,
                    "bits": _compute_surprisal(mixer, predictors, sorted_windows),
                }
            )

        return self.predictors.apply(
            windows, score_partition, "window BIGINT, bits DOUBLE"
        )


def _compute_surprisal(
    mixer: Mixer, predictors: BitPredictors, windows: np.ndarray
) -> np.ndarray:
    batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
    return np.concatenate([mixer.bits(predictors, batch) for batch in batches])


def _iter_window_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every byte's window in bounded-size batches, with the window count per text."""
    normalized = WordBatch.of(pc.ascii_lower(texts)).joined()
    data, offsets = to_bytes(
        pc.binary_join_element_wise(
            _END_MARKER * _PREFIX_PADDING_BYTES, normalized, _END_MARKER, ""
        )
    )
    raw_windows = np.ndarray(
        len(data) - _PREFIX_PADDING_BYTES, ">u8", data, strides=(1,)
    )
    is_text = np.ones(len(raw_windows), bool)
    is_text[
        concat_ranges(
            offsets[1:-1] - _PREFIX_PADDING_BYTES,
            np.full(len(texts) - 1, _PREFIX_PADDING_BYTES),
        )
    ] = False
    batch_size = math.ceil(len(is_text) / max(1, round(len(is_text) / _SLAB_BYTES)))
    for start in range(0, len(is_text), batch_size):
        stop = start + batch_size
        windows = raw_windows[start:stop] & np.uint64((1 << 8 * (order + 1)) - 1)
        lengths = (offsets[1:] - _PREFIX_PADDING_BYTES).clip(start, stop) - offsets[
            :-1
        ].clip(start, stop)
        yield windows[is_text[start:stop]].view(np.int64), lengths


def _count_windows(order: int, chunk: pa.RecordBatch) -> Iterator[dict]:
    for windows, _ in _iter_window_batches(chunk["text"], order):
        unique_windows, counts = np.unique(windows, return_counts=True)
        yield {"window": unique_windows, "count": counts}


def _score_frequent(frequent: Broadcast, order: int, texts: pa.Array) -> dict:
    frequent_keys, frequent_bits = frequent.value
    byte_counts, rare_counts = np.zeros((2, len(texts)), np.int64)
    bits, rare_windows = np.zeros(len(texts)), []
    for windows, lengths in _iter_window_batches(texts, order):
        codes, unique_windows = encode(windows)
        indices = find_sorted_indices(frequent_keys, unique_windows.to_numpy())
        surprisal = np.zeros(len(unique_windows))
        surprisal[indices >= 0] = frequent_bits[indices[indices >= 0]]
        ends = np.cumsum(lengths)
        rare_indices = np.flatnonzero((indices < 0)[codes])
        bits[lengths > 0] += np.add.reduceat(
            surprisal[codes], (ends - lengths)[lengths > 0]
        )
        byte_counts += lengths
        rare_counts += np.diff(np.searchsorted(rare_indices, ends), prepend=0)
        rare_windows.append(windows[rare_indices])
    offsets = np.concatenate([[0], np.cumsum(rare_counts)])
    rare_by_text = pa.ListArray.from_arrays(offsets, np.concatenate(rare_windows))
    return {"n_bytes": byte_counts, "bits": bits, "rare": rare_by_text}


def _train_mixer(windows: DataFrame, predictor_table: PredictorTable) -> Mixer:
    num_inputs = len(predictor_table.orders)

    def train_partition(partition: pa.Table, predictors: BitPredictors) -> pa.Table:
        partition = partition.sort_by("window").take(
            np.random.default_rng(0).permutation(len(partition))
        )
        mixer = Mixer.untrained(num_inputs)
        grad_sq_sum = mixer.learn(
            predictors, partition["window"].to_numpy(), partition["count"].to_numpy()
        )
        updated_indices = np.flatnonzero(grad_sq_sum)
        return pa.table(
            {"place": updated_indices, "value": mixer.parameters[updated_indices]}
        )

    partition_params = predictor_table.apply(
        windows, train_partition, "place BIGINT, value FLOAT"
    )
    mixer = Mixer.untrained(num_inputs)
    for index, value in partition_params.groupBy("place").avg("value").collect():
        mixer.parameters[index] = value
    return mixer
