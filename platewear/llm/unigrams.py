"""An exact add-one unigram model of a corpus: the baseline that a language model is held against.

The vocabulary stays in a table. Only a fixed number of the most frequent words is broadcast. The
others are joined, and none of them can be a hot key, since all hot words are among the frequent.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from platewear.llm.texts import (
    WordBatch,
    compute_text_metrics,
    aggregate_counts,
    clean_text_column,
)
from platewear.workspace import materialize

MAX_FREQUENT_WORDS = 500_000

_MAX_KEY_BYTES = 40
_CHUNK_BYTES = 4 << 20
_PARTIAL_SCORE_SCHEMA = (
    "n_words BIGINT, known BIGINT, log_counts DOUBLE, rare ARRAY<STRING>"
)


@dataclass(frozen=True)
class UnigramModel:
    """Corpus token counts. A text's tokens are its ASCII-lowercased words plus one end token."""

    counts: DataFrame
    ends: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls, documents: DataFrame, is_train: Column, text_column: str = "text"
    ) -> UnigramModel:
        """Count tokens in all rows where ``is_train`` is true, including duplicate rows.

        Words seen only in other rows get a count of 0; their frequency only affects the query plan.
        """
        is_train = coalesce(is_train, lit(False))
        df = documents.select(
            clean_text_column(text_column).alias("text"), is_train.alias("learn")
        )
        ddl = "word STRING, count BIGINT, occurrences BIGINT"
        counts = materialize(
            aggregate_counts(df, _count_words, ddl, ["word"], _CHUNK_BYTES)
        )
        num_words, vocab_size = counts.selectExpr(
            "nvl(sum(count), 0)", "count_if(count > 0)"
        ).first()
        num_docs = documents.filter(is_train).count()
        return cls(counts, num_docs, num_words + num_docs, vocab_size + (num_docs > 0))

    def score(
        self,
        documents: DataFrame,
        passthrough_columns: Mapping[str, Column],
        text_column: str = "text",
        frequent_words: int = MAX_FREQUENT_WORDS,
    ) -> DataFrame:
        """Return ``passthrough_columns``, ``n_tokens``, ``n_known`` and ``base_score`` per row.

        The score is the sum over tokens of log10((count + 1) / (tokens + distinct_tokens + 1)).
        A null or blank text has only the end token. ``frequent_words`` caps the broadcast
        vocabulary and only affects the query plan.
        """
        frequent = documents.sparkSession.sparkContext.broadcast(
            self._frequent(frequent_words)
        )
        score_fn = partial(_score_frequent, frequent)
        metrics = compute_text_metrics(
            score_fn,
            _PARTIAL_SCORE_SCHEMA,
            clean_text_column(text_column),
            chunk_bytes=_CHUNK_BYTES,
        )
        record = struct(
            *(value.alias(name) for name, value in passthrough_columns.items())
        )
        df = documents.select(record, *metrics.values()).toDF("record", *metrics)
        df = materialize(df.withColumn("row", monotonically_increasing_id()))
        rare_word_scores = (
            df.select("row", explode("rare").alias("word"))
            .join(self.counts.filter("count > 0"), "word")
            .groupBy("row")
            .agg(
                expr("count(*) AS rare_known"),
                expr("sum(log10(count + 1)) AS rare_logs"),
            )
        )
        num_tokens = col("n_words") + 1
        num_known = expr("known + nvl(rare_known, 0)") + int(self.ends > 0)
        log_counts = expr("log_counts + nvl(rare_logs, 0)") + math.log10(self.ends + 1)
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        return df.join(rare_word_scores, "row", "left").select(
            "record.*",
            num_tokens.alias("n_tokens"),
            num_known.alias("n_known"),
            (log_counts - num_tokens * log_total).alias("base_score"),
        )

    def _frequent(self, limit: int) -> pa.Table:
        """Return up to ``limit`` of the most frequent words, in whole log-frequency buckets."""
        frequency_bucket = floor(4 * log2("occurrences"))
        min_bucket, num_words = math.inf, 0
        for bucket, count in sorted(
            self.counts.groupBy(frequency_bucket).count().collect()
        )[::-1]:
            num_words += count
            if num_words <= limit:
                min_bucket = bucket
        frequent = self.counts.filter(frequency_bucket >= min_bucket).select(
            "word", "count"
        )
        return frequent.toArrow().combine_chunks()


def _dictionary_encode_words(texts: pa.Array) -> tuple[WordBatch, np.ndarray, pa.Array]:
    """Dictionary-encode the lowercased words, hashing long words to bound the key size."""
    words = WordBatch.of(pc.ascii_lower(texts))
    codes, vocab = words.encoded()
    is_long = pc.greater(pc.binary_length(vocab), _MAX_KEY_BYTES)
    digests = [
        " " + hashlib.blake2b(word.encode(), digest_size=16).hexdigest()
        for word in vocab.filter(is_long).to_pylist()
    ]
    return (
        words,
        codes,
        pc.replace_with_mask(vocab, is_long, pa.array(digests, vocab.type)),
    )


def _count_words(chunk: pa.RecordBatch) -> Iterator[dict]:
    words, codes, keys = _dictionary_encode_words(chunk["text"])
    is_train = np.repeat(chunk["learn"].to_numpy(zero_copy_only=False), words.counts)
    yield {
        "word": keys,
        "count": np.bincount(codes[is_train], minlength=len(keys)),
        "occurrences": np.bincount(codes, minlength=len(keys)),
    }


def _score_frequent(frequent: Broadcast, texts: pa.Array) -> dict:
    words, codes, keys = _dictionary_encode_words(texts)
    key_indices = pc.index_in(frequent.value["word"], keys).fill_null(-1).to_numpy()
    key_counts = np.full(len(keys), -1)
    key_counts[key_indices[key_indices >= 0]] = frequent.value["count"].to_numpy()[
        key_indices >= 0
    ]
    counts = key_counts[codes]
    text_indices = words.owners()
    sum_per_text = partial(np.bincount, minlength=len(texts))
    rare_offsets = np.concatenate(
        [[0], np.cumsum(sum_per_text(text_indices[counts < 0]))]
    )
    return {
        "n_words": words.counts,
        "known": sum_per_text(text_indices[counts > 0]),
        "log_counts": sum_per_text(
            text_indices, np.log10(np.maximum(key_counts, 0) + 1)[codes]
        ),
        "rare": pa.ListArray.from_arrays(rare_offsets, keys.take(codes[counts < 0])),
    }
