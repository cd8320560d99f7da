"""Test the text, table and label helpers shared by the corpus operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from platewear.llm import tables, texts
from platewear.llm.labels import prepare_binary_labels
from tests.building import table
from tests.comparing import records
from tests.llm.corpus import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\v\f\r\x1c\x85\xa0é🛢"), min_size=1))
def test_words_are_split_on_ascii_whitespace_only(values):
    words = texts.WordBatch.of(pa.array(["skipped", *values])[1:])
    expected = [split_words(value) for value in values]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.joined().to_pylist() == list(map(" ".join, expected))


def test_chunks_preserve_row_alignment_and_invalid_utf8_is_repaired(spark):
    def compute_metrics(chunk, row_ids):
        return {
            "words": texts.WordBatch.of(texts.normalize_words(chunk)).counts,
            "number": row_ids,
        }

    df = spark.range(40).selectExpr(
        "id", "repeat('ab ', int(id)) || string(X'78FF') AS text"
    )
    ddl = "words BIGINT, number BIGINT"
    metric_cols = texts.compute_text_metrics(
        compute_metrics, ddl, texts.clean_text_column("text"), col("id"), chunk_bytes=50
    )
    assert records(df.select(*metric_cols.values())) == [(n + 1, n) for n in range(40)]


def test_aggregate_counts_sums_across_flushes_and_tasks(spark, monkeypatch):
    monkeypatch.setattr(texts, "_ROWS_PER_TALLY", 5)

    def count_words(chunk):
        words = texts.WordBatch.of(chunk["text"]).values
        yield {"word": words, "count": np.ones(len(words), np.int64)}

    df = spark.range(60).selectExpr("concat('hot w', id % 7) AS text")
    counts_df = texts.aggregate_counts(
        df, count_words, "word STRING, count BIGINT", ["word"], chunk_bytes=16
    )
    assert dict(counts_df.collect()) == Counter(
        ["hot"] * 60 + [f"w{n % 7}" for n in range(60)]
    )


def test_prefix_sum_carries_across_partitions(spark, many_slices):
    df = spark.range(300).selectExpr(
        "IF(id % 3 = 0, id % 5, 0) AS kind", "id", "id % 4 AS size"
    )
    actual_df = tables.with_prefix_sum(df, ["kind"], ["id"], "size", "before")
    expected_df = df.selectExpr(
        "id", "sum(size) OVER (PARTITION BY kind ORDER BY id) - size"
    )
    assert records(actual_df.select("id", "before")) == records(expected_df)


def test_bounded_sample_selects_lowest_hashes(spark):
    df = spark.range(20_000)
    sample_hash = tables.uniform_hash(["id"], "test", 1)
    sample_df = tables.bounded_sample(df.repartition(7), sample_hash, 50, 20_000)
    assert records(sample_df) == records(df.orderBy(sample_hash).limit(50))


def test_conflicting_labels_are_resolved_by_majority_vote(spark):
    rows = [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (None, 1)]
    labels_df = table(spark, "id INT, `is.bad` INT", rows)
    assert records(prepare_binary_labels(labels_df, "id", "is.bad")) == [(1, 0), (2, 1)]
