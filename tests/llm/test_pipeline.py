"""End-to-end pipeline tests on a synthetic corpus with junk, duplicates and edge-case rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.building import table
from tests.llm.corpus import (
    documents,
    make_junk_text,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)

GOOD_DOCS = [
    (n, make_prose(n, 60 + 3 * n), "aa", ("web", "web", "news")[n % 3])
    for n in range(90)
]
JUNK_DOCS = [(100 + n, make_junk_text(n)) for n in range(30)]
SHORT_DOCS = [(200 + n, make_prose(200 + n, 45)) for n in range(4)]
DUPLICATE_DOCS = [(300 + n, GOOD_DOCS[80][1] + " " * n) for n in range(20)]
LABELS = [(n, 1) for n in (*range(0, 90, 2), 200, 201, 9052, 9053)] + [
    (100 + n, 0) for n in range(15)
]


def write_data_folder(spark, folder, rows, labels) -> str:
    corpus_df = documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    conflicting_df = with_conflicting_columns(
        corpus_df, "score", "kept", "record", "identity", "size", "ids"
    )
    conflicting_df.coalesce(2).write.parquet(f"{folder}/documents.parquet")
    table(spark, "doc_id BIGINT, quality INT", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    folder = write_data_folder(
        spark,
        tmp_path,
        GOOD_DOCS + JUNK_DOCS + SHORT_DOCS + DUPLICATE_DOCS + make_edge_case_rows(),
        LABELS,
    )
    sequences = corpus_pipeline.run(spark, folder, folder).collect()
    stage_dfs = [
        spark.read.parquet(f"{folder}/corpus/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        for df in stage_dfs[:4]
    )
    classified, rule_filtered, deduplicated, mixed = (
        df.collect() for df in stage_dfs[:4]
    )

    def get_regular_doc_ids(rows) -> list[int]:
        return sorted(row[0] for row in rows if row[0] is not None and row[0] < 9000)

    assert get_regular_doc_ids(classified) == get_regular_doc_ids(
        GOOD_DOCS + SHORT_DOCS + DUPLICATE_DOCS
    )
    assert get_regular_doc_ids(rule_filtered) == get_regular_doc_ids(
        GOOD_DOCS + DUPLICATE_DOCS
    )
    assert get_regular_doc_ids(deduplicated) == get_regular_doc_ids(GOOD_DOCS)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        == len(GOOD_DOCS) + 5
    )

    def count_words_by_source(rows) -> Counter:
        return Counter(row.source for row in rows for _ in split_words(row.text))

    words_before = count_words_by_source(deduplicated)
    words_after = count_words_by_source(mixed)
    words_per_weight = (words_before.total() - 3 * words_before[None]) / 6
    targets = {
        "books": words_per_weight,
        "news": 2 * words_per_weight,
        "web": 3 * words_per_weight,
        None: 3 * words_before[None],
    }
    assert words_after == pytest.approx(targets, abs=0.51)
    assert all(row.n_chars == len(row.text) and row.size == "clash" for row in mixed)

    packed_doc_ids = [
        piece.doc_id for row in sequences for piece in row.pieces if piece.start == 0
    ]
    assert Counter(packed_doc_ids) == Counter(row.doc_id for row in mixed)

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, folder, folder).count() == len(sequences)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [], [])).collect()
        == []
    )
