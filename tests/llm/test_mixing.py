"""Test source mixing against hand-computed targets and the actual words in the output."""

from collections import Counter

import numpy as np
import pytest

from platewear.llm import queries
from platewear.llm.mixing import SourceMixer, assign_cyclic_weights, permuted_index_sql
from tests.building import table
from tests.comparing import records
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    uses_python_worker,
    with_conflicting_columns,
    split_words,
)

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"
MIXER = SourceMixer(block_words=7, shard_blocks=40)
SOURCE_SIZES = {"B": 6000, "a": 700, "b": 100, "é": 0, None: 1200}


def make_numbered_words(doc_id: int, count: int) -> str:
    return " " + "".join(
        f"{doc_id}:{position}" + " \n"[position % 2] for position in range(count)
    )


ROWS = [
    (
        1000 * source_index + n,
        make_numbered_words(1000 * source_index + n, size // 20),
        "aa",
        source,
    )
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(20)
]
SOURCE_BY_DOC_ID = {doc_id: source for doc_id, _, _, source in ROWS}


@pytest.fixture(scope="module")
def mixture(spark):
    corpus = with_conflicting_columns(
        documents(spark, ROWS), "size", "row", "identity", "shard", "record"
    )
    return MIXER.mix(corpus, assign_cyclic_weights(corpus))


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().collect()


@pytest.fixture(scope="module")
def blocks(mixture):
    return mixture.blocks().collect()


def test_permuted_index_is_a_permutation_for_any_key_and_size(spark):
    sizes_df = spark.sql("SELECT explode(array(1, 2, 7, 64, 1000)) AS n")
    indices_df = sizes_df.selectExpr("n", "explode(sequence(0, n - 1)) AS i")
    permuted = indices_df.selectExpr(
        "n", "i", *(permuted_index_sql("i", "n", f"{key}L") for key in (1, 2))
    ).toPandas()
    for count, group in permuted.groupby("n"):
        assert all(
            sorted(group.iloc[:, column]) == list(range(count)) for column in (2, 3)
        )
    assert (
        np.abs(
            np.corrcoef(permuted[permuted.n == 1000].iloc[:, 1:].T) - np.eye(3)
        ).max()
        < 0.1
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(usage):
    # The weights are 1, 2, 3, 1, 2. Once é, b and a reach their epoch caps, B and null split the
    # remaining 5,600 words 1:2, which caps null as well.
    targets = {"B": 2000, "a": 2100, "b": 300, "é": 0, None: 3600}
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert {row.source: row.source_size for row in usage} == SOURCE_SIZES
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == target
    assert all(row.taken <= (1 if row.source == "B" else 3) * row.size for row in usage)


def test_blocks_and_documents_contain_exactly_the_sampled_words(
    mixture, usage, blocks, capsys
):
    block_word_counts = Counter(
        w for block in blocks for piece in block.pieces for w in split_words(piece.text)
    )
    mixed_df = mixture.documents()
    rows = mixed_df.collect()
    assert (
        Counter(word for row in rows for word in split_words(row.text))
        == block_word_counts
    )
    words_per_doc = Counter(
        int(word.split(":")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == {row.doc_id: row.taken for row in usage if row.taken}
    assert sum(block.words != 7 for block in blocks) <= 10

    texts = {doc_id: text for doc_id, text, *_ in ROWS}
    assert all(row.text in texts[row.doc_id] and row.size == "clash" for row in rows)
    assert [row.text for row in rows if row.doc_id == 1003] == [texts[1003]] * 3
    assert not uses_python_worker(mixed_df, capsys)


def test_shard_source_counts_follow_multinomial_distribution(blocks):
    shard_sizes = Counter(block.shard for block in blocks)
    null_source_counts = Counter(
        b.shard for b in blocks if SOURCE_BY_DOC_ID[b.pieces[0].doc_id] is None
    )
    counts = [null_source_counts[shard] for shard in range(20)]
    assert [shard_sizes[shard] for shard in range(15)] == [40] * 15
    assert np.mean(counts) == pytest.approx(40 * 0.45, abs=2)
    assert 0.3 < np.var(counts) / (40 * 0.45 * 0.55) < 2.5


def test_mixture_is_independent_of_partitioning(spark, usage, as_if_large):
    corpus = documents(spark, ROWS[::-1]).repartition(3)
    assert sorted(
        MIXER.mix(corpus, assign_cyclic_weights(corpus)).usage().collect()
    ) == sorted(usage)


def test_samples_edge_case_rows_and_skips_unweighted_sources(spark):
    rows = make_edge_case_rows()
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [("web", 1.0), ("books", 5.0), (None, None), ("absent", 9.0)],
    )
    mixture = SourceMixer(total_share=10, max_epochs=2).mix(
        documents(spark, rows), weights
    )
    assert Counter(
        map(tuple, mixture.usage().select("doc_id", "size", "taken").collect())
    ) == Counter(
        (
            doc_id,
            len(split_words(text)),
            2 * len(split_words(text)) * bool(source),
        )
        for doc_id, text, _, source in rows
    )
    eligible_rows = [row for row in rows if row[3] and split_words(row[1])]
    assert Counter(map(tuple, mixture.documents().collect())) == Counter(
        eligible_rows * 2
    )


def test_empty_input_returns_empty_mixture(spark):
    empty_df = documents(spark, [])
    assert records(MIXER.mix(empty_df, assign_cyclic_weights(empty_df)).usage()) == []


def test_job_meets_source_targets_to_the_nearest_word(spark, data_dir):
    usage = queries.source_mix(spark, data_dir).toPandas()
    source_totals = usage.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert source_totals.target.sum() == pytest.approx(usage["size"].sum())
