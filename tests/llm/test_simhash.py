"""Test SimHash groups against fingerprints and edges computed by brute force."""

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from platewear.llm import hamming_trie, queries
from platewear.llm.components import connected_components
from platewear.llm.simhash import SimHash
from tests.building import table
from tests.comparing import records
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_groups_brute_force(keys, max_distance: int) -> set[frozenset]:
    groups = []
    for key in set(keys):
        matching_groups = [
            g
            for g in groups
            if any((key ^ other).bit_count() <= max_distance for other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            frozenset({key}).union(*matching_groups)
        ]
    return set(groups)


def collect_groups(pairs) -> set[frozenset]:
    keys_by_label = {}
    for key, label in pairs:
        keys_by_label.setdefault(label, set()).add(int(key) % 2**64)
    return set(map(frozenset, keys_by_label.values()))


def make_clustered_keys(seed: int, count: int, bits=range(64)) -> list[int]:
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(keys) < count:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 6)))
        )
    return sorted(set(keys))


@settings(deadline=None, database=None, max_examples=40)
@given(st.integers(), st.integers(3, 150), st.integers(0, 6))
def test_trie_components_match_brute_force(seed, count, max_distance):
    keys = make_clustered_keys(seed, count)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(hamming_trie, "_PAIRS_AT_ONCE", 32)
        labels = hamming_trie.label_connected_components(
            np.array(keys, np.uint64),
            np.array([len(keys)]),
            np.array([True]),
            max_distance,
        )
    assert collect_groups(zip(keys, labels)) == find_groups_brute_force(
        keys, max_distance
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**6, 10**9, 10**12])
)
def test_near_duplicates_share_blocking_key_at_any_corpus_size(
    flipped_bits, corpus_size
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        diff_mask & mask == 0
        for mask in hamming_trie.build_blocking_masks(corpus_size, 4)
    )


def test_oversized_tries_preserve_connectivity(spark):
    keys = make_clustered_keys(5, 260, bits=[*range(56, 64), 3, 17, 30, 44])
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    df = table(spark, "fingerprint BIGINT", zip(signed_keys))
    components_df = connected_components(
        hamming_trie.find_spanning_edges(df, 2, task_leaves=10)
    )
    expected = {group for group in find_groups_brute_force(keys, 2) if len(group) > 1}
    assert len(expected) > 3
    assert collect_groups(components_df.collect()) == expected


def test_graph_contraction_handles_long_chains_and_large_stars(spark, as_if_large):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(100, n) for n in range(101, 160)]
        + [(70, 71)] * 2
    )
    components_df = connected_components(
        table(spark, "a BIGINT, b BIGINT", edges), task_links=12
    )
    expected = {frozenset(range(41)), frozenset(range(100, 160)), frozenset({70, 71})}
    assert collect_groups(components_df.collect()) == expected


BASE_TEXT = make_prose(1, 1500)
ROWS = [(n, make_prose(n)) for n in range(10, 30)] + make_edge_case_rows()
ROWS += [
    (5, BASE_TEXT),
    (3, BASE_TEXT.upper()),
    (8, BASE_TEXT + " more"),
    (None, BASE_TEXT.replace(" ", "\t")),
]


def test_groups_match_brute_force_on_edge_case_rows(spark):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in ROWS]
    expected = [
        (
            doc_id,
            fp,
            min(
                i for i, other_fp in fingerprints if other_fp in group and i is not None
            ),
        )
        for group in find_groups_brute_force([fp for _, fp in fingerprints], 4)
        for doc_id, fp in fingerprints
        if fp in group
        and any(i is not None and other_fp in group for i, other_fp in fingerprints)
    ] + [(None, fingerprint(make_prose(9054)), None)]
    actual = (
        SimHash()
        .groups(
            with_conflicting_columns(documents(spark, ROWS), "fingerprint", "first")
        )
        .collect()
    )
    assert sorted(((i, fp % 2**64, c) for i, fp, c in actual), key=str) == sorted(
        expected, key=str
    )
    assert {row.component_id for row in actual if row.doc_id in (3, 5, 8)} == {3}


def test_deduplicate_keeps_one_row_per_group(spark, as_if_large):
    df = with_conflicting_columns(
        documents(spark, ROWS + [(77, "copy")] * 30), "identity", "record"
    )
    deduplicated_df = SimHash().deduplicate(df)
    assert deduplicated_df.columns == df.columns
    edge_case_ids = [9000, *range(9003, 9010), 9050, 9050, 9052, 9053, None]
    assert records(deduplicated_df.select("doc_id")) == [
        (n,) for n in [3, *range(10, 30), 77, *edge_case_ids]
    ]


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []


def test_simhash_groups_query_formats_fingerprints_as_hex(spark, data_dir):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.simhash_groups(spark, data_dir).collect()
    assert {row.doc_id: row.fingerprint for row in actual} == {
        doc_id: f"{fingerprint(text):016x}" for doc_id, text in texts.items()
    }
    assert (
        len({row.component_id for row in actual})
        <= len(set(texts.values()))
        < len(texts)
    )
