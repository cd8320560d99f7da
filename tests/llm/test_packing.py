"""Test packed sequences against token IDs from encoding whole texts with the reference tokenizer."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from platewear.llm import queries, tokenizing
from platewear.llm.packing import TOKEN_ID_DTYPE, SequencePacker
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\xa0\x85\x1c 　aé1'.—🛢",
    "  ",
    "\n\n",
    "'s",
    "the",
    "Z,",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(tokenizing.read_tokenizer_json())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise():
    return tokenizing.CachingTokenizer(tokenizing.read_tokenizer_json())


def encoded(tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_caching_tokenizer_matches_reference(ids_of, wordwise, texts):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
        assert encoded(wordwise, texts) == list(map(ids_of, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer_json = tokenizing.read_tokenizer_json(
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )
    texts = [make_prose(1), "", "A  b"]
    reference = Tokenizer.from_str(tokenizer_json)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoded(tokenizing.CachingTokenizer(tokenizer_json), texts) == expected


def test_special_tokens_can_be_encoded_as_text(wordwise):
    literal_tokenizer = tokenizing.CachingTokenizer(
        tokenizing.read_tokenizer_json(), special_tokens_as_text=True
    )
    assert encoded(wordwise, ["<|endoftext|>"]) == [[50256]]
    assert 50256 not in encoded(literal_tokenizer, ["a <|endoftext|> b"])[0]


@pytest.mark.parametrize("length", [100, 30_000])
def test_sequences_match_concatenated_documents(spark, many_slices, ids_of, length):
    rows = [(n, make_prose(n, n)) for n in range(40)] + make_edge_case_rows()
    packer = SequencePacker(length=length, pad_id=7)
    sequences = sorted(
        packer.pack(
            with_conflicting_columns(documents(spark, rows), "ids", "part")
        ).collect()
    )
    expected_ids = [token for _, text, *_ in rows for token in [*ids_of(text), 1]]
    assert [row.sequence_id for row in sequences] == list(
        range(-(-len(expected_ids) // length))
    )
    packed_ids = np.frombuffer(b"".join(row.ids for row in sequences), TOKEN_ID_DTYPE)
    assert packed_ids.tolist() == expected_ids + [7] * (-len(expected_ids) % length)

    unpacked_docs = []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        offset = 0
        for piece in sequence.pieces:
            if piece.start == 0:
                unpacked_docs.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.offset, piece.start) == (offset, len(unpacked_docs[-1][2]))
            unpacked_docs[-1][2].extend(ids[offset : offset + piece.length])
            offset += piece.length
        assert offset == sequence.n_tokens
    assert unpacked_docs == [
        (i, len(ids_of(text)) + 1, [*ids_of(text), 1]) for i, text, *_ in rows
    ]


@pytest.mark.parametrize(
    ("empty_texts", "sizes"), [(0, []), (12, [8, 4]), (13, [8, 8])]
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_texts, sizes
):
    sequences_df = SequencePacker(length=8).pack(
        documents(spark, [(n, None) for n in range(empty_texts)])
    )
    assert [
        len(row.ids) // TOKEN_ID_DTYPE.itemsize
        for row in sorted(sequences_df.collect())
    ] == sizes


def test_packed_pieces_query_checksums_every_piece(spark, data_dir, ids_of):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    ids_by_doc = {row.doc_id: np.array([*ids_of(row.text), 1], "<u4") for row in rows}
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset + piece.length <= 2048
