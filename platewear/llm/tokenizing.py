"""Batch tokenization that caches token ids to avoid re-encoding repeated words.

A byte-level BPE tokenizer never merges across the whitespace boundary before a word, or between a
letter and the punctuation that follows it. Texts are split into pieces at those boundaries, the
distinct pieces are tokenized, and the ids are reassembled. The output is identical to tokenizing
whole texts, at a fraction of the cost.
"""

from __future__ import annotations

import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from platewear.llm.texts import encode, concat_ranges, to_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 8 << 20
_PIECES_PER_CALL = 256
_PUNCTUATION = b".,:;!?"
# UTF-8 lead bytes of the non-ASCII Unicode whitespace characters.
_WHITE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``path``, or the default one in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR.")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class CachingTokenizer:
    """A tokenizer with a size-bounded cache of token ids per piece.

    Tokenizers other than plain byte-level BPE bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str, special_tokens_as_text: bool = False):
        self._arguments = (tokenizer_json, special_tokens_as_text)
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_tokens_as_text
        added = tokenizer.get_added_tokens_decoder()
        self._is_wordwise = _is_plain_byte_level(tokenizer) and not any(
            token.lstrip or token.rstrip or token.content.split() != [token.content]
            for token in added.values()
        )
        vocabulary = tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added)] = [
            len(token.content.encode()) for token in added.values()
        ]
        self._starts_word = np.arange(256) > ord(" ")
        self._starts_word[_WHITE_SPACE_LEADS] = False
        self._starts_word[[token.content.encode()[0] for token in added.values()]] = (
            False
        )
        added_token_bytes = b"".join(token.content.encode() for token in added.values())
        self._marks = [mark for mark in _PUNCTUATION if mark not in added_token_bytes]
        self._pieces = pa.array([], pa.large_string())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def __reduce__(self):
        """Pickle without the cache. A broadcast copy builds its own and reuses it across tasks."""
        return type(self), self._arguments

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of non-null texts and their ``len(texts) + 1`` offsets."""
        if not self._is_wordwise:
            id_lists = self._encode_whole(texts.to_pylist())
            return np.fromiter(chain(*id_lists), np.uint32), np.cumsum(
                [0, *map(len, id_lists)]
            )
        data, text_offsets = to_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[text_offsets - 1] = False
        is_boundary[self._marks_after_letters(data)] = True
        is_boundary[text_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
        )
        codes, distinct_pieces = encode(pieces)
        cache_indices = self._recall(distinct_pieces)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        token_offsets = np.concatenate([[0], np.cumsum(lengths)])
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        return ids, token_offsets[np.searchsorted(bounds, text_offsets)]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets where a space or line feed directly precedes a word."""
        is_word_start = np.zeros(len(data) + 1, bool)
        whitespace_offsets = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_word_start[whitespace_offsets] = self._starts_word[
            data[whitespace_offsets + 1]
        ]
        return is_word_start

    def _marks_after_letters(self, data: np.ndarray) -> np.ndarray:
        is_punctuation = np.zeros(len(data), bool)
        for mark in self._marks:
            is_punctuation |= data == mark
        punctuation_offsets = np.flatnonzero(is_punctuation)
        previous_lower = data[punctuation_offsets - 1] | ord(" ")
        return punctuation_offsets[
            (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
        ]

    def _forget_overflow(self) -> None:
        """Evict the newest entries over the size limit, since common pieces are cached early."""
        _, byte_offsets = to_bytes(self._pieces)
        num_retained = byte_offsets.searchsorted(_REMEMBERED_BYTES) - 1
        self._pieces, self._offsets = (
            self._pieces[:num_retained],
            self._offsets[: num_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]

    def _recall(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``pieces``, caching any misses."""
        self._forget_overflow()
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._remember(pieces.take(misses))
        return cache_indices

    def _remember(self, pieces: pa.Array) -> None:
        """Tokenize concatenated pieces, split the ids per piece by byte length, and cache them."""
        data, offsets = to_bytes(pieces)
        continues_span = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        continues_span[::_PIECES_PER_CALL] = False
        spans = pairwise([*offsets[:-1][~continues_span], offsets[-1]])
        id_lists = self._encode_whole(
            [data[start:end].tobytes().decode() for start, end in spans]
        )
        ids = np.fromiter(chain(*id_lists), np.uint32)
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets[1:]) + 1
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        encode_batch = self._tokenizer.encode_batch_fast
        return [encode_batch([text], add_special_tokens=False)[0].ids for text in texts]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )
