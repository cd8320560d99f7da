"""Extract two feature views of a page for the quality classifier: content and metadata.

Every feature is in the range [0, 1] and is quantized to one byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from platewear.llm.texts import (
    WordBatch,
    byte_histograms,
    encode,
    hash_to_buckets,
    histograms,
)

_CHARACTER_BINS = 129
_WORD_BUCKETS = 128
_ORIGIN_BUCKETS = 64
_RAMPS_PER_FEATURE = 12
_NUM_REPETITION_FEATURES = 2
_NUM_LAYOUT_FEATURES = 7

CONTENT_WIDTH = (
    _CHARACTER_BINS + _WORD_BUCKETS + _NUM_REPETITION_FEATURES * _RAMPS_PER_FEATURE
)
METADATA_WIDTH = _ORIGIN_BUCKETS + _NUM_LAYOUT_FEATURES * _RAMPS_PER_FEATURE


def extract_content_features(texts: pa.Array, words: WordBatch) -> np.ndarray:
    """Extract character frequencies, hashed word frequencies and lexical diversity per text."""
    byte_counts = byte_histograms(texts)
    char_counts = np.column_stack(
        [byte_counts[:, :0x80], byte_counts[:, 0xC0:].sum(axis=1)]
    )
    word_page_idx, (codes, vocab) = words.owners(), words.encoded()
    buckets = hash_to_buckets(vocab, _WORD_BUCKETS)[codes]
    page_term_keys, term_counts = np.unique(
        word_page_idx * len(vocab) + codes, return_counts=True
    )
    term_page_idx = page_term_keys // max(len(vocab), 1)
    num_words = np.maximum(words.counts, 1)
    type_token_ratio = np.bincount(term_page_idx, minlength=len(texts)) / num_words
    concentration = (
        np.bincount(term_page_idx, term_counts * (term_counts - 1.0), len(texts))
        / num_words
        / num_words
    )
    return _quantize_to_uint8(
        _sqrt_frequencies(char_counts),
        _sqrt_frequencies(
            histograms(word_page_idx, buckets, (len(texts), _WORD_BUCKETS))
        ),
        _encode_ramps(type_token_ratio),
        _encode_ramps(np.sqrt(concentration)),
    )


def extract_metadata_features(
    texts: pa.Array, words: WordBatch, origins: pa.Array
) -> np.ndarray:
    """Extract origin, size, layout and compressibility features, excluding word content.

    ``origins`` holds a list of strings per page, such as its source and language.
    """
    codes, vocab = encode(origins.flatten())
    origin_page_idx = np.repeat(
        np.arange(len(texts)), origins.value_lengths().to_numpy()
    )
    buckets = hash_to_buckets(vocab, _ORIGIN_BUCKETS)[codes]
    origin_counts = histograms(origin_page_idx, buckets, (len(texts), _ORIGIN_BUCKETS))

    num_bytes = pc.binary_length(texts).to_numpy() + 1.0
    num_lines = pc.count_substring(texts, "\n").to_numpy() + 1.0
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_size = np.array(
        [len(compress(text)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    word_page_idx = words.owners()
    num_words = np.maximum(words.counts, 1)
    word_lengths = pc.utf8_length(words.values).to_numpy().astype(np.float64)
    mean_length, mean_squared_length, single_char_ratio = (
        np.bincount(word_page_idx, values, len(texts)) / num_words
        for values in (word_lengths, word_lengths**2, word_lengths == 1)
    )
    return _quantize_to_uint8(
        np.minimum(origin_counts, 1),
        _encode_ramps(np.log2(num_bytes) / 20),
        _encode_ramps(np.log2(num_lines) / 12),
        _encode_ramps(np.log2(num_bytes / num_lines) / 14),
        _encode_ramps(compressed_size / num_bytes),
        _encode_ramps(mean_length / 15),
        _encode_ramps(np.sqrt(np.maximum(mean_squared_length - mean_length**2, 0)) / 8),
        _encode_ramps(single_char_ratio),
    )


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _encode_ramps(values: np.ndarray) -> np.ndarray:
    """Apply piecewise linear encoding so that a linear model can fit nonlinear effects."""
    return (values[:, None] * _RAMPS_PER_FEATURE - np.arange(_RAMPS_PER_FEATURE)).clip(
        0, 1
    )


def _quantize_to_uint8(*feature_groups: np.ndarray) -> np.ndarray:
    return np.rint(255 * np.hstack(feature_groups)).astype(np.uint8)
