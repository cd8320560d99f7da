"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's embedding is the sum of the embeddings of its hashed features: the word itself and its
prefixes, so that unseen forms of a known stem are recognised. Filters of several widths slide over
the text, each keeps its top k activations (k-max pooling; Kalchbrenner, Grefenstette and Blunsom,
2014), and a logistic layer combines them. This lets the model distinguish a single word that looks
like an insult, which any long text may contain, from a text that has several.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from platewear.llm.logistic import sigmoid
from platewear.llm.texts import (
    WordBatch,
    normalize_words,
    compute_chunk_slices,
    encode,
    hash_to_buckets,
    concat_ranges,
)

_STEM_LENGTHS = (5, 7)
_BYTES_PER_CHUNK = 4 << 20
_WORDS_AT_ONCE = 1 << 14
_PADDING_INDEX = 0

_MIN_TEXTS_PER_BUCKET = 2
_MIN_TEXTS_PER_VECTOR = 30
_EVIDENCE_SIGMAS = 3.0
_BATCH_SIZE = 32
_MIN_STEPS = 150
_LEARNING_RATE = 0.3
_EMBEDDING_RATE = 0.02
_EMBEDDING_INERTIA = 1600.0


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters that define the shape of the network.

    There are ``filters`` filters for each of the ``widths``, measured in words. Pooling keeps the
    top ``peaks`` activations per filter.
    """

    buckets: int = 1 << 26
    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters: int = 8
    peaks: int = 3


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as token IDs (``codes``) that index rows of feature hashes in ``buckets``."""

    codes: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, num_buckets: int) -> TokenizedTexts:
        """Tokenize texts in chunks, ignoring case and surrounding punctuation."""
        texts = pa.chunked_array([texts]) if isinstance(texts, pa.Array) else texts
        chunks = compute_chunk_slices(texts, _BYTES_PER_CHUNK) or [slice(0)]
        parts = [
            cls._of_few(texts[chunk].combine_chunks(), num_buckets) for chunk in chunks
        ]
        pa.default_memory_pool().release_unused()
        offsets = np.cumsum([0, *(len(part.buckets) for part in parts)], dtype=np.int32)
        return cls(
            np.concatenate(
                [part.codes + offset for part, offset in zip(parts, offsets)]
            ),
            np.concatenate([part.counts for part in parts]),
            np.concatenate([part.buckets for part in parts]),
        )

    @classmethod
    def _of_few(cls, texts: pa.Array, num_buckets: int) -> TokenizedTexts:
        words = WordBatch.of(texts)
        raw_codes, raw_vocab = words.encoded()
        codes, vocab = encode(normalize_words(raw_vocab))
        columns = [hash_to_buckets(vocab, num_buckets)]
        for length in _STEM_LENGTHS:
            stem_codes, stems = encode(pc.utf8_slice_codeunits(vocab, 0, length))
            columns.append(hash_to_buckets(stems, num_buckets, seed=length)[stem_codes])
        return cls(
            codes[raw_codes], words.counts, np.column_stack(columns).astype(np.uint32)
        )

    def select(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``codes`` and ``counts`` of the texts at ``indices``."""
        starts = np.cumsum(self.counts) - self.counts
        return (
            self.codes[concat_ranges(starts[indices], self.counts[indices])],
            self.counts[indices],
        )

    def texts_per_bucket(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted buckets seen in multiple texts, with document frequency by label (row)."""
        buckets = np.unique(self.buckets)
        positions = buckets.searchsorted(self.buckets)
        doc_freqs = np.zeros((2, len(buckets)), np.int32)
        for codes, label in zip(np.split(self.codes, np.cumsum(self.counts)), labels):
            doc_freqs[label, positions[codes].ravel()] += 1
        is_frequent = doc_freqs.sum(axis=0) >= _MIN_TEXTS_PER_BUCKET
        return buckets[is_frequent], doc_freqs[:, is_frequent].astype(float)


@dataclass(frozen=True)
class ConvNet:
    """A trained convolutional text classifier.

    Only buckets seen in training have an embedding: row ``i + 1`` of ``embeddings`` belongs to
    ``known[i]``, and row 0, for padding and unknown buckets, is zero. ``kernels`` has one row per
    filter, zero-padded to the maximum filter width.
    """

    architecture: Architecture
    known: np.ndarray
    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        labels: np.ndarray,
        architecture: Architecture,
        epochs: int,
        seed: int,
    ) -> ConvNet:
        """Minimise the log loss with AdaGrad on class-balanced batches.

        Max pooling passes the gradient to one window in hundreds, so a randomly initialised model
        would memorise rare words long before finding predictive ones. The first dimension of each
        embedding is therefore initialised from the bucket's lift for label 1 (Li et al., 2017).
        Training uses leave-one-out estimates of this lift to avoid target leakage. Rare buckets
        get only the lift and no trainable embedding, so they cannot identify a mislabelled text.

        If either class is missing, the model always predicts the smoothed positive rate.
        """
        rng = np.random.default_rng(seed)
        tokenized = TokenizedTexts.of(texts, architecture.buckets)
        known, doc_freqs = tokenized.texts_per_bucket(labels)
        network = cls._random(architecture, known, rng)
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if not all(map(len, class_indices)):
            network.output[:-1] = 0
            network.output[-1] = np.log(
                (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
            )
            return network

        is_trainable = np.append(False, doc_freqs.sum(axis=0) >= _MIN_TEXTS_PER_VECTOR)
        # Three embedding tables: leave-one-out for label 0 and label 1, then one for inference.
        tables = np.stack([network.embeddings * is_trainable[:, None]] * 3)
        for table, held_out in zip(tables, ([[1], [0]], [[0], [1]], 0)):
            table[1:, 0] = _label_lift_lower_bound(
                np.maximum(doc_freqs - held_out, 0), doc_freqs.sum(axis=1)
            )
        *class_views, network = (replace(network, embeddings=table) for table in tables)

        rows = network._rows(tokenized.buckets)
        dense_params = [network.kernels, network.biases, network.output]
        dense_accumulators = [
            np.full_like(parameter, 1e-6) for parameter in dense_params
        ]
        row_accumulators = np.where(is_trainable, _EMBEDDING_INERTIA, np.inf)
        for _ in range(max(_MIN_STEPS, epochs * len(labels) // _BATCH_SIZE)):
            class_grads = []
            for view, indices in zip(class_views, class_indices):
                batch = rng.choice(indices, _BATCH_SIZE // 2)
                codes, counts = tokenized.select(batch)
                *dense_grads, active_rows, row_grads = view.gradients(
                    rows[codes], counts, labels[batch]
                )
                class_grads.append(dense_grads)
                row_accumulators[active_rows] += (row_grads**2).sum(axis=1)
                tables[:, active_rows] -= (
                    _EMBEDDING_RATE
                    * row_grads
                    / np.sqrt(row_accumulators[active_rows, None])
                )
            for parameter, gradient, accumulator in zip(
                dense_params, map(np.add, *class_grads), dense_accumulators
            ):
                accumulator += gradient**2
                parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 per full text. Texts with no words are all padding."""
        tokenized = TokenizedTexts.of(texts, self.architecture.buckets)
        rows = self._rows(tokenized.buckets)[tokenized.codes]
        return sigmoid(self.log_odds(rows, tokenized.counts))

    def log_odds(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute log-odds for texts of ``counts[i]`` words, given their embedding ``rows``."""
        pooled, _ = self._pool(*self._padded(rows, counts))
        return self._hidden(pooled) @ self.output[:-1] + self.output[-1]

    def gradients(
        self, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the summed log loss.

        Returns the kernel, bias and output gradients, then the active embedding rows and their
        gradients.
        """
        padded, starts = self._padded(rows, counts)
        pooled, window_starts = self._pool(padded, starts)
        hidden = self._hidden(pooled)
        errors = sigmoid(hidden @ self.output[:-1] + self.output[-1]) - labels
        pooled_grads = (errors[:, None] * self.output[:-1] * (hidden > 0)).reshape(
            pooled.shape
        )

        # Only the windows selected by pooling affect the loss.
        windows = padded[
            window_starts[..., None] + np.arange(max(self.architecture.widths))
        ]
        inputs = self.embeddings[windows].sum(axis=-2).reshape(*pooled.shape, -1)
        kernel_grads = np.einsum(
            "tpf,tpfi->fi", pooled_grads, inputs
        ) * _build_kernel_mask(self.architecture)
        word_grads = (pooled_grads[..., None] * self.kernels).reshape(
            *windows.shape[:-1], 1, -1
        )
        active_rows, positions = np.unique(windows, return_inverse=True)
        row_grads = np.zeros((len(active_rows), self.architecture.dimensions))
        np.add.at(row_grads, positions.reshape(windows.shape), word_grads)
        row_grads[active_rows == _PADDING_INDEX] = 0
        output_grads = np.append(errors @ hidden, errors.sum())
        return (
            kernel_grads,
            pooled_grads.sum(axis=(0, 1)),
            output_grads,
            active_rows,
            row_grads,
        )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.biases, 0).reshape(
            len(pooled), len(self.output) - 1
        )

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map a matrix of buckets to embedding rows, in chunks to limit memory use."""
        rows = np.full(buckets.shape, _PADDING_INDEX, np.int32)
        known = np.append(self.known, -1)
        for start in range(0, len(buckets), _WORDS_AT_ONCE):
            chunk = slice(start, start + _WORDS_AT_ONCE)
            indices = self.known.searchsorted(buckets[chunk])
            rows[chunk] = np.where(
                known[indices] == buckets[chunk], indices + 1, _PADDING_INDEX
            )
        return rows

    def _padded(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text by the maximum filter width and return the rows and boundary offsets."""
        max_width = max(self.architecture.widths)
        starts = np.concatenate([[0], np.cumsum(counts + max_width)])
        padded = np.full(
            (starts[-1] + max_width - 1, rows.shape[1]), _PADDING_INDEX, rows.dtype
        )
        padded[concat_ranges(starts[:-1] + max_width - 1, counts)] = rows
        return padded, starts

    def _pool(
        self, padded: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top k activations by text, rank and filter, and their window start offsets."""
        max_width = max(self.architecture.widths)
        k = self.architecture.peaks
        pooled = np.full((len(starts) - 1, k, len(self.kernels)), -np.inf)
        window_starts = np.zeros(pooled.shape, np.int64)
        for low in range(0, starts[-1], _WORDS_AT_ONCE):
            high = min(low + _WORDS_AT_ONCE, starts[-1])
            feature_rows = padded[low : high + max_width - 1].T
            vectors = sum(self.embeddings.take(rows, axis=0) for rows in feature_rows)
            windows = np.hstack(
                [vectors[shift : shift + high - low] for shift in range(max_width)]
            )
            text_slice = slice(
                starts.searchsorted(low, "right") - 1, starts.searchsorted(high)
            )
            segment_starts = np.maximum(starts[text_slice] - low, 0)
            chunk_values, chunk_indices = _k_max_pool(
                self.kernels @ windows.T, segment_starts, k
            )
            candidates = np.hstack([pooled[text_slice], chunk_values])
            top_k = np.argsort(-candidates, axis=1, stable=True)[:, :k]
            pooled[text_slice] = np.take_along_axis(candidates, top_k, 1)
            window_starts[text_slice] = np.take_along_axis(
                np.hstack([window_starts[text_slice], low + chunk_indices]), top_k, 1
            )
        return pooled, window_starts

    @classmethod
    def _random(
        cls, architecture: Architecture, known: np.ndarray, rng: np.random.Generator
    ) -> ConvNet:
        """Initialise a random network whose output increases with the first embedding dimension."""
        embeddings = rng.normal(0, 0.01, (1 + len(known), architecture.dimensions))
        embeddings[_PADDING_INDEX] = 0
        mask = _build_kernel_mask(architecture)
        kernels = rng.normal(0, 0.1, mask.shape)
        kernels[:, :: architecture.dimensions] += rng.uniform(0, 1, (len(mask), 1))
        output = rng.uniform(0, 0.5, architecture.peaks * len(mask))
        return cls(
            architecture,
            known,
            embeddings.astype(np.float32),
            (kernels * mask).astype(np.float32),
            np.zeros(len(mask)),
            np.append(output / architecture.peaks, -1.0),
        )


def _k_max_pool(
    activations: np.ndarray, segment_starts: np.ndarray, kept: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top ``kept`` values per row in each column segment of ``activations``.

    Returns the values and their column indices by segment, rank and row. Short segments are padded
    with -inf. Selected entries of ``activations`` are overwritten with -inf in place.
    """
    num_rows, width = activations.shape
    lengths = np.diff(segment_starts, append=width)
    flat_starts = np.arange(num_rows) * width + segment_starts[:, None]
    values, columns = [], []
    for _ in range(kept):
        maxima = np.maximum.reduceat(activations, segment_starts, axis=1)
        ties = np.flatnonzero(activations == np.repeat(maxima, lengths, axis=1))
        max_indices = ties[ties.searchsorted(flat_starts)]
        activations.put(max_indices, -np.inf)
        values.append(maxima.T)
        columns.append(max_indices % width)
    return np.stack(values, axis=1), np.stack(columns, axis=1)


def _build_kernel_mask(architecture: Architecture) -> np.ndarray:
    kernel_sizes = (
        np.repeat(architecture.widths, architecture.filters) * architecture.dimensions
    )
    return np.arange(kernel_sizes.max()) < kernel_sizes[:, None]


def _label_lift_lower_bound(
    doc_freqs: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    """Return how far each bucket's positive rate exceeds the base rate, scaled to [0, 1].

    The positive rate is estimated by the lower bound of its Wilson score interval.
    """
    (negatives, positives), z_squared = doc_freqs, _EVIDENCE_SIGMAS**2
    margin = _EVIDENCE_SIGMAS * np.sqrt(
        positives * negatives / np.maximum(positives + negatives, 1) + z_squared / 4
    )
    lower_bound = (positives + z_squared / 2 - margin) / (
        positives + negatives + z_squared
    )
    base_rate = class_totals[1] / (class_totals.sum() + 1)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
