"""Quality rules that reject documents that are statistical outliers for their language.

A language's *profile* is its distribution over character classes and over its most common words,
computed on the whole corpus. Each class uses its median fraction across documents, so symbol-heavy
junk does not skew the profile. Each document's two histograms are compared with the profile using
the Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint).
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, struct, xxhash64

from platewear.llm.tables import join_lookup, unpack_record
from platewear.llm.texts import (
    WordBatch,
    normalize_words,
    byte_histograms,
    encode,
    histograms,
    compute_text_metrics,
    aggregate_counts,
    clean_text_column,
)
from platewear.workspace import materialize

SYMBOLS = b"#*$%&|<>"

# Character classes, identified by the first byte of a character's UTF-8 encoding.
CHARACTER_CLASSES = {
    "lower case": string.ascii_lowercase.encode(),
    "upper case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" ",
    "line break or tab": b"\t\n\v\f\r",
    "punctuation": b".,:;'\"()-",
    "emphasis": b"!?",
    "symbol": SYMBOLS + b"+/=@[\\]^_`{}~",
    "control": bytes([*range(0x00, 0x09), *range(0x0E, 0x20), 0x7F]),
    "accented Latin": bytes(range(0xC3, 0xCE)),
    "other alphabet": bytes(range(0xCE, 0xE2)),
    "typographic sign": bytes([0xC2, 0xE2]),
    "East Asian": bytes(range(0xE3, 0xEE)),
    "emoji, private or replaced": bytes(range(0xEE, 0xF5)),
}
ASSESSMENT_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    base_failed BOOLEAN, kept BOOLEAN, char_distance DOUBLE, word_distance DOUBLE
"""

_CLASS_OF_BYTE = np.array(
    [[b in c for c in CHARACTER_CLASSES.values()] for b in range(256)], float
)
_WORD_SENTINEL = -1
_QUANTIZATION_LEVELS = 255
_COUNTS_SCHEMA = (
    "language STRING, character_class INT, level INT, word STRING, count BIGINT"
)
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class LanguageProfiles:
    """A JSON ``profile`` per ``language``, and the corpus-wide character class distribution."""

    languages: DataFrame
    all_classes: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A document fails the *base* rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. Otherwise it is kept unless a distance
    exceeds its threshold. Short texts have noisy histograms, so the thresholds are relaxed by
    ``noise_allowance`` times the divergence expected from sampling noise at that text length.

    A language needs ``min_profile_words`` words to get a profile. Documents in smaller languages,
    and those with a null or empty language, are compared only with the corpus-wide character class
    distribution, and their ``word_distance`` is null.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.2
    max_word_distance: float = 0.25
    noise_allowance: float = 2.0
    common_words: int = 20
    min_profile_words: int = 2_000
    text_column: str = "text"
    language_column: str = "lang"

    def profiles(self, documents: DataFrame) -> LanguageProfiles:
        """Build language profiles from all distinct texts that pass the base rules.

        Texts are deduplicated within each language so that duplicates cannot dominate a profile.
        Ties in word frequency are broken by code point order.
        """
        texts_df = documents.select(
            clean_text_column(self.text_column), clean_text_column(self.language_column)
        )
        texts_df = _deduplicate_rows(texts_df.toDF("text", "language"))
        keys = ["language", "character_class", "level", "word"]
        counts = materialize(
            aggregate_counts(texts_df, self._count, _COUNTS_SCHEMA, keys)
        )
        word_counts = counts.filter(
            f"character_class = {_WORD_SENTINEL} AND language != ''"
        )
        level_counts = materialize(
            counts.filter(f"character_class != {_WORD_SENTINEL}")
        )
        rank = row_number().over(
            Window.partitionBy("language").orderBy(desc("count"), "word")
        )
        top_words = (
            word_counts.filter("word != ''")
            .withColumn("rank", rank)
            .filter(col("rank") <= self.common_words)
            .groupBy("language")
            .agg(expr("array_sort(collect_list(struct(rank, word, count))) AS common"))
        )
        profile_expr = (
            "to_json(struct(classes, all_words, common.word, common.count)) AS profile"
        )
        languages = (
            word_counts.groupBy("language")
            .agg(F.sum("count").alias("all_words"))
            .filter(col("all_words") >= self.min_profile_words)
            .join(top_words, "language")
            .join(_median_class_fractions(level_counts, "language"), "language")
            .selectExpr("language", profile_expr)
        )
        corpus_fractions = _median_class_fractions(level_counts).first().classes or [
            0
        ] * len(CHARACTER_CLASSES)
        return LanguageProfiles(materialize(languages), np.array(corpus_fractions))

    def assess(
        self, documents: DataFrame, profiles: LanguageProfiles | None = None
    ) -> DataFrame:
        """Add the ``ASSESSMENT_SCHEMA`` columns, profiling ``documents`` if no profiles are given.

        ``word_chars`` counts code points in words, ``n_symbols`` counts ``SYMBOLS``, and
        ``n_dup_lines`` counts non-blank lines that repeat an earlier one. Texts are not truncated.
        A null or wordless text fails the base rules. Distances are null below ``min_words``.
        """
        return unpack_record(*self._assessed(documents, profiles))

    def filter(
        self, documents: DataFrame, profiles: LanguageProfiles | None = None
    ) -> DataFrame:
        """Return the rows that :meth:`assess` marks as ``kept``, unchanged."""
        records_df, metrics = self._assessed(documents, profiles)
        return records_df.filter(metrics["kept"]).select("record.*")

    def _assessed(
        self, documents: DataFrame, profiles: LanguageProfiles | None
    ) -> tuple[DataFrame, dict[str, Column]]:
        profiles = profiles or self.profiles(documents)
        records_df = documents.select(
            struct("*"), clean_text_column(self.language_column)
        )
        records_df = join_lookup(
            records_df.toDF("record", "language"), profiles.languages, "language"
        )
        assess_batch = partial(self._judge, profiles.all_classes)
        text = clean_text_column(col("record")[self.text_column])
        return records_df, compute_text_metrics(
            assess_batch, ASSESSMENT_SCHEMA, text, col("profile")
        )

    def _fails_base(self, n_words: np.ndarray, n_repeated: np.ndarray) -> np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def _count(self, batch: pa.RecordBatch) -> Iterator[dict]:
        words = WordBatch.of(batch["text"])
        doc_indices, (codes, vocabulary) = words.owners(), words.encoded()
        passed = ~self._fails_base(
            words.counts, _count_repeated_words(words, doc_indices, codes)
        )
        language_ids, languages = encode(batch["language"])

        class_counts = byte_histograms(batch["text"])[passed] @ _CLASS_OF_BYTE
        levels = np.rint(
            _QUANTIZATION_LEVELS
            * np.sqrt(class_counts / class_counts.sum(axis=1, keepdims=True))
        )
        row_indices, class_indices = np.indices(levels.shape).reshape(2, -1)
        yield {
            "language": languages.take(language_ids[passed][row_indices]),
            "character_class": class_indices,
            "level": levels.ravel().astype(np.int32),
            "word": pa.repeat("", levels.size),
            "count": np.ones(levels.size, np.int64),
        }

        keys = codes.astype(np.int64) * len(languages) + language_ids[doc_indices]
        keys, counts = np.unique(keys[passed[doc_indices]], return_counts=True)
        yield {
            "language": languages.take(keys % len(languages)),
            "character_class": np.full(len(keys), _WORD_SENTINEL),
            "level": np.zeros(len(keys), np.int32),
            "word": normalize_words(vocabulary).take(keys // len(languages)),
            "count": counts,
        }

    def _judge(
        self, corpus_fractions: np.ndarray, texts: pa.Array, profiles: pa.Array
    ) -> dict:
        words = WordBatch.of(texts)
        byte_counts = byte_histograms(texts)
        doc_indices, (codes, vocabulary) = words.owners(), words.encoded()
        n_repeated = _count_repeated_words(words, doc_indices, codes)
        class_counts = byte_counts @ _CLASS_OF_BYTE
        normalized_words = normalize_words(vocabulary)

        char_distance = jensen_shannon_distance(class_counts, corpus_fractions)
        word_distance = np.full(len(texts), np.nan)
        profile_ids, unique_profiles = encode(profiles)
        for profile_id, profile in enumerate(unique_profiles.to_pylist()):
            if profile is None:
                continue
            profile = json.loads(profile)
            doc_mask = profile_ids == profile_id
            expected = np.append(
                profile["count"], profile["all_words"] - sum(profile["count"])
            )
            bins = pc.index_in(normalized_words, pa.array(profile["word"])).fill_null(
                len(expected) - 1
            )
            word_mask = doc_mask[doc_indices]
            shape = (len(texts), len(expected))
            observed = histograms(
                doc_indices[word_mask], bins.to_numpy()[codes[word_mask]], shape
            )
            word_distance[doc_mask] = jensen_shannon_distance(
                observed[doc_mask], expected
            )
            char_distance[doc_mask] = jensen_shannon_distance(
                class_counts[doc_mask], np.array(profile["classes"])
            )

        n_chars = class_counts.sum(axis=1)
        char_threshold = self._widened(
            self.max_char_distance, len(CHARACTER_CLASSES) - 1, n_chars
        )
        word_threshold = self._widened(
            self.max_word_distance, self.common_words, words.counts
        )
        base_failed = self._fails_base(words.counts, n_repeated)
        is_short = words.counts < self.min_words
        word_chars = np.bincount(
            doc_indices, pc.utf8_length(words.values).to_numpy(), len(texts)
        )
        return {
            "n_words": words.counts,
            "word_chars": word_chars.astype(np.int64),
            "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
            "n_dup_lines": [
                _count_duplicate_lines(text)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~(
                base_failed
                | (char_distance > char_threshold)
                | (word_distance > word_threshold)
            ),
            "char_distance": pa.array(
                char_distance, mask=is_short | np.isnan(char_distance)
            ),
            "word_distance": pa.array(
                word_distance, mask=is_short | np.isnan(word_distance)
            ),
        }

    def _widened(
        self, threshold: float, degrees_of_freedom: int, sample_sizes: np.ndarray
    ) -> np.ndarray:
        expected_divergence = degrees_of_freedom / (
            8 * np.log(2) * np.maximum(sample_sizes, 1)
        )
        return np.sqrt(threshold**2 + self.noise_allowance * expected_divergence)


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the distance of each ``counts`` row from ``expected``; NaN if either is all zeros."""
    with np.errstate(divide="ignore", invalid="ignore"):
        p = counts / counts.sum(axis=1, keepdims=True)
        q = expected / expected.sum()
        mixture = (p + q) / 2
        terms = sum(
            np.where(probs == 0, 0, probs * np.log2(probs / mixture))
            for probs in (p, q)
        )
        return np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0))


def _median_class_fractions(level_counts: DataFrame, *group_keys: str) -> DataFrame:
    """Compute median class fractions per group from document counts by quantized sqrt(fraction)."""
    class_window = Window.partitionBy(*group_keys, "character_class")
    is_upper_half = 2 * F.sum("count").over(class_window.orderBy("level")) >= F.sum(
        "count"
    ).over(class_window)
    return (
        level_counts.groupBy(*group_keys, "character_class", "level")
        .agg(F.sum("count").alias("count"))
        .withColumn("is_upper_half", is_upper_half)
        .filter("is_upper_half")
        .groupBy(*group_keys, "character_class")
        .agg(F.pow(F.min("level") / _QUANTIZATION_LEVELS, 2).alias("share"))
        .groupBy(*group_keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(character_class, share))).share AS classes"
            )
        )
    )


def _count_repeated_words(
    words: WordBatch, doc_indices: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    last_offset = _REPEAT_WINDOW - 1
    starts = np.flatnonzero(doc_indices[:-last_offset] == doc_indices[last_offset:])
    prefix_ids = doc_indices[starts]
    vocab_size = int(codes.max(initial=0)) + 1
    for offset in range(_REPEAT_WINDOW):
        # Only n-grams with a repeated prefix remain candidates.
        keys = prefix_ids * vocab_size + codes[starts + offset]
        _, prefix_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(doc_indices[covered], minlength=len(words.counts))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows, comparing full rows only when their hash occurs more than once."""
    hashed_df = df.withColumn("digest", xxhash64(*df.columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy("digest").count().filter("count > 1")
    )
    flagged_df = join_lookup(hashed_df, duplicate_hashes, "digest")
    unique_df = flagged_df.filter("count IS NULL").select(*df.columns)
    return unique_df.union(
        flagged_df.filter("count IS NOT NULL").select(*df.columns).distinct()
    )
