"""Small test corpora. All texts, languages and insults in them are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

_SYLLABLES = {
    "aa": "ta ro mi len ka su por ve di nal".split(),
    "bb": "zü eck ör bau ïs gho wu".split(),
}
_COMMON_WORDS = {"aa": "o la ne ti um sa".split(), "bb": "ez ök ab ihm wo".split()}
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, independently of the library's tokenizer."""
    return re.findall(
        "[^ \t\n\v\f\r]+", (text or "").translate(_LOWER if lower else {})
    )


def make_prose(seed: int, num_words: int = 120, language: str = "aa") -> str:
    """Generate sentences from common words and random combinations of syllables."""
    rng, tokens = random.Random(seed), []
    for position in range(num_words):
        word = "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS[language]) if rng.random() < 0.35 else word
        separator = (
            ".\n" if position % 44 == 43 else ". " if position % 11 == 10 else " "
        )
        tokens.append((word.capitalize() if position % 11 == 0 else word) + separator)
    return "".join(tokens).strip()


def make_junk_text(seed: int, language: str = "aa") -> str:
    """Generate low-quality text: symbol-heavy, all caps or a keyword list."""
    words = split_words(make_prose(seed, 260, language))
    if seed % 3 == 0:
        return " ".join(word + "#$%"[len(word) % 3] * 3 for word in words)
    if seed % 3 == 1:
        return " ".join(word.upper() + "!!" for word in words)
    return " | ".join(word for word in words if len(word) > 4)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "Two  WORDS",
    " three\nshort\twords ",
    "ÄÖ É x y \x1c \x85 \x00 🛢🛢 İ é",
    "x" * 3000,
    "same line\n \nsame line\n \nsame line\r\nsame line",
    "<b> 5% & #1 | *$",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``(doc_id, text, lang, source)`` DataFrame. The last two fields are optional."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, *("aa", "web")[len(row) - 2 :]) for row in rows],
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with edge-case and very long texts, nulls in each column, and duplicate rows and IDs."""
    rows = [(first_id + n, text, "aa", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (first_id + 50, make_prose(first_id + 50), "aa", "web")
    return rows + [
        duplicate_row,
        duplicate_row,
        (first_id + 50, make_prose(first_id + 51), "aa", "web"),
        (first_id + 52, make_prose(first_id + 52, 20_000), "aa", "books"),
        (first_id + 53, make_prose(first_id + 53), None, None),
        (None, make_prose(first_id + 54), "aa", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.select("*", *(lit("clash").alias(name) for name in (*names, "odd.name")))


def uses_python_worker(df: DataFrame, capsys) -> bool:
    """Return whether the physical plan of ``df`` uses a Python worker."""
    df.explain()
    return bool(re.search("Python|Pandas|Arrow", capsys.readouterr().out))
