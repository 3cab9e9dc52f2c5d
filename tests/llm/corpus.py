"""Helpers for building small test corpora. All words, insults and benchmark items are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.llm.tables import CORPUS_SCHEMAS
from barwright.workspace import small_table

_SYLLABLES = "ba de ki lo mu na pe ri so tü".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(2, len(VOCABULARY) + 2)]
INSULTS = ["grawlix", "zounderk", *(f"snollyg{suffix}" for suffix in _SYLLABLES)]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    """key row words lines size score place copy copies content block digest shingle
    start label uses target weight part speaker _values _block _salt""".split()
)


def prose(rng: random.Random, n_words: int) -> str:
    """Generate lines of text with Zipf-distributed word frequencies."""
    words = rng.choices(VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [16, 1, 1])[0] for word in words
    ).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: symbol noise, all caps, a navigation menu or repeated words."""
    words = prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(rng.choices(VOCABULARY[200:], k=n_words)),
            " ".join(
                word for word in rng.sample(VOCABULARY, 4) for _ in range(n_words // 4)
            ),
        ]
    )


def insert_insults(rng: random.Random, text: str) -> str:
    """Insert two to four insults into ``text`` at random positions."""
    words = text.split(" ")
    for insult in rng.choices(INSULTS, [5, 5] + [1] * 10, k=rng.randint(2, 4)):
        words.insert(rng.randrange(len(words) + 1), insult)
    return " ".join(words)


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace ``n_replacements`` words in ``text`` with random vocabulary words."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Build null, empty, short, Unicode and long texts, duplicate rows, and shared and null IDs."""
    rng = random.Random(7)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "ba",
        "BA de",
        "É é É   😀\x00 ǅ",
        "x" * 70_000,
    ]
    rows = list(enumerate([*texts, prose(rng, 30_000)], first_id))
    duplicate_row = (first_id + 20, prose(rng, 60))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 20, prose(rng, 70)),
        (None, prose(rng, 55)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, language[, source]])`` rows."""
    padded_rows = [(*row, *("xx", "web")[len(row) - 2 :], 0) for row in rows]
    return small_table(spark, padded_rows, CORPUS_SCHEMAS["documents"]).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def split(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def write_corpus(
    spark: SparkSession, folder: Path, **tables: Sequence[Sequence]
) -> str:
    """Write the corpus tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        rows = tables.get(name, [])
        df = (
            documents(spark, rows)
            if name == "documents"
            else small_table(spark, rows, schema)
        )
        df.coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
