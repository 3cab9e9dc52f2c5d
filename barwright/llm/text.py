"""Column expressions and DataFrame helpers shared by the text operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

# Matches a run of characters other than ASCII whitespace.
WORD_PATTERN = r"\S+"
# In lowercased text, matches a run without ASCII whitespace, punctuation or control characters.
ALPHANUMERIC_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"

# Replaces a null id in a document key and sorts after all real ids.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of ``pattern`` in ``text``, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a plain alias into later filters and lambdas, where an expensive expression
    would run once per array element. A generator acts as an optimisation barrier.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.withColumn("_values", values).select(
        *rows.columns, inline(array("_values"))
    )


def document_key(*extra_cols: str) -> Column:
    """Build a non-null key that sorts by ``doc_id`` and distinguishes rows with the same id.

    Rows share a key if their id, text and ``extra_cols`` are all equal.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64("text", *extra_cols).alias("content"))


def key_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return documents.select(
        document_key(*extra_cols).alias("key"), struct("*").alias("row")
    )
