"""License detection by matching digests of normalized text.

Normalization ignores what the SPDX matching guidelines treat as non-substantive: case, whitespace,
punctuation, comment markers, list numbering, copyright lines and spelling variants. Any other
change, such as an added "not", changes the digest. Uses only built-in Spark functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    arrays_zip,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    when,
)

from barwright.llm.license_texts import iter_license_texts
from barwright.llm.text import document_key, text_or_empty, with_computed
from barwright.operators.joins import join_lookup

# Maps spelling variants, written without spaces, to their canonical forms.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_PREFIX = r"(?md)^[^\p{L}\p{N}\n(©]*+"
# Matching the word alone is too broad: a wrapped license line can start with "copyright notice".
_COPYRIGHT = r"(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[\[<])|©|\(c\)\h*+\d{4}).*"
_RIGHTS_RESERVED = r"(?:\n[^\p{L}\p{N}]*+all rights reserved)?"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return common short licenses, headers and notices as ``license_id`` and ``text`` columns."""
    ids, texts = zip(*iter_license_texts())
    pairs = arrays_zip(lit(list(ids)), lit(list(texts)))
    return (
        spark.range(1, numPartitions=1).select(inline(pairs)).toDF("license_id", "text")
    )


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one text file per license, named by id, such as the SPDX list."""
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    files = spark.read.text(path, wholetext=True)
    return files.select(license_id.alias("license_id"), col("value").alias("text"))


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match documents against ``licenses`` (``license_id``, ``text``), by default the built-in set.

    Columns: ``doc_id``; ``digest``, the SHA-256 of the full normalized text; ``license_id``, the
    license matching the full text, or null; and ``notices``, the sorted ids of the licenses
    matching individual lines.

    A text that is null or empty after normalization has the digest of the empty string and matches
    nothing. If several licenses share a digest, the minimum id is used. Each input row produces an
    output row, including duplicates and rows with null or shared ids. Other columns are ignored,
    and empty input gives empty output.
    """
    if licenses is None:
        licenses = built_in_licenses(documents.sparkSession)
    lines = col("lines")
    is_full_text = col("unit") == 0
    license_digests = (
        with_computed(licenses.select("license_id", "text"), lines=_normalized_lines())
        .filter(size(lines) > 0)
        .groupBy(_digest(concat_ws("", lines)).alias("digest"))
        .agg(F.min("license_id").alias("license_id"))
    )
    document_digests = (
        documents.select(document_key().alias("key"), "doc_id", "text")
        .transform(with_computed, lines=_normalized_lines())
        .select("key", "doc_id", posexplode(array_prepend(lines, concat_ws("", lines))))
        .select(
            "key",
            "doc_id",
            col("pos").alias("unit"),
            _digest(col("col")).alias("digest"),
        )
    )
    return (
        join_lookup(document_digests, license_digests, ["digest"], "left")
        .filter(is_full_text | col("license_id").isNotNull())
        .groupBy("key", "doc_id")
        .agg(
            count_if(is_full_text).alias("rows"),
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            F.max(when(is_full_text, col("license_id"))).alias("license_id"),
            sort_array(collect_set(when(~is_full_text, col("license_id")))).alias(
                "notices"
            ),
        )
        .withColumn("repeat", explode(sequence(lit(1), "rows")))
        .select("doc_id", "digest", "license_id", "notices")
    )


def _normalized_lines() -> Column:
    """Normalize each line to lowercase letters and digits, dropping lines that end up empty."""
    text = replace(lower(text_or_empty()), lit(" & "), lit(" and "))
    text = regexp_replace(
        text, f"{_LINE_PREFIX}(?:{_COPYRIGHT}{_RIGHTS_RESERVED}|{_LIST_NUMBER})", ""
    )
    return array_remove(split(regexp_replace(text, r"[^\p{L}\p{N}\n]+", ""), "\n"), "")


def _digest(text: Column) -> Column:
    canonical_text = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )
    return sha2(canonical_text, 256)
