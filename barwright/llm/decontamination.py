"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Benchmark items are split into sliding *windows* of words, and each window is a set of shingles.
A text that contains the window contains all its shingles, so the prefix filter needs only the
rarest one as the join key. That shingle's offset gives the candidate window's start position.
Candidates that fit within the text are then verified by an exact comparison of the words.

Document text is never shuffled, and only Spark built-in functions are used.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from barwright.llm.text import (
    ALPHANUMERIC_WORD_PATTERN,
    document_key,
    key_documents,
    lower_ascii,
    text_or_empty,
    extract_words,
)
from barwright.operators.joins import join_lookup
from barwright.workspace import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Contamination threshold and search settings.

    A text is contaminated if at least ``1 / one_in`` of its words are covered by benchmark windows
    of ``window_words`` words; a shorter item is a single window. ``shingle_words`` and
    ``broadcast_rows`` affect only performance: a benchmark with more than ``broadcast_rows``
    shingles is broadcast in chunks, with one corpus scan per chunk.
    """

    window_words: int = 13
    one_in: int = 20
    shingle_words: int = 3
    broadcast_rows: int = 2_000_000


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any matched window), ``spans`` (the
    zero-based ``start`` and ``end`` word offsets of each match), ``item_ids`` and ``contaminated``.
    Words are split on ASCII punctuation and whitespace, and ASCII letters are lowercased.

    Null and empty texts have no words and no windows. Items that share an id count as one. An
    item with a null id still matches but is omitted from ``item_ids``. Duplicate documents and
    those with a null id each get a row, and other columns are ignored. An empty benchmark matches
    nothing, and an empty corpus produces an empty result.
    """
    n_words = size(_normalized_words()).cast("bigint").alias("n_words")
    matches = _find_window_matches(documents, benchmark, rule).drop("n_words")
    return (
        documents.select(document_key().alias("key"), "doc_id", n_words)
        .join(materialize(matches), "key", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("contaminated", lit(False)).alias("contaminated"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    flagged_keys = (
        _find_window_matches(documents, benchmark, rule)
        .filter("contaminated")
        .select("key")
    )
    return join_lookup(
        key_documents(documents), flagged_keys, ["key"], "left_anti"
    ).select("row.*")


def _normalized_words() -> Column:
    return extract_words(lower_ascii(text_or_empty()), ALPHANUMERIC_WORD_PATTERN)


def _shingle_hash(start_col: str, width: int) -> Column:
    """Hash up to ``width`` words from ``start_col``. A collision only costs an extra comparison."""
    return xxhash64(*(get("words", col(start_col) + offset) for offset in range(width)))


def _explode_start_positions(width: int) -> Column:
    """Explode the start positions of all ``width``-word windows; a shorter text gets one row."""
    return explode(sequence(lit(0), greatest(size("words") - width, lit(0))))


def _find_window_matches(
    documents: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document key that matches at least one benchmark window."""
    windows = materialize(
        benchmark.select("item_id", _normalized_words().alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", _explode_start_positions(rule.window_words))
        .select(
            "item_id",
            F.slice("words", col("start") + 1, rule.window_words).alias("words"),
        )
        .distinct()
    )
    shingles = _corpus_shingles(documents, windows, rule)
    start = col("position") - col("offset")
    length = col("length")
    candidates = (
        _broadcast_join_in_chunks(
            shingles, _rarest_shingles(windows, shingles, rule), rule
        )
        .filter((start >= 0) & (start + length <= size("words")))
        .select(
            "key",
            size("words").alias("n_words"),
            struct(start.alias("start"), (start + length).alias("end")).alias("span"),
            concat_ws(" ", F.slice("words", start + 1, length)).alias("passage"),
        )
    )
    passages = windows.select("item_id", concat_ws(" ", "words").alias("passage"))
    hit_positions = transform(
        "spans", lambda span: sequence(span["start"], span["end"] - 1)
    )
    return (
        candidates.join(passages.hint("merge"), "passage")
        .groupBy("key", "n_words")
        .agg(
            sort_array(collect_set("span")).alias("spans"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "n_hit", size(array_distinct(flatten(hit_positions))).cast("bigint")
        )
        .withColumn("contaminated", rule.one_in * col("n_hit") >= col("n_words"))
    )


def _corpus_shingles(
    documents: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Explode documents into shingle hashes, adding narrower shingles for any short windows."""
    short = windows.select(size("words").alias("n")).filter(
        col("n") < rule.shingle_words
    )
    widths = [rule.shingle_words, *sorted(row.n for row in short.distinct().collect())]
    return (
        documents.select(
            document_key().alias("key"), _normalized_words().alias("words")
        )
        # The outer explode stops Spark from adding a non-empty filter that tokenizes texts twice.
        .select("*", posexplode_outer("words").alias("position", "word")).withColumn(
            "shingle", explode(array(*(_shingle_hash("position", n) for n in widths)))
        )
    )


def _rarest_shingles(
    windows: DataFrame, shingles: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Select each window's ``shingle`` with the lowest corpus frequency, along with its offset."""
    window_shingles = windows.select(
        "words", _explode_start_positions(rule.shingle_words).alias("offset")
    )
    window_shingles = window_shingles.withColumn(
        "shingle", _shingle_hash("offset", rule.shingle_words)
    )
    frequencies = _broadcast_join_in_chunks(
        shingles, window_shingles.select("shingle").distinct(), rule
    )
    frequencies = frequencies.groupBy("shingle").agg(count("*").alias("uses"))
    sort_key = struct(coalesce("uses", lit(0)), "shingle", "offset")
    return (
        join_lookup(window_shingles, frequencies, ["shingle"], "left")
        .groupBy("words")
        .agg(F.min(sort_key).alias("rarest"))
        .select("rarest.shingle", "rarest.offset", size("words").alias("length"))
        .distinct()
    )


def _broadcast_join_in_chunks(
    shingles: DataFrame, lookup: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Broadcast join the narrow ``lookup`` table in chunks sized by ``rule.broadcast_rows``."""
    lookup = materialize(lookup)
    n_chunks = max(1, math.ceil(lookup.count() / rule.broadcast_rows))
    chunks = (
        lookup.filter(pmod("shingle", lit(n_chunks)) == i) for i in range(n_chunks)
    )
    return reduce(
        DataFrame.union,
        (shingles.join(broadcast(chunk), "shingle") for chunk in chunks),
    )
