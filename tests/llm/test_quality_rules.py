"""Tests for text statistics, Jensen-Shannon distance and rule-based quality filtering."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from barwright.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality,
    build_language_references,
)
from tests.llm.corpus import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan, rows_of


def reference_quality_counts(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_without_python_udfs(spark):
    rng = random.Random(1)
    texts = [
        "a a a a",
        "a b c x a b c",
        "a b\n\n \na b\n \na b\r\n<a>",
        junk(rng, 80),
        "a b c",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    quality_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        quality_df.select(quality_df.columns[:6]),
        [(i, *reference_quality_counts(text)) for i, text in rows],
    )
    assert "Python" not in get_physical_plan(
        quality_df
    ) and "Arrow" not in get_physical_plan(quality_df)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([1, 0], [0, 9]), ([4, 0], [1, 1]), ([0, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(lit(a), lit(b)) for a, b in pairs)
    )
    assert_rows_equal(
        distances_df.toDF(*"abcd"),
        [(0.0, 1.0, math.sqrt(1.5 - 0.75 * math.log2(3)), None)],
    )


def test_language_references_count_all_documents_and_break_ties_by_word(spark):
    rows = [
        (1, "b a c c", "xx"),
        (2, "Ü 7.", "xx"),
        (3, "tiny", "yy"),
        (4, "# #", None),
    ]
    references_df = build_language_references(
        documents(spark, rows), common_words=2, min_words=2
    )
    expected = [
        ("xx", [4, 4, 1, 1, 1, 0], ["c", "7."], [2, 1, 3]),
        (None, [8, 5, 1, 1, 1, 2], None, None),
    ]
    assert_rows_equal(references_df, expected)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_typical_flag_accepts_prose_and_rejects_junk_and_short_texts(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(2)
    good_rows = [(i, prose(rng, rng.randint(50, 600))) for i in range(150)]
    good_rows += [(150, prose(rng, 90), None), (151, prose(rng, 90), "rare")]
    bad_rows = [(200 + i, junk(rng, 200)) for i in range(16)]
    bad_rows += [(300, prose(rng, 49)), (301, None), (302, "## ba$$ " * 90, None)]
    typical_df = evaluate_quality(documents(spark, good_rows + bad_rows)).filter(
        "typical"
    )
    assert sorted(rows_of(typical_df, "doc_id")) == [row[:1] for row in good_rows]


def test_handles_empty_input(spark):
    assert rows_of(evaluate_quality(documents(spark, []))) == []
