"""Tests that the sharded automaton's probabilities match a reference n-gram model."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from barwright.llm.language_model import score_texts
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    split,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows_of

BEGIN, END = " begin", " end"


def reference_language_model_scores(rows: list[tuple], order: int) -> list[tuple]:
    """Compute the expected scores, training on documents whose ID is not divisible by 3."""
    tokenized_docs = [
        (i, bool(i and i % 3), [BEGIN, *split(lowercase_ascii(text)), END])
        for i, text in rows
    ]
    counts = Counter(
        tuple(tokens[start : start + n])
        for _, is_train, tokens in tokenized_docs
        for n in range(1, order + 1)
        for start in range(len(tokens) - n + 1)
        if is_train
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (BEGIN,)
    ]
    total = sum(unigram_counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (total + 0.5 * (len(unigram_counts) + 1))
        prior = 10 * max(counts[ngram[:-1]], 1) ** 0.75
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    def score(tokens: list[str], n: int) -> float:
        ngrams = (
            tuple(tokens[max(0, end - n) : end]) for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(probability(ngram)) for ngram in ngrams)

    def count_known(tokens: list[str]) -> int:
        return sum((token,) in counts for token in tokens[1:])

    return [
        (i, t, len(w) - 1, count_known(w), total, score(w, 1), score(w, order))
        for i, t, w in tokenized_docs
    ]


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 2**20), (3, 3000), (4, 2**20)])
def test_scores_match_recursive_reference(spark, order, block_bytes):
    rng = random.Random(order)
    rows = [
        (i, prose(rng, rng.randint(1, 300))) for i in range(40)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    is_train = col("doc_id") % 3 != 0
    scored_df = score_texts(docs_df, is_train, order, block_bytes=block_bytes)
    assert_rows_equal(
        scored_df.drop("perplexity"), reference_language_model_scores(rows, order)
    )


def test_reversed_word_order_increases_perplexity(spark):
    words = prose(random.Random(0), 200).split()
    rows = [(0, " ".join(words)), (1, " ".join(words)), (2, " ".join(reversed(words)))]
    _, original_row, reversed_row = sorted(
        score_texts(documents(spark, rows), col("doc_id") == 0).collect()
    )
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert original_row.perplexity * 5 < reversed_row.perplexity


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_texts(documents(spark, [(1, "ba de"), (2, None)]), lit(False))
    assert_rows_equal(
        untrained_df.select("n_tokens", "n_known", "score"), [(3, 0, 0.0), (1, 0, 0.0)]
    )
    assert rows_of(score_texts(documents(spark, []), lit(True))) == []
