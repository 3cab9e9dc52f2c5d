"""Tests that token counts computed from distinct pre-tokens match full-text tokenization."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from barwright.llm.token_counts import count_tokens, load_tokenizer, pre_tokenize
from tests.llm.corpus import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows_of

FRAGMENTS = [
    *"aZ7.,!' \n\t\r\x00\x1c\x85\xa0 ́İΣß😀",
    "'s",
    "  ",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> Tokenizer:
    return load_tokenizer(request.param)


def length(tokenizer: Tokenizer, text: str | None) -> int:
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_tokens_do_not_cross_pre_token_boundaries(tokenizer, text):
    pre_tokens = pre_tokenize(pa.array([text]))[0].to_pylist()
    assert "".join(pre_tokens) == text
    assert sum(length(tokenizer, pre_token) for pre_token in pre_tokens) == length(
        tokenizer, text
    )


@pytest.mark.parametrize("broadcast_rows", [0, 300])
def test_counts_match_full_text_tokenization(spark, tokenizer, broadcast_rows):
    rng = random.Random(3)
    texts = [make_text(rng, 200) for make_text in (prose, junk) * 8]
    texts.append("".join(rng.choices(FRAGMENTS, k=900)))
    rows = [*enumerate(texts), *make_edge_case_rows()]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), tokenizer, broadcast_rows
    )
    assert_rows_equal(
        counts_df, [(i, len((t or "").encode()), length(tokenizer, t)) for i, t in rows]
    )


def test_ignores_truncation_and_handles_empty_input(spark):
    truncating_tokenizer = load_tokenizer("word_bpe_49k.json")
    truncating_tokenizer.enable_truncation(1)
    assert rows_of(
        count_tokens(documents(spark, [(1, "a-a-a")]), truncating_tokenizer)
    ) == [(1, 5, 5)]
    assert rows_of(
        count_tokens(documents(spark, [(1, None)]), truncating_tokenizer)
    ) == [(1, 0, 0)]
    assert rows_of(count_tokens(documents(spark, []), truncating_tokenizer)) == []


def test_invalid_utf8_counts_as_replacement_character(spark, tokenizer):
    # Intentionally invalid UTF-8: the text ends with a truncated multibyte sequence.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'626120C2' AS STRING) AS text")
    assert rows_of(count_tokens(docs_df, tokenizer)) == [
        (1, 6, length(tokenizer, "ba \ufffd"))
    ]


def test_rejects_tokenizer_that_does_not_split_words(spark):
    non_splitting_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    with pytest.raises(ValueError, match="does not split"):
        count_tokens(documents(spark, []), non_splitting_tokenizer)
