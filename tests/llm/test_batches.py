"""Test the vectorised text helpers against plain Python on arbitrary text."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.llm.batches import iter_batch_slices, split_words
from tests.llm.corpus import split

TEXTS = st.lists(st.none() | st.text("ab \t\n\x00é😀", max_size=40), max_size=8)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(0, 2))
def test_tokenization_and_hashing_are_position_independent(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    tokens = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)]
    tokens_per_text = [tokens[a:b] for a, b in zip(words.bounds, words.bounds[1:])]
    assert tokens_per_text == [split(text) for text in texts[offset:]]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_chunk_order():
    a, b, c = "a" * 8, "b" * 8, "c" * 8
    assert (
        len(set(split_words(pa.array([f"{a}{b}{c} {a}{c}{b} {b}{a}{c}"])).hashes()))
        == 3
    )


def test_batch_slices_apply_limits_without_splitting_texts():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "", "", "", "d"])
    bounds = [
        (batch.start, batch.stop)
        for batch in iter_batch_slices(texts, max_bytes=6, max_rows=3)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 7), (7, 8)]
