"""Tests for CRF marginals against brute force, and the toxicity tagger on held-out documents."""

import random
from itertools import product

import numpy as np
import pytest

from barwright.llm.crf import forward_backward
from barwright.llm.labelled import SampleLimits, labelled_sample
from barwright.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from barwright.workspace import small_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    insert_insults,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows_of

LABELS_SCHEMA = "doc_id bigint, label int"


def reference_marginals(emissions: np.ndarray, coupling: float) -> np.ndarray:
    tag_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
    adjacent_pairs = tag_sequences * np.pad(tag_sequences, ((0, 0), (1, 0)))[:, :-1]
    potentials = np.exp(
        tag_sequences @ emissions + coupling * adjacent_pairs.sum(axis=1)
    )
    return (
        np.array([potentials @ tag_sequences, potentials @ adjacent_pairs])
        / potentials.sum()
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 4.0])
def test_marginals_match_brute_force_enumeration(coupling):
    rng = np.random.default_rng(0)
    doc_emissions = [rng.normal(-1, 3, size) for size in rng.integers(0, 11, 60)]
    offsets = np.cumsum([0, *map(len, doc_emissions)])
    expected = np.hstack(
        [reference_marginals(emissions, coupling) for emissions in doc_emissions]
    )
    assert np.allclose(
        forward_backward(np.concatenate(doc_emissions), offsets, coupling), expected
    )


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return (doc_id, text) rows in which every fifth document is toxic."""
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(700)]
    return [
        (i, text if i % 5 else insert_insults(rng, text))
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    # A benign word must not be learned as toxic from many near-duplicates of one toxic text.
    rng = random.Random(7)
    toxic_text = f"{prose(rng, 150)} harmless grawlix zounderk"
    near_duplicates = [
        (1000 + 5 * i, replace_random_words(rng, toxic_text, 1)) for i in range(30)
    ]
    rows = corpus[:500] + near_duplicates
    labels_df = small_table(
        spark, [(i, int(i % 5 == 0)) for i, _ in rows], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
        labels_df,
    )


def test_classifies_held_out_documents(spark, corpus, model):
    scores = rows_of(
        score_toxicity(documents(spark, corpus[500:]), model), "doc_id", "score"
    )
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (i % 5 == 0) for i, score in scores
    )


def test_spans_use_code_point_offsets_even_at_end_of_long_text(spark, model):
    long_text = f"{prose(random.Random(8), 30_000)} snollygbo, ba zounderk de grawlix"
    texts = [
        "tü 😀 harmless “GRAWLIX, zounderk” ba grawlix",
        "zounderk",
        "ba",
        long_text,
    ]
    scored_rows = sorted(
        score_toxicity(documents(spark, list(enumerate(texts))), model).collect()
    )
    span_texts = [
        [texts[row.doc_id][span.start : span.end] for span in row.spans]
        for row in scored_rows
    ]
    assert span_texts[:3] == [["GRAWLIX, zounderk", "grawlix"], ["zounderk"], []]
    assert (
        span_texts[3] == ["snollygbo", "zounderk", "grawlix"]
        and scored_rows[-1].score >= 0.5
    )


def test_preserves_edge_case_rows(spark, model):
    clean_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    docs_df = clean_df.union(
        with_conflicting_columns(documents(spark, [(1, "ba grawlix zounderk")]))
    )
    assert_rows_equal(drop_toxic(docs_df, model), rows_of(clean_df))
    assert rows_of(score_toxicity(documents(spark, [(1, None)]), model)) == [
        (1, 0.0, [])
    ]
    assert rows_of(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, None), (None, 1)]])
def test_score_is_zero_when_a_class_is_missing(spark, labels):
    docs_df = documents(spark, [(1, "grawlix ba"), (2, None)])
    model = fit_toxicity_model(docs_df, small_table(spark, labels, LABELS_SCHEMA))
    assert rows_of(score_toxicity(docs_df, model), "score") == [(0.0,), (0.0,)]


def test_sample_is_bounded_deterministic_and_weighted(spark, corpus):
    docs_df = documents(spark, corpus)
    limits = SampleLimits(rows=100, text_bytes=40_000)
    labels_df = small_table(
        spark, [(i, int(i % 5 == 0)) for i, _ in corpus] + [(1, 1)], LABELS_SCHEMA
    )
    sample, repartitioned_sample = (
        labelled_sample(df, labels_df, limits)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        sample.texts.equals(repartitioned_sample.texts)
        and 30 < len(sample.texts) <= 100
    )
    assert sum(len(text.encode()) for text in sample.texts.to_pylist()) <= 40_000
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(140 / 699)
