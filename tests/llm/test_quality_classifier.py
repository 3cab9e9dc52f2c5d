"""Tests for the network and calibration on synthetic data, and the classifier on held-out text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm.batches import split_words
from barwright.llm.network import fit_network, fit_temperature, sigmoid
from barwright.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    build_word_vectors,
)
from barwright.workspace import small_table
from tests.llm.corpus import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows_of

LABELS_SCHEMA = "doc_id bigint, label int"


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    network = fit_network(points[:2000], labels[:2000], np.ones(2000))
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(len(logits))) == pytest.approx(
        3, rel=0.1
    )


def test_word_vectors_depend_on_context_not_partitioning(spark):
    docs_df = documents(
        spark, list(enumerate(["a x b", "a y b", "b z a", "c", None] * 3))
    )
    vocabulary = split_words(pa.array(["x y z a b"])).hashes()
    vectors, coalesced_vectors = (
        build_word_vectors(df, vocabulary, 32).vectors
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert (vectors == coalesced_vectors).all()
    assert (vectors[0] == vectors[1]).all() and np.linalg.norm(
        vectors[0] - vectors[2]
    ) > 1


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return (doc_id, text) rows in which every fourth document is low quality."""
    rng = random.Random(9)
    return [
        (i, (prose if i % 4 else junk)(rng, rng.randint(40, 300))) for i in range(800)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = small_table(
        spark, [(i, int(i % 4 > 0)) for i in range(600)], LABELS_SCHEMA
    )
    return fit_quality_model(
        with_conflicting_columns(documents(spark, corpus + make_edge_case_rows())),
        labels_df,
    )


def test_preserves_held_out_prose_and_drops_junk(spark, corpus, model):
    docs_df = with_conflicting_columns(documents(spark, corpus[600:]))
    assert_rows_equal(
        drop_low_quality(docs_df, model), rows_of(docs_df.filter("doc_id % 4 > 0"))
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*make_edge_case_rows(), (1, "BA de", "other", None)]
    scored_rows = rows_of(score_quality(documents(spark, rows), model))
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    scores = dict(scored_rows)
    assert (
        scores[10_000] == scores[10_001] == scores[10_002]
        and scores[1] == scores[10_004]
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "ba de"), (2, None)])
    model = fit_quality_model(docs_df, small_table(spark, labels, LABELS_SCHEMA))
    assert_rows_equal(score_quality(docs_df, model), [(1, score), (2, score)])


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        rows_of(
            score_quality(
                empty_df,
                fit_quality_model(empty_df, small_table(spark, [], LABELS_SCHEMA)),
            )
        )
        == []
    )
