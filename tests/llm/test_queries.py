"""Tests for the built-in queries on the sample corpus: schemas, SQL parity and accuracy."""

import zlib

import pytest

from barwright.llm import queries
from barwright.llm.tables import read_corpus_table
from tests.support import assert_matches_sql, sample_data_dir

LEADING_COLUMNS = {
    queries.language_model_scores: "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,"
    "train_tokens:bigint,base_score:double,score:double",
    queries.divergence_quality: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,"
    "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
    queries.token_totals: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.license_digests: "doc_id:bigint,digest:string,license_id:string,notices:array<string>",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
}


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_returns_one_row_per_document(spark, query):
    result_df = query(spark, sample_data_dir("sf0.001"))
    assert result_df.schema.simpleString().startswith(
        f"struct<{LEADING_COLUMNS[query]}"
    )
    id_rows = (
        read_corpus_table(spark, sample_data_dir("sf0.001"), "documents")
        .select("doc_id")
        .collect()
    )
    assert sorted(row.doc_id for row in result_df.collect()) == sorted(
        row.doc_id for row in id_rows
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_classes, queries.NEAR_DUPLICATE_CLASSES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near_duplicates", "contamination"],
)
def test_matches_reference_sql(spark, query, statement):
    assert_matches_sql(
        query(spark, sample_data_dir("sf0.01")), sample_data_dir("sf0.01"), statement
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy_per_class(spark, query, label):
    labels_df = read_corpus_table(spark, sample_data_dir("sf0.1"), "labels")
    result = query(spark, sample_data_dir("sf0.1")).join(labels_df, "doc_id").toPandas()
    in_test_fold = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result["doc_id"]
    ]
    assert list(result["held_out"]) == in_test_fold
    held_out = result[in_test_fold]
    assert (held_out["predicted"] == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9
