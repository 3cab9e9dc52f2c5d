"""Tests that each pipeline stage removes exactly the bad documents injected for it."""

import random

from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    insert_insults,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import rows_of


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(14)
    benchmark_text = prose(random.Random(15), 40)
    clean_texts = [prose(rng, rng.randint(80, 250)) for _ in range(300)]
    bad_texts_by_stage = {
        "toxicity": [insert_insults(rng, prose(rng, 120)) for _ in range(90)],
        "quality_classifier": [junk(rng, rng.randint(80, 250)) for _ in range(120)],
        "near_duplicates": [
            clean_texts[0],
            clean_texts[0],
            *(replace_random_words(rng, text, 1) for text in clean_texts[:9]),
        ],
        "decontamination": [f"{prose(rng, 100)} {benchmark_text}" for _ in range(4)],
    }
    tagged_texts = [(None, text) for text in clean_texts]
    tagged_texts += [
        (stage, text) for stage, texts in bad_texts_by_stage.items() for text in texts
    ]
    drop_stage_by_id = {i: stage for i, (stage, _) in enumerate(tagged_texts)}
    labels = [
        (i, int(s != "quality_classifier"), int(s == "toxicity"))
        for i, s in drop_stage_by_id.items()
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (i, text, "xx", "abc"[i % 3]) for i, (_, text) in enumerate(tagged_texts)
        ],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    mixed_df = corpus_pipeline.run_pipeline(spark, data_dir, f"{tmp_path}/stages")

    for stage in bad_texts_by_stage:
        drop_stage_by_id = {
            i: drop_stage
            for i, drop_stage in drop_stage_by_id.items()
            if drop_stage != stage
        }
        output_df = spark.read.parquet(f"{tmp_path}/stages/{stage}")
        assert output_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert sorted(rows_of(output_df, "doc_id")) == [(i,) for i in drop_stage_by_id]
    counts = dict(mixed_df.groupBy("source").count().collect())
    assert [round(8 * counts[source] / len(clean_texts)) for source in "abc"] == [
        5,
        2,
        1,
    ]


def test_edge_case_rows_and_conflicting_columns_pass_through_all_stages(
    spark, tmp_path
):
    data_dir = write_corpus(spark, tmp_path)
    docs_df = input_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (1, "ki", None, None)])
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.columns == input_df.columns
    assert set(rows_of(spark.read.parquet(f"{tmp_path}/decontamination"))) == set(
        rows_of(input_df)
    )


def test_all_stages_handle_invalid_utf8_and_map_columns(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    data_dir = write_corpus(spark, tmp_path, labels=[(1, 1, 0)])
    # Intentionally invalid UTF-8: the text ends with a truncated multibyte sequence.
    column_exprs = {
        "text": expr("CAST(X'626120C2' AS STRING)"),
        "tags": expr("map('a', 1)"),
    }
    docs_df = documents(spark, [(1, "")]).withColumns(column_exprs)
    for _, stage in corpus_pipeline.STAGES:
        assert rows_of(stage(spark, docs_df, data_dir), "doc_id", "tags") == [
            (1, {"a": 1})
        ]


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        rows_of(corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path)))
        == []
    )
