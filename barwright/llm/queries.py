"""Predefined queries over a corpus directory, one per operator, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size, sort_array

from barwright.llm.chat import rotate_perspectives
from barwright.llm.decontamination import find_contamination
from barwright.llm.jaccard_join import jaccard_join
from barwright.llm.language_model import score_texts
from barwright.llm.licenses import scan_licenses
from barwright.llm.mixing import cyclic_weights, plan_mix
from barwright.llm.quality_classifier import fit_quality_model, score_quality
from barwright.llm.quality_rules import evaluate_quality
from barwright.llm.tables import TEST_FOLD, in_fold, read_corpus_table, training_labels
from barwright.llm.token_counts import count_tokens, load_tokenizer
from barwright.llm.toxicity import fit_toxicity_model, score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's unigram (``base_score``) and trigram (``score``) log10 probability.

    One in five documents is ``held_out`` from the training counts.
    """
    return score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(1)
    ).select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens"),
        col("unigram_score").alias("base_score"),
        *("score", "perplexity"),
    )


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and distances, and whether it passes the filter (``kept``).

    ``base_failed`` flags texts with fewer than 50 words or with more than half of their words in
    repeated trigrams. The remaining texts are kept if they are typical of their language.
    """
    metrics = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    return metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("typical")).alias("kept"),
        *("character_distance", "word_distance"),
    )


def token_totals(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document; ``over_limit`` flags those over the context length."""
    tokenizer = load_tokenizer(TOKENIZER_FILE, tokenizer_dir)
    token_counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def license_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and licence notices."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of links.

    Documents are linked if their three-word shingles have a Jaccard similarity of at least 0.9.
    """
    clusters = jaccard_join(read_corpus_table(spark, data_dir, "documents"), 3, 0.9)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                    FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS s
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE doc_id = d.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = d.doc_id) AS n_links
FROM documents d
"""


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each speaker's perspective, with its training spans."""
    return rotate_perspectives(read_corpus_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, training_labels(spark, data_dir, "toxic"))
    return _with_prediction(score_toxicity(documents, model), TOXIC_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 20% of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, training_labels(spark, data_dir, "quality"))
    return _with_prediction(score_quality(documents, model), GOOD_FROM)


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    extra_cols = scores.drop("doc_id", "score").columns
    held_out = in_fold(TEST_FOLD).alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, *extra_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document (``taken``), cycling source weights through 5, 2, 1."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and hash the matched item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[i:i + 12], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 12, 1))]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, unnest(generate_series(1, len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM passages JOIN windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
