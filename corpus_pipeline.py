"""Build a training mix from raw documents by running four filters and a sampler in sequence.

Each stage consumes the previous stage's output and reads labels and benchmark items from the
corpus directory. The filters return retained rows unchanged, including any extra columns. Null or
empty text is never flagged as toxic, near-duplicate or contaminated, so the quality model decides
whether to keep it. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from barwright.llm.decontamination import drop_contaminated
from barwright.llm.jaccard_join import drop_near_duplicates
from barwright.llm.mixing import cyclic_weights, mix_sources
from barwright.llm.quality_classifier import drop_low_quality, fit_quality_model
from barwright.llm.queries import GOOD_FROM, SOURCE_WEIGHTS, TOXIC_FROM
from barwright.llm.tables import read_corpus_table, training_labels
from barwright.llm.toxicity import drop_toxic, fit_toxicity_model
from barwright.workspace import unique_folder_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the span tagger. Keep all if there are no labels."""
    model = fit_toxicity_model(docs, training_labels(spark, sf_dir, "toxic"))
    return drop_toxic(docs, model, TOXIC_FROM)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    model = fit_quality_model(docs, training_labels(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model, GOOD_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``copy`` indexes the copies."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each stage writes Parquet to a new subdirectory of ``output_dir`` named after the stage, which
    the next stage reads. ``output_dir`` defaults to a path in the session's shared directory.
    """
    output_dir = output_dir or unique_folder_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
