"""Corpus table schemas and readers, and hash-based assignment of documents to folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Labels in this fold are held out from all classifier training.
TEST_FOLD = 0


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table listed in ``CORPUS_SCHEMAS``, keeping any extra columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Check whether ``crc32(doc_id) % n_folds`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels, excluding the test fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~in_fold(TEST_FOLD))
    return labels.select("doc_id", col(label_col).alias("label"))
