"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from barwright.llm.text import text_or_empty
from barwright.workspace import materialize, small_table


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a sample. Each class may use half of each limit."""

    rows: int = 8000
    text_bytes: int = 16 * 2**20


class Sample(NamedTuple):
    """Full texts, binary labels, and weights (mean 1) that restore the true class proportions."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Draw a sample of distinct texts, stratified by ``labels`` (``doc_id``, ``label``).

    Texts are selected in hash order, skipping any that exceed the remaining byte budget. Null ids
    and labels other than 0 and 1 are ignored. Conflicting labels are resolved by majority vote,
    and tied texts are excluded.
    """
    text_hash = xxhash64(text_or_empty()).alias("content")
    votes = labels.select("doc_id", col("label").cast("int")).filter(
        col("label").isin(0, 1)
    )
    votes = votes.groupBy("doc_id").agg(F.sum(2 * col("label") - 1).alias("vote"))
    population = materialize(
        documents.select(
            "doc_id", text_hash, octet_length(text_or_empty()).alias("size")
        )
        .join(votes, "doc_id")
        .groupBy("content", "size")
        .agg(F.sum("vote").alias("vote"))
        .filter(col("vote") != 0)
        .select("content", "size", (col("vote") > 0).cast("int").alias("label"))
    )
    class_sizes = dict(population.groupBy("label").count().collect())
    selected = []
    for label, class_size in class_sizes.items():
        # Hashes are uniform, so this filter leaves about twice the required rows to sort.
        hash_filter = col("content") / 2.0**64 + 0.5 <= limits.rows / class_size
        candidates = population.filter((col("label") == label) & hash_filter).orderBy(
            "content"
        )
        remaining_bytes = limits.text_bytes // 2
        for row in candidates.limit(limits.rows // 2).collect():
            if row.size <= remaining_bytes:
                selected.append((row.content, label))
                remaining_bytes -= row.size

    selected_df = small_table(
        documents.sparkSession, selected, "content bigint, label int"
    )
    texts = documents.select(text_hash, make_valid_utf8(text_or_empty()).alias("text"))
    sample = (
        texts.join(broadcast(selected_df), "content")
        .distinct()
        .toArrow()
        .sort_by("content")
    )
    y = sample["label"].to_numpy()
    weights = np.array([class_sizes[label] for label in y], float) / np.bincount(y)[y]
    weights *= len(y) / (weights.sum() or 1)
    return Sample(sample["text"].combine_chunks(), y, weights)
