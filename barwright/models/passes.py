"""One pass of an iterative fit: compute partial results per partition and sum them in Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

_CHUNK_SIZE = 4096


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Sum the matrices that ``batch_fn`` returns for each batch; ``None`` if ``df`` is empty.

    Every batch must produce the same shape. Only the sum is collected to the driver, and large
    matrices are summed in chunks across multiple tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches))
        if isinstance(total, np.ndarray):
            offsets = np.arange(0, total.size, _CHUNK_SIZE)
            heights = np.full_like(offsets, len(total))
            chunks = np.split(total.ravel(), offsets[1:])
            yield pa.record_batch(
                {"height": heights, "start": offsets, "piece": chunks}
            )

    chunk_sum = vector_to_array(Summarizer.sum(array_to_vector(col("piece"))))
    partial_sums = df.mapInArrow(
        sum_partition, "height bigint, start bigint, piece array<double>"
    )
    totals = sorted(
        partial_sums.groupBy("height", "start").agg(chunk_sum.alias("piece")).collect()
    )
    if not totals:
        return None
    return np.concatenate([total.piece for total in totals]).reshape(
        totals[0].height, -1
    )
