"""Pre-filter join inputs with Spark's Bloom filter to drop unmatched rows before the shuffle.

Spark injects this filter automatically only for plain joins of filtered scans, never salted joins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from barwright.workspace import materialize

_MAX_BITS = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"
# Bits per key, giving false positive rates of about 0.05% and at most 20%, respectively.
_AMPLE_BITS, _LEAST_BITS = 16, 6
_KEYS_PER_TASK = 1_000_000


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` in one scan to rows whose join key is in ``lookup``, plus false positives.

    ``lookup`` is read twice. The filter respects Spark's size limit for runtime filters, by default
    8 MB or eleven million keys. With more keys than that, ``df`` is returned unchanged.
    """
    spark, num_keys = df.sparkSession, lookup.count()
    if not num_keys:
        return df.limit(0)
    num_bits = min(_AMPLE_BITS * num_keys, int(spark.conf.get(_MAX_BITS)))
    if num_bits < _LEAST_BITS * num_keys:
        return df
    key_hash = xxhash64(*(col(name).cast(df.schema[name].dataType) for name in on))
    size_args = [lit(size).cast("bigint") for size in (num_keys, num_bits)]
    bloom_agg = _catalyst_expression(
        spark, "aggregate.BloomFilterAggregate", key_hash, *size_args
    ).alias("bloom")
    # Coalesce because each task emits a full-size filter, however few keys it reads.
    bloom = lookup.coalesce(num_keys // _KEYS_PER_TASK + 1).agg(bloom_agg).scalar()
    return materialize(
        df.filter(
            _catalyst_expression(spark, "BloomFilterMightContain", bloom, key_hash)
        )
    )


def _catalyst_expression(spark: SparkSession, name: str, *arguments: Column) -> Column:
    """Build a Column from a built-in Catalyst expression that is not exposed in SQL or Python."""
    expression_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{name}"
    )
    expression = expression_class(
        *(spark._jsparkSession.expression(column._jc) for column in arguments)
    )
    return Column(
        spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression)
    )
