"""Approximate aggregations that scan a table once and shuffle only mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    trunc,
    xxhash64,
)

from barwright.operators.bars import has_bar_key
from barwright.operators.returns import get_non_null_returns

WHOLE_HISTORY = "all"

_KLL_SIZE = 8192
_HLL_REGISTER_BITS = 14
# A frequent-items sketch tracking m items has a count error of at most this value * total_rows / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 128


def _merge_group_key() -> Column:
    """Return a key for a two-stage merge, so no task receives a sketch from every input split."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_return_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate return percentiles per month and for the whole history using KLL sketches.

    Each estimate is an observed return with a rank error well under 0.1% of the period's returns.
    """
    ranks = array(*[lit(percentile / 100) for percentile in percentiles])
    monthly_sketches = (
        get_non_null_returns(bars.filter(col("trade_date").isNotNull()))
        .groupBy(trunc("trade_date", "month").alias("month"), _merge_group_key())
        .agg(
            count("*").alias("return_count"),
            kll_sketch_agg_double("daily_return", _KLL_SIZE).alias("sketch"),
        )
    )
    periods = array(date_format("month", "yyyy-MM"), lit(WHOLE_HISTORY))
    estimates = arrays_zip(
        lit(list(percentiles)).alias("percentile"),
        kll_sketch_get_quantile_double("sketch", ranks).alias("estimate"),
    )
    return (
        monthly_sketches.withColumn("span", explode(periods))
        .groupBy("span")
        .agg(
            F.sum("return_count").alias("return_count"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select("span", "return_count", inline(estimates))
        .select("span", "percentile", "return_count", "estimate")
    )


def estimate_distinct_tickers(bars: DataFrame) -> DataFrame:
    """Estimate the distinct count of traded tickers per day, per month and overall, within 1-2%."""
    # Hash tickers first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ticker"), _HLL_REGISTER_BITS)
    daily_sketches = (
        bars.filter(has_bar_key() & (col("volume") > 0))
        .groupBy("trade_date")
        .agg(count("*").alias("bars"), sketch.alias("sketch"))
    )
    periods = [date_format("trade_date", fmt) for fmt in ("yyyy-MM-dd", "yyyy-MM")]
    return (
        daily_sketches.withColumn("span", explode(array(*periods, lit(WHOLE_HISTORY))))
        .groupBy("span")
        .agg(
            F.sum("bars").alias("bars"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tickers"),
        )
    )


def find_frequent_tickers(df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all tickers with at least ``min_share`` of the rows, and none with under half of that.

    The count error is at most ``min_share / 4`` of the total row count.
    """
    max_error = min_share / 4
    max_items_tracked = lit(math.ceil(_FREQUENT_ITEMS_ERROR / max_error))
    sketch = call_function("approx_top_k_accumulate", col("ticker"), max_items_tracked)
    merged = call_function("approx_top_k_combine", col("sketch"), max_items_tracked)
    counts = call_function("approx_top_k_estimate", col("sketch"), max_items_tracked)
    # Group the final merge by a constant key because Spark's merge fails in a task with no sketches.
    return (
        df.filter(col("ticker").isNotNull())
        .groupBy(_merge_group_key())
        .agg(count("*").alias("total_rows"), sketch.alias("sketch"))
        .groupBy(lit(WHOLE_HISTORY))
        .agg(F.sum("total_rows").alias("total_rows"), merged.alias("sketch"))
        .select("total_rows", inline(counts))
        .filter(col("count") >= (min_share - max_error) * col("total_rows"))
        .select(
            col("item").alias("ticker"),
            col("count").alias("estimated_rows"),
            "total_rows",
        )
    )
