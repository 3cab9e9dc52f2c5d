"""Approximate trading activity metrics."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import sketches
from barwright.sources.tables import read_bars, read_feed


def approx_active_tickers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct tickers traded per day, per month and overall."""
    return sketches.estimate_distinct_tickers(read_bars(spark, source))


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 0.1% of feed messages, with estimated counts."""
    return sketches.find_frequent_tickers(read_feed(spark, data_dir))
