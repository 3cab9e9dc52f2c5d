"""Market risk analyses: tail risk, common factors, stock similarity and volatility."""

from pyspark.sql import DataFrame, SparkSession

from barwright.models import clusters, factors, garch
from barwright.operators.similarity import find_similar_pairs
from barwright.operators.sketches import estimate_return_quantiles
from barwright.operators.vectors import build_normalized_return_vectors
from barwright.sources.tables import read_bars, read_series


def approx_return_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail return quantiles, per month and overall, for value-at-risk."""
    return estimate_return_quantiles(read_bars(spark, source))


def approx_correlated_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of stocks across the whole market with highly correlated daily returns."""
    return find_similar_pairs(
        build_normalized_return_vectors(read_series(spark, source))
    )


def market_factors(spark: SparkSession, source: str) -> DataFrame:
    """Extract the three common factors that explain the most variance in daily stock returns."""
    return factors.market_factors(
        build_normalized_return_vectors(read_series(spark, source))
    )


def ticker_risk_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group tickers into five clusters by volatility, traded value and price."""
    return clusters.cluster_tickers(clusters.risk_features(read_series(spark, source)))


def volatility_forecast_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit a GARCH(1,1) model for each ticker and forecast the next day's volatility."""
    return garch.fit_garch(read_series(spark, source))
