"""K-means clustering of tickers by volatility, traded value and price."""

import sys
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    least,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    when,
)

from barwright.functions.prices import round_for_comparison, traded_value
from barwright.functions.statistics import is_constant
from barwright.models.encoding import assemble_features
from barwright.operators.returns import get_non_null_returns
from barwright.workspace import materialize, run_concurrently

RISK_FEATURES = ("log_volatility", "log_traded", "log_price")


def _log_scale(value: Column) -> Column:
    """Return ``ln(1 + x)``, clamping overflowed values to the largest finite float."""
    return log1p(least(value, lit(sys.float_info.max)))


def risk_features(series: DataFrame, min_bars: int = 20) -> DataFrame:
    """Compute ``log1p`` volatility, traded value and price for tickers with at least ``min_bars`` traded bars."""
    return (
        get_non_null_returns(series)
        .filter((F.col("close_price") > 0) & (F.col("volume") > 0))
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            _log_scale(stddev_samp("daily_return")).alias("log_volatility"),
            _log_scale(avg(traded_value())).alias("log_traded"),
            _log_scale(avg("close_price")).alias("log_price"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )


def cluster_tickers(features: DataFrame, k: int = 5, n_init: int = 8) -> DataFrame:
    """Add a zero-based ``cluster_no``, scaling each feature by its standard deviation.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is kept.
    """
    features = materialize(features)
    columns = map(F.col, RISK_FEATURES)
    stddev_exprs = [
        when(~is_constant(round_for_comparison(col)), stddev_pop(col))
        for col in columns
    ]
    stddevs = features.agg(*stddev_exprs).first()
    scaled = {
        f"scaled_{name}": F.col(name) / stddev
        for name, stddev in zip(RISK_FEATURES, stddevs)
        if stddev
    }
    if not scaled:
        return features.withColumn("cluster_no", lit(0))

    points = assemble_features(features.withColumns(scaled), list(scaled))

    def fit(seed: int) -> KMeansModel:
        # Each initialization step finds at least one new point, so ``k`` steps avoid empty clusters.
        return KMeans(k=k, initSteps=k, seed=seed, predictionCol="cluster_no").fit(
            points
        )

    models = run_concurrently(
        features.sparkSession, [partial(fit, seed) for seed in range(n_init)]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select(*features.columns, "cluster_no")
