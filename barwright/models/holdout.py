"""Fit and evaluate a regression with per-ticker offsets in a single pass over the examples.

Each example is centered on its ticker's training means, which eliminates the offsets. One small
Gram matrix of the centered values per split then yields both the weights and the error metrics,
so no row-level predictions are needed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, sqrt, var_pop, when

from barwright.functions.statistics import NOISE_TOLERANCE, is_constant


class SetMetrics(NamedTuple):
    """Metrics for one split. ``naive_rmse`` is the error of predicting the previous close."""

    examples: int = 0
    scored: int = 0
    rmse: float | None = None
    r2: float | None = None
    naive_rmse: float | None = None


@dataclass(frozen=True)
class HoldoutFit:
    """The shared weights (``None`` where not identifiable) and the train and test metrics."""

    weights: list[float | None]
    train: SetMetrics
    test: SetMetrics


def fit_and_test(
    examples: DataFrame, regressors: Sequence[str], is_train: Column
) -> HoldoutFit:
    """Regress the close on ``regressors`` and evaluate, using examples from ``build_lag_table``."""
    columns = [*regressors, "close_price"]
    ticker_window = Window.partitionBy("ticker")
    centered = {
        f"centered_{name}": col(name)
        - avg(when(col("is_train"), col(name))).over(ticker_window)
        for name in columns
    }
    products = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(centered, 2)
    ]
    close = when(col("centered_close_price").isNotNull(), col("close_price"))
    split_stats = (
        examples.withColumn("is_train", is_train)
        .withColumns(centered)
        .groupBy("is_train")
        .agg(
            count("*").alias("examples"),
            count(close).alias("scored"),
            expr(f"array({', '.join(products)})").alias("products"),
            F.sum(col(regressors[0]) ** 2).alias("magnitude"),
            when(~is_constant(close), var_pop(close)).alias("close_variance"),
            sqrt(avg((close - col("b_1")) ** 2)).alias("naive_rmse"),
        )
    )
    stats_by_split = {row["is_train"]: row for row in split_stats.collect()}
    train_stats = stats_by_split.get(True)
    test_stats = stats_by_split.get(False)
    weights = (
        _solve_normal_equations(train_stats, len(columns))
        if train_stats
        else [None] * len(regressors)
    )
    return HoldoutFit(
        weights,
        _compute_metrics(train_stats, weights),
        _compute_metrics(test_stats, weights),
    )


def _gram_matrix(stats: Row, size: int) -> np.ndarray:
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = stats["products"]
    return upper + np.triu(upper, 1).T


def _solve_normal_equations(stats: Row, size: int) -> list[float | None]:
    """Solve the normal equations, returning ``None`` for weights that are not identifiable."""
    gram = _gram_matrix(stats, size)
    if not np.isfinite(gram).all():
        return [None] * (size - 1)
    eigvals, eigvecs = np.linalg.eigh(gram[:-1, :-1])
    nonzero = eigvals > max(
        NOISE_TOLERANCE * eigvals.max(), NOISE_TOLERANCE**2 * stats["magnitude"]
    )
    weights = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ gram[:-1, -1] / eigvals[nonzero]
    )
    is_undetermined = (eigvecs[:, ~nonzero] ** 2).sum(axis=1) > NOISE_TOLERANCE
    return [
        None if undetermined else float(weight)
        for weight, undetermined in zip(weights, is_undetermined)
    ]


def _compute_metrics(stats: Row | None, weights: list[float | None]) -> SetMetrics:
    if stats is None:
        return SetMetrics()
    metrics = SetMetrics(
        stats["examples"], stats["scored"], naive_rmse=stats["naive_rmse"]
    )
    if not metrics.scored or None in weights:
        return metrics
    residual_coefs = np.array([*weights, -1.0])
    sse = float(
        residual_coefs @ _gram_matrix(stats, len(residual_coefs)) @ residual_coefs
    )
    mse = max(sse, 0.0) / metrics.scored
    variance = stats["close_variance"]
    return metrics._replace(
        rmse=math.sqrt(mse), r2=1 - mse / variance if variance else None
    )
