"""Fit the price model by least absolute deviations, which is robust to bad ticks and stock splits.

For a given slope, a ticker's optimal offset is the median of its residuals. The total error is then
a convex function of the slope alone. Each pass over the examples evaluates it at about a dozen
slopes, until the lower bound from its tangents shows that the best one is within tolerance.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    zip_with,
)

from barwright.functions.statistics import NOISE_TOLERANCE
from barwright.models.passes import sum_over_batches
from barwright.workspace import materialize

# A close is near its moving average, so the initial search grid is dense around a slope of 1.
_FIRST_STEPS = np.array([0.001, 0.003, 0.01, 0.03, 0.1, 1.0])
_SLOPES_PER_PASS = 12


class _SlopeEvaluation(NamedTuple):
    """The total absolute error at one slope, and its subgradient (``rate``) at that slope."""

    slope: float
    error: float
    rate: float


def fit_robust_price_model(examples: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Return the shared slope with each ticker's offset and mean absolute error.

    The total error is within a relative ``tolerance`` of the minimum.
    """
    ticker_arrays = materialize(
        examples.groupBy("ticker")
        .agg(collect_list(struct("sma_10", "close_price")).alias("points"))
        .select(
            "ticker",
            col("points.sma_10").alias("x"),
            col("points.close_price").alias("y"),
        )
    )
    slope = _find_best_slope(ticker_arrays.drop("ticker"), tolerance)
    residuals = col("rest")
    size = F.size("rest")
    offset = col("ticker_offset")
    median = (residuals[floor((size - 1) / 2)] + residuals[floor(size / 2)]) / 2
    error = aggregate(residuals, lit(0.0), lambda acc, x: acc + F.abs(x - offset))
    return (
        ticker_arrays.withColumn(
            "rest", sort_array(zip_with("x", "y", lambda x, y: y - slope * x))
        )
        .withColumn("ticker_offset", median)
        .select(
            "ticker",
            size.cast("bigint").alias("examples"),
            lit(slope).alias("slope"),
            "ticker_offset",
            (error / size).alias("mean_abs_error"),
        )
    )


def _find_best_slope(ticker_arrays: DataFrame, tolerance: float) -> float:
    evaluations: list[_SlopeEvaluation] = []
    slopes = np.concatenate([1 - _FIRST_STEPS, [1], 1 + _FIRST_STEPS])
    while len(slopes):
        new_evaluations = _evaluate_slopes(ticker_arrays, slopes)
        if not new_evaluations:
            break
        evaluations = sorted(evaluations + new_evaluations)
        optimal_slopes = [
            evaluation.slope for evaluation in evaluations if evaluation.rate == 0
        ]
        if optimal_slopes:
            return min(optimal_slopes, key=lambda slope: abs(slope - 1))
        slopes = _next_slopes(evaluations, tolerance)
    return (
        min(evaluations, key=lambda evaluation: evaluation.error).slope
        if evaluations
        else 1.0
    )


def _next_slopes(evaluations: list[_SlopeEvaluation], tolerance: float) -> np.ndarray:
    """Return the next slopes to try: bracket the minimum, then refine; empty once converged."""
    decreasing = [evaluation for evaluation in evaluations if evaluation.rate < 0]
    increasing = [evaluation for evaluation in evaluations if evaluation.rate > 0]
    expansion_steps = (evaluations[-1].slope - evaluations[0].slope) * 4.0 ** np.arange(
        _SLOPES_PER_PASS
    )
    if not increasing:
        return evaluations[-1].slope + expansion_steps
    if not decreasing:
        return evaluations[0].slope - expansion_steps

    left, right = decreasing[-1], increasing[0]
    width = right.slope - left.slope
    intersection_offset = (left.error - right.error + right.rate * width) / (
        right.rate - left.rate
    )
    lower_bound = left.error + left.rate * intersection_offset
    converged = min(left.error, right.error) <= (1 + tolerance) * lower_bound
    if converged or width <= NOISE_TOLERANCE * max(1, abs(left.slope)):
        return np.array([])
    interior_slopes = np.linspace(left.slope, right.slope, _SLOPES_PER_PASS + 1)[1:-1]
    return np.append(interior_slopes, left.slope + intersection_offset)


def _evaluate_slopes(
    ticker_arrays: DataFrame, slopes: np.ndarray
) -> list[_SlopeEvaluation]:
    totals = sum_over_batches(ticker_arrays, partial(_evaluate_batch, slopes))
    rows = [] if totals is None else np.column_stack([slopes, totals]).tolist()
    return [_SlopeEvaluation(*row) for row in rows if np.isfinite(row).all()]


def _evaluate_batch(slopes: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Return one row per slope with the batch's total absolute error and its subgradient."""
    error, subgradient = np.zeros((2, len(slopes)))
    for x, y in zip(*(batch[column].to_numpy(zero_copy_only=False) for column in "xy")):
        # The absolute error about the median is the sum of the upper half minus that of the lower half.
        signs = np.sign(np.arange(len(x)) - (len(x) - 1) / 2)
        residuals = y - slopes[:, None] * x
        order = np.argpartition(residuals, len(x) // 2, axis=1)
        error += np.take_along_axis(residuals, order, axis=1) @ signs
        if np.ptp(x) > NOISE_TOLERANCE * np.abs(x).max():
            subgradient -= x[order] @ signs
    return np.column_stack([error, subgradient])
