"""A per-ticker GARCH(1,1) volatility model with variance targeting.

With ``V`` the mean squared return, the conditional variance is ``V + alpha * s``, where ``s`` sums
the past shocks ``r**2 - V`` with weights that decay by a factor of ``beta`` per bar. The recurrence
does not depend on ``alpha``, so it runs once per ``beta`` and the whole grid is evaluated at once.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barwright.operators.returns import with_daily_return
from barwright.operators.vectors import pack_returns
from barwright.workspace import shuffle_partitions

MAX_PERSISTENCE = 0.999

# Initial search grid: beta, and alpha as a fraction of the remaining ``MAX_PERSISTENCE - beta``.
_BETAS = np.array(
    [0, 0.15, 0.3, 0.45, 0.6, 0.7, 0.8, 0.86, 0.9, 0.93, 0.95, 0.97, 0.985, 0.995]
)
_SHARES = np.array(
    [0, 0.01, 0.04, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.97, 0.995, 1 - 1e-9]
)
_REFINEMENT_ROUNDS = 3
_REFINEMENT_POINTS = 7

_FIELDS = ("return_count", "alpha", "beta", "loss", "next_volatility")
_SCHEMA = (
    "ticker string, return_count bigint, alpha double, beta double, loss double,"
    " next_volatility double"
)


def fit_garch(series: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit the model and forecast next-day volatility for tickers with at least ``min_returns`` nonzero returns.

    ``loss`` is the mean of ``ln(h) + r**2 / h`` over the returns ``r`` and their variances ``h``.
    """
    nonzero_returns = with_daily_return(series).where(col("daily_return") != 0)
    # Fix the partition count: fitting costs far more per byte than AQE assumes when coalescing.
    n_partitions = shuffle_partitions(series.sparkSession)
    return pack_returns(
        nonzero_returns.repartition(n_partitions, "ticker"), min_returns
    ).mapInPandas(_fit, _SCHEMA)


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fits = [
            (ticker, *_fit_ticker(returns[np.argsort(days)] ** 2))
            for ticker, days, returns in batch.itertuples(index=False)
        ]
        yield pd.DataFrame(fits, columns=["ticker", *_FIELDS])


def _fit_ticker(sq_returns: np.ndarray) -> tuple[int, float, float, float, float]:
    """Fit one ticker by grid search, repeatedly refining the grid around the best point."""
    betas, shares = _BETAS, _SHARES
    for _ in range(_REFINEMENT_ROUNDS + 1):
        alphas = (MAX_PERSISTENCE - betas)[:, None] * shares
        variances = (
            sq_returns.mean()
            + alphas[:, :, None] * _discounted_shocks(sq_returns, betas)[:, None, :]
        )
        fitted_variances = variances[:, :, :-1]
        losses = (np.log(fitted_variances) + sq_returns / fitted_variances).mean(axis=2)
        row, column = np.unravel_index(losses.argmin(), losses.shape)
        best = (
            alphas[row, column],
            betas[row],
            losses[row, column],
            variances[row, column, -1],
        )
        betas = _refine_grid(betas, row)
        shares = _refine_grid(shares, column)
    alpha, beta, loss, next_variance = best
    return len(sq_returns), alpha, beta, loss, np.sqrt(next_variance)


def _refine_grid(grid: np.ndarray, best_index: int) -> np.ndarray:
    positions = best_index + np.linspace(-1.5, 1.5, _REFINEMENT_POINTS)
    return np.unique(np.interp(positions, np.arange(len(grid)), grid))


def _discounted_shocks(sq_returns: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Sum discounted shocks per ``beta`` before each return and after the last, by recursive doubling."""
    sums = np.tile(np.append(0, sq_returns - sq_returns.mean()), (len(betas), 1))
    lag = 1
    while lag < len(sq_returns):
        sums[:, lag:] += betas[:, None] ** lag * sums[:, :-lag]
        lag *= 2
    return sums
