"""Reference implementations in pandas and NumPy for results that SQL cannot express."""

import hashlib

import numpy as np
import pandas as pd

from barwright import sql_fragments as sql
from barwright.functions.prices import DIRECTIONS
from barwright.schema import PRICE_COLUMNS
from tests.support import run_sql


def table(data_dir: str, ctes: str, name: str) -> pd.DataFrame:
    """Return the rows of the named CTE, ordered by ticker and date."""
    query = f"WITH {ctes} SELECT * FROM {name} ORDER BY ticker, trade_date"
    return run_sql(data_dir, query).to_pandas()


def series(data_dir: str) -> pd.DataFrame:
    """Load one bar per ticker and date, with its daily return and label."""
    return table(data_dir, sql.LABELLED_CTE, "labelled")


def digest(ticker: str, day) -> str:
    """Return the MD5 hash that orders a bar for the train/test split."""
    return hashlib.md5(f"{ticker}|{day}".encode()).hexdigest()


def compute_return_profiles(data_dir: str) -> pd.DataFrame:
    """Build a date-by-ticker matrix of clipped returns, centered and L2-normalized per ticker."""
    returns = series(data_dir).pivot(
        index="trade_date", columns="ticker", values="daily_return"
    )
    returns = returns.clip(-10, 10)
    returns = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)].dropna(
        how="all"
    )
    centered = (returns - returns.mean()).fillna(0)
    return centered / np.linalg.norm(centered, axis=0)


def compute_log_probabilities(
    examples: pd.DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Return example-by-direction log probabilities, given one row of weights per direction."""
    logits = weights[:, 0] + examples[list(PRICE_COLUMNS)].to_numpy() @ weights[:, 1:].T
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def log_loss(examples: pd.DataFrame, weights: np.ndarray) -> float:
    """Return the mean log loss of ``weights`` on ``examples``."""
    label_indices = examples["label"].map(DIRECTIONS.index)
    return -compute_log_probabilities(examples, weights)[
        np.arange(len(examples)), label_indices
    ].mean()


def fit_direction_weights(examples: pd.DataFrame) -> np.ndarray:
    """Fit weights that minimize log loss, using damped Newton steps with a line search."""
    x = np.column_stack([np.ones(len(examples)), examples[list(PRICE_COLUMNS)]])
    y_one_hot = np.eye(3)[examples["label"].map(DIRECTIONS.index)]
    weights = np.zeros((3, 5))
    for _ in range(60):
        p = np.exp(compute_log_probabilities(examples, weights))
        covariance = np.einsum("na,ab->nab", p, np.eye(3)) - np.einsum(
            "na,nb->nab", p, p
        )
        hessian = np.einsum("nab,ni,nj->aibj", covariance, x, x, optimize=True).reshape(
            15, 15
        )
        step = np.linalg.solve(
            hessian + 1e-6 * np.eye(15), ((p - y_one_hot).T @ x).ravel()
        )
        candidates = [
            weights - step_size * step.reshape(3, 5)
            for step_size in (0, 0.01, 0.1, 0.5)
        ]
        weights = min(candidates, key=lambda candidate: log_loss(examples, candidate))
    return weights
