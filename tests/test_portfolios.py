"""Tests for value-at-risk, momentum and minimum-variance portfolios on synthetic prices."""

import random
from datetime import date

import numpy as np
import pytest

from barwright import sql_fragments as sql
from barwright.models import minimum_variance
from barwright.operators.portfolios import value_at_risk
from barwright.plans import portfolios
from barwright.workspace import small_table
from tests.support import (
    assert_rows_equal,
    day,
    get_physical_plan,
    rows_of,
    run_sql,
    write_data_folder,
)

LOSSES_SCHEMA = "list_id bigint, trade_date date, loss double"
RETURNS_SCHEMA = "ticker string, trade_date date, daily_return double"
WATCHLISTS_SCHEMA = "list_id bigint, ticker string"


def test_tied_losses_count_separately_and_do_not_breach_var(spark):
    losses = [
        (1, day(3 * i), loss) for i, loss in enumerate([4.0, 4.0, -1.0, 4.0, -2.0, 0.0])
    ]
    assert_rows_equal(
        value_at_risk(
            small_table(spark, [*losses, (2, day(0), 9.0)], LOSSES_SCHEMA),
            days=3,
            worst=2,
        ),
        [
            (1, day(9), 4.0, 4.0, 4.0, False, 0.0),
            (1, day(12), -2.0, 4.0, 4.0, False, 0.0),
            (1, day(15), 0.0, -1.0, 1.5, True, 1 / 3),
        ],
    )


def test_value_at_risk_matches_brute_force(spark):
    rng = random.Random(1)
    losses = [round(rng.gauss(-3, 1 + i / 400), 1) for i in range(900)]
    expected, breaches = [], 0
    for i in range(250, len(losses)):
        tail = sorted(losses[i - 250 : i])[-3:]
        breached = losses[i] > tail[0]
        breaches += breached
        metrics = losses[i], tail[0], sum(tail) / 3, breached, breaches / (i - 249)
        expected.append((1, day(i), *metrics))
    rows = [(1, day(i), loss) for i, loss in enumerate(losses)]
    result = value_at_risk(small_table(spark, rows, LOSSES_SCHEMA))
    assert get_physical_plan(result).count("Exchange") == 1
    assert_rows_equal(result, expected)


def test_watchlist_loss_is_negative_mean_return_of_distinct_tickers(spark, tmp_path):
    closes = [("A", i, 99.0 if i < 250 else 90.0) for i in range(251)] + [
        ("B", 250, 102.0)
    ]
    bars = [
        (bar_id, str(day(i)), 100.0, None, None, close, 1, ticker)
        for bar_id, (ticker, i, close) in enumerate(closes)
    ]
    watchlists = [(1, "A"), (1, "A"), (1, "B"), (1, None), (2, "B")]
    data_dir = write_data_folder(tmp_path, daily_bars=bars, watchlists=watchlists)
    expected = [(1, day(250), 4.0, 1.0, 1.0, True, 1.0)]
    assert_rows_equal(portfolios.watchlist_value_at_risk(spark, data_dir), expected)


def test_momentum_matches_hand_computed_values(spark, tmp_path):
    months = (1, 2, 7, 8, 9)
    prices = {
        "A": (10.0, 10.0, 20.0, 10.0, 11.0),
        "B": (0.1, 0.1, 0.2, 0.3, None),
        "C": (10.0, 10.0, 5.0, 0.0, 7.0),
        "D": (None, 10.0, 10.0, 20.0, 10.0),
    }
    closes = [
        (ticker, date(2022, month, 20), close)
        for ticker, monthly_closes in prices.items()
        for month, close in zip(months, monthly_closes)
    ]
    closes += [("A", date(2022, 7, 1), 77.0), ("A", date(2022, 7, 29), -1.0)]
    bars = [
        (i, str(d), 1.0, 1.0, 1.0, close, 1, t)
        for i, (t, d, close) in enumerate(closes)
    ]
    august = date(2022, 8, 1)
    september = date(2022, 9, 1)
    assert_rows_equal(
        portfolios.momentum_portfolios(
            spark, write_data_folder(tmp_path, daily_bars=bars)
        ),
        [
            (august, 1, 1, 1, 0, -50.0, None),
            (august, 2, 1, 1, 1, 100.0, -50.0),
            (august, 4, 1, 1, 1, 100.0, 50.0),
            (september, 1, 1, 1, 1, 0.0, 10.0),
            (september, 2, 1, 1, 1, 100.0, -50.0),
            (september, 4, 1, 0, 0, 200.0, None),
        ],
    )


def assert_min_variance(deviations: np.ndarray, weights: np.ndarray) -> None:
    """Assert that ``weights`` minimize variance, using the tangent lower bound from convexity."""
    portfolio = weights @ deviations
    variance = portfolio @ portfolio
    lower_bound = max(0, 2 * (deviations @ portfolio).min() - variance)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert variance <= 1.001 * lower_bound + 1e-6


def assert_optimal_portfolios(
    result, returns: list[tuple], watchlists: list[tuple]
) -> None:
    returns_by_ticker = {}
    for ticker, trade_date, value in returns:
        returns_by_ticker.setdefault(ticker, {})[trade_date] = value
    returns_by_ticker = {
        ticker: values
        for ticker, values in returns_by_ticker.items()
        if len(values) >= 60
    }
    dates = sorted({row[1] for row in returns})

    def compute_deviations(ticker: str) -> np.ndarray:
        mean = np.mean(list(returns_by_ticker[ticker].values()))
        centred = (
            np.array(
                [
                    returns_by_ticker[ticker].get(trade_date, mean)
                    for trade_date in dates
                ]
            )
            - mean
        )
        return centred / np.sqrt(len(returns_by_ticker[ticker]) - 1)

    actual = result.toPandas()
    members = {
        (list_id, ticker, len(returns_by_ticker[ticker]))
        for list_id, ticker in watchlists
        if ticker in returns_by_ticker
    }
    assert sorted(actual.iloc[:, :3].itertuples(index=False, name=None)) == sorted(
        members
    )
    for _, rows in actual.groupby("list_id"):
        deviations = np.array(list(map(compute_deviations, rows["ticker"])))
        weights = rows["weight"]
        assert_min_variance(deviations, weights.to_numpy())
        assert np.allclose(
            rows["daily_volatility"], np.linalg.norm(weights @ deviations)
        )
        assert np.allclose(
            rows["equal_weight_volatility"], np.linalg.norm(deviations.mean(axis=0))
        )


@pytest.mark.parametrize(
    ("deviations", "weights"),
    [
        ([[3, 4]], [1]),
        ([[1, 0], [0, 2]], [0.8, 0.2]),
        ([[1, 0], [2, 0.1]], [1, 0]),
        ([[1, 1], [-3, -3]], [0.75, 0.25]),
        ([[1, 2], [0, 0], [0, 0]], [0, 0.5, 0.5]),
        ([[1, 0], [0, 1], [1e200, 1e200]], [0.5, 0.5, 0]),
    ],
    ids=["alone", "unrelated", "no short sale", "perfect hedge", "flat", "absurd"],
)
def test_weights_match_hand_computed_values(deviations, weights):
    actual = minimum_variance.minimum_variance_weights(
        np.array(deviations, dtype=float)
    )
    assert actual == pytest.approx(weights)


@pytest.mark.parametrize(("tickers", "days"), [(5, 100), (40, 60), (200, 20)])
def test_weights_are_optimal_with_duplicate_tickers_and_mixed_scales(tickers, days):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        deviations = rng.normal(size=(tickers, days)) + rng.normal(size=days) * (
            seed % 3
        )
        deviations *= 10 ** rng.uniform(-2, 2, size=(tickers, 1))
        deviations = np.vstack([deviations, deviations[:3]])
        assert_min_variance(
            deviations, minimum_variance.minimum_variance_weights(deviations)
        )


def test_minimum_variance_handles_dirty_data(spark, awkward):
    returns_sql = "SELECT ticker, trade_date, daily_return FROM series WHERE daily_return IS NOT NULL"
    returns = rows_of(run_sql(awkward, f"WITH {sql.SERIES_CTE} {returns_sql}"))
    watchlists = rows_of(run_sql(awkward, "FROM watchlists"))
    assert_optimal_portfolios(
        portfolios.minimum_variance_portfolios(spark, awkward), returns, watchlists
    )


def test_minimum_variance_handles_empty_input(spark, empty):
    assert portfolios.minimum_variance_portfolios(spark, empty).isEmpty()


@pytest.fixture(scope="module")
def long_list() -> tuple[list[tuple], list[tuple]]:
    """Build returns and watchlists whose best hedges are not among the least volatile tickers."""
    rng = np.random.default_rng(5)
    betas = np.r_[rng.uniform(0.5, 1, 27), [-4, -5, -6]]
    return_matrix = np.outer(betas, rng.normal(size=70)) + rng.normal(size=(30, 70)) / 3
    returns = [
        (f"T{i}", day(d), value)
        for (i, d), value in np.ndenumerate(return_matrix)
        if d != i
    ]
    return returns, [(1, f"T{i}") for i in range(30)] + [(2, "T0"), (2, "T29")]


def test_minimum_variance_handles_watchlist_larger_than_working_set(
    spark, long_list, as_if_large
):
    tables = map(
        small_table, [spark] * 2, long_list, [RETURNS_SCHEMA, WATCHLISTS_SCHEMA]
    )
    assert_optimal_portfolios(
        minimum_variance.minimum_variance(*tables, block_size=12), *long_list
    )


def test_minimum_variance_raises_when_not_converged(spark, long_list, monkeypatch):
    monkeypatch.setattr(minimum_variance, "_MAX_ROUNDS", 1)
    tables = map(
        small_table, [spark] * 2, long_list, [RETURNS_SCHEMA, WATCHLISTS_SCHEMA]
    )
    with pytest.raises(ArithmeticError, match="still improved"):
        minimum_variance.minimum_variance(*tables, block_size=12)
