"""Tests for backtests and per-ticker models against least squares on the full design matrix."""

import numpy as np
import pandas as pd
import pytest

from barwright.plans import backtests, regression
from tests import brute_force
from tests.support import assert_rows_equal, day, write_data_folder


def random_market(tickers: int, days: int) -> pd.DataFrame:
    """Generate prices that oscillate around a per-ticker mean. The first ticker is listed late."""
    rng = np.random.default_rng(3)
    rows = [
        (
            f"T{i}",
            day(offset),
            *(20 + i + np.sin(offset / 9 + i) + rng.normal(size=2)).round(2),
        )
        for i in range(tickers)
        for offset in range(0 if i else days - 25, days)
    ]
    bars = pd.DataFrame(rows, columns=["ticker", "trade_date", "open", "close"])
    return bars.assign(
        month=[trade_date.replace(day=1) for trade_date in bars["trade_date"]],
        digest=list(map(brute_force.digest, bars["ticker"], bars["trade_date"])),
    )


def write(bars: pd.DataFrame, output_dir) -> str:
    rows = [
        (bar.Index, str(bar.trade_date), bar.open, 999.0, 1.0, bar.close, 1, bar.ticker)
        for bar in bars.itertuples()
    ]
    return write_data_folder(output_dir, daily_bars=rows)


def lagged_moving_average(bars: pd.DataFrame, window_size: int) -> pd.Series:
    return bars.groupby("ticker")["close"].transform(
        lambda c: c.rolling(window_size).mean().shift()
    )


def predict(train: pd.DataFrame, test: pd.DataFrame) -> tuple[float, pd.DataFrame]:
    """Return the fitted slope and the test rows with a ``forecast``, dropping unseen tickers."""
    one_hot = pd.get_dummies(train["ticker"], dtype=float)
    slope, *intercepts = np.linalg.lstsq(
        np.column_stack([train["sma"], one_hot]), train["close"]
    )[0]
    forecast = slope * test["sma"] + test["ticker"].map(
        dict(zip(one_hot.columns, intercepts))
    )
    return slope, test.assign(forecast=forecast).dropna()


def rmse(predictions: pd.DataFrame, prediction_col: str = "forecast") -> float:
    return np.sqrt(((predictions["close"] - predictions[prediction_col]) ** 2).mean())


BARS = random_market(tickers=4, days=120)
EXAMPLES = BARS.assign(
    sma=lagged_moving_average(BARS, 10), previous=lagged_moving_average(BARS, 1)
).dropna()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write(BARS, tmp_path_factory.mktemp("random_market"))


def test_walk_forward_forecasts_and_trades_train_on_prior_months(spark, folder):
    expected_monthly, forecasts = [], []
    for month in sorted(set(EXAMPLES["month"]))[1:]:
        train = EXAMPLES[EXAMPLES["month"] < month]
        slope, test = predict(train, EXAMPLES[EXAMPLES["month"] == month])
        expected_monthly.append(
            (month, len(train), len(test), slope, rmse(test), rmse(test, "previous"))
        )
        forecasts.append(test)
    assert_rows_equal(backtests.walk_forward_backtest(spark, folder), expected_monthly)

    expected_daily, cumulative_return = [], 0.0
    for trade_date, bars in pd.concat(forecasts).groupby("trade_date"):
        returns = ((bars["close"] - bars["open"]) / bars["open"] * 100).round(4)
        longs = returns[bars["forecast"] > 1.01 * bars["open"]]
        shorts = -returns[bars["forecast"] < 0.99 * bars["open"]]
        if trade_returns := [*longs, *shorts]:
            cumulative_return += np.mean(trade_returns)
            expected_daily.append(
                (
                    trade_date,
                    len(longs),
                    len(shorts),
                    np.mean(trade_returns),
                    cumulative_return,
                )
            )
    assert_rows_equal(
        backtests.forecast_trading_backtest(spark, folder), expected_daily
    )


def test_moving_average_tuning_scores_out_of_fold_predictions(spark, folder):
    scores = []
    for window_size in (2, 5, 10, 20, 50):
        examples = BARS.assign(
            sma=lagged_moving_average(BARS, window_size),
            longest=lagged_moving_average(BARS, 50),
        ).dropna()
        fold = examples["digest"].map(lambda digest: int(digest[0], 16) // 4)
        predictions = pd.concat(
            predict(examples[fold != k], examples[fold == k])[1] for k in range(4)
        )
        scores.append((window_size, len(predictions), rmse(predictions)))
    best_rmse = min(score[2] for score in scores)
    expected = [(*score, score[2] == best_rmse) for score in scores]
    assert_rows_equal(backtests.moving_average_tuning(spark, folder), expected)


def test_per_ticker_model_requires_twenty_training_examples(spark, folder):
    expected = []
    for ticker, examples in EXAMPLES.groupby("ticker"):
        train = examples[examples["digest"] < "c000"]
        test = examples[examples["digest"] >= "c000"]
        if len(train) >= 20:
            coefficients = np.polyfit(train["sma"], train["close"], 1)
            forecast = np.polyval(coefficients, examples["close"][-10:].mean())
            expected.append(
                (
                    ticker,
                    len(train),
                    *coefficients,
                    rmse(predict(train, test)[1]),
                    forecast,
                )
            )
    assert len(expected) == 3
    assert_rows_equal(regression.per_ticker_price_models(spark, folder), expected)


def test_prediction_intervals_cover_ninety_percent_of_next_closes(spark, tmp_path):
    bars = random_market(tickers=400, days=200)
    is_forecast_date = bars["trade_date"] == day(199)
    intervals = regression.price_forecast_ranges(
        spark, write(bars[~is_forecast_date], tmp_path)
    ).toPandas()
    outcomes = intervals.dropna().merge(bars[is_forecast_date])
    assert len(outcomes) == 399
    assert (
        0.86
        < outcomes["close"].between(outcomes["low"], outcomes["high"]).mean()
        < 0.95
    )
