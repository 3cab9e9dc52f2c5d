"""Backtesting and hyperparameter tuning for the price model."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.models import backtest
from barwright.operators.series import build_lag_table
from barwright.sources.tables import read_series

_FORECASTS_CTE = f"""{sql.PRICE_EXAMPLES_CTE},
past AS (
    SELECT m.month_start, ticker, sma_10, close_price
    FROM (SELECT DISTINCT month_start FROM examples) m
    JOIN examples e ON e.trade_date < m.month_start
), {sql.price_model_cte("past", by="month_start")},
forecasts AS (
    SELECT *, slope * sma_10 + ticker_offset AS forecast
    FROM examples JOIN model USING (month_start, ticker)
)"""


def walk_forward_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Compute the price model's error for each month, refitting on earlier data only."""
    return backtest.walk_forward(build_lag_table(read_series(spark, source)))


WALK_FORWARD_BACKTEST_SQL = f"""
WITH {_FORECASTS_CTE},
fits AS (
    SELECT month_start, count(*) AS train_examples, min(slope) AS slope
    FROM past JOIN model USING (month_start, ticker) GROUP BY month_start
)
SELECT month_start, train_examples, count(forecast) AS scored, fits.slope,
       sqrt(avg((close_price - forecast) ** 2)) AS rmse,
       sqrt(avg((close_price - prev_close) ** 2)) AS naive_rmse
FROM fits LEFT JOIN forecasts USING (month_start) WHERE fits.slope IS NOT NULL
GROUP BY month_start, train_examples, fits.slope
"""


def forecast_trading_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Simulate the daily returns of trading on the walk-forward forecasts."""
    return backtest.trading_backtest(build_lag_table(read_series(spark, source)))


FORECAST_TRADING_BACKTEST_SQL = f"""
WITH {_FORECASTS_CTE},
positions AS (
    SELECT *, CASE WHEN forecast > 1.01 * open_price THEN 1
                   WHEN forecast < 0.99 * open_price THEN -1 END AS side
    FROM forecasts WHERE open_price > 0 AND side IS NOT NULL
)
SELECT trade_date, count(*) FILTER (side = 1) AS longs, count(*) FILTER (side = -1) AS shorts,
       avg(side * daily_return) AS mean_gain,
       sum(avg(side * daily_return)) OVER (ORDER BY trade_date) AS total_gain
FROM positions GROUP BY trade_date
"""


def moving_average_tuning(spark: SparkSession, source: str) -> DataFrame:
    """Compute the price model's 4-fold cross-validation error for five moving-average lengths."""
    return backtest.tune_sma_length(read_series(spark, source))


_SMA_LENGTHS = [2, 5, 10, 20, 50]

MOVING_AVERAGE_TUNING_SQL = f"""
WITH {sql.SERIES_CTE},
wide AS (
    SELECT ticker, close_price, ('0x' || left({sql.BAR_KEY_HASH_EXPR}, 1))::INT // 4 AS fold,
           [{", ".join(sql.preceding_mean("close_price", n) for n in _SMA_LENGTHS)}] AS means
    FROM series QUALIFY close_price IS NOT NULL AND means[-1] IS NOT NULL
),
examples AS (SELECT *, unnest({_SMA_LENGTHS}) AS sma_length, unnest(means) AS sma FROM wide),
other_folds AS (
    SELECT ticker, sma_length, sma AS sma_10, close_price,
           unnest([f FOR f IN range(4) IF f <> examples.fold]) AS fold
    FROM examples
), {sql.price_model_cte("other_folds", by="sma_length, fold")},
results AS (
    SELECT sma_length, count(*) AS scored,
           CASE WHEN count(slope) = count(*)
               THEN sqrt(avg((close_price - slope * sma - ticker_offset) ** 2)) END AS cv_rmse
    FROM examples JOIN model USING (sma_length, fold, ticker) GROUP BY sma_length
)
SELECT sma_length, coalesce(scored, 0) AS scored, cv_rmse,
       cv_rmse IS NOT NULL AND row_number() OVER (ORDER BY cv_rmse NULLS LAST, sma_length) = 1
           AS is_best
FROM (SELECT unnest({_SMA_LENGTHS}) AS sma_length) LEFT JOIN results USING (sma_length)
"""
