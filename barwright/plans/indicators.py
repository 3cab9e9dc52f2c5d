"""Technical indicators for every ticker in the price history."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.operators import indicators
from barwright.sources.tables import read_series


def period_bars(spark: SparkSession, source: str) -> DataFrame:
    """Resample daily bars into weekly and monthly bars with their returns."""
    return indicators.resample_bars(read_series(spark, source))


PERIOD_BARS_SQL = f"""
WITH {sql.SERIES_CTE},
periods AS (
    SELECT ticker, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
           count(*) AS bars, arg_min(open_price, trade_date) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           arg_max(close_price, trade_date) AS close_price, sum(volume)::BIGINT AS volume
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM series)
    GROUP BY ticker, period_kind, period_start
)
SELECT *, (close_price - open_price) / nullif(open_price, 0) * 100 AS period_return FROM periods
"""


def rolling_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ticker's annualised volatility over rolling windows of 20 and 60 returns."""
    return indicators.compute_rolling_volatility(read_series(spark, source))


ROLLING_VOLATILITY_SQL = f"""
WITH {sql.SERIES_CTE}
SELECT ticker, trade_date,
       sqrt(252) * stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING) AS volatility_20,
       CASE WHEN row_number() OVER w >= 60
           THEN sqrt(252) * stddev_samp(daily_return) OVER (w ROWS 59 PRECEDING)
       END AS volatility_60
FROM series WHERE daily_return IS NOT NULL
WINDOW w AS ({sql.TICKER_DATE_WINDOW}) QUALIFY row_number() OVER w >= 20
"""


def moving_average_crossovers(spark: SparkSession, source: str) -> DataFrame:
    """Find the dates when a ticker's 10-day and 50-day moving averages of the close cross."""
    return indicators.find_crossovers(read_series(spark, source))


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH {sql.SERIES_CTE},
averages AS (
    SELECT ticker, trade_date, avg(close_price) OVER (w ROWS 9 PRECEDING) AS fast_sma,
           avg(close_price) OVER (w ROWS 49 PRECEDING) AS slow_sma
    FROM series WHERE close_price IS NOT NULL
    WINDOW w AS ({sql.TICKER_DATE_WINDOW}) QUALIFY row_number() OVER w >= 50
)
SELECT ticker, trade_date, if(fast_sma > slow_sma, 'above', 'below') AS side, fast_sma, slow_sma
FROM averages WHERE abs(fast_sma - slow_sma) > 1e-7
QUALIFY side <> lag(side) OVER ({sql.TICKER_DATE_WINDOW})
"""


def exponential_averages(spark: SparkSession, source: str) -> DataFrame:
    """Compute exponential moving averages of each ticker's close with 10- and 50-bar spans."""
    return indicators.compute_exponential_moving_averages(read_series(spark, source))


def direction_streaks(spark: SparkSession, source: str) -> DataFrame:
    """Find each ticker's streaks of three or more consecutive up, down or unchanged bars."""
    return indicators.find_streaks(read_series(spark, source))


DIRECTION_STREAKS_SQL = f"""
WITH {sql.LABELLED_CTE},
runs AS (
    SELECT *, row_number() OVER ({sql.TICKER_DATE_WINDOW})
              - row_number() OVER (PARTITION BY ticker, label ORDER BY trade_date) AS run_no
    FROM labelled
)
SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date, label, count(*) AS bars,
       arg_min(prev_close, trade_date) AS from_close, arg_max(close_price, trade_date) AS to_close
FROM runs WHERE label IS NOT NULL GROUP BY ticker, label, run_no HAVING count(*) >= 3
"""


def max_drawdown(spark: SparkSession, source: str) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    return indicators.compute_max_drawdown(read_series(spark, source))


MAX_DRAWDOWN_SQL = f"""
WITH {sql.SERIES_CTE},
falls AS (
    SELECT ticker, trade_date, close_price, max(close_price) OVER ({sql.TICKER_DATE_WINDOW}) AS peak,
           (1 - close_price / peak) * 100 AS drawdown
    FROM series WHERE close_price > 0
),
troughs AS (
    SELECT ticker, trade_date AS trough, peak AS level FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(drawdown, 9) DESC, trade_date) = 1
)
SELECT ticker, max(drawdown) AS drawdown_percent,
       min(trade_date) FILTER (close_price = level) AS peak_date, min(trough) AS trough_date,
       min(trade_date) FILTER (trade_date > trough AND close_price >= level) AS recovery_date
FROM falls LEFT JOIN troughs USING (ticker) GROUP BY ticker
"""


def unusual_bars(spark: SparkSession, source: str) -> DataFrame:
    """Find close price outliers and volume spikes, which may indicate bad ticks, splits or news."""
    return indicators.find_outlier_bars(read_series(spark, source))


UNUSUAL_BARS_SQL = f"""
WITH {sql.SERIES_CTE},
measured AS (
    SELECT ticker, trade_date, 'close' AS measure, close_price AS value,
           {sql.preceding_mean("close_price", 10)} AS baseline
    FROM series
    UNION ALL
    SELECT ticker, trade_date, 'volume', volume::DOUBLE, {sql.preceding_mean("volume", 10)}
    FROM series
)
SELECT *, value / baseline AS ratio FROM measured
WHERE baseline > 0
  AND if(measure = 'close', round(ratio, 9) NOT BETWEEN 0.8 AND 1.25, round(ratio, 9) > 4)
"""
