"""Batch analyses of the recorded live feed."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.operators import feed
from barwright.sources.tables import read_bars, read_updates


def feed_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late and out-of-order updates and corrections for each ticker."""
    return feed.audit_revisions(read_updates(spark, data_dir))


FEED_REVISION_AUDIT_SQL = f"""
WITH {sql.UPDATES_CTE},
messages AS (
    SELECT update_id, ticker, trade_date, sent_at, received_at, count(*) AS copies,
           (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay,
           min(received_at) OVER (
               PARTITION BY ticker, trade_date ORDER BY epoch_us(sent_at)
               RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS first_later_arrival
    FROM updates WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
    GROUP BY update_id, ticker, trade_date, sent_at, received_at
)
SELECT ticker, count(*) AS updates, sum(copies - 1)::BIGINT AS replays,
       count(DISTINCT trade_date) AS bars, count(*) FILTER (delay > 60) AS late,
       count(*) FILTER (first_later_arrival < received_at) AS overtaken,
       count(*) FILTER (sent_at::DATE > trade_date) AS corrections, max(delay) AS max_delay_seconds
FROM messages GROUP BY ticker
"""


def update_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the previous price, direction and moving average for each intraday update."""
    return feed.tick_features(read_updates(spark, data_dir))


_SENT_ORDER_WINDOW = "PARTITION BY ticker ORDER BY sent_at, update_id"

UPDATE_MOVING_AVERAGE_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT update_id, ticker, lag(close_price) OVER ({_SENT_ORDER_WINDOW}) AS prev_close, {sql.LABEL_EXPR} AS label,
       {sql.preceding_mean("close_price", 10, _SENT_ORDER_WINDOW)} AS sma_10
FROM ticks
"""


def update_vs_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each update's percent change from the ticker's latest close on an earlier date."""
    return feed.compare_to_prior_close(
        read_bars(spark, data_dir), read_updates(spark, data_dir)
    )


UPDATE_VS_PRIOR_CLOSE_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.FINAL_BARS_CTE},
messages AS (
    SELECT DISTINCT update_id, ticker, trade_date, close_price FROM updates
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
),
closes AS (
    SELECT ticker, trade_date AS prior_date, close_price AS prior_close
    FROM final_bars WHERE close_price IS NOT NULL
)
SELECT update_id, m.ticker, trade_date, prior_date, prior_close,
       (close_price - prior_close) / nullif(prior_close, 0) * 100 AS change_percent
FROM messages m ASOF LEFT JOIN closes c ON m.ticker = c.ticker AND trade_date > prior_date
"""


def market_return_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time mean market return at each hour from 10:00 to 17:00."""
    return feed.compute_point_in_time_market_return(read_updates(spark, data_dir))


MARKET_RETURN_AS_KNOWN_SQL = f"""
WITH {sql.UPDATES_CTE},
usable AS (SELECT * FROM updates WHERE ticker IS NOT NULL AND trade_date IS NOT NULL),
hours AS (
    SELECT trade_date, unnest(range(10, 18))::INT AS cutoff_hour
    FROM (SELECT DISTINCT trade_date FROM usable)
),
known AS (
    SELECT * FROM hours JOIN usable USING (trade_date)
    WHERE received_at <= trade_date + to_hours(cutoff_hour)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, trade_date, cutoff_hour ORDER BY sent_at DESC, update_id DESC
    ) = 1
)
SELECT trade_date, cutoff_hour, count(ticker) AS tickers, {sql.mean_return()} AS avg_daily_return
FROM hours LEFT JOIN known USING (trade_date, cutoff_hour) GROUP BY trade_date, cutoff_hour
"""


def intraday_trading_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traded value, VWAP and realised volatility per ticker and day."""
    return feed.compute_trading_metrics(read_updates(spark, data_dir))


INTRADAY_TRADING_MEASURES_SQL = f"""
WITH {sql.UPDATES_CTE},
priced AS (
    SELECT DISTINCT update_id, ticker, trade_date, sent_at, close_price, volume FROM updates
    WHERE ticker IS NOT NULL AND close_price > 0 AND trade_date = sent_at::DATE
),
steps AS (
    SELECT *, greatest(volume::HUGEINT - greatest(max(volume) OVER earlier, 0), 0) AS units,
           ln(close_price / last(close_price) OVER earlier) AS log_return
    FROM priced
    WINDOW earlier AS (
        PARTITION BY ticker, trade_date ORDER BY sent_at, update_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT ticker, trade_date, count(*) AS updates, sum(units)::BIGINT AS traded_units,
       sum(units * close_price) AS traded_value, traded_value / nullif(traded_units, 0) AS vwap,
       100 * sqrt(sum(log_return * log_return)) AS realised_volatility
FROM steps GROUP BY ticker, trade_date
"""
