"""Market-wide reports: leaders, breadth, index levels and betas."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.operators import market
from barwright.sources.tables import read_series


def ticker_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean return, volatility, traded value and share of up days per ticker and year."""
    return market.build_scorecard(read_series(spark, source))


TICKER_SCORECARD_SQL = f"""
WITH {sql.LABELLED_CTE},
years AS (
    SELECT year(trade_date)::INT AS trade_year, count(DISTINCT trade_date) AS days
    FROM series GROUP BY trade_year
)
SELECT ticker, trade_year, count(*) AS bars, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) * sqrt(days) AS volatility,
       {sql.TRADED_THOUSANDS_EXPR} AS avg_traded_thousands, avg((label = 'UP')::INT) AS up_share
FROM labelled JOIN years ON year(trade_date) = trade_year GROUP BY ticker, trade_year, days
"""


def monthly_leaders(spark: SparkSession, source: str) -> DataFrame:
    """Each month's five most traded and five most volatile stocks."""
    return market.find_monthly_leaders(read_series(spark, source))


MONTHLY_LEADERS_SQL = f"""
WITH {sql.SERIES_CTE},
measures AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
           unnest(['traded_value', 'volatility']) AS measure,
           unnest([{sql.TRADED_THOUSANDS_EXPR}, stddev_samp(daily_return) * sqrt(252)]) AS value
    FROM series GROUP BY ticker, month_start
)
SELECT month_start, measure,
       (row_number() OVER (PARTITION BY month_start, measure ORDER BY round(value, 9) DESC, ticker)
       )::INT AS place,
       ticker, value
FROM measures WHERE value IS NOT NULL QUALIFY place <= 5
"""


def daily_top_movers(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five gainers and top five losers for each trading day."""
    return market.find_top_movers(read_series(spark, source))


DAILY_TOP_MOVERS_SQL = f"""
WITH {sql.SERIES_CTE}
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, ticker)
       )::INT AS place,
       ticker, daily_return, volume
FROM series WHERE daily_return <> 0 QUALIFY place <= 5
"""


def market_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily advancing, declining and unchanged counts and the advance-decline line."""
    return market.compute_market_breadth(read_series(spark, source))


MARKET_BREADTH_SQL = f"""
WITH {sql.LABELLED_CTE},
days AS (
    SELECT trade_date, count(*) FILTER (label = 'UP') AS advancing,
           count(*) FILTER (label = 'DOWN') AS declining,
           count(*) FILTER (label = 'UNCHANGED') AS unchanged,
           count(*) FILTER (label IS NULL) AS unlabelled,
           coalesce(sum(volume) FILTER (label = 'UP'), 0)::BIGINT AS up_volume,
           coalesce(sum(volume) FILTER (label = 'DOWN'), 0)::BIGINT AS down_volume
    FROM labelled GROUP BY trade_date
)
SELECT *, (sum(advancing - declining) OVER (ORDER BY trade_date))::BIGINT AS advance_decline_line
FROM days
"""


def market_index(spark: SparkSession, source: str) -> DataFrame:
    """Compute equal-weighted and traded-value-weighted index levels with a base of 100."""
    return market.compute_index_levels(read_series(spark, source))


MARKET_INDEX_SQL = f"""
WITH {sql.SERIES_CTE},
weighted AS (
    SELECT *, CASE WHEN close_price > 0 AND volume > 0 AND daily_return IS NOT NULL
                   THEN close_price * volume END AS weight
    FROM series
),
days AS (
    SELECT trade_date, {sql.mean_return()} AS equal_return,
           sum(weight * daily_return) / sum(weight) AS weighted_return
    FROM weighted GROUP BY trade_date
)
SELECT *, 100 * product(1 + coalesce(equal_return, 0) / 100) OVER so_far AS equal_level,
       100 * product(1 + coalesce(weighted_return, 0) / 100) OVER so_far AS weighted_level
FROM days WINDOW so_far AS (ORDER BY trade_date)
"""


def market_beta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each stock's beta, alpha and correlation against the daily market return."""
    return market.compute_betas(read_series(spark, source))


MARKET_BETA_SQL = f"""
WITH {sql.SERIES_CTE},
paired AS (
    SELECT ticker, daily_return AS own, avg(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM series WHERE daily_return IS NOT NULL
)
SELECT ticker, count(*) AS days,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) THEN regr_intercept(own, market) END AS alpha,
       {sql.pearson("own", "market")} AS correlation
FROM paired GROUP BY ticker HAVING count(*) >= 20
"""
