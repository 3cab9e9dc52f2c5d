"""Risk and return analyses of portfolios built from watchlists or the whole market."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.models.minimum_variance import minimum_variance
from barwright.operators import portfolios
from barwright.operators.returns import get_non_null_returns
from barwright.sources.tables import read_series, read_watchlists


def watchlist_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's daily 99% value-at-risk, expected shortfall and realised loss."""
    losses = portfolios.compute_watchlist_losses(
        read_series(spark, data_dir), read_watchlists(spark, data_dir)
    )
    return portfolios.value_at_risk(losses)


WATCHLIST_VALUE_AT_RISK_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.MEMBERS_CTE},
losses AS (
    SELECT list_id, trade_date, 0 - {sql.mean_return()} AS loss
    FROM members JOIN series USING (ticker) WHERE daily_return IS NOT NULL GROUP BY ALL
),
tails AS (
    SELECT *, list_reverse_sort(list(loss) OVER past_year)[:3] AS tail FROM losses
    WINDOW past_year AS (
        PARTITION BY list_id ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER past_year = 250
)
SELECT list_id, trade_date, loss, tail[3] AS value_at_risk, list_avg(tail) AS expected_shortfall,
       loss > tail[3] AS breached,
       avg(breached::INT) OVER (PARTITION BY list_id ORDER BY trade_date) AS breach_rate
FROM tails
"""


def minimum_variance_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's minimum-variance portfolio and compare it with equal weighting."""
    returns = get_non_null_returns(read_series(spark, data_dir))
    return minimum_variance(returns, read_watchlists(spark, data_dir))


def momentum_portfolios(spark: SparkSession, source: str) -> DataFrame:
    """Build monthly quintile portfolios by six-month momentum and compute holding-period returns."""
    return portfolios.compute_quintile_returns(
        portfolios.assign_momentum_quintiles(read_series(spark, source))
    )


MOMENTUM_PORTFOLIOS_SQL = f"""
WITH {sql.SERIES_CTE},
closes AS (
    SELECT ticker, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(close_price, trade_date) AS price
    FROM series WHERE close_price > 0 GROUP BY ALL
),
candidates AS (
    SELECT m.month_start, b.ticker, (b.price / a.price - 1) * 100 AS past,
           (c.price / b.price - 1) * 100 AS held
    FROM (SELECT DISTINCT month_start FROM closes) m
    JOIN closes b ON b.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN closes a ON a.ticker = b.ticker AND a.month_start = m.month_start - INTERVAL 7 MONTH
    LEFT JOIN closes c ON c.ticker = b.ticker AND c.month_start = m.month_start
),
sorted AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY month_start ORDER BY round(past, 9), ticker) - 1)
              // count(*) OVER (PARTITION BY month_start) + 1 AS quintile
    FROM candidates
)
SELECT s.month_start, s.quintile::INT AS quintile, count(*) AS members,
       count(*) - count(p.ticker) AS entered, count(s.held) AS priced,
       avg(s.past) AS past_return, avg(s.held) AS held_return
FROM sorted s LEFT JOIN sorted p ON p.ticker = s.ticker AND p.quintile = s.quintile
    AND p.month_start = s.month_start - INTERVAL 1 MONTH
GROUP BY s.month_start, s.quintile
"""
