"""Analyses of the tickers on users' watchlists."""

from pyspark.sql import DataFrame, SparkSession

from barwright import sql_fragments as sql
from barwright.operators import correlations, watchlists
from barwright.operators.returns import get_non_null_returns
from barwright.sources.tables import read_bars, read_series, read_watchlists


def watched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical bars whose ticker is on any watchlist."""
    columns = ("bar_id", "ticker", "trade_date", "close_price", "volume")
    bars = read_bars(spark, data_dir).select(*columns)
    return watchlists.filter_to_watchlists(
        bars, read_watchlists(spark, data_dir)
    ).select(*columns)


WATCHED_BARS_SQL = f"""
WITH {sql.BARS_CTE}
SELECT bar_id, ticker, trade_date, close_price, volume FROM bars SEMI JOIN watchlists USING (ticker)
"""


def watchlist_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's mean return per day, along with the market-wide mean."""
    return watchlists.compute_watchlist_returns(
        read_series(spark, data_dir), read_watchlists(spark, data_dir)
    )


WATCHLIST_DAILY_RETURN_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.MEMBERS_CTE},
market AS (SELECT trade_date, {sql.mean_return()} AS market_return FROM series GROUP BY trade_date)
SELECT list_id, trade_date, count(*) AS members, {sql.mean_return()} AS list_return, market_return
FROM members JOIN series USING (ticker) JOIN market USING (trade_date)
WHERE daily_return IS NOT NULL GROUP BY list_id, trade_date, market_return
"""


def watchlist_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most traded and the most volatile stock on each watchlist."""
    return watchlists.find_watchlist_leaders(
        read_bars(spark, data_dir), read_watchlists(spark, data_dir)
    )


WATCHLIST_LEADERS_SQL = f"""
WITH {sql.BARS_CTE}, {sql.MEMBERS_CTE},
listed AS (SELECT * FROM members JOIN bars USING (ticker)),
sizes AS (
    SELECT list_id, count(DISTINCT ticker) AS members, count(DISTINCT trade_date) AS trading_days
    FROM (SELECT DISTINCT list_id FROM watchlists) LEFT JOIN listed USING (list_id) GROUP BY list_id
),
figures AS (
    SELECT list_id, ticker, {sql.round_half_up(sql.TRADED_THOUSANDS_EXPR, 2)} AS traded,
           stddev_samp(daily_return) * sqrt(trading_days) AS volatility
    FROM listed JOIN sizes USING (list_id) GROUP BY list_id, ticker, trading_days
),
most_traded AS (
    SELECT DISTINCT ON (list_id) list_id, ticker AS most_traded, traded AS traded_thousands
    FROM figures WHERE traded IS NOT NULL ORDER BY traded DESC, ticker
),
most_volatile AS (
    SELECT DISTINCT ON (list_id) list_id, ticker AS most_volatile, volatility
    FROM figures WHERE volatility IS NOT NULL ORDER BY round(volatility, 9) DESC, ticker
)
SELECT * FROM sizes LEFT JOIN most_traded USING (list_id) LEFT JOIN most_volatile USING (list_id)
"""


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of daily returns for each pair of stocks that share a watchlist."""
    returns = get_non_null_returns(read_series(spark, data_dir))
    return correlations.list_correlations(returns, read_watchlists(spark, data_dir))


def _correlations_sql(return_expr: str) -> str:
    return f"""{sql.SERIES_CTE}, {sql.MEMBERS_CTE},
moves AS (SELECT ticker, trade_date, {return_expr} AS r FROM series WHERE daily_return IS NOT NULL),
mates AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS lists
    FROM members a JOIN members b ON a.list_id = b.list_id AND a.ticker < b.ticker GROUP BY ALL
),
correlations AS (
    SELECT ticker_a, ticker_b, lists, count(*) AS days, {sql.pearson("a.r", "b.r")} AS correlation
    FROM mates JOIN moves a ON a.ticker = ticker_a
    JOIN moves b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
    GROUP BY ticker_a, ticker_b, lists HAVING count(*) >= 60
)"""


WATCHLIST_CORRELATIONS_SQL = (
    f"WITH {_correlations_sql('daily_return')} SELECT * FROM correlations"
)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of watchlist stocks linked by strongly correlated returns."""
    series = read_series(spark, data_dir)
    return correlations.comovement_groups(series, read_watchlists(spark, data_dir))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE {_correlations_sql("greatest(-10, least(10, daily_return))")},
links AS (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
    FROM correlations WHERE correlation >= 0.5
),
reach(ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM members SEMI JOIN series USING (ticker)
    UNION
    SELECT ticker, there FROM reach JOIN links ON here = reached
)
SELECT ticker, min(reached) AS group_ticker,
       count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach GROUP BY ticker
"""
