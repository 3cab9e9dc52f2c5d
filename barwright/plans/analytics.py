"""Return, traded value and volatility queries, and the job that publishes them from price files."""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright import sql_fragments as sql
from barwright.operators import returns
from barwright.plans.exports import publish_market_return
from barwright.sources.sinks import (
    DatabaseTable,
    get_in_memory_database_table,
    write_parquet,
)
from barwright.sources.tables import read_bar_files, read_bars
from barwright.workspace import (
    materialize,
    unique_folder_path,
    run_concurrently,
    is_local_mode,
)

DEFAULT_PRICE_FILES = "data/prices"


def market_analytics_job(
    spark: SparkSession,
    source: str = DEFAULT_PRICE_FILES,
    output_dir: str | None = None,
    database: DatabaseTable | None = None,
) -> DataFrame:
    """Read CSV price files, publish the daily market return and report the top stocks.

    ``source`` is a CSV file, a folder of them, or a data folder with the ``bar_files`` archive.
    Each run overwrites the ``database`` table and, under ``output_dir``,
    ``return_beside_market.parquet``, ``market_return.parquet`` and ``market_return.csv``. The
    result has one row for the most traded stock, one for the most volatile, and one for each
    date's mean return.
    """
    output_dir = output_dir or unique_folder_path(spark, "market-analytics")
    if database is None and is_local_mode(spark):
        database = get_in_memory_database_table(spark)
    elif database is None:
        warnings.warn(
            "no database is named, so the daily return goes to files only", stacklevel=2
        )
    columns = (
        "file_id",
        "line_no",
        "trade_date",
        "ticker",
        "open_price",
        "close_price",
        "volume",
    )
    bars = materialize(read_bar_files(spark, source).select(*columns))
    daily = materialize(returns.avg_daily_return(bars))
    bars_with_market = returns.with_market_return(
        bars, "file_id", "line_no", market=daily
    )
    run_concurrently(
        spark,
        [
            partial(
                write_parquet,
                bars_with_market,
                f"{output_dir}/return_beside_market.parquet",
            ),
            partial(publish_market_return, daily, output_dir, database),
        ],
    )
    market_report = daily.select(lit("market_return"), "*").toDF(
        "report", "trade_date", "value"
    )
    reports = returns.market_leaders(bars).unionByName(
        market_report, allowMissingColumns=True
    )
    return reports.select("report", "trade_date", "ticker", "value")


def _ticker_metrics_sql(bars_table: str) -> str:
    return f"""
figures AS (
    SELECT ticker, {sql.round_half_up(sql.TRADED_THOUSANDS_EXPR, 2)} AS avg_traded_thousands,
           count(daily_return) AS return_count,
           (SELECT count(DISTINCT trade_date) FROM {bars_table}) AS trading_days,
           stddev_samp(daily_return) AS spread
    FROM {bars_table} GROUP BY ticker
),
league AS (
    SELECT *, spread * sqrt(trading_days) AS volatility,
           row_number() OVER (ORDER BY avg_traded_thousands DESC NULLS LAST, ticker NULLS LAST)
               AS traded_place,
           row_number() OVER (ORDER BY round(volatility, 9) DESC NULLS LAST, ticker NULLS LAST)
               AS volatility_place
    FROM figures
),
leaders AS (
    SELECT 'most_traded' AS report, ticker, avg_traded_thousands AS value
    FROM league WHERE traded_place = 1
    UNION ALL
    SELECT 'most_volatile', ticker, volatility
    FROM league WHERE volatility_place = 1
)"""


MARKET_ANALYTICS_JOB_SQL = f"""
WITH {sql.FILE_BARS_CTE}, {_ticker_metrics_sql("file_bars")}
SELECT 'market_return' AS report, trade_date, NULL::VARCHAR AS ticker, {sql.mean_return()} AS value
FROM file_bars GROUP BY trade_date
UNION ALL
SELECT report, NULL, ticker, value FROM leaders
"""


def market_leaders(spark: SparkSession, source: str) -> DataFrame:
    """The most traded and the most volatile stock of the history."""
    return returns.market_leaders(read_bars(spark, source))


MARKET_LEADERS_SQL = (
    f"WITH {sql.BARS_CTE}, {_ticker_metrics_sql('bars')} SELECT * FROM leaders"
)


def daily_returns(spark: SparkSession, source: str) -> DataFrame:
    """Return every historical row with its parsed date and open-to-close return in percent."""
    bars = returns.with_daily_return(read_bars(spark, source))
    return bars.select("bar_id", "trade_date", "ticker", "daily_return")


DAILY_RETURNS_SQL = (
    f"WITH {sql.BARS_CTE} SELECT bar_id, trade_date, ticker, daily_return FROM bars"
)


def market_return(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean return across all stocks for each day, ordered by date."""
    return returns.avg_daily_return(read_bars(spark, source))


MARKET_RETURN_SQL = f"""
WITH {sql.BARS_CTE}
SELECT trade_date, {sql.mean_return()} AS avg_daily_return FROM bars GROUP BY trade_date
"""


def return_beside_market(spark: SparkSession, source: str) -> DataFrame:
    """Join each bar's return to that day's mean market return, dropping bars with no date."""
    return returns.with_market_return(read_bars(spark, source), "bar_id")


RETURN_BESIDE_MARKET_SQL = f"""
WITH {sql.BARS_CTE},
market AS (SELECT trade_date, {sql.mean_return()} AS avg_daily_return FROM bars GROUP BY trade_date)
SELECT bar_id, trade_date, ticker, daily_return, avg_daily_return
FROM bars JOIN market USING (trade_date)
"""


def traded_value_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all tickers by average daily traded value."""
    traded_values = returns.compute_avg_traded_value(read_bars(spark, source))
    return returns.rank_tickers(traded_values, "avg_traded_thousands")


TRADED_VALUE_RANKING_SQL = f"""
WITH {sql.BARS_CTE}, {_ticker_metrics_sql("bars")}
SELECT ticker, avg_traded_thousands, traded_place AS place FROM league
"""


def volatility_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank all tickers by the annualized volatility of their daily returns."""
    return returns.rank_tickers(
        returns.compute_annualized_volatility(read_bars(spark, source)), "volatility"
    )


VOLATILITY_RANKING_SQL = f"""
WITH {sql.BARS_CTE}, {_ticker_metrics_sql("bars")}
SELECT ticker, return_count, trading_days, volatility, volatility_place AS place FROM league
"""
