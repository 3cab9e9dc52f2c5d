"""Returns, traded value and volatility over cleaned bars, including duplicate and undated rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, sqrt, stddev_samp

from barwright.functions.prices import (
    RETURN_PLACES,
    round_for_comparison,
    mean_return,
    open_to_close_return,
    round_half_away,
    traded_thousands,
)
from barwright.operators.joins import broadcast_join_calendar
from barwright.operators.ordering import top_k_per_group, with_global_row_number


def with_daily_return(bars: DataFrame, scale: int = RETURN_PLACES) -> DataFrame:
    """Add ``daily_return``, the open-to-close change in percent; null if it is undefined."""
    unrounded = bars.withColumn("daily_return", open_to_close_return())
    return unrounded.withColumn(
        "daily_return", round_half_away(col("daily_return"), scale)
    )


def get_non_null_returns(bars: DataFrame) -> DataFrame:
    """Filter to bars with a non-null return and add ``daily_return``."""
    return with_daily_return(bars.filter(open_to_close_return().isNotNull()))


def compute_daily_market_return(bars: DataFrame) -> DataFrame:
    """Compute the bar count, non-null return count and equal-weighted mean return per date."""
    return (
        with_daily_return(bars)
        .groupBy("trade_date")
        .agg(
            count("*").alias("bars"),
            count("daily_return").alias("return_count"),
            mean_return(col("daily_return")).alias("avg_daily_return"),
        )
    )


def avg_daily_return(bars: DataFrame) -> DataFrame:
    """Compute the mean market return per date, sorted by date with the null-date group first."""
    return (
        compute_daily_market_return(bars)
        .select("trade_date", "avg_daily_return")
        .orderBy("trade_date")
    )


def with_market_return(
    bars: DataFrame, *id_cols: str, market: DataFrame | None = None
) -> DataFrame:
    """Join each dated bar's return to the mean market return for that date, sorted by date.

    ``id_cols`` distinguish duplicate bars. They are kept in the output and appended to the sort
    key, so that sorting duplicates of one bar is spread across tasks. Pass ``market`` to reuse a
    precomputed :func:`avg_daily_return` for these bars.
    """
    dated_bars = bars.filter(col("trade_date").isNotNull())
    market = compute_daily_market_return(dated_bars) if market is None else market
    return (
        broadcast_join_calendar(with_daily_return(dated_bars), market, "trade_date")
        .select(*id_cols, "trade_date", "ticker", "daily_return", "avg_daily_return")
        .orderBy("trade_date", "ticker", *id_cols)
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Return the number of distinct trade dates as a single-row DataFrame."""
    return bars.agg(count_distinct("trade_date").alias("trading_days"))


def compute_avg_traded_value(bars: DataFrame) -> DataFrame:
    """Compute each ticker's average daily traded value in thousands, to two decimal places."""
    return bars.groupBy("ticker").agg(_avg_traded_value_expr())


def _avg_traded_value_expr() -> Column:
    return F.round(traded_thousands(), 2).alias("avg_traded_thousands")


def compute_annualized_volatility(
    bars: DataFrame, periods: int | None = None, *extra_aggs: Column
) -> DataFrame:
    """Compute each ticker's sample standard deviation of returns, scaled by ``sqrt(periods)``.

    ``periods`` defaults to the table's number of trading days, which gives annual volatility only
    for one year of data. ``extra_aggs`` are computed in the same aggregation.
    """
    num_periods = (
        trading_days(bars).scalar() if periods is None else lit(periods).cast("bigint")
    )
    return (
        with_daily_return(bars)
        .groupBy("ticker")
        .agg(
            count("daily_return").alias("return_count"),
            stddev_samp("daily_return").alias("spread"),
            *extra_aggs,
        )
        .withColumn("trading_days", num_periods)
        .withColumn("volatility", col("spread") * sqrt("trading_days"))
        .drop("spread")
    )


def ranking_order(metric_col: str) -> list[Column]:
    """Return the sort order for rankings: ``metric_col`` descending, then ticker, nulls last."""
    return [
        round_for_comparison(col(metric_col)).desc_nulls_last(),
        col("ticker").asc_nulls_last(),
    ]


def rank_tickers(tickers: DataFrame, metric_col: str) -> DataFrame:
    """Add each ticker's rank by ``metric_col`` as ``place``."""
    return with_global_row_number(tickers, ranking_order(metric_col))


def _get_top_tickers(tickers: DataFrame, metric_col: str, k: int) -> DataFrame:
    non_null_metrics = tickers.select("ticker", metric_col).filter(
        col(metric_col).isNotNull()
    )
    return non_null_metrics.orderBy(*ranking_order(metric_col)).limit(k)


def most_traded(bars: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` tickers by average traded value."""
    return _get_top_tickers(compute_avg_traded_value(bars), "avg_traded_thousands", k)


def most_volatile(bars: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` tickers by annualized volatility."""
    return _get_top_tickers(compute_annualized_volatility(bars), "volatility", k)


def market_leaders(bars: DataFrame, k: int = 1) -> DataFrame:
    """Find the most traded and most volatile tickers in one aggregation, labeled by ``report``.

    Tickers with a null metric rank last, so each report has a row unless ``bars`` is empty.
    """
    reports = {"avg_traded_thousands": "most_traded", "volatility": "most_volatile"}
    tickers = compute_annualized_volatility(
        bars, None, _avg_traded_value_expr()
    ).withColumnsRenamed(reports)
    metrics = tickers.unpivot("ticker", list(reports.values()), "report", "value")
    leaders = top_k_per_group(metrics, ["report"], ranking_order("value"), k)
    return leaders.select("report", "ticker", "value")
