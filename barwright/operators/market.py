"""Market-wide reports computed from the daily series."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    try_sum,
    when,
)

from barwright.functions.prices import (
    DOWN,
    TRADING_DAYS_PER_YEAR,
    UNCHANGED,
    UP,
    mean_return,
    traded_thousands,
    traded_value,
)
from barwright.functions.statistics import correlation, is_constant
from barwright.operators.joins import broadcast_join_calendar
from barwright.operators.ordering import PRODUCT, top_k_per_group, with_running_totals
from barwright.operators.returns import (
    ranking_order,
    get_non_null_returns,
    with_daily_return,
)
from barwright.operators.series import with_direction


def build_scorecard(series: DataFrame) -> DataFrame:
    """Compute return, volatility, traded value and share of up days per ticker and year."""
    year = F.year("trade_date").alias("trade_year")
    trading_days = series.groupBy(year).agg(count_distinct("trade_date").alias("days"))
    metrics = (
        with_direction(with_daily_return(series))
        .groupBy("ticker", year)
        .agg(
            count("*").alias("bars"),
            mean_return(col("daily_return"), rounded=False).alias("mean_return"),
            stddev_samp("daily_return").alias("volatility"),
            traded_thousands().alias("avg_traded_thousands"),
            avg((col("label") == UP).cast("double")).alias("up_share"),
        )
    )
    annualized = col("volatility") * sqrt("days")
    return broadcast_join_calendar(metrics, trading_days, "trade_year").select(
        *[
            annualized.alias(name) if name == "volatility" else name
            for name in metrics.columns
        ]
    )


def find_monthly_leaders(series: DataFrame, k: int = 5) -> DataFrame:
    """Find each month's ``k`` most traded and ``k`` most volatile tickers."""
    volatility = stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)
    measures = (
        with_daily_return(series)
        .groupBy("ticker", trunc("trade_date", "month").alias("month_start"))
        .agg(traded_thousands().alias("traded_value"), volatility.alias("volatility"))
        .unpivot(
            ["ticker", "month_start"],
            ["traded_value", "volatility"],
            "measure",
            "value",
        )
        .filter(col("value").isNotNull())
    )
    leaders = top_k_per_group(
        measures, ["month_start", "measure"], ranking_order("value"), k
    )
    return leaders.select("month_start", "measure", "place", "ticker", "value")


def find_top_movers(series: DataFrame, k: int = 5) -> DataFrame:
    """Find each day's top ``k`` gainers and top ``k`` losers."""
    daily_return = col("daily_return")
    side = when(daily_return > 0, "gainer").otherwise("loser")
    movers = (
        with_daily_return(series).filter(daily_return != 0).withColumn("side", side)
    )
    top_movers = top_k_per_group(
        movers, ["trade_date", "side"], [F.abs(daily_return).desc(), "ticker"], k
    )
    return top_movers.select(
        "trade_date", "side", "place", "ticker", "daily_return", "volume"
    )


def compute_market_breadth(series: DataFrame) -> DataFrame:
    """Compute daily advancing, declining and unchanged counts, and the advance-decline line."""
    label = col("label")

    def sum_volume(direction: str) -> Column:
        return try_sum(coalesce(when(label == direction, col("volume")), lit(0)))

    daily_breadth = (
        with_direction(series)
        .groupBy("trade_date")
        .agg(
            count_if(label == UP).alias("advancing"),
            count_if(label == DOWN).alias("declining"),
            count_if(label == UNCHANGED).alias("unchanged"),
            count_if(label.isNull()).alias("unlabelled"),
            sum_volume(UP).alias("up_volume"),
            sum_volume(DOWN).alias("down_volume"),
        )
    )
    net_advances = col("advancing") - col("declining")
    return with_running_totals(
        daily_breadth, ["trade_date"], {"advance_decline_line": net_advances}
    )


def compute_index_levels(series: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute daily equal- and traded-value-weighted returns and their compounded index levels."""
    daily_return = col("daily_return")
    is_traded = (
        daily_return.isNotNull() & (col("close_price") > 0) & (col("volume") > 0)
    )
    weight = when(is_traded, traded_value())
    market_returns = (
        with_daily_return(series)
        .groupBy("trade_date")
        .agg(
            mean_return(daily_return).alias("equal_return"),
            try_divide(F.sum(weight * daily_return), F.sum(weight)).alias(
                "weighted_return"
            ),
        )
    )
    growth_factors = {
        "equal_level": 1 + col("equal_return") / 100,
        "weighted_level": 1 + col("weighted_return") / 100,
    }
    compounded = with_running_totals(
        market_returns, ["trade_date"], growth_factors, PRODUCT
    )
    return compounded.withColumns(
        {name: base_level * col(name) for name in growth_factors}
    )


def compute_betas(series: DataFrame, min_days: int = 20) -> DataFrame:
    """Regress each ticker's returns on the mean market return for beta, alpha and correlation."""
    returns = get_non_null_returns(series)
    ticker_return = col("daily_return")
    market_return = col("market")
    daily_means = returns.groupBy("trade_date").agg(
        mean_return(ticker_return, rounded=False).alias("market")
    )
    return (
        broadcast_join_calendar(returns, daily_means, "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            when(
                ~is_constant(market_return), regr_slope(ticker_return, market_return)
            ).alias("beta"),
            when(
                ~is_constant(market_return),
                regr_intercept(ticker_return, market_return),
            ).alias("alpha"),
            correlation(ticker_return, market_return).alias("correlation"),
        )
        .filter(col("days") >= min_days)
    )
