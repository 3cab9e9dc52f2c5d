"""Analytics for user watchlists.

Both keys can be skewed: one ticker may be on most lists, and one list may hold most tickers. Bars
are therefore pre-aggregated by ticker before the join, and large lists are split across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from barwright.functions.prices import (
    round_for_comparison,
    mean_return,
    traded_thousands,
)
from barwright.operators.joins import broadcast_join_calendar, join_lookup
from barwright.operators.returns import get_non_null_returns, with_daily_return
from barwright.operators.vectors import pack_returns, unpack_returns
from barwright.workspace import materialize


def get_distinct_members(watchlists: DataFrame) -> DataFrame:
    """Return each watchlist's distinct non-null tickers."""
    return (
        watchlists.filter(col("ticker").isNotNull())
        .select("list_id", "ticker")
        .distinct()
    )


def filter_to_watchlists(df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Keep the rows whose ticker is on at least one watchlist."""
    return join_lookup(
        df, watchlists.select("ticker").distinct(), ["ticker"], "left_semi"
    )


def join_member_returns(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join members to packed returns and explode to one row per watchlist, ticker and date.

    The result is meant to be aggregated by watchlist and date.
    """
    member_vectors = vectors.join(members.select("ticker").distinct(), "ticker")
    # Repartition by watchlist while returns are still packed, so the exploded rows are aggregated
    # map-side. Range partitioning, unlike hashing by list, also splits a large list across tasks.
    packed = join_lookup(members, member_vectors, ["ticker"]).repartitionByRange(
        "list_id", "ticker"
    )
    return unpack_returns(packed)


def compute_watchlist_returns(series: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute the mean member return per watchlist and date, alongside the market return."""
    vectors = materialize(pack_returns(get_non_null_returns(series), min_days=1))
    avg_return = mean_return(col("daily_return"))
    market = (
        unpack_returns(vectors)
        .groupBy("trade_date")
        .agg(avg_return.alias("market_return"))
    )
    list_returns = (
        join_member_returns(get_distinct_members(watchlists), vectors)
        .groupBy("list_id", "trade_date")
        .agg(count("*").alias("members"), avg_return.alias("list_return"))
    )
    return broadcast_join_calendar(list_returns, market, "trade_date").select(
        *list_returns.columns, "market_return"
    )


def find_watchlist_leaders(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Find each watchlist's most traded and most volatile tickers.

    Also counts the list's trading days and its members that have bars.
    """
    metrics = (
        with_daily_return(bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            F.round(traded_thousands(), 2).alias("traded"),
            stddev_samp("daily_return").alias("spread"),
        )
    )

    def get_top_ticker(metric: str) -> Column:
        entry = struct(
            -round_for_comparison(col(metric)), "ticker", col(metric).alias("value")
        )
        return F.min(when(col(metric).isNotNull(), entry)).alias(metric)

    list_stats = (
        join_lookup(
            watchlists.select("list_id", "ticker").distinct(),
            metrics,
            ["ticker"],
            "left",
        )
        .groupBy("list_id")
        .agg(
            count("bars").alias("members"),
            get_top_ticker("traded"),
            get_top_ticker("spread"),
            F.min(when(col("spread").isNotNull(), col("ticker"))).alias(
                "first_with_spread"
            ),
        )
    )
    days = coalesce("trading_days", lit(0))
    # With no trading days every volatility is 0, so the tie is broken by ticker.
    most_volatile = when(days > 0, col("spread.ticker")).otherwise(
        col("first_with_spread")
    )
    return list_stats.join(
        _count_watchlist_trading_days(bars, watchlists), "list_id", "left"
    ).select(
        "list_id",
        "members",
        days.alias("trading_days"),
        col("traded.ticker").alias("most_traded"),
        col("traded.value").alias("traded_thousands"),
        most_volatile.alias("most_volatile"),
        (col("spread.value") * sqrt(days)).alias("volatility"),
    )


def _count_watchlist_trading_days(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Count each watchlist's distinct dates using bitmaps that pack 64 days per joined row."""
    epoch_day = unix_date("trade_date")
    day_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(epoch_day, lit(64))
    )
    bitmaps = (
        bars.filter(epoch_day.isNotNull())
        .groupBy("ticker", floor(epoch_day / 64).alias("word"))
        .agg(bit_or(day_mask).alias("bits"))
    )
    return (
        join_lookup(get_distinct_members(watchlists), bitmaps, ["ticker"])
        .groupBy("list_id", "word")
        .agg(bit_count(bit_or("bits")).alias("days"))
        .groupBy("list_id")
        .agg(F.sum("days").alias("trading_days"))
    )
