"""Streaming jobs that maintain market returns, ticker statistics, direction labels and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, stddev_samp

from barwright import sql_fragments as sql
from barwright.functions.prices import traded_thousands
from barwright.operators.bars import clean_bars, deduplicate_by_version
from barwright.operators.feed import is_live
from barwright.operators.joins import broadcast_join_calendar, join_lookup
from barwright.operators.returns import compute_daily_market_return, with_daily_return
from barwright.operators.series import (
    filter_affected_bars,
    find_earliest_changes,
    filter_changed_with_lookback,
    with_direction,
)
from barwright.operators.watchlists import get_distinct_members
from barwright.schema import (
    BAR_KEY,
    BAR_KEY_SCHEMA,
    FEED_VERSION_COLUMNS,
    FEED_VERSION_SCHEMA,
)
from barwright.sources.stored import MergeOnReadTable
from barwright.sources.tables import read_watchlists
from barwright.streaming.bars import FeedJob, LatestBarsJob
from barwright.streaming.job import StreamJob


class MarketReturnJob(LatestBarsJob):
    """Maintains daily mean returns, recomputing each date in a batch from its latest bars."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, period: str = "day"
    ):
        super().__init__(spark, folder, period)
        schema = "trade_date date, tickers bigint, return_count bigint, avg_daily_return double"
        self.days = MergeOnReadTable(
            spark, f"{self.folder}/days", schema, ["trade_date"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        dates_df = (
            self.bars.upsert(batch_df, FEED_VERSION_COLUMNS)
            .select("trade_date")
            .distinct()
        )
        bars_df = self.bars.read(self.bars.partitions_of(dates_df))
        returns_df = compute_daily_market_return(
            broadcast_join_calendar(bars_df, dates_df, "trade_date", "left_semi")
        )
        self.days.upsert(returns_df.withColumnRenamed("bars", "tickers"))

    def result(self) -> DataFrame:
        return self.days.read()


def stream_market_return(
    spark: SparkSession, data_dir: str, folder: str | None = None, period: str = "day"
) -> DataFrame:
    """Replay the feed and compute daily mean market returns, updating them as bars are restated."""
    return MarketReturnJob(spark, folder, period).replay(data_dir)


STREAM_MARKET_RETURN_SQL = f"""
WITH {sql.FEED_SERIES_CTE}
SELECT trade_date, count(*) AS tickers, count(daily_return) AS return_count,
       {sql.mean_return()} AS avg_daily_return
FROM feed_series GROUP BY trade_date
"""


class DirectionLabelsJob(LatestBarsJob):
    """Maintains each bar's direction label. A late or corrected close also relabels the next bar."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, period: str = "day"
    ):
        super().__init__(spark, folder, period)
        value_schema = (
            "close_price double, prev_date date, prev_close double, label string"
        )
        schema = f"{BAR_KEY_SCHEMA}, {value_schema}"
        self.labels = self.dated_table("labels", schema, BAR_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = find_earliest_changes(
            self.bars.upsert(batch_df, FEED_VERSION_COLUMNS)
        )
        labelled_df = with_direction(
            filter_changed_with_lookback(self.bars.read(), changes_df, depth=1)
        )
        affected_df = filter_affected_bars(labelled_df, changes_df)
        self.labels.upsert(affected_df.withColumn("deleted", col("label").isNull()))

    def result(self) -> DataFrame:
        return self.labels.read()


def stream_direction_labels(
    spark: SparkSession, data_dir: str, folder: str | None = None, period: str = "day"
) -> DataFrame:
    """Replay the feed and label each bar's direction, accounting for late and corrected closes."""
    return DirectionLabelsJob(spark, folder, period).replay(data_dir)


STREAM_DIRECTION_LABELS_SQL = f"""
WITH {sql.FEED_SERIES_CTE}
SELECT ticker, trade_date, close_price, lag(trade_date) OVER ({sql.TICKER_DATE_WINDOW}) AS prev_date,
       lag(close_price) OVER ({sql.TICKER_DATE_WINDOW}) AS prev_close, {sql.LABEL_EXPR} AS label
FROM feed_series QUALIFY label IS NOT NULL
"""


class TickerStatsJob(StreamJob):
    """Maintains each ticker's average traded value and return standard deviation as history loads.

    The aggregation state is only a few values per ticker, so it is kept in Spark's state store.
    """

    table = "daily_bars"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = (
            "ticker string, bars bigint, avg_traded_thousands double, return_stddev double,"
            " last_date date"
        )
        self.tickers = MergeOnReadTable(
            spark, f"{self.folder}/tickers", schema, ["ticker"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_daily_return(clean_bars(stream_df))
            .groupBy("ticker")
            .agg(
                count("*").alias("bars"),
                traded_thousands().alias("avg_traded_thousands"),
                stddev_samp("daily_return").alias("return_stddev"),
                F.max("trade_date").alias("last_date"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tickers.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.tickers.read()


def stream_ticker_stats(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the history and compute each ticker's average traded value and return standard deviation."""
    return TickerStatsJob(spark, folder).replay(data_dir)


STREAM_TICKER_STATS_SQL = f"""
WITH {sql.BARS_CTE}
SELECT ticker, count(*) AS bars, {sql.TRADED_THOUSANDS_EXPR} AS avg_traded_thousands,
       stddev_samp(daily_return) AS return_stddev, max(trade_date) AS last_date
FROM bars GROUP BY ticker
"""


class WatchlistAlertsJob(FeedJob):
    """Maintains one alert per watchlist, ticker and day for moves of at least ``percent`` from the open.

    Each alert records the earliest qualifying update by send time, so late data can replace it.
    """

    def __init__(
        self,
        spark: SparkSession,
        watchlists: DataFrame,
        folder: str | None = None,
        period: str = "day",
        percent: float = 5.0,
    ):
        super().__init__(spark, folder, period)
        self.members = get_distinct_members(watchlists)
        self.percent = percent
        schema = f"list_id bigint, {BAR_KEY_SCHEMA}, {FEED_VERSION_SCHEMA}, daily_return double"
        self.alerts = self.dated_table("alerts", schema, ["list_id", *BAR_KEY])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        live_df = with_daily_return(super().prepare(stream_df).filter(is_live()))
        breaches_df = live_df.filter(F.abs("daily_return") >= self.percent)
        return breaches_df.select(*BAR_KEY, *FEED_VERSION_COLUMNS, "daily_return")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        first_breaches_df = deduplicate_by_version(
            batch_df, BAR_KEY, FEED_VERSION_COLUMNS, min_by
        )
        alerts_df = join_lookup(self.members, first_breaches_df, ["ticker"])
        self.alerts.upsert(alerts_df, FEED_VERSION_COLUMNS, min_by)

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None, period: str = "day"
) -> DataFrame:
    """Return one alert per watchlist, ticker and day when the live price moved at least 5% from the open."""
    watchlists = read_watchlists(spark, data_dir)
    return WatchlistAlertsJob(spark, watchlists, folder, period).replay(data_dir)


STREAM_WATCHLIST_ALERTS_SQL = f"""
WITH {sql.UPDATES_CTE}, {sql.MEMBERS_CTE}
SELECT list_id, ticker, trade_date, update_id, sent_at, daily_return
FROM updates JOIN members USING (ticker)
WHERE trade_date = sent_at::DATE AND abs(daily_return) >= 5
QUALIFY row_number() OVER (PARTITION BY list_id, ticker, trade_date ORDER BY sent_at, update_id) = 1
"""
