"""Analytics on the cleaned live feed.

The number of updates per ticker is unbounded, even within a day. To avoid skew, these operators
pre-aggregate or split long sequences into blocks, never sending a whole ticker or bar to one task.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    lag,
    lit,
    log,
    sqrt,
    struct,
    to_date,
    try_divide,
    when,
)

from barwright.functions.prices import direction_label, mean_return, percent_change
from barwright.operators.bars import bar_versions, has_bar_key, updated_series
from barwright.operators.joins import join_lookup
from barwright.operators.ordering import (
    GREATEST,
    with_preceding_aggregates,
    with_lookback,
    with_running_min,
)
from barwright.operators.returns import with_daily_return
from barwright.operators.series import SMA_LENGTH, ticker_date_window, preceding_mean
from barwright.schema import BAR_KEY, FEED_VERSION_COLUMNS
from barwright.workspace import materialize_and_release


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of ``arrival_col``, a timestamp or increasing ID.

    Boundaries depend only on the first and last arrival, so they are stable across restarts.
    """
    first, last = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if first is None:
        return []
    dtype = df.schema[arrival_col].dataType
    column = col(arrival_col)
    bounds = [
        lit(str(first + (last - first) * i // num_batches)).cast(dtype)
        for i in range(1, num_batches)
    ]
    lower_filters = [lit(True), *(column >= bound for bound in bounds)]
    upper_filters = [*(column < bound for bound in bounds), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def is_live() -> Column:
    """Return whether an update has a valid bar key and was sent on its trade date."""
    return has_bar_key() & (col("trade_date") == to_date("sent_at"))


def extract_ticks(updates: DataFrame) -> DataFrame:
    """Return live updates with a non-null close price, deduplicating replays."""
    ticks = updates.filter(is_live() & col("close_price").isNotNull())
    return ticks.select("update_id", "ticker", "sent_at", "close_price").distinct()


def tick_features(updates: DataFrame, n: int = SMA_LENGTH) -> DataFrame:
    """Compute each tick's previous price, direction and mean of ``n`` prior prices, across days."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_close": lag("close_price").over(window),
            f"sma_{n}": preceding_mean("close_price", n, window),
        }

    return with_lookback(
        extract_ticks(updates), ["ticker"], FEED_VERSION_COLUMNS, n, build_features
    ).select(
        "update_id",
        "ticker",
        "prev_close",
        direction_label().alias("label"),
        f"sma_{n}",
    )


def compute_trading_metrics(updates: DataFrame) -> DataFrame:
    """Compute traded volume, traded value, VWAP and realised volatility per ticker and date.

    Uses deduplicated live updates with a positive price, in send order. Volume is cumulative, so
    an update's traded units are its increase over the day's previous maximum volume.
    ``realised_volatility`` is the square root of the sum of squared log returns, in percent.
    """
    close = col("close_price")
    volume = col("volume")
    ticks = updates.filter(is_live() & (close > 0)).select(
        *BAR_KEY, *FEED_VERSION_COLUMNS, close, volume
    )
    preceding_exprs = {
        "top_volume": volume,
        "previous": struct(*FEED_VERSION_COLUMNS, close),
    }
    prev_max_volume = greatest("top_volume", lit(0))
    units = when(volume > prev_max_volume, volume - prev_max_volume).otherwise(0)
    log_return = log(close) - log("previous.close_price")
    return (
        with_preceding_aggregates(
            ticks.distinct(), BAR_KEY, FEED_VERSION_COLUMNS, preceding_exprs, GREATEST
        )
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("updates"),
            F.sum(units).alias("traded_units"),
            F.sum(units * close).alias("traded_value"),
            try_divide(F.sum(units * close), F.sum(units)).alias("vwap"),
            (100 * sqrt(F.sum(log_return * log_return))).alias("realised_volatility"),
        )
    )


def audit_revisions(
    updates: DataFrame, late_threshold: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Count replayed, late, out-of-order and correction updates per ticker."""
    deduplicated = (
        updates.filter(has_bar_key())
        .groupBy(*BAR_KEY, *FEED_VERSION_COLUMNS, "received_at")
        .agg(count("*").alias("copies"))
    )
    # In descending send order, an update is out of order (``overtaken``) if a preceding row arrived
    # earlier. Ties on send time are sorted by descending arrival time, so they never mark one
    # another as out of order.
    latest_first = [desc("sent_at"), desc("received_at"), "update_id"]
    with_first_arrival = with_running_min(
        deduplicated, BAR_KEY, latest_first, "received_at", "first_arrival"
    )
    delay = col("received_at") - col("sent_at")
    return with_first_arrival.groupBy("ticker").agg(
        count("*").alias("updates"),
        F.sum(col("copies") - 1).alias("replays"),
        count_distinct("trade_date").alias("bars"),
        count_if(delay > lit(late_threshold)).alias("late"),
        count_if(col("first_arrival") < col("received_at")).alias("overtaken"),
        count_if(to_date("sent_at") > col("trade_date")).alias("corrections"),
        F.max(delay).cast("decimal(20, 6)").cast("double").alias("max_delay_seconds"),
    )


def compare_to_prior_close(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each distinct update's percent change from the latest final close before its date.

    Every update belongs to a final bar, so the as-of lookup runs once per bar and its result is
    attached to the updates with an equi-join.
    """
    preceding_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    close_date = when(col("close_price").isNotNull(), col("trade_date"))
    prior_cols = {
        "prior_date": F.last(close_date, ignorenulls=True).over(preceding_window),
        "prior_close": F.last("close_price", ignorenulls=True).over(preceding_window),
    }
    prior_closes = (
        updated_series(bar_versions(history, updates, ["close_price"]))
        .withColumns(prior_cols)
        .filter(col("update_id").isNotNull())
        .select(*BAR_KEY, *prior_cols)
    )
    deduplicated = (
        updates.filter(has_bar_key())
        .select("update_id", *BAR_KEY, "close_price")
        .distinct()
    )
    change = percent_change(col("close_price"), col("prior_close"))
    # A salted join reads its input twice; materialize to scan and shuffle the feed only once.
    return join_lookup(
        materialize_and_release(deduplicated), prior_closes, BAR_KEY
    ).select("update_id", *BAR_KEY, *prior_cols, change.alias("change_percent"))


def compute_point_in_time_market_return(
    updates: DataFrame, cutoff_hours: Sequence[int] = range(10, 18)
) -> DataFrame:
    """Compute the mean market return per date and cutoff hour from updates received by then."""
    arrival_offset = col("received_at") - col("trade_date").cast("timestamp_ntz")
    version = struct(*FEED_VERSION_COLUMNS, "open_price", "close_price")
    snapshots = [
        struct(
            lit(hour).alias("cutoff_hour"),
            F.max(when(col("age") <= lit(timedelta(hours=hour)), version)).alias(
                "known"
            ),
        )
        for hour in cutoff_hours
    ]
    return (
        updates.filter(has_bar_key())
        .withColumn("age", arrival_offset)
        .groupBy(*BAR_KEY)
        .agg(array(*snapshots).alias("snapshots"))
        .select("trade_date", inline("snapshots"))
        .select("trade_date", "cutoff_hour", "known.*")
        .transform(with_daily_return)
        .groupBy("trade_date", "cutoff_hour")
        .agg(
            count("update_id").alias("tickers"),
            mean_return(col("daily_return")).alias("avg_daily_return"),
        )
    )
