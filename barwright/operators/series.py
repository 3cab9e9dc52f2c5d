"""Lags, moving averages and direction labels for each ticker's time series.

Offsets are measured in bars, regardless of calendar gaps. All windows share the same partitioning
and ordering, so chaining these operators costs only one shuffle and one sort.
"""

from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    count_distinct,
    date_sub,
    desc,
    lag,
    max_by,
    posexplode,
    sort_array,
    struct,
    unix_date,
    when,
)

from barwright.functions.parsing import date_literal
from barwright.functions.prices import direction_label
from barwright.operators.bars import drop_incomplete
from barwright.operators.joins import join_lookup
from barwright.operators.ordering import top_k_per_group, with_global_row_number
from barwright.workspace import materialize

SMA_LENGTH = 10
_LOOKBACK_BUFFER_DAYS = 14

Scope = Literal["ticker", "overall"]


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending trade date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def preceding_mean(col: str, n: int, window: WindowSpec) -> Column:
    """Average ``col`` over the preceding ``n`` rows; null unless all ``n`` values are non-null."""
    frame = window.rowsBetween(-n, -1)
    return when(count(col).over(frame) == n, avg(col).over(frame))


def lag_column_names(n: int = SMA_LENGTH) -> list[str]:
    """Return the names of the columns added by :func:`with_lags`."""
    return [f"b_{offset}" for offset in range(1, n + 1)]


def with_lags(
    series: DataFrame, col: str = "close_price", n: int = SMA_LENGTH
) -> DataFrame:
    """Add lags of ``col`` as ``b_1`` to ``b_n``, null where there is not enough history."""
    window = ticker_date_window()
    return series.withColumns(
        {
            name: lag(col, offset).over(window)
            for offset, name in enumerate(lag_column_names(n), start=1)
        }
    )


def with_sma(series: DataFrame, n: int = SMA_LENGTH) -> DataFrame:
    """Build price model examples by adding ``sma_<n>``, the mean of the previous ``n`` closes.

    Only bars with a close and a full lookback window are kept, so a null close drops its own bar
    and the next ``n``.
    """
    sma_col = f"sma_{n}"
    averaged = series.withColumn(
        sma_col, preceding_mean("close_price", n, ticker_date_window())
    )
    return drop_incomplete(averaged, ["close_price", sma_col])


def build_lag_table(series: DataFrame, n: int = SMA_LENGTH) -> DataFrame:
    """Return the :func:`with_sma` examples with their previous ``n`` closes as lag columns."""
    return with_sma(with_lags(series, n=n), n)


def with_direction(series: DataFrame) -> DataFrame:
    """Add the previous bar's date and close and the price direction ``label``, keeping all bars."""
    window = ticker_date_window()
    lag_cols = {
        "prev_date": lag("trade_date").over(window),
        "prev_close": lag("close_price").over(window),
    }
    return series.withColumns(lag_cols).withColumn("label", direction_label())


def with_prev_close(series: DataFrame) -> DataFrame:
    """Apply :func:`with_direction` and drop bars whose previous close is null or 0."""
    return with_direction(series).filter(F.col("prev_close") != 0)


def get_latest_bars(
    series: DataFrame, n: int = SMA_LENGTH, scope: Scope = "ticker"
) -> DataFrame:
    """Return the latest ``n`` bars per ticker or overall, with a 1-based rank in ``place``."""
    if scope == "ticker":
        return top_k_per_group(series, ["ticker"], [desc("trade_date")], n)
    if scope != "overall":
        raise ValueError(f"scope must be 'ticker' or 'overall', not {scope!r}")
    entry = struct(-unix_date("trade_date"), "ticker", struct("*").alias("bar"))
    return (
        series.orderBy(desc("trade_date"), "ticker")
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.bar").alias("position", "bar"))
        .select("bar.*", (F.col("position") + 1).alias("place"))
    )


def current_sma(
    series: DataFrame, n: int = SMA_LENGTH, scope: Scope = "ticker"
) -> DataFrame:
    """Compute each ticker's mean close over :func:`get_latest_bars`, including its latest bar.

    With ``scope="overall"``, the ``n`` bars are selected across all tickers, and tickers with no
    selected bar are omitted.
    """
    return (
        get_latest_bars(series, n, scope)
        .groupBy("ticker")
        .agg(
            F.max("trade_date").alias("last_date"),
            max_by("close_price", "trade_date").alias("last_close"),
            count("close_price").cast("int").alias("closes_used"),
            avg("close_price").alias("current_sma"),
        )
    )


def build_trading_calendar(series: DataFrame) -> DataFrame:
    """Return the distinct trade dates across all tickers, numbered from 1 as ``day_no``."""
    return with_global_row_number(
        series.select("trade_date").distinct(), ["trade_date"], "day_no"
    )


class TickerChanges(NamedTuple):
    """Each changed ``ticker`` with its ``changed_from`` date, plus the earliest date overall."""

    tickers: DataFrame
    earliest: date | None


def find_earliest_changes(changed_bars: DataFrame) -> TickerChanges:
    """Find the earliest date in ``changed_bars``, per ticker and overall."""
    tickers = materialize(
        changed_bars.groupBy("ticker").agg(F.min("trade_date").alias("changed_from"))
    )
    return TickerChanges(tickers, tickers.agg(F.min("changed_from")).first()[0])


def filter_changed_with_lookback(
    bars: DataFrame, changes: TickerChanges, depth: int
) -> DataFrame:
    """Select the bars or bar versions needed to recompute ``depth``-bar windows after ``changes``.

    Unchanged tickers are excluded. Most others only need the few weeks before their first change;
    older bars are fetched only for tickers that are new, thinly traded or resuming after a halt.
    """
    trade_date = F.col("trade_date")
    changed_from = F.col("changed_from")
    lookback_days = 2 * depth + _LOOKBACK_BUFFER_DAYS
    candidates = bars.filter(
        trade_date >= date_sub(date_literal(changes.earliest), lookback_days)
    )
    is_recent = trade_date >= date_sub(changed_from, lookback_days)
    recent_bars = join_lookup(candidates, changes.tickers, ["ticker"]).filter(is_recent)
    needs_more_history = (
        count_distinct(when(trade_date < changed_from, trade_date)) < depth
    )
    tickers = recent_bars.groupBy("ticker", "changed_from").agg(
        needs_more_history.alias("lacks_bars")
    )
    older_bars = join_lookup(bars, tickers.filter("lacks_bars"), ["ticker"]).filter(
        ~is_recent
    )
    return recent_bars.select(*bars.columns).union(older_bars.select(*bars.columns))


def filter_affected_bars(bars: DataFrame, changes: TickerChanges) -> DataFrame:
    """Return the bars dated on or after their ticker's first change."""
    candidates = bars.filter(F.col("trade_date") >= date_literal(changes.earliest))
    joined = join_lookup(candidates, changes.tickers, ["ticker"])
    return joined.filter("trade_date >= changed_from").select(*bars.columns)
