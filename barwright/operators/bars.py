"""Clean raw rows into bars and deduplicate bars into series.

A *series* table has one bar per ticker and valid date. Bar versions are deduplicated with an
aggregate, which Spark partially applies before the shuffle, so even a billion duplicates shuffle
only one row per input split. A ticker's row count is then bounded by the number of dates, so
operators on series can safely use one window partition or one array per ticker.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, try_to_date

from barwright.functions.parsing import finite_or_null, matches_date_format, parse_date
from barwright.schema import BAR_KEY, FEED_VERSION_COLUMNS, PRICE_COLUMNS

ISO_FORMAT = "yyyy-MM-dd"

VersionSelector = Callable[[Column, Column], Column]


def normalize_date(rows: DataFrame, fmt: str = ISO_FORMAT) -> DataFrame:
    """Parse ``trade_date`` as a date; values that do not match ``fmt`` become null."""
    if dict(rows.dtypes)["trade_date"] == "date":
        return rows
    date_str = col("trade_date").cast("string")
    parsed = parse_date(date_str) if fmt == ISO_FORMAT else try_to_date(date_str, fmt)
    return rows.withColumn("trade_date", parsed)


def dates_as_text(rows: DataFrame) -> DataFrame:
    """Cast ``trade_date`` to a ``yyyy-MM-dd`` string, for sinks that have no date type."""
    return rows.withColumn("trade_date", col("trade_date").cast("string"))


def clean_bars(rows: DataFrame) -> DataFrame:
    """Parse dates and set non-finite prices to null, without dropping any rows."""
    prices = {
        name: finite_or_null(col(name))
        for name in PRICE_COLUMNS
        if name in rows.columns
    }
    return normalize_date(rows).withColumns(prices)


def has_bar_key() -> Column:
    """Return whether a cleaned row has a non-null ticker and trade date."""
    return expr("ticker IS NOT NULL AND trade_date IS NOT NULL")


def filter_valid_bars(rows: DataFrame) -> DataFrame:
    """Clean raw rows and keep those with a ticker and a valid date.

    This checks each date's format once; a filter after :func:`clean_bars` would check it twice.
    """
    date_str = col("trade_date")
    parsed = rows.filter(matches_date_format(date_str)).withColumn(
        "trade_date", date_str.try_cast("date")
    )
    return clean_bars(parsed).filter(has_bar_key())


def drop_incomplete(rows: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (all columns by default)."""
    return rows.dropna(how="any", subset=cols and list(cols))


def filter_tickers(rows: DataFrame, tickers: Iterable[str]) -> DataFrame:
    """Filter to the given tickers by exact match. The predicate is pushed down to the scan."""
    return rows.filter(col("ticker").isin(list(tickers)))


def join_by_ticker(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join ``right``, which has one row per ticker, onto a series or per-ticker table."""
    return left.join(right, "ticker", "left")


def deduplicate_by_version(
    rows: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    selector: VersionSelector = max_by,
    **extra_aggs: Column,
) -> DataFrame:
    """Keep the whole row with the highest ``version_cols`` per key; the lowest with ``F.min_by``.

    ``extra_aggs`` defines columns aggregated over all versions rather than taken from that row.
    """
    value_cols = [name for name in rows.columns if name not in (*key, *extra_aggs)]
    selected_row = selector(struct(*value_cols), struct(*version_cols)).alias("winner")
    agg_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        rows.groupBy(*key)
        .agg(selected_row, *agg_exprs)
        .select(*key, "winner.*", *extra_aggs)
    )


def daily_series(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Deduplicate history with parsed dates, keeping the highest ``bar_id`` per ticker and date.

    ``extra_aggs`` are additional aggregates over the versions of each bar.
    """
    value_cols = [name for name in bars.columns if name not in BAR_KEY]
    # Aggregate per column, not as a struct, so Spark can use hash aggregation and column pruning.
    latest_values = [expr(f"max_by({name}, bar_id) AS {name}") for name in value_cols]
    return bars.filter(has_bar_key()).groupBy(*BAR_KEY).agg(*latest_values, *extra_aggs)


def feed_series(updates: DataFrame) -> DataFrame:
    """Deduplicate a cleaned feed, keeping the most recently sent update per ticker and date."""
    return deduplicate_by_version(
        updates.filter(has_bar_key()), BAR_KEY, FEED_VERSION_COLUMNS
    )


def bar_versions(
    history: DataFrame, updates: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Union the cleaned history and feed, selecting ``cols`` for every version of every bar."""
    versions = history.select(*BAR_KEY, "bar_id", *cols).unionByName(
        updates.select(*BAR_KEY, *FEED_VERSION_COLUMNS, *cols), allowMissingColumns=True
    )
    return versions.filter(has_bar_key())


def updated_series(versions: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`bar_versions`, preferring feed updates over history.

    ``update_id`` is null for bars that come from the history.
    """
    return deduplicate_by_version(
        versions, BAR_KEY, (*FEED_VERSION_COLUMNS, "bar_id")
    ).drop("sent_at", "bar_id")
