"""Data quality checks for price history: validation, gap detection and source reconciliation."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lag,
    least,
    lit,
    nullif,
    struct,
    when,
)

from barwright.functions.parsing import finite_or_null, parse_date
from barwright.operators.bars import (
    daily_series,
    dates_as_text,
    has_bar_key,
    deduplicate_by_version,
    normalize_date,
)
from barwright.operators.bloom import apply_bloom_filter
from barwright.operators.joins import broadcast_join_calendar, join_lookup
from barwright.operators.series import ticker_date_window, build_trading_calendar
from barwright.schema import (
    BAR_KEY,
    CSV_COLUMN_NAMES,
    FILE_VERSION_COLUMNS,
    MEASURE_COLUMNS,
    PRICE_COLUMNS,
)
from barwright.workspace import materialize

_SOUND_TICKER = r"\A[A-Z0-9.'-]++\z"


def bar_validation_error() -> Column:
    """Return the first validation error for a raw bar, or null if it is valid."""
    open_price, high, low, close_price = (col(name) for name in PRICE_COLUMNS)
    measures = [*(finite_or_null(col(name)) for name in PRICE_COLUMNS), col("volume")]
    error_conditions = {
        "empty": reduce(
            operator.and_, [col(name).isNull() for name in (*MEASURE_COLUMNS, "ticker")]
        ),
        "bad_ticker": col("ticker").isNull() | ~col("ticker").rlike(_SOUND_TICKER),
        "bad_date": parse_date(col("trade_date")).isNull(),
        "missing_value": reduce(
            operator.or_, [measure.isNull() for measure in measures]
        ),
        "bad_price": least(*PRICE_COLUMNS) <= 0,
        "bad_range": (least(open_price, close_price) < low)
        | (greatest(open_price, close_price) > high),
        "bad_volume": col("volume") < 0,
    }
    return coalesce(
        *[when(condition, name) for name, condition in error_conditions.items()]
    )


def get_valid_bars(history: DataFrame) -> DataFrame:
    """Build the daily series from valid raw rows, counting each bar's valid ``versions``.

    An invalid restatement never supersedes a valid version.
    """
    valid_bars = normalize_date(history.filter(bar_validation_error().isNull()))
    return daily_series(valid_bars, count("*").alias("versions"))


def get_quarantined_bars(history: DataFrame, valid_bars: DataFrame) -> DataFrame:
    """Return invalid and superseded raw rows unchanged, with the rejection reason in ``verdict``.

    Invalid rows are found during the scan, so only bars with multiple versions need a join.
    A Bloom filter prefilters their rows so that a large lookup does not shuffle the whole history.
    """
    invalid_bars = history.withColumn("verdict", bar_validation_error()).filter(
        "verdict IS NOT NULL"
    )
    restated = dates_as_text(valid_bars.filter(col("versions") > 1))
    latest_versions = materialize(
        restated.select(*BAR_KEY, col("bar_id").alias("winner"))
    )
    superseded = (
        join_lookup(
            apply_bloom_filter(history, latest_versions, BAR_KEY),
            latest_versions,
            BAR_KEY,
        )
        .filter((col("bar_id") < col("winner")) & bar_validation_error().isNull())
        .withColumn("verdict", lit("superseded"))
    )
    return invalid_bars.union(superseded.select(*invalid_bars.columns))


def find_history_gaps(series: DataFrame) -> DataFrame:
    """Find date ranges within each ticker's history where only other tickers have bars."""
    window = ticker_date_window()
    return (
        broadcast_join_calendar(series, build_trading_calendar(series), "trade_date")
        .select(
            "ticker",
            lag("trade_date").over(window).alias("last_seen"),
            col("trade_date").alias("next_seen"),
            (col("day_no") - lag("day_no").over(window) - 1).alias("missing_days"),
        )
        .filter(col("missing_days") > 0)
    )


def reconcile(file_bars: DataFrame, series: DataFrame) -> DataFrame:
    """Report whether each file bar's latest version is missing, equal or different in ``series``."""
    versions = file_bars.filter(has_bar_key()).select(
        *BAR_KEY, *FILE_VERSION_COLUMNS, *MEASURE_COLUMNS
    )
    stored = series.select(*BAR_KEY, struct(*MEASURE_COLUMNS).alias("stored"))
    differences = [
        when(~col(name).eqNullSafe(col("stored")[name]), CSV_COLUMN_NAMES[name])
        for name in MEASURE_COLUMNS
    ]
    has_match = col("stored").isNotNull()
    mismatched_cols = when(has_match, nullif(concat_ws(",", *differences), lit("")))
    status = (
        when(~has_match, "missing")
        .when(mismatched_cols.isNull(), "equal")
        .otherwise("different")
    )
    return (
        deduplicate_by_version(versions, BAR_KEY, FILE_VERSION_COLUMNS)
        .join(stored, list(BAR_KEY), "left")
        .select(
            *BAR_KEY,
            "file_id",
            status.alias("status"),
            mismatched_cols.alias("differing")
        )
    )
