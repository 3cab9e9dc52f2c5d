"""Detect unadjusted stock splits and misspelled tickers, both of which break a price series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    product,
    size,
    sort_array,
    translate,
    trim,
    try_divide,
    upper,
    when,
)

from barwright.operators.series import ticker_date_window
from barwright.schema import BAR_KEY, PRICE_COLUMNS
from barwright.workspace import materialize

# Common split ratios, as new shares per old share. Reverse splits use the reciprocals.
SPLIT_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 8.0, 10.0, 20.0)
GAP_TOLERANCE = 0.05
LEVEL_TOLERANCE = 0.15

# Positional translation table from the no-break space and full-width characters to ASCII.
MISTYPED = "\N{NO-BREAK SPACE}" + "".join(map(chr, range(0xFF01, 0xFF5F)))
PRINTABLE_ASCII = " " + "".join(map(chr, range(0x21, 0x7F)))


def with_split_ratio(
    series: DataFrame, ratios: Sequence[float] = SPLIT_RATIOS
) -> DataFrame:
    """Add ``prev_close`` and, on the first bar after a split, its ``split_ratio``.

    A split is an overnight price gap that approximately matches one of ``ratios`` and persists:
    the median closes of the three bars before and after the gap must differ by about the same
    ratio. This excludes bad ticks that revert on the next bar.

    If a bar's open or close is null or non-positive, the other is used as a fallback. Bars with
    neither price are skipped.
    """
    window = ticker_date_window()
    open_price, close_price = (
        when(p > 0, p) for p in map(col, ("open_price", "close_price"))
    )

    def lag_close(offset: int) -> Column:
        return expr(f"lag(last_price, {offset}) IGNORE NULLS").over(window)

    def median_close(*offsets: int) -> Column:
        closes = [lag_close(offset) for offset in offsets]
        return when(sum(closes).isNotNull(), sort_array(array(*closes))[1])

    def match_ratio(ratio: float) -> Column:
        gap_matches = F.abs(col("gap") / ratio - 1) < GAP_TOLERANCE
        level_matches = F.abs(col("level") / ratio - 1) < LEVEL_TOLERANCE
        return when(gap_matches & level_matches, ratio)

    candidates = [*ratios, *(1 / ratio for ratio in ratios)]
    return (
        series.withColumn("last_price", coalesce(close_price, open_price))
        .withColumn("prev_close", lag_close(1))
        .withColumn("level", try_divide(median_close(3, 2, 1), median_close(0, -1, -2)))
        .withColumn("gap", try_divide("prev_close", coalesce(open_price, close_price)))
        .withColumn("split_ratio", coalesce(*map(match_ratio, candidates)))
        .drop("last_price", "gap", "level")
    )


def adjust_for_splits(series: DataFrame) -> DataFrame:
    """Back-adjust prices and volume for splits. ``factor`` is the product of later split ratios."""
    later_bars_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = col("factor")
    return (
        with_split_ratio(series)
        .withColumn(
            "factor", coalesce(product("split_ratio").over(later_bars_window), lit(1.0))
        )
        .select(
            *BAR_KEY,
            *[(col(name) / factor).alias(name) for name in PRICE_COLUMNS],
            (col("volume") * factor).alias("volume"),
            factor,
        )
    )


def find_ticker_aliases(series: DataFrame) -> DataFrame:
    """Find tickers that match another after normalizing case, padding and full-width characters.

    ``bars`` counts the alias's dates, and ``fills`` counts those missing from the canonical ticker.
    """
    normalized_ticker = upper(trim(translate("ticker", MISTYPED, PRINTABLE_ASCII)))
    # Each list is bounded by the number of dates. Materialize since both join sides read the result.
    tickers = materialize(
        series.groupBy("ticker").agg(collect_list("trade_date").alias("days"))
    )
    alias_candidates = tickers.select("ticker", normalized_ticker, "days").toDF(
        "alias", "ticker", "own_days"
    )
    return (
        alias_candidates.filter(col("alias") != col("ticker"))
        .join(tickers, "ticker")
        .select(
            "alias",
            "ticker",
            size("own_days").cast("bigint").alias("bars"),
            size(array_except("own_days", "days")).cast("bigint").alias("fills"),
        )
    )
