"""Technical indicators computed over each ticker's series."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sqrt,
    struct,
    trunc,
    try_divide,
    try_sum,
    unix_date,
    var_pop,
    when,
)

from barwright.functions.prices import (
    TRADING_DAYS_PER_YEAR,
    round_for_comparison,
    open_to_close_return,
)
from barwright.operators.returns import get_non_null_returns
from barwright.operators.series import (
    SMA_LENGTH,
    ticker_date_window,
    preceding_mean,
    with_direction,
)

_CROSSOVER_TOLERANCE = 1e-7


def compute_rolling_volatility(
    series: DataFrame, lengths: Sequence[int] = (20, 60)
) -> DataFrame:
    """Compute ``volatility_<n>``, the annualised standard deviation of the last ``n`` returns.

    Bars without a return are skipped, and output starts once the shortest window is full. Spark
    re-evaluates the whole sliding frame for every row, so this uses a single short frame and
    derives the longer windows by pooling its lagged means and variances.
    """
    window = ticker_date_window()
    frame_size = math.gcd(*lengths)
    frame = window.rowsBetween(1 - frame_size, 0)
    is_frame_full = row_number().over(window) >= frame_size
    moments = {
        "mean": avg("daily_return").over(frame),
        "variance": when(is_frame_full, var_pop("daily_return").over(frame)),
    }

    def compute_volatility(n: int) -> Column:
        offsets = range(0, n, frame_size)
        within_var = sum(lag("variance", offset).over(window) for offset in offsets)
        means = [lag("mean", offset).over(window) for offset in offsets]
        between_var = sum((a - b) ** 2 for a, b in combinations(means, 2)) / len(means)
        return sqrt(
            (within_var + between_var) * (frame_size / (n - 1) * TRADING_DAYS_PER_YEAR)
        )

    return (
        get_non_null_returns(series)
        .withColumns(moments)
        .select(
            "ticker",
            "trade_date",
            *[compute_volatility(n).alias(f"volatility_{n}") for n in lengths],
        )
        .where(F.col(f"volatility_{min(lengths)}").isNotNull())
    )


def find_crossovers(series: DataFrame, fast: int = 10, slow: int = 50) -> DataFrame:
    """Find the bars where the ``fast`` moving average crosses the ``slow`` one."""
    window = ticker_date_window()
    sma_cols = {
        "seen": row_number().over(window),
        "fast_sma": avg("close_price").over(window.rowsBetween(1 - fast, 0)),
        "slow_sma": avg("close_price").over(window.rowsBetween(1 - slow, 0)),
    }
    sma_diff = F.col("fast_sma") - F.col("slow_sma")
    side = when(sma_diff > _CROSSOVER_TOLERANCE, "above").when(
        sma_diff < -_CROSSOVER_TOLERANCE, "below"
    )
    return (
        series.where(F.col("close_price").isNotNull())
        .withColumns(sma_cols)
        .withColumn("side", side)
        .where((F.col("seen") >= slow) & F.col("side").isNotNull())
        .withColumn("side_before", lag("side").over(window))
        .where(F.col("side") != F.col("side_before"))
        .select("ticker", "trade_date", "side", "fast_sma", "slow_sma")
    )


def compute_exponential_moving_averages(
    series: DataFrame, spans: Sequence[int] = (10, 50)
) -> DataFrame:
    """Compute ``ema_<span>`` with smoothing factor ``2 / (span + 1)``, seeded by the first close.

    Window functions cannot express the recurrence, so pandas computes it over sorted batches. The
    last row's averages are carried forward for tickers that span a batch boundary.
    """
    ema_spans = {f"ema_{span}": span for span in spans}

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_row = None
        for batch in batches:
            batch = batch.assign(**dict.fromkeys(ema_spans, batch["close_price"]))
            pdf = pd.concat([last_row, batch], ignore_index=True)
            ticker_groups = pdf.groupby(
                pdf["ticker"].ne(pdf["ticker"].shift()).cumsum()
            )
            for name, span in ema_spans.items():
                pdf[name] = (
                    ticker_groups[name].ewm(span=span, adjust=False).mean().to_numpy()
                )
            last_row = pdf.tail(1)
            yield pdf.tail(len(batch))

    ema_schema = ", ".join(f"{name} double" for name in ema_spans)
    return (
        series.select("ticker", "trade_date", "close_price")
        .where(F.col("close_price").isNotNull())
        .repartition("ticker")
        .sortWithinPartitions("ticker", "trade_date")
        .mapInPandas(
            compute_emas,
            f"ticker string, trade_date date, close_price double, {ema_schema}",
        )
    )


def find_streaks(series: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find maximal runs of at least ``min_bars`` consecutive bars with the same direction."""
    window = ticker_date_window()
    direction_changed = ~F.col("label").eqNullSafe(lag("label").over(window))
    streak_id = count_if("turns").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        with_direction(series)
        .withColumn("turns", direction_changed)
        .withColumn("run_no", streak_id)
        .where(F.col("label").isNotNull())
        .groupBy("ticker", "run_no", "label")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("bars"),
            min_by("prev_close", "trade_date").alias("from_close"),
            max_by("close_price", "trade_date").alias("to_close"),
        )
        .where(F.col("bars") >= min_bars)
        .select(
            "ticker",
            "start_date",
            "end_date",
            "label",
            "bars",
            "from_close",
            "to_close",
        )
    )


def compute_max_drawdown(series: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown with its peak, trough and recovery dates."""
    close = F.col("close_price")
    date = F.col("trade_date")
    date_tiebreaker = (-unix_date(date)).alias("earliest")
    running_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(struct(close, date_tiebreaker, date)).over(running_window)
    depth = round_for_comparison(F.col("drawdown")).alias("depth")
    trough = F.max(struct(depth, date_tiebreaker, date, "peak")).over(
        Window.partitionBy("ticker")
    )
    is_recovered = (date > F.col("trough.trade_date")) & (
        close >= F.col("trough.peak.close_price")
    )
    has_drawdown = F.max("drawdown") > 0
    return (
        series.where(close > 0)
        .withColumn("peak", peak)
        .withColumn("drawdown", (1 - close / F.col("peak.close_price")) * 100)
        .withColumn("trough", trough)
        .groupBy("ticker")
        .agg(
            F.max("drawdown").alias("drawdown_percent"),
            when(has_drawdown, F.min("trough.peak.trade_date")).alias("peak_date"),
            when(has_drawdown, F.min("trough.trade_date")).alias("trough_date"),
            when(has_drawdown, F.min(when(is_recovered, date))).alias("recovery_date"),
        )
    )


def find_outlier_bars(
    series: DataFrame,
    close_ratio_bounds: tuple[float, float] = (0.8, 1.25),
    max_volume_ratio: float = 4.0,
    n: int = SMA_LENGTH,
) -> DataFrame:
    """Find closes and volumes whose ratio to the mean of the prior ``n`` is out of bounds."""
    bounds = {
        "close": ("close_price", *close_ratio_bounds),
        "volume": ("volume", -math.inf, max_volume_ratio),
    }
    checks = [
        struct(
            lit(measure).alias("measure"),
            F.col(col).cast("double").alias("value"),
            preceding_mean(col, n, ticker_date_window()).alias("baseline"),
            lit(float(low)).alias("low"),
            lit(float(high)).alias("high"),
        )
        for measure, (col, low, high) in bounds.items()
    ]
    in_bounds = round_for_comparison(F.col("ratio")).between(
        F.col("low"), F.col("high")
    )
    return (
        series.withColumn("checks", array(*checks))
        .select("ticker", "trade_date", inline("checks"))
        .withColumn("ratio", try_divide("value", "baseline"))
        .where((F.col("baseline") > 0) & ~in_bounds)
        .drop("low", "high")
    )


def resample_bars(
    series: DataFrame, frequencies: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to one bar per ticker and week, month, quarter or year."""
    date = F.col("trade_date")
    periods = [
        struct(lit(freq).alias("period_kind"), trunc(date, freq).alias("period_start"))
        for freq in frequencies
    ]
    open_date = when(F.col("open_price").isNotNull(), date)
    close_date = when(F.col("close_price").isNotNull(), date)
    # Repartition before exploding so that each bar is shuffled once, not once per frequency.
    return (
        series.repartition("ticker")
        .select("*", inline(array(*periods)))
        .groupBy("ticker", "period_kind", "period_start")
        .agg(
            count("*").alias("bars"),
            min_by("open_price", open_date).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", close_date).alias("close_price"),
            try_sum("volume").alias("volume"),
        )
        .withColumn("period_return", open_to_close_return())
    )
