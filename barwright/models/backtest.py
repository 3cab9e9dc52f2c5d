"""Backtesting and cross-validation of the price model without rescanning the examples per fit.

The examples are aggregated once into moments per ticker and slice (a month or a fold). These
sufficient statistics give the exact fit on any set of slices and its error on any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from barwright.functions.statistics import (
    regression_moments,
    squared_error,
    has_variation,
)
from barwright.models.splits import assign_fold
from barwright.operators.joins import broadcast_join_calendar
from barwright.operators.ordering import with_running_totals
from barwright.operators.returns import with_daily_return
from barwright.operators.series import ticker_date_window, with_sma
from barwright.schema import BAR_KEY
from barwright.workspace import materialize

_CROSS_PRODUCTS = ("xx", "xy", "yy")


def _month_start() -> Column:
    return trunc("trade_date", "month").alias("month_start")


def _pooled_mean_offsets(window: WindowSpec, is_included: Column) -> dict[str, Column]:
    """Return the offsets of a slice's means from the pooled means of the included slices in ``window``."""
    n = when(is_included, col("n"))
    means = {axis: col(f"mean_{axis}") for axis in "xy"}
    return {
        f"gap_{axis}": mean
        - try_divide(F.sum(n * mean).over(window), F.sum(n).over(window))
        for axis, mean in means.items()
    }


def _recenter_product(product: str, weight: Column) -> Column:
    """Recenter a slice's sum of cross products from its own means to the pooled means."""
    return col(product) + weight * col(f"gap_{product[0]}") * col(f"gap_{product[1]}")


def _test_error() -> Column:
    return squared_error(
        *(col(f"test_{product}") for product in _CROSS_PRODUCTS), col("slope")
    )


def walk_forward(examples: DataFrame) -> DataFrame:
    """Return each month's slope, fitted on all earlier months, and its out-of-sample error.

    ``examples`` come from :func:`barwright.operators.series.build_lag_table`.
    """
    close = col("close_price")
    n = col("n")
    n_prior = col("seen")
    month_window = Window.partitionBy("ticker").orderBy("month_start")
    prior_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    history_cols = {
        "seen": F.sum(n).over(prior_window),
        "has_varied": has_variation(
            F.min("min_x").over(running_window), F.max("max_x").over(running_window)
        ),
        **_pooled_mean_offsets(prior_window, lit(True)),
    }
    slices = (
        examples.groupBy("ticker", _month_start())
        .agg(
            *regression_moments(col("sma_10"), close),
            F.sum((close - col("b_1")) ** 2).alias("naive_error"),
        )
        .withColumns(history_cols)
    )

    def sum_increments(product: str) -> Column:
        """Sum the month's increments to each ticker's training cross product (Chan, Golub and LeVeque)."""
        increment = coalesce(
            _recenter_product(product, n_prior * n / (n_prior + n)), col(product)
        )
        return F.sum(when(col("has_varied"), increment)).alias(f"added_{product}")

    per_month = slices.groupBy("month_start").agg(
        F.sum(n).alias("examples"),
        F.sum(when(n_prior.isNotNull(), n).otherwise(0)).alias("scored"),
        F.sum(when(n_prior.isNotNull(), col("naive_error"))).alias("naive_error"),
        sum_increments("xx"),
        sum_increments("xy"),
        *[
            F.sum(_recenter_product(product, n)).alias(f"test_{product}")
            for product in _CROSS_PRODUCTS
        ],
    )
    train_totals = {
        "train_examples": col("examples"),
        "train_xx": col("added_xx"),
        "train_xy": col("added_xy"),
    }
    return (
        with_running_totals(per_month, ["month_start"], train_totals, inclusive=False)
        .withColumn("slope", try_divide("train_xy", "train_xx"))
        .filter(col("slope").isNotNull())
        .select(
            "month_start",
            "train_examples",
            "scored",
            "slope",
            sqrt(try_divide(_test_error(), "scored")).alias("rmse"),
            sqrt(try_divide("naive_error", "scored")).alias("naive_rmse"),
        )
    )


def trading_backtest(examples: DataFrame, margin: float = 0.01) -> DataFrame:
    """Compute the daily open-to-close return, in percent, of trading the walk-forward forecasts.

    The strategy goes long if a stock's forecast is more than ``margin`` above its open, and short
    if it is more than ``margin`` below.
    """
    month_key = unix_date(col("month_start"))
    prior_window = (
        Window.partitionBy("ticker")
        .orderBy(month_key)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    examples = materialize(
        examples.select(
            *BAR_KEY, "open_price", "close_price", "b_1", "sma_10", _month_start()
        )
        .withColumn("past_sma", avg("sma_10").over(prior_window))
        .withColumn("past_close", avg("close_price").over(prior_window))
    )
    slopes = walk_forward(examples).select("month_start", "slope")
    forecast = col("past_close") + col("slope") * (col("sma_10") - col("past_sma"))
    open_price = col("open_price")
    position = col("position")
    side = when(forecast > (1 + margin) * open_price, 1).when(
        forecast < (1 - margin) * open_price, -1
    )
    daily_gains = (
        broadcast_join_calendar(examples, slopes, "month_start")
        .withColumn("position", side)
        .filter((open_price > 0) & position.isNotNull())
        .transform(with_daily_return)
        .groupBy("trade_date")
        .agg(
            count_if(position > 0).alias("longs"),
            count_if(position < 0).alias("shorts"),
            avg(position * col("daily_return")).alias("mean_gain"),
        )
    )
    return with_running_totals(
        daily_gains, ["trade_date"], {"total_gain": col("mean_gain")}
    )


def tune_sma_length(
    series: DataFrame, lengths: Sequence[int] = (2, 5, 10, 20, 50), n_folds: int = 4
) -> DataFrame:
    """Compute the cross-validated RMSE of each moving-average length on the same examples."""
    window = ticker_date_window()
    max_length = max(lengths)
    shorter_smas = {
        f"sma_{length}": avg("close_price").over(window.rowsBetween(-length, -1))
        for length in lengths
        if length < max_length
    }
    moments = [
        struct(
            lit(length).alias("sma_length"),
            *regression_moments(col(f"sma_{length}"), col("close_price")),
        )
        for length in lengths
    ]
    n = col("n")
    is_train = col("fold") != col("held_out")
    fit_window = Window.partitionBy("ticker", "sma_length", "held_out")
    low, high = (when(is_train, col(name)) for name in ("min_x", "max_x"))
    slices = (
        with_sma(series.withColumns(shorter_smas), max_length)
        .groupBy("ticker", assign_fold(n_folds).alias("fold"))
        .agg(array(*moments).alias("moments"))
        .select("ticker", "fold", inline("moments"))
        .withColumn("held_out", explode(sequence(lit(0), lit(n_folds - 1))))
        .withColumns(_pooled_mean_offsets(fit_window, is_train))
        .withColumn(
            "informs",
            is_train
            & has_variation(F.min(low).over(fit_window), F.max(high).over(fit_window)),
        )
    )

    def sum_product(product: str, condition: Column) -> Column:
        return F.sum(when(condition, _recenter_product(product, n)))

    fits = slices.groupBy("sma_length", "held_out").agg(
        F.sum(when(~is_train & col("gap_x").isNotNull(), n)).alias("scored"),
        try_divide(
            sum_product("xy", col("informs")), sum_product("xx", col("informs"))
        ).alias("slope"),
        *[
            sum_product(product, ~is_train).alias(f"test_{product}")
            for product in _CROSS_PRODUCTS
        ],
    )
    return _compare_lengths(fits.filter(col("scored") > 0), lengths)


def _compare_lengths(fits: DataFrame, lengths: Sequence[int]) -> DataFrame:
    def aggregate_folds(length: int) -> Column:
        matches_length = col("sma_length") == length
        n_scored = F.sum(when(matches_length, col("scored")))
        rmse = sqrt(try_divide(F.sum(when(matches_length, _test_error())), n_scored))
        all_folds_fitted = count_if(matches_length & col("slope").isNull()) == 0
        return struct(
            when(all_folds_fitted, rmse).alias("cv_rmse"),
            lit(length).alias("sma_length"),
            coalesce(n_scored, lit(0)).alias("scored"),
        )

    best_length = array_min(
        F.filter("results", lambda result: result.cv_rmse.isNotNull())
    ).sma_length
    return (
        fits.agg(
            array(*[aggregate_folds(length) for length in lengths]).alias("results")
        )
        .select(inline("results"), best_length.alias("best"))
        .withColumn("is_best", col("sma_length").eqNullSafe(col("best")))
        .select("sma_length", "scored", "cv_rmse", "is_best")
    )
