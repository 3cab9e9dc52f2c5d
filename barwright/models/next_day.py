"""Forecast the direction of a ticker's next bar from data available at the current close."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, lit, log

from barwright.functions.parsing import date_literal
from barwright.functions.prices import DIRECTIONS, DOWN, UNCHANGED, UP, percent_change
from barwright.functions.statistics import clip
from barwright.models.direction import (
    PROBABILITIES,
    fit_direction_model,
    predict_direction,
)
from barwright.operators.series import (
    ticker_date_window,
    build_trading_calendar,
    with_direction,
)
from barwright.schema import BAR_KEY
from barwright.workspace import materialize

FEATURES = (
    "went_up",
    "went_down",
    "stood_still",
    "untraded",
    "change",
    "still_lately",
    "still_ever",
    "up_ever",
)

_RECENT_BARS = 20
_CLIP_PERCENT = 5.0
_REGULARIZATION = 1e-3
# Weight of the uniform distribution mixed into each forecast, so that no probability is zero.
_PROBABILITY_SMOOTHING = 1e-4


def with_next_day_features(series: DataFrame) -> DataFrame:
    """Return each bar's ``next_label`` and its :data:`FEATURES`, which have no look-ahead.

    Most of the signal is whether a stock will move at all, which its history indicates.
    """
    label = col("label")
    window = ticker_date_window()
    rolling_window = window.rowsBetween(1 - _RECENT_BARS, 0)
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)

    def log_odds(event: Column, other: Column, frame: WindowSpec) -> Column:
        return log(
            (count_if(event).over(frame) + 0.5) / (count_if(other).over(frame) + 0.5)
        )

    features = {
        "went_up": label == UP,
        "went_down": label == DOWN,
        "stood_still": label == UNCHANGED,
        "untraded": col("volume") == 0,
        "change": clip(
            percent_change(col("close_price"), col("prev_close")), _CLIP_PERCENT
        ),
        "still_lately": log_odds(
            label == UNCHANGED, label != UNCHANGED, rolling_window
        ),
        "still_ever": log_odds(
            label == UNCHANGED, label != UNCHANGED, expanding_window
        ),
        "up_ever": log_odds(label == UP, label == DOWN, expanding_window),
    }
    return with_direction(series).select(
        *BAR_KEY,
        lead("trade_date").over(window).alias("next_date"),
        lead(label).over(window).alias("next_label"),
        *[
            coalesce(features[name].cast("double"), lit(0.0)).alias(name)
            for name in FEATURES
        ],
    )


def forecast_next_direction(
    series: DataFrame, train_fraction: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Train on the earliest ``train_fraction`` of the dates and forecast every later bar."""
    examples = materialize(with_next_day_features(series))
    calendar = build_trading_calendar(examples)
    train_dates = calendar.filter(
        col("day_no") <= ceil(train_fraction * calendar.count())
    )
    cutoff = date_literal(train_dates.agg(F.max("trade_date")).first()[0])

    # The label comes from the next bar, which must also be within the cutoff to avoid leakage.
    is_train = (col("next_date") <= cutoff) & col("next_label").isNotNull()
    train = examples.filter(is_train).withColumnRenamed("next_label", "label")
    model = fit_direction_model(train, FEATURES, _REGULARIZATION)
    smoothed_probabilities = [
        (
            (1 - _PROBABILITY_SMOOTHING) * col(name)
            + _PROBABILITY_SMOOTHING / len(DIRECTIONS)
        ).alias(name)
        for name in PROBABILITIES.values()
    ]
    predictions = predict_direction(model, examples.filter(col("trade_date") > cutoff))
    return predictions.select(
        *BAR_KEY, "next_label", *smoothed_probabilities, "predicted_label"
    )
