"""Tests for indicators on short series with hand-computed expected values."""

import math

from barwright.operators import indicators
from barwright.schema import BAR_KEY_SCHEMA
from barwright.workspace import small_table
from tests.support import assert_rows_equal, day, rows_of


def closes(spark, *prices):
    """Build daily bars for one ticker from day 0, opening at 100 and closing at ``prices``."""
    rows = [("A", day(i), 100.0, price, 10) for i, price in enumerate(prices)]
    schema = f"{BAR_KEY_SCHEMA}, open_price double, close_price double, volume bigint"
    return small_table(spark, rows, schema)


def test_max_drawdown_breaks_ties_by_earliest_date(spark):
    result = indicators.compute_max_drawdown(
        closes(spark, 8, 10, 10, 5, None, 0, 10, 20, 10)
    )
    assert_rows_equal(result, [("A", 50.0, day(1), day(3), day(6))])


def test_non_decreasing_prices_have_null_drawdown_dates(spark):
    assert_rows_equal(
        indicators.compute_max_drawdown(closes(spark, 1, 1, 2)),
        [("A", 0.0, None, None, None)],
    )


def test_null_label_ends_streak(spark):
    result = indicators.find_streaks(closes(spark, 1, 2, 3, None, 4, 5, 6, 7, 7, 7, 7))
    expected = [
        (day(5), day(7), "UP", 3, 4.0, 7.0),
        (day(8), day(10), "UNCHANGED", 3, 7.0, 7.0),
    ]
    assert_rows_equal(result.drop("ticker"), expected)


def test_equal_moving_averages_do_not_trigger_crossover(spark):
    result = indicators.find_crossovers(
        closes(spark, 1, 2, 2, 3, 3, 2, None, 5), fast=1, slow=2
    )
    assert_rows_equal(
        result.select("trade_date", "side"), [(day(5), "below"), (day(7), "above")]
    )


def test_constant_returns_have_exactly_zero_volatility(spark):
    result = indicators.compute_rolling_volatility(
        closes(spark, 104.1, *[100.1] * 4), lengths=(2, 4)
    )
    rows = sorted(rows_of(result.drop("ticker")))
    assert_rows_equal(rows[2:3], [(day(3), 0.0, 2 * math.sqrt(252))])
    assert rows[3:] == [(day(4), 0.0, 0.0)]


def test_close_exactly_at_threshold_is_not_an_outlier(spark):
    result = indicators.find_outlier_bars(closes(spark, 0.7, 0.875, 0.7, 0.559), n=1)
    assert rows_of(result, "trade_date", "measure") == [(day(3), "close")]
