"""Tests for distinguishing stock splits from bad ticks, split adjustment and ticker aliases."""

from itertools import product

from barwright.operators import repairs
from barwright.schema import BAR_KEY_SCHEMA, MEASURES_SCHEMA
from barwright.workspace import small_table
from tests.support import assert_rows_equal, day


def make_flat_bars(spark, prices_by_ticker: dict[str, list[float]]):
    rows = [
        (ticker, day(i), *[float(price)] * 4, 1200 // price)
        for ticker, prices in prices_by_ticker.items()
        for i, price in enumerate(prices)
    ]
    return small_table(spark, rows, f"{BAR_KEY_SCHEMA}, {MEASURES_SCHEMA}")


def test_split_requires_persistent_price_change_by_common_ratio(spark):
    series_df = make_flat_bars(
        spark,
        {
            "SPLIT": [61, 59, 60, 20, 21, 20],
            "BAD_TICK": [6, 6, 6, 60, 6, 6, 6],
            "CRASH": [60, 60, 60, 24, 24, 24],
            "TOO_SOON_TO_TELL": [60, 60, 60, 30, 30],
        },
    )
    actual_df = repairs.with_split_ratio(series_df).select(
        "ticker", "trade_date", "split_ratio"
    )
    assert_rows_equal(actual_df.dropna(), [("SPLIT", day(3), 3.0)])


def test_detects_split_despite_nearby_invalid_bar(spark):
    # Each case maps a price index (0 = open, 3 = close) to its corrupted value.
    corruptions = [{3: None}, {3: -1.0}, {0: None}, {0: 0.0}, {0: None, 3: None}]
    rows, expected = [], []
    for corruption, corrupt_day in product(corruptions, range(2, 8)):
        for i in range(10):
            prices = dict.fromkeys(range(4), 60.0 if i < 5 else 30.0)
            prices |= corruption if i == corrupt_day else {}
            rows.append((f"{corruption} {corrupt_day}", day(i), *prices.values(), 1))
        expected.append(
            (
                f"{corruption} {corrupt_day}",
                day(6 if (len(corruption), corrupt_day) == (2, 5) else 5),
                2.0,
            )
        )
    series_df = small_table(spark, rows, f"{BAR_KEY_SCHEMA}, {MEASURES_SCHEMA}")
    actual_df = repairs.with_split_ratio(series_df).select(
        "ticker", "trade_date", "split_ratio"
    )
    assert_rows_equal(actual_df.dropna(), expected)


def test_adjusted_bars_are_continuous_across_split_and_reverse_split(spark):
    adjusted_df = repairs.adjust_for_splits(
        make_flat_bars(spark, {"A": [60] * 4 + [20] * 4 + [100] * 4})
    )
    assert_rows_equal(
        adjusted_df.select("open_price", "close_price", "volume"),
        [(100.0, 100.0, 12.0)] * 12,
    )


def test_aliases_resolve_to_existing_ticker(spark):
    fullwidth_ticker = "\N{FULLWIDTH LATIN CAPITAL LETTER A}\N{FULLWIDTH FULL STOP}B"
    series_df = make_flat_bars(
        spark, {"A.B": [1], " a.b": [1, 1, 1], fullwidth_ticker: [1], "unknown": [1]}
    )
    assert_rows_equal(
        repairs.find_ticker_aliases(series_df),
        [(" a.b", "A.B", 3, 2), (fullwidth_ticker, "A.B", 1, 0)],
    )
