"""Tests for returns, traded value, volatility and profiling on small, hand-verifiable tables."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barwright.functions.parsing import parse_date
from barwright.functions.prices import mean_return, price_direction, round_half_away
from barwright.operators import profile, returns
from barwright.operators.bars import (
    clean_bars,
    drop_incomplete,
    filter_tickers,
    normalize_date,
)
from barwright.schema import HISTORY_SCHEMA
from barwright.workspace import small_table
from tests.support import INF, NAN, assert_rows_equal, day, rows_of

SAMPLE_BARS = [
    ("2020-01-02", 100.0, 112.0, 99.0, 110.0, 1000, "AAA"),
    ("2020-01-03", 110.0, 111.0, 98.0, 99.0, 2000, "AAA"),
    ("2020-01-06", 99.0, 100.0, 98.0, 99.0, 3000, "AAA"),
    ("2020-01-02", 50.0, 52.0, 49.0, 51.0, 4000, "BBB"),
    ("2020-01-03", 50.0, 53.0, 50.0, 52.0, 4000, "BBB"),
    ("2020-01-06", 50.0, 51.0, 47.0, 48.0, 1000, "BBB"),
]

# Synthetic test data with deliberate data quality errors.
DIRTY_BARS = [
    ("2020-01-02", 0.0, 5.0, 0.0, 4.0, 1000, "AAA"),
    ("2020-01-03", 4.0, 5.0, 3.0, None, 1000, "AAA"),
    ("2020-01-06", 4.0, 6.0, 4.0, 5.0, 1000, "AAA"),
    ("2020-01-07", 5.0, 5.0, 0.0, 0.0, 1000, "AAA"),
    ("2020-01-08", 2.0, 3.0, 2.0, 3.0, 1000, "AAA"),
    ("not-a-date", 10.0, 11.0, 10.0, 11.0, 500, "BBB"),
    ("2020-01-09", None, None, None, None, None, None),
]


def history(spark, rows):
    return small_table(
        spark, [(bar_id, *row) for bar_id, row in enumerate(rows)], HISTORY_SCHEMA
    )


@pytest.fixture
def tiny(spark):
    return clean_bars(history(spark, SAMPLE_BARS))


@pytest.fixture
def dirty(spark):
    return clean_bars(history(spark, DIRTY_BARS))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_undefined_returns_are_null(configure, dirty, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    actual = [r for (r,) in rows_of(returns.with_daily_return(dirty), "daily_return")]
    assert actual == [None, None, 25, -100, 50, 10, None]


def test_market_return_is_sorted_by_date(tiny):
    actual = rows_of(returns.avg_daily_return(tiny.repartition(5)))
    assert actual == [(day(1), 6), (day(2), -3), (day(5), -2)]


def test_null_date_bars_are_aggregated_but_get_no_market_return(dirty):
    assert rows_of(returns.avg_daily_return(dirty))[:2] == [(None, 10), (day(1), None)]
    trade_dates = rows_of(
        returns.with_market_return(dirty.repartition(5)), "trade_date"
    )
    assert trade_dates == [(day(offset),) for offset in (1, 2, 5, 6, 7, 8)]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([0.0001, 0.0002], 0.0002),
        ([-0.0001, -0.0002], -0.0002),
        ([1.1, 2.2, -3.2999, 0.0001], 0.0001),
        ([None, None], None),
        ([3e30, 1e30], 2e30),
        ([9e14, 9e14], 9e14),
    ],
)
def test_mean_return_rounds_ties_away_from_zero_and_handles_overflow(
    spark, values, mean
):
    df = small_table(spark, zip(values), "r double")
    assert_rows_equal(df.agg(mean_return(col("r"))), [(mean,)], tolerance=1e-15)


def test_round_half_away_matches_spark_round(spark):
    near_ties = "(id - 50000) / 2e4 + (id % 3 - 1) * pow(10, -(id % 17))"
    mixed_magnitudes = "(rand(1) - 0.5) * pow(10, id % 30 - 8)"
    edge_cases = "1e305, double('NaN'), double('-inf'), NULL"
    array_expr = f"array({near_ties}, {mixed_magnitudes}, {edge_cases})"
    df = spark.range(100_000).selectExpr(f"explode({array_expr}) AS x")
    actual = round_half_away(col("x"), 4)
    expected = F.round("x", 4)
    assert df.filter(
        ~actual.cast("string").eqNullSafe(expected.cast("string"))
    ).isEmpty()


def test_avg_traded_value_divides_by_non_null_volume_count(tiny, dirty):
    assert_rows_equal(
        returns.compute_avg_traded_value(tiny), [("AAA", 201.67), ("BBB", 153.33)]
    )
    assert_rows_equal(
        returns.compute_avg_traded_value(dirty),
        [("AAA", 2.4), ("BBB", 5.5), (None, None)],
    )


def test_volatility_scales_by_global_trading_day_count(tiny, dirty):
    def compute_volatility(bars_df, **options):
        return returns.compute_annualized_volatility(bars_df, **options).select(
            "ticker", "volatility"
        )

    assert rows_of(returns.trading_days(dirty)) == [(6,)]
    assert_rows_equal(
        compute_volatility(tiny), [("AAA", 17.320508), ("BBB", 7.211103)], 1e-6
    )
    assert_rows_equal(
        compute_volatility(dirty),
        [("AAA", 196.850197), ("BBB", None), (None, None)],
        1e-6,
    )
    assert_rows_equal(
        compute_volatility(filter_tickers(tiny, ["AAA"]), periods=100), [("AAA", 100.0)]
    )


def test_rankings_break_ties_by_ticker_with_nulls_last(spark):
    tied_rows = [
        (*row[:-1], ticker) for row in SAMPLE_BARS[:3] for ticker in (None, "b", "Z")
    ]
    bars_df = clean_bars(history(spark, tied_rows + SAMPLE_BARS[3:]))
    assert rows_of(returns.most_traded(bars_df, k=4), "ticker") == [
        ("Z",),
        ("b",),
        (None,),
        ("BBB",),
    ]
    assert rows_of(returns.most_volatile(bars_df), "ticker") == [("Z",)]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2023-1-05",
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-5 ",
    ]
    df = small_table(spark, zip([*valid, *invalid, None]), "text string")
    parsed = dict(rows_of(df.select("text", parse_date(col("text")))))
    assert {text: value for text, value in parsed.items() if value} == valid


def test_normalize_date_supports_custom_format(spark):
    df = small_table(spark, [("05.01.2020",), ("2020-01-05",)], "trade_date string")
    assert rows_of(normalize_date(df, "dd.MM.yyyy")) == [(day(4),), (None,)]


def test_direction_treats_nan_as_unchanged_and_null_as_unknown(spark):
    cases = [
        (2.0, 1.0, "UP"),
        (1.0, 1.0 + 1e-12, "DOWN"),
        (1.0, 1.0, "UNCHANGED"),
        (NAN, 1.0, "UNCHANGED"),
        (INF, INF, "UNCHANGED"),
        (None, NAN, None),
    ]
    df = small_table(spark, cases, "close double, before double, expected string")
    actual = rows_of(df.select(price_direction(col("close"), col("before"))))
    assert actual == rows_of(df, "expected")


def test_null_audit_distinguishes_empty_and_incomplete_rows(spark):
    raw_df = history(spark, DIRTY_BARS)
    assert rows_of(profile.audit_nulls(raw_df)) == [(7, 1, 2, 0, 1, 4, 6)]
    assert rows_of(profile.row_count(drop_incomplete(raw_df))) == [(5,)]


def test_constant_column_has_null_correlation(tiny):
    bars_df = tiny.withColumn("volume", lit(0.1)).repartition(3)
    matrix_df = profile.compute_correlation_matrix(bars_df, ["open_price", "volume"])
    assert rows_of(matrix_df, "correlation") == [(1.0,), (None,), (None,), (None,)]
