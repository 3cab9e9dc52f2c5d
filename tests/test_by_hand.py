"""Tests for reports on synthetic bars against hand-computed values: ties, nulls and boundaries."""

import math
from datetime import date, datetime

import pytest

from barwright.plans import (
    analytics,
    classification,
    features,
    feed,
    indicators,
    market,
    profiling,
    quality,
    regression,
    watchlists,
)
from tests import brute_force
from tests.support import NAN, assert_rows_equal, day, rows_of, write_data_folder

FRI = date(2021, 12, 31)
MON = date(2022, 1, 3)
TUE = date(2022, 1, 4)
WED = date(2022, 1, 5)
START_DATE = date(2022, 1, 1)


def history(*bars: tuple) -> list[tuple]:
    """Build raw bar rows from (ticker, date, open, close, volume), with high 99 and low 1."""
    return [
        (bar_id, str(trade_date), open_price, 99.0, 1.0, close, volume, ticker)
        for bar_id, (ticker, trade_date, open_price, close, volume) in enumerate(
            bars, start=1
        )
    ]


def update(
    update_id: int,
    sent_time: str,
    received_time: str,
    ticker: str,
    trade_date: date,
    close: float | None,
):
    """Build a bar update row sent and received on ``WED``, with an open price of 10."""
    timestamps = (
        datetime.fromisoformat(f"{WED} {time_of_day}")
        for time_of_day in (sent_time, received_time)
    )
    return update_id, *timestamps, str(trade_date), 10.0, 99.0, 1.0, close, 1, ticker


@pytest.fixture(scope="module")
def small(tmp_path_factory) -> str:
    bars = history(
        ("A", FRI, 10.0, 10.0, 100),
        ("A", MON, 10.0, 50.0, 100),
        ("A", MON, 10.0, 12.0, 100),
        ("A", TUE, 10.0, 9.0, None),
        ("B", FRI, 20.0, 22.0, 50),
        ("B", TUE, 20.0, 22.0, 200),
        ("B", "soon", 20.0, NAN, 150),
        ("", "", None, None, None),
    )
    updates = [
        update(1, "09:59:00", "10:00:00", "A", WED, 11.0),
        update(1, "09:59:00", "10:00:00", "A", WED, 11.0),
        update(2, "10:30:00", "12:30:00.5", "A", WED, 13.0),
        update(3, "11:30:00", "11:30:01", "A", WED, 15.0),
        update(4, "18:00:00", "18:00:00", "A", TUE, None),
        update(5, "16:00:00", "16:00:01", "NEW", WED, 8.0),
    ]
    header = "TICKER,date,open,high,low,close,volume"
    files = [
        (
            1,
            "x.csv",
            datetime(2022, 2, 2),
            f"{header}\nA,{TUE},10,99,1,9,\nB,{FRI},1,1,1,1,1",
        ),
        (
            2,
            "x.csv",
            datetime(2022, 2, 2),
            f"{header}\nB,{FRI},21,99,1,22,N/A\nB,{MON},1,1,1,1,1",
        ),
        (3, "y.csv", datetime(2022, 2, 1), f"{header}\nA,{TUE},1,1,1,1,1"),
    ]
    watchlist_rows = [(1, "A"), (1, "A"), (1, "B"), (2, "B"), (3, "a"), (3, None)]
    data_dir = tmp_path_factory.mktemp("small")
    return write_data_folder(
        data_dir,
        daily_bars=bars,
        bar_updates=updates,
        bar_files=files,
        watchlists=watchlist_rows,
    )


# Daily percentage returns are 0, 20, -10 for A and 10, missing, 10 for B.
EXPECTED = {
    features.classifier_input_table: [
        ("A", MON, [10.0, 99.0, 1.0, 12.0], "UP", 2, "UP"),
        ("A", TUE, [10.0, 99.0, 1.0, 9.0], "DOWN", 0, "DOWN"),
        ("B", TUE, [20.0, 99.0, 1.0, 22.0], "UNCHANGED", 1, "UNCHANGED"),
    ],
    quality.history_gaps: [("B", FRI, TUE, 1)],
    quality.reconcile_files_with_history: [
        ("A", TUE, 1, "equal", None),
        ("B", FRI, 2, "different", "open,volume"),
        ("B", MON, 2, "missing", None),
    ],
    feed.feed_revision_audit: [
        ("A", 4, 1, 2, 1, 1, 1, 7200.5),
        ("NEW", 1, 0, 1, 0, 0, 0, 1.0),
    ],
    feed.update_vs_prior_close: [
        (1, "A", WED, MON, 12.0, -100 / 12),
        (2, "A", WED, MON, 12.0, 100 / 12),
        (3, "A", WED, MON, 12.0, 25.0),
        (4, "A", TUE, MON, 12.0, None),
        (5, "NEW", WED, None, None, None),
    ],
    feed.market_return_as_known: [
        *((TUE, hour, 0, None) for hour in range(10, 18)),
        *((WED, hour, 1, 10.0) for hour in (10, 11)),
        *((WED, hour, 1, 50.0) for hour in range(12, 17)),
        (WED, 17, 2, 15.0),
    ],
    market.ticker_scorecard: [
        ("A", 2021, 1, 0.0, None, 1.0, None),
        ("A", 2022, 2, 5.0, 30.0, 1.2, 0.5),
        ("B", 2021, 1, 10.0, None, 1.1, None),
        ("B", 2022, 1, 10.0, None, 4.4, 0.0),
    ],
    market.monthly_leaders: [
        (date(2021, 12, 1), "traded_value", 1, "B", 1.1),
        (date(2021, 12, 1), "traded_value", 2, "A", 1.0),
        (START_DATE, "traded_value", 1, "B", 4.4),
        (START_DATE, "traded_value", 2, "A", 1.2),
        (START_DATE, "volatility", 1, "A", math.sqrt(450 * 252)),
    ],
    market.market_breadth: [
        (FRI, 0, 0, 0, 2, 0, 0, 0),
        (MON, 1, 0, 0, 0, 100, 0, 1),
        (TUE, 0, 1, 1, 0, 0, 0, 0),
    ],
    market.market_index: [
        (FRI, 5.0, 110 / 21, 105.0, 2210 / 21),
        (MON, 20.0, 20.0, 126.0, 1.2 * 2210 / 21),
        (TUE, 0.0, 10.0, 126.0, 1.32 * 2210 / 21),
    ],
    indicators.period_bars: [
        (ticker, period, start, *metrics)
        for ticker, starts, metrics in [
            (
                "A",
                (date(2021, 12, 27), date(2021, 12, 1)),
                (1, 10.0, 99.0, 1.0, 10.0, 100, 0.0),
            ),
            ("A", (MON, START_DATE), (2, 10.0, 99.0, 1.0, 9.0, 100, -10.0)),
            (
                "B",
                (date(2021, 12, 27), date(2021, 12, 1)),
                (1, 20.0, 99.0, 1.0, 22.0, 50, 10.0),
            ),
            ("B", (MON, START_DATE), (1, 20.0, 99.0, 1.0, 22.0, 200, 10.0)),
        ]
        for period, start in zip(("week", "month"), starts)
    ],
    watchlists.watched_bars: [
        (1, "A", FRI, 10.0, 100),
        (2, "A", MON, 50.0, 100),
        (3, "A", MON, 12.0, 100),
        (4, "A", TUE, 9.0, None),
        (5, "B", FRI, 22.0, 50),
        (6, "B", TUE, 22.0, 200),
        (7, "B", None, None, 150),
    ],
    watchlists.watchlist_daily_return: [
        (1, FRI, 2, 5.0, 5.0),
        (1, MON, 1, 20.0, 20.0),
        (1, TUE, 2, 0.0, 0.0),
        (2, FRI, 1, 10.0, 5.0),
        (2, TUE, 1, 10.0, 0.0),
    ],
    # This report includes the superseded and undated rows, so A's returns are 0, 400, 20 and -10.
    watchlists.watchlist_leaders: [
        (1, 2, 3, "A", 2.4, "A", math.sqrt(160_500 - 410**2 / 4)),
        (2, 1, 2, "B", 1.83, "B", 0.0),
        (3, 0, 0, None, None, None, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, small, query):
    assert_rows_equal(query(spark, small), EXPECTED[query])


def test_column_profile_counts_empty_strings_but_not_nan(spark, small):
    column_stats = {
        row[0]: row[1:] for row in rows_of(profiling.column_profile(spark, small))
    }
    stddev = math.sqrt((3793 - 125**2 / 6) / 5)
    assert len(column_stats) == 7
    assert_rows_equal(
        [column_stats["close_price"]], [(8, 6, 125 / 6, stddev, 9.0, 50.0, None, None)]
    )
    assert column_stats["high_price"] == (8, 8, 99.0, 0.0, 99.0, 99.0, None, None)
    assert column_stats["trade_date"] == (8, 8, None, None, None, None, "", "soon")
    assert column_stats["ticker"] == (8, 8, None, None, None, None, "", "B")


def test_top_movers_breaks_ties_by_ticker_and_keeps_top_five(spark, tmp_path):
    closes = {
        **dict.fromkeys("aEDCB", 11.0),
        "Z": 12.0,
        "FLAT": 10.0,
        "NONE": None,
        "L": 9.0,
    }
    bars = history(
        *((ticker, MON, 10.0, close, None) for ticker, close in closes.items())
    )
    movers_df = market.daily_top_movers(
        spark, write_data_folder(tmp_path, daily_bars=bars)
    )
    gainers = [("gainer", rank, ticker) for rank, ticker in enumerate("ZBCDE", start=1)]
    assert_rows_equal(
        movers_df.select("side", "place", "ticker"), [*gainers, ("loser", 1, "L")]
    )


def test_beta_requires_twenty_returns(spark, tmp_path):
    # With a market return of m, WILD returns 2m - 1, CALM 1 and SHORT m.
    returns = {"WILD": range(-1, 39, 2), "CALM": [1] * 20, "SHORT": range(19)}
    bars = [
        (t, day(i), 100.0, 100.0 + r, 1)
        for t in returns
        for i, r in enumerate(returns[t])
    ]
    betas_df = market.market_beta(
        spark, write_data_folder(tmp_path, daily_bars=history(*bars))
    )
    assert_rows_equal(
        betas_df, [("WILD", 20, 2.0, -1.0, 1.0), ("CALM", 20, 0.0, 1.0, None)]
    )


def test_direction_rule_accuracy_with_daily_gap_up_and_intraday_decline(
    spark, tmp_path
):
    bars = history(*(("A", day(i), 12.0 + i, 10.0 + i, 1) for i in range(30)))
    n_test = sum(brute_force.digest("A", day(i)) >= "b333" for i in range(1, 30))
    assert_rows_equal(
        classification.direction_rule_accuracy(
            spark, write_data_folder(tmp_path, daily_bars=bars)
        ),
        [
            ("majority", n_test, n_test, 1.0, 0.0),
            ("intraday", n_test, 0, 0.0, 1.0),
            ("overnight", n_test, n_test, 1.0, 0.0),
        ],
    )


def test_reports_top_ticker_when_metric_is_null(spark, tmp_path):
    csv_text = "date,open,close,ticker\n2022-01-03,10,11,B\n2022-01-03,10,12,A\n2022-01-03,10,13,"
    data_dir = write_data_folder(
        tmp_path, bar_files=[(1, "bars.csv", datetime(2022, 1, 4), csv_text)]
    )
    assert_rows_equal(
        analytics.market_analytics_job(spark, data_dir),
        [
            ("market_return", MON, None, 20.0),
            ("most_traded", None, "A", None),
            ("most_volatile", None, "A", None),
        ],
    )


def test_trading_measures_count_only_incremental_volume(spark, tmp_path):
    def make_tick(
        update_id: int,
        sent_time: str,
        ticker: str,
        close: float,
        volume: int | None,
        trade_date=WED,
    ):
        return (
            *update(update_id, sent_time, "17:00", ticker, trade_date, close)[:-2],
            volume,
            ticker,
        )

    ticks = [
        make_tick(9, "10:00", "A", 10.0, 100),
        make_tick(2, "10:01", "A", 20.0, 80),
        make_tick(3, "10:01", "A", 20.0, None),
        make_tick(4, "10:02", "A", 0.0, 900),
        make_tick(5, "10:03", "A", 7.0, 900, trade_date=TUE),
        *[make_tick(6, "10:04", "A", 40.0, 150)] * 2,
        make_tick(7, "10:00", "B", 5.0, -(2**63)),
    ]
    assert_rows_equal(
        feed.intraday_trading_measures(
            spark, write_data_folder(tmp_path, bar_updates=ticks)
        ),
        [
            ("A", WED, 4, 150, 3000.0, 20.0, 100 * math.sqrt(2) * math.log(2)),
            ("B", WED, 1, 0, 0.0, None, None),
        ],
    )


def test_forecast_report_includes_ticker_encoding_and_forecast(spark, tmp_path):
    bar_counts = {"B": 40, "A": 40, "C": 50, "SHORT": 10}
    bars = history(
        *(
            (t, day(i), 1.0, 100.0 + i, 1)
            for t in bar_counts
            for i in range(bar_counts[t])
        )
    )
    assert_rows_equal(
        regression.ticker_forecast_report(
            spark, write_data_folder(tmp_path, daily_bars=bars)
        ),
        [
            ("C", 2, 0, 144.5, 150.0),
            ("A", 2, 1, 134.5, 140.0),
            ("B", 2, None, 134.5, 140.0),
        ],
    )
