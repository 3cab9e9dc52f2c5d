"""Scalability regression tests for the physical plans of the main queries."""

import re

import pytest

from barwright.operators import correlations, quality
from barwright.operators.bars import filter_tickers
from barwright.operators.profile import profile_history
from barwright.operators.returns import get_non_null_returns
from barwright.plans import (
    analytics,
    features,
    feed,
    indicators,
    market,
    profiling,
    regression,
)
from barwright.sources.tables import read_history, read_series, read_watchlists
from tests.support import get_physical_plan, rows_of

EXPECTED_SHUFFLE_COUNTS = {
    analytics.daily_returns: 0,
    analytics.market_return: 2,
    profiling.column_profile: 1,
    profiling.feature_correlation: 1,
    features.train_test_split: 1,
    features.lag_features: 2,
    features.direction_labels: 2,
    features.current_moving_average: 2,
    regression.per_ticker_price_models: 2,
    indicators.rolling_volatility: 2,
    indicators.moving_average_crossovers: 2,
    indicators.direction_streaks: 2,
    indicators.max_drawdown: 2,
    indicators.unusual_bars: 2,
    market.daily_top_movers: 2,
    feed.market_return_as_known: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs_or_joins(
    spark, awkward, query
):
    plan = get_physical_plan(query(spark, awkward))
    assert plan.count("FileScan") == 1
    assert len(re.findall(r"\bExchange", plan)) == EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Python|Pandas|Arrow|Join", plan)


def test_duplicate_bars_are_partially_aggregated_before_first_shuffle(spark, awkward):
    before_first_shuffle = get_physical_plan(
        features.lag_features(spark, awkward)
    ).split("Exchange")[-1]
    assert re.search(
        r"HashAggregate.*partial_max_by\(close_price", before_first_shuffle
    )


def test_scan_prunes_unused_columns(spark, awkward):
    plan = get_physical_plan(features.lag_features(spark, awkward))
    assert (
        "struct<bar_id:bigint,trade_date:string,close_price:double,ticker:string>"
        in plan
    )


def test_ticker_filter_is_pushed_down_to_scan(spark, awkward):
    plan = get_physical_plan(
        filter_tickers(read_series(spark, awkward), ["AAA", "AAC'W"])
    )
    assert re.search(r"PushedFilters: \[.*In\(ticker", plan)


def test_daily_top_movers_applies_window_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(market.daily_top_movers(spark, awkward)),
    )


def test_quarantine_does_not_reshuffle_history(spark, awkward):
    history_df = read_history(spark, awkward)
    plan = get_physical_plan(
        quality.get_quarantined_bars(history_df, quality.get_valid_bars(history_df))
    )
    assert plan.count("FileScan") == 1 and not re.search(r"\bExchange", plan)


def test_history_profiles_share_single_scan(spark, awkward):
    assert (
        get_physical_plan(profile_history(read_history(spark, awkward))).count(
            "FileScan"
        )
        == 1
    )


def test_pair_in_multiple_small_watchlists_is_correlated_once(spark, awkward):
    returns_df = get_non_null_returns(read_series(spark, awkward))
    watchlists_df = read_watchlists(spark, awkward)
    schema = "ticker_a string, ticker_b string, lists bigint, days bigint, correlation double"
    build_rows = correlations._pair_rows
    pairs = rows_of(
        correlations._map_watchlist_pairs(
            returns_df, watchlists_df, 60, 99, build_rows, schema
        )
    )
    assert (
        len(pairs) == len({pair[:2] for pair in pairs}) < sum(pair[2] for pair in pairs)
    )
