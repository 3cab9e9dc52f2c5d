"""Test that every query with a reference SQL definition returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from threading import Lock

import pytest

from barwright.catalog import all_queries, get_query_sql
from tests.support import assert_matches_sql, sample_data_dir

QUERIES = {name: query for name, query in all_queries().items() if get_query_sql(query)}

MAIN_QUERIES = [
    "market_analytics_job",
    "price_forecast_job",
    "return_beside_market",
    "volatility_ranking",
    "lag_features",
    "direction_labels",
    "merge_bar_updates",
    "watchlist_daily_return",
    "watchlist_value_at_risk",
    "momentum_portfolios",
]

# On large inputs, these queries use a different code path or cross block boundaries.
SIZE_DEPENDENT_QUERIES = [
    "traded_value_ranking",
    "ticker_encoding",
    "market_index",
    "walk_forward_backtest",
    "feed_revision_audit",
    "update_moving_average",
    "update_vs_prior_close",
    "intraday_trading_measures",
    "watched_bars",
    "watchlist_daily_return",
    "watchlist_leaders",
    "comovement_groups",
]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), data_dir, get_query_sql(query))


@pytest.fixture(scope="class")
def started(request, spark, awkward, empty):
    """Submit the class's selected test cases and yield their futures, keyed by query and dataset.

    Four cases run concurrently because a single query on small tables leaves cores idle.
    """
    data_dirs = {"faults": awkward, "empty": empty}
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    # Lock per query, since concurrent runs would share its view or database table.
    query_locks = {name: Lock() for name in QUERIES}

    def run_case(name: str, data: str) -> None:
        with query_locks[name]:
            assert_query_matches_sql(
                spark, name, data_dirs.get(data) or sample_data_dir(data)
            )

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


class TestAgainstSql:
    @pytest.mark.parametrize(
        ("data", "name"),
        [*product(["faults", "empty"], QUERIES), *product(["sf0.01"], MAIN_QUERIES)],
    )
    def test_query(self, started, data, name):
        started[name, data].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_path_matches_sql(spark, awkward, as_if_large, name):
    assert_query_matches_sql(spark, name, awkward)
