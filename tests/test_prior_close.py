"""Tests for comparing updates to the prior close, on a synthetic feed with injected bad records."""

from datetime import datetime

import pytest

from barwright.operators.feed import compare_to_prior_close
from barwright.plans.feed import update_vs_prior_close
from barwright.sources.tables import read_bars, read_updates
from tests.support import NAN, assert_rows_equal, day, write_data_folder


def bar(bar_id: int, ticker: str | None, date, close: float | None) -> tuple:
    return bar_id, date and str(date), None, None, None, close, None, ticker


def update(update_id: int, ticker: str | None, date, close: float | None) -> tuple:
    sent_at = datetime(2020, 2, 1, 10, update_id)
    return update_id, sent_at, sent_at, *bar(0, ticker, date, close)[1:]


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory) -> str:
    history = [
        bar(1, "A", day(0), 10.0),
        bar(2, "A", day(1), 99.0),
        bar(3, "A", day(1), None),
    ]
    feed = [
        *[update(1, "A", day(2), 11.0)] * 20,
        update(2, "A", day(2), 20.0),
        update(3, "A", day(3), NAN),
        update(4, "", day(3), 1.0),
        update(5, None, day(3), 1.0),
        update(6, "A", None, 1.0),
        update(7, "A", "2020-02-30", 1.0),
    ]
    data_dir = tmp_path_factory.mktemp("market")
    return write_data_folder(data_dir, daily_bars=history, bar_updates=feed)


CHANGES = [
    (1, "A", day(2), day(0), 10.0, 10.0),
    (2, "A", day(2), day(0), 10.0, 100.0),
    (3, "A", day(3), day(2), 20.0, None),
    (4, "", day(3), None, None, None),
]


def test_deduplicates_replayed_updates_and_drops_null_keys(spark, market):
    assert_rows_equal(update_vs_prior_close(spark, market), CHANGES)


def test_large_feed_is_scanned_once_for_bars_and_once_for_updates(
    spark, market, as_if_large
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    updates = read_updates(spark, market)
    feed = updates.mapInArrow(count_rows, updates.schema)
    assert_rows_equal(compare_to_prior_close(read_bars(spark, market), feed), CHANGES)
    assert rows_read.value == 2 * updates.count()
