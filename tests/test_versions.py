"""Tests for the stored bar version history (SCD Type 2), using synthetic feeds."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from barwright.operators import versions
from barwright.operators.bars import has_bar_key
from barwright.plans.versions import (
    BAR_VERSION_HISTORY_SQL,
    VersionedBars,
    bar_version_history,
)
from barwright.sources.stored import PartitionedTable
from barwright.sources.tables import read_series, read_updates
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    rows_of,
    stop_after,
    write_data_folder,
)

DAY = date(2024, 3, 10)
VERSION_COLUMNS = (
    "ticker",
    "version_no",
    "valid_from",
    "valid_to",
    "update_id",
    "close_price",
)


def at(minute: int) -> datetime:
    """Return 02:00 plus `minute` minutes on a day when the session time zone skips that hour (DST)."""
    return datetime(2024, 3, 10, 2) + timedelta(minutes=minute)


def bar(bar_id: int, ticker: str, close: float | None, trade_date: date = DAY) -> tuple:
    return bar_id, str(trade_date), None, None, None, close, None, ticker


def update(
    update_id: int,
    sent_minute: int,
    received_minute: int,
    ticker: str,
    close: float | None,
) -> tuple:
    return update_id, at(sent_minute), at(received_minute), *bar(0, ticker, close)[1:]


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> str:
    history = [
        bar(1, "A", 9.0),
        bar(2, "A", 10.0),
        bar(3, "QUIET", 5.0, date(2024, 3, 8)),
    ]
    feed = [
        update(1, 1, 1, "A", 10.0),
        update(2, 2, 2, "A", 11.0),
        update(2, 2, 2, "A", 11.0),
        update(4, 4, 4, "A", 11.0),
        # Stale update: sent after the one that opened the version, but before the no-op update 4.
        update(3, 3, 5, "A", 99.0),
        update(5, 6, 7, "A", 98.0),
        update(6, 6, 7, "A", 10.0),
        update(7, 3, 3, "NEW", NAN),
        update(8, 8, 8, "NEW", None),
        update(9, 9, 9, "NEW", 0.0),
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("story"), daily_bars=history, bar_updates=feed
    )


EXPECTED_VERSIONS = [
    ("A", 1, None, at(2), None, 10.0),
    ("A", 2, at(2), at(7), 2, 11.0),
    ("A", 3, at(7), None, 6, 10.0),
    ("NEW", 1, at(3), at(9), 7, None),
    ("NEW", 2, at(9), None, 9, 0.0),
    ("QUIET", 1, None, None, None, 5.0),
]


def test_version_history_and_point_in_time_reads(spark, story, tmp_path):
    assert_rows_equal(
        bar_version_history(spark, story, str(tmp_path), batches=2).select(
            *VERSION_COLUMNS
        ),
        EXPECTED_VERSIONS,
    )
    bars = VersionedBars(spark, str(tmp_path))
    for minute, closes in {
        0: {"A": 10.0},
        2: {"A": 11.0},
        7: {"A": 10.0, "NEW": None},
    }.items():
        snapshot_df = bars.as_known_at(at(minute)).select("ticker", "close_price")
        assert_rows_equal(snapshot_df, [*closes.items(), ("QUIET", 5.0)])
    assert [path.name for path in tmp_path.glob("data/part=2024-03-08/*")] == ["side=0"]

    bars.apply(read_updates(spark, story).filter("update_id < 6"))
    assert_rows_equal(bars.read().select(*VERSION_COLUMNS), EXPECTED_VERSIONS)


def test_interrupted_run_completes_on_restart(spark, story, tmp_path):
    with stop_after(PartitionedTable, "_write", 3):
        bar_version_history(spark, story, str(tmp_path), batches=2)
    assert_rows_equal(
        bar_version_history(spark, story, str(tmp_path), batches=1).select(
            *VERSION_COLUMNS
        ),
        EXPECTED_VERSIONS,
    )


def test_same_timestamp_across_batches_creates_no_zero_length_version(spark, tmp_path):
    history = [bar(1, "BACK", 10.0), bar(2, "ON", 10.0)]
    feed = [update(1, 1, 5, "BACK", 11.0), update(2, 1, 5, "ON", 11.0)]
    feed += [update(3, 2, 5, "BACK", 10.0), update(4, 2, 5, "ON", 12.0)]
    data_dir = write_data_folder(
        tmp_path / "input", daily_bars=history, bar_updates=feed
    )
    bars = VersionedBars(spark, f"{tmp_path}/versions")
    bars.create(read_series(spark, data_dir))
    for batch_filter in ("update_id <= 2", "update_id > 2", "update_id <= 2"):
        bars.apply(read_updates(spark, data_dir).filter(batch_filter))
    assert_rows_equal(
        bars.read().select(*VERSION_COLUMNS),
        [
            ("BACK", 1, None, None, None, 10.0),
            ("ON", 1, None, at(5), None, 10.0),
            ("ON", 2, at(5), None, 4, 12.0),
        ],
    )


def test_hot_key_spanning_multiple_blocks(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    sent_minutes = [rng.randrange(300) for _ in range(600)]
    feed = [
        update(
            i,
            minute,
            minute + rng.choice([0, 0, 1, 3, 90]),
            "HOT",
            rng.choice([1.0, 2.0]),
        )
        for i, minute in enumerate(sent_minutes)
    ]
    expected = []
    for received_at in sorted({row[2] for row in feed}):
        latest_update = max(
            (row for row in feed if row[2] <= received_at),
            key=lambda row: (row[1], row[0]),
        )
        if not expected or expected[-1][-1] != latest_update[7]:
            expected.append(
                [
                    "HOT",
                    len(expected) + 1,
                    received_at,
                    None,
                    latest_update[0],
                    latest_update[7],
                ]
            )
    for version, next_version in zip(expected, expected[1:]):
        version[3] = next_version[2]

    data_dir = write_data_folder(tmp_path, bar_updates=feed + feed[::7])
    result_df = bar_version_history(spark, data_dir, batches=2)
    assert sorted(rows_of(result_df, *VERSION_COLUMNS)) == list(map(tuple, expected))
    assert_matches_sql(result_df, data_dir, BAR_VERSION_HISTORY_SQL)


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[int]:
    """Record the per-partition row counts of every subsequent `repartitionByRange` call."""
    dataframe_cls = type(spark.range(0))
    partition_sizes = []
    original_repartition = dataframe_cls.repartitionByRange

    def spy_repartition(df, *args):
        repartitioned_df = original_repartition(df, *args)
        partition_sizes.extend(
            size
            for _, size in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        return repartitioned_df

    monkeypatch.setattr(dataframe_cls, "repartitionByRange", spy_repartition)
    return partition_sizes


def test_shuffles_updates_once_and_skips_closed_versions(spark, tmp_path, shuffled):
    feed = [update(i, i, i, "A", float(i)) for i in range(1, 302)]
    data_dir = write_data_folder(
        tmp_path / "input", daily_bars=[bar(1, "A", 0.0)], bar_updates=feed
    )
    bars = VersionedBars(spark, f"{tmp_path}/versions")
    bars.create(read_series(spark, data_dir))
    for batch_filter, batch_size in {
        "update_id <= 300": 300,
        "update_id > 300": 1,
    }.items():
        shuffled.clear()
        bars.apply(read_updates(spark, data_dir).filter(batch_filter))
        assert batch_size <= sum(shuffled) <= batch_size + 3
    assert_matches_sql(bars.read(), data_dir, BAR_VERSION_HISTORY_SQL)


def test_burst_at_same_timestamp_does_not_skew_partitions(
    spark, tmp_path, as_if_large, shuffled
):
    feed = [update(i, i, i, "HOT", float(i // 70)) for i in range(200)]
    feed += [update(i, 100, 100, "HOT", float(i)) for i in range(200, 500)]
    feed += [feed[150]] * 300
    data_dir = write_data_folder(
        tmp_path, daily_bars=[bar(1, "HOT", 0.0)], bar_updates=feed
    )
    assert_matches_sql(
        bar_version_history(spark, data_dir, batches=1),
        data_dir,
        BAR_VERSION_HISTORY_SQL,
    )
    assert max(shuffled) <= len(feed) / 8


def test_skewed_keys_with_same_timestamp_split_across_batches(spark, tmp_path):
    rng = random.Random(5)
    tickers = [f"T{i}" for i in range(40)]
    feed = [
        update(
            i,
            rng.randrange(i // 10 + 3),
            70 + i // 100,
            ticker,
            rng.choice([1.0, None]),
        )
        for i, ticker in enumerate(rng.choices([*tickers, *["HOT"] * 20], k=600))
    ]
    history = [bar(i, ticker, 1.0) for i, ticker in enumerate(tickers[::2])]
    data_dir = write_data_folder(
        tmp_path / "input", daily_bars=history, bar_updates=feed + feed[::9]
    )
    bars = VersionedBars(spark, f"{tmp_path}/versions")
    bars.create(read_series(spark, data_dir))
    for first_id, last_id in ((0, 49), (50, 549), (550, 599), (0, 249)):
        bars.apply(
            read_updates(spark, data_dir).filter(
                col("update_id").between(first_id, last_id)
            )
        )
    assert_matches_sql(bars.read(), data_dir, BAR_VERSION_HISTORY_SQL)


@pytest.mark.parametrize("tickers", [1, 40])
def test_batch_is_read_once_and_not_left_cached(spark, tmp_path, tickers):
    feed = [update(i, i, i, f"T{i % tickers}", float(i)) for i in range(120)]
    data_dir = write_data_folder(tmp_path / "input", bar_updates=feed)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    updates_df = read_updates(spark, data_dir)
    bars = VersionedBars(spark, f"{tmp_path}/versions")
    batch_df = updates_df.mapInArrow(count_rows, updates_df.schema)
    bars.apply(batch_df)
    assert rows_read.value == len(feed)
    assert not batch_df.filter(has_bar_key()).storageLevel.useDisk
    assert_matches_sql(bars.read(), data_dir, BAR_VERSION_HISTORY_SQL)


def test_short_histories_with_dirty_rows_do_not_materialize_versions(
    spark, tmp_path, monkeypatch
):
    closes = [1.0, None, NAN, 2.0, 2.0, 1.0, 3.0]
    feed = [update(i, i % 50, i // 60, f"T{i % 40}", closes[i % 7]) for i in range(200)]
    feed += [*feed[::9], update(200, 1, 1, None, 1.0), update(201, 1, 1, "", 1.0)]
    history = [
        bar(1, "T0", 1.0),
        bar(1, "T0", 1.0),
        bar(2, "T1", None),
        bar(3, None, 1.0),
    ]
    data_dir = write_data_folder(tmp_path, daily_bars=history, bar_updates=feed)
    original_materialize = versions.materialize
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(versions, "materialize", spy_materialize)
    assert_matches_sql(
        bar_version_history(spark, data_dir, batches=1),
        data_dir,
        BAR_VERSION_HISTORY_SQL,
    )
    assert all(df.isEmpty() for df in materialized_dfs)
