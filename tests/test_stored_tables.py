"""Tests for upserts, incremental refreshes and the nightly run, including restarts and reruns."""

from datetime import date, datetime, time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barwright import sql_fragments as sql
from barwright.operators.bars import bar_versions, updated_series
from barwright.operators.series import (
    find_earliest_changes,
    build_lag_table,
    filter_changed_with_lookback,
    with_lags,
)
from barwright.plans import maintenance, nightly
from barwright.schema import BAR_KEY, MEASURE_COLUMNS
from barwright.sources import stored
from barwright.sources.tables import read_bars, read_updates
from barwright.workspace import small_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    rows_of,
    run_sql,
    stop_after,
    write_data_folder,
)

JANUARY = date(2020, 1, 5)
MARCH = date(2020, 3, 5)
SCHEMA = "ticker string, trade_date date, version int"


@pytest.fixture
def table(spark, tmp_path) -> stored.PartitionedTable:
    table = stored.PartitionedTable(spark, str(tmp_path), SCHEMA, BAR_KEY)
    rows = [("A", JANUARY, 1), (None, JANUARY, 1), ("A", MARCH, 5)]
    table.create(small_table(spark, rows, SCHEMA))
    return table


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*.parquet"))


def test_upsert_writes_only_affected_partition_once(spark, table, tmp_path):
    table.upsert(small_table(spark, [("A", date(2020, 1, 6), 7)], SCHEMA))
    files_before = list_data_files(tmp_path)
    snapshot_df = table.read()
    table.upsert(small_table(spark, [(None, JANUARY, 0), ("B", JANUARY, 2)], SCHEMA))
    expected = [
        ("A", JANUARY, 1),
        (None, JANUARY, 0),
        ("B", JANUARY, 2),
        ("A", MARCH, 5),
    ]
    assert_rows_equal(table.read(), [*expected, ("A", date(2020, 1, 6), 7)])
    new_files = list_data_files(tmp_path) - files_before
    assert {path.parent.parent.name for path in new_files} == {f"part={JANUARY}"}
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 3
    assert_rows_equal(snapshot_df.select("version"), [(1,), (1,), (5,), (7,)])


def test_read_since_prunes_earlier_partitions(table):
    recent_df = table.read_since(MARCH)
    assert rows_of(recent_df) == [("A", MARCH, 5)]
    assert all(f"part={MARCH}" in path for path in recent_df.inputFiles())


def test_merge_on_read_table_writes_deltas_and_compacts_periodically(spark, tmp_path):
    table = stored.MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["ticker"], compact_every=2
    )
    latest_by_ticker, rows_written = {}, []
    for version, tickers in enumerate(
        [["A", "B", None], ["A"], [None], ["C"], ["B"], ["A"]]
    ):
        files_before, rows = list_data_files(tmp_path), [
            (ticker, MARCH, version) for ticker in tickers
        ]
        table.upsert(small_table(spark, rows, SCHEMA))
        rows_written.append(
            sum(
                pq.read_metadata(p).num_rows
                for p in list_data_files(tmp_path) - files_before
            )
        )
        latest_by_ticker |= dict(zip(tickers, rows))
        assert_rows_equal(table.read(), list(latest_by_ticker.values()))
    assert rows_written == [3, 1, 3, 1, 4, 1]


def test_older_version_does_not_overwrite_newer_version(spark, table):
    versions = [("A", MARCH, 4), ("A", JANUARY, 3), ("A", JANUARY, 2)]
    table.upsert(small_table(spark, versions, SCHEMA), ["version"])
    assert_rows_equal(
        table.read(), [("A", JANUARY, 3), (None, JANUARY, 1), ("A", MARCH, 5)]
    )


def test_upsert_preserves_rows_in_null_date_partition(spark, table):
    for ticker in "AB":
        table.upsert(small_table(spark, [(ticker, None, 1)], SCHEMA))
    assert_rows_equal(
        table.read().filter("trade_date IS NULL"), [("A", None, 1), ("B", None, 1)]
    )


def test_unknown_period_raises_value_error():
    with pytest.raises(ValueError, match="period"):
        stored.period_partition_expr("daily")


def test_upsert_can_delete_last_row_in_partition(spark, table):
    table.upsert(
        small_table(spark, [("A", MARCH, None, True)], f"{SCHEMA}, deleted boolean")
    )
    assert_rows_equal(table.read(), [("A", JANUARY, 1), (None, JANUARY, 1)])


def test_interrupted_write_leaves_table_unchanged(spark, table, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    table.upsert(small_table(spark, [("B", JANUARY, 2)], SCHEMA))
    # Truncate every new file to simulate a crash partway through writing it.
    for path in filter(Path.is_file, set(tmp_path.rglob("*")) - paths_before):
        path.write_bytes(b"")
    expected = [("A", JANUARY, 1), (None, JANUARY, 1), ("A", MARCH, 5)]
    assert_rows_equal(table.read(), expected)
    table.upsert(small_table(spark, [("C", JANUARY, 1)], SCHEMA))
    assert_rows_equal(table.read(), [*expected, ("C", JANUARY, 1)])


def test_interrupted_merge_restarts_with_different_batch_count(
    spark, awkward, tmp_path
):
    with stop_after(maintenance, "upsert_updates", calls=2):
        maintenance.merge_bar_updates(spark, awkward, str(tmp_path), batches=5)
    merged_df = maintenance.merge_bar_updates(spark, awkward, str(tmp_path), batches=2)
    assert_matches_sql(merged_df, awkward, maintenance.MERGE_BAR_UPDATES_SQL)

    rows_before = rows_of(merged_df.drop("action"))
    table = maintenance.get_bar_table(spark, str(tmp_path))
    maintenance.upsert_updates(
        table, read_updates(spark, awkward).filter("update_id % 3 = 0")
    )
    assert_rows_equal(
        table.read().select(*BAR_KEY, *MEASURE_COLUMNS, "update_id"), rows_before
    )


def test_market_return_refresh_is_idempotent(spark, awkward, tmp_path):
    maintenance.refresh_market_return(spark, awkward, str(tmp_path))
    october_files = list_data_files(tmp_path / "data" / "part=2022-10-01")
    rerun_df = maintenance.refresh_market_return(spark, awkward, str(tmp_path))
    assert_matches_sql(rerun_df, awkward, maintenance.REFRESH_MARKET_RETURN_SQL)
    assert october_files and october_files <= list_data_files(tmp_path)


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward, tmp_path):
    changes_df = maintenance.refresh_moving_averages(spark, awkward, str(tmp_path))
    assert set(rows_of(changes_df, "change_kind")) == {
        ("added",),
        ("changed",),
        ("removed",),
    }
    history_df = read_bars(spark, awkward)
    updates_df = read_updates(spark, awkward)
    final_df = updated_series(bar_versions(history_df, updates_df, ["close_price"]))
    table = maintenance.get_feature_table(spark, str(tmp_path))
    assert_rows_equal(table.read(), rows_of(build_lag_table(final_df), *table.columns))
    assert maintenance.refresh_moving_averages(spark, awkward, str(tmp_path)).isEmpty()


def test_lookback_extends_only_for_tickers_with_few_recent_bars(spark):
    days = {
        "DAILY": range(300),
        "HALTED": [*range(20), 280, 299],
        "DELISTED": range(20),
    }
    series_df = small_table(
        spark, [(t, day(i), i) for t in days for i in days[t]], SCHEMA
    )
    lookback_df = filter_changed_with_lookback(
        series_df, find_earliest_changes(series_df.filter("version >= 290")), depth=10
    )
    actual_df, expected_df = (
        with_lags(df, "version").filter(f"trade_date >= '{day(290)}'")
        for df in (lookback_df, series_df)
    )
    assert_rows_equal(actual_df, rows_of(expected_df))
    assert set(rows_of(lookback_df.filter("version < 200"), "ticker")) == {("HALTED",)}


def test_backdated_correction_reloads_history_only_for_affected_ticker(spark):
    series_df = small_table(
        spark, [(t, day(i), i) for t in "ABC" for i in range(800)], SCHEMA
    )
    changed_df = small_table(spark, [("A", day(60), 0), ("B", day(799), 0)], SCHEMA)
    lookback_df = filter_changed_with_lookback(
        series_df, find_earliest_changes(changed_df), depth=10
    )
    assert_rows_equal(
        lookback_df.groupBy("ticker").min("version"), [("A", 26), ("B", 765)]
    )


VALID_BARS_SQL = f"""
WITH {sql.BARS_CTE}, {sql.UPDATES_CTE}, {sql.FILE_BARS_CTE},
versions AS (
    SELECT *, bar_id AS id FROM bars
    UNION ALL BY NAME SELECT *, sent_at AS stated_at, update_id AS id FROM updates
    UNION ALL BY NAME SELECT *, delivered_at AS stated_at, file_id AS id FROM file_bars
),
sound AS (
    SELECT * FROM versions
    WHERE regexp_full_match(ticker, '[A-Z0-9.''-]+') AND low_price > 0 AND volume >= 0
      AND open_price BETWEEN low_price AND high_price
      AND close_price BETWEEN low_price AND high_price
)
SELECT ticker, trade_date, {", ".join(MEASURE_COLUMNS)}
FROM {sql.deduplicate_bars("sound", "stated_at DESC NULLS LAST, id DESC, line_no DESC")}
"""


def test_nightly_runs_are_incremental_and_publish_atomically(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    first_cutoff = datetime(2024, 3, 1, 22)
    nightly.nightly_close_run(spark, awkward, output_dir, first_cutoff)
    first_release = nightly.get_latest_release(spark, output_dir)
    with stop_after(nightly.price, "fit_price_model", calls=1):
        nightly.nightly_close_run(spark, awkward, output_dir)
    assert nightly.get_latest_release(spark, output_dir) == first_release

    files_before_restart = list_data_files(tmp_path)
    report_df = nightly.nightly_close_run(spark, awkward, output_dir)
    assert files_before_restart < list_data_files(tmp_path)

    release = nightly.get_latest_release(spark, output_dir)
    expected = rows_of(run_sql(awkward, VALID_BARS_SQL))
    assert_rows_equal(
        release.read(spark, "bars").select(*BAR_KEY, *MEASURE_COLUMNS), expected
    )
    last_bars = {
        ticker: (ticker, trade_date, close)
        for ticker, trade_date, *_, close, _ in sorted(expected)
    }
    assert_rows_equal(
        report_df.select("ticker", "last_date", "last_close"), list(last_bars.values())
    )
    steady_df = report_df.filter("ticker = 'STEADY'").select("forecast", "label")
    assert_rows_equal(steady_df, [(10.3, "UNCHANGED")])
    assert set(rows_of(release.read(spark, "quarantine"), "source")) == {("feed",)}

    published_files = list_data_files(tmp_path)
    assert_rows_equal(
        nightly.nightly_close_run(spark, awkward, output_dir), rows_of(report_df)
    )
    assert list_data_files(tmp_path) == published_files


def test_late_data_and_clock_skew_cause_no_data_loss(spark, tmp_path):
    def make_timestamp(day_offset: int, hour: int) -> datetime:
        return datetime.combine(day(day_offset), time(hour))

    def make_bar(day_offset: int, close: float, ticker: str = "A") -> tuple:
        return str(day(day_offset)), 10.0, 99.0, 1.0, close, 5, ticker

    def make_update(update_id: int, hour: int, day_offset: int, close: float) -> tuple:
        return (
            update_id,
            make_timestamp(70, hour),
            make_timestamp(70, hour),
            *make_bar(day_offset, close),
        )

    def make_file(file_id: int, delivered_at: datetime, ticker: str) -> tuple:
        line = ",".join(map(str, make_bar(70, 30.0, ticker)))
        return (
            file_id,
            "prices.csv",
            delivered_at,
            f"date,open,high,low,close,volume,ticker\n{line}",
        )

    history = [(i, *make_bar(i, 10.0 + i % 7)) for i in range(70)]
    feed = [
        make_update(1, 12, 70, 11.0),
        make_update(2, 16, 70, 12.0),
        make_update(3, 17, 19, 50.0),
    ]
    files = [
        make_file(5, make_timestamp(70, 22), "B"),
        make_file(6, make_timestamp(9000, 0), "C"),
        make_file(4, make_timestamp(69, 9), "D"),
    ]
    partial_dir, complete_dir = (
        write_data_folder(
            tmp_path / name,
            daily_bars=history,
            bar_updates=update_rows,
            bar_files=file_rows,
        )
        for name, update_rows, file_rows in [
            ("early", feed[:1], files[:2]),
            ("late", feed, files),
        ]
    )
    nightly.nightly_close_run(spark, partial_dir, f"{tmp_path}/nights")
    for output in ("nights", "fresh"):
        nightly.nightly_close_run(spark, complete_dir, f"{tmp_path}/{output}")
    incremental, rebuilt = (
        nightly.get_latest_release(spark, f"{tmp_path}/{o}")
        for o in ("nights", "fresh")
    )
    for name in ("bars", "features", "market_return", "closing_report"):
        assert_rows_equal(
            incremental.read(spark, name), rows_of(rebuilt.read(spark, name))
        )

    # Days 19, 26 and 68 are Mondays. The correction affects the next ten days' moving averages.
    written_partitions = [
        sorted(stored.list_partitions(spark, incremental.folder(t)))
        for t in ("bars", "features")
    ]
    assert written_partitions == [
        [str(day(i)) for i in week_starts] for week_starts in ((19, 68), (19, 26, 68))
    ]


def test_nightly_run_handles_empty_input(spark, empty):
    assert rows_of(nightly.nightly_close_run(spark, empty)) == []
