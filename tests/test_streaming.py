"""Tests that streaming results are unaffected by out-of-order arrival and restarts."""

import os
from datetime import datetime, time

import pyarrow.parquet as pq
import pytest

from barwright import sql_fragments as sql
from barwright.models.direction import direction_examples
from barwright.models.online import OnlineClassifier
from barwright.operators.feed import split_by_arrival
from barwright.schema import FEED_SCHEMA
from barwright.sources.deliveries import read_folder_stream
from barwright.sources.tables import (
    TABLE_SCHEMAS,
    read_feed,
    read_series,
    read_watchlists,
)
from barwright.streaming import analytics, bars, scoring
from barwright.workspace import materialize, small_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    rows_of,
    run_sql,
    stop_after,
)

JOBS = {
    "files": (
        lambda spark, _, output_dir: bars.FileIngestJob(spark, output_dir),
        bars.STREAM_FILE_INGEST_SQL,
    ),
    "latest": (
        lambda spark, _, output_dir: bars.LatestBarsJob(spark, output_dir),
        bars.STREAM_LATEST_BARS_SQL,
    ),
    "windows": (
        lambda spark, _, output_dir: bars.FeedWindowsJob(
            spark, output_dir, period="day"
        ),
        bars.STREAM_FEED_WINDOWS_SQL,
    ),
    "market": (
        lambda spark, _, output_dir: analytics.MarketReturnJob(
            spark, output_dir, period="day"
        ),
        analytics.STREAM_MARKET_RETURN_SQL,
    ),
    "labels": (
        lambda spark, _, output_dir: analytics.DirectionLabelsJob(spark, output_dir),
        analytics.STREAM_DIRECTION_LABELS_SQL,
    ),
    "tickers": (
        lambda spark, _, output_dir: analytics.TickerStatsJob(spark, output_dir),
        analytics.STREAM_TICKER_STATS_SQL,
    ),
    "alerts": (
        lambda spark, data_dir, output_dir: analytics.WatchlistAlertsJob(
            spark, read_watchlists(spark, data_dir), output_dir
        ),
        analytics.STREAM_WATCHLIST_ALERTS_SQL,
    ),
    "forecasts": (
        lambda spark, data_dir, output_dir: scoring.PriceForecastJob(
            spark, read_series(spark, data_dir), output_dir
        ),
        scoring.STREAM_PRICE_FORECAST_SQL,
    ),
}


@pytest.fixture(scope="module")
def shuffled(awkward, tmp_path_factory) -> str:
    """Split each table of the dirty dataset round-robin into two files, ignoring arrival order."""
    folder = tmp_path_factory.mktemp("shuffled")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{awkward}/{name}.parquet")
        (folder / f"{name}.parquet").mkdir()
        for file_index in (0, 1):
            shard = table.take(list(range(file_index, len(table), 2)))
            pq.write_table(shard, folder / f"{name}.parquet" / f"{file_index}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_stream_resumes_after_written_but_uncommitted_batch(
    spark, awkward, shuffled, tmp_path, name
):
    create_job, expected_sql = JOBS[name]
    job = create_job(spark, shuffled, str(tmp_path))
    with stop_after(job, "process", calls=2):
        job.replay(shuffled, batches=2)
    result_df = create_job(spark, shuffled, str(tmp_path)).replay(shuffled, batches=2)
    assert_matches_sql(result_df, awkward, expected_sql)


def test_ingests_new_files_from_landing_directory(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = bars.FileIngestJob(spark, str(tmp_path / "job"))
    # Synthetic test data, including the line with an invalid date.
    deliveries = [
        "date,close,ticker\n2020-01-02,1,AAA\nsoon,2,AAA\n2020-01-03,3,AAA\n",
        "ticker,close,date\r\nAAA,4,2020-01-03\r\n",
    ]
    for i, text in enumerate(deliveries):
        (landing_dir / f"{i}.csv").write_text(text)
        os.utime(landing_dir / f"{i}.csv", (1000 + i, 1000 + i))
        job.start(read_folder_stream(spark, str(landing_dir))).awaitTermination()
    assert_rows_equal(
        job.result().select("trade_date", "close_price"), [(day(1), 1.0), (day(2), 4.0)]
    )
    rejected_df = spark.read.parquet(f"{job.folder}/rejected")
    assert rows_of(rejected_df, "line_no", "line") == [(3, "soon,2,AAA")]


def test_restarted_forecast_job_does_not_refit_model(spark, awkward, empty, tmp_path):
    first_job = scoring.PriceForecastJob(
        spark, read_series(spark, awkward), str(tmp_path)
    )
    restarted_job = scoring.PriceForecastJob(
        spark, read_series(spark, empty), str(tmp_path)
    )
    assert restarted_job.model.slope == first_job.model.slope is not None


def test_online_classifier_loss_decreases_monotonically(spark, awkward, empty):
    examples = brute_force.table(awkward, sql.DIRECTION_EXAMPLES_CTE, "examples")
    batch_df = materialize(direction_examples(read_series(spark, awkward)))
    classifier = OnlineClassifier.fit(direction_examples(read_series(spark, empty)))
    losses = [brute_force.log_loss(examples, classifier.weights)]
    for _ in range(4):
        classifier = classifier.learn(batch_df, memory=0.5)
        losses.append(brute_force.log_loss(examples, classifier.weights))
    assert losses == sorted(losses, reverse=True)
    assert losses[-1] < losses[0] - 0.2


NEW_EXAMPLES_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.FINAL_BARS_CTE},
ends AS (SELECT ticker, max(trade_date) AS history_end FROM series GROUP BY ticker)
SELECT ticker, trade_date, lag(close_price) OVER ({sql.TICKER_DATE_WINDOW}) AS prev_close
FROM final_bars LEFT JOIN ends USING (ticker)
QUALIFY prev_close <> 0 AND open_price + high_price + low_price + close_price IS NOT NULL
    AND coalesce(trade_date > history_end, true) AND trade_date < DATE '2024-03-11'
"""


def test_online_stream_scores_and_trains_on_each_new_bar_exactly_once(
    spark, awkward, tmp_path
):
    def create_job():
        return scoring.OnlineDirectionJob(
            spark, read_series(spark, awkward), str(tmp_path)
        )

    job = create_job()
    ordered_dir = f"{tmp_path}/in_order"
    for batch_df in split_by_arrival(read_feed(spark, awkward), "received_at", 3):
        batch_df.coalesce(1).write.parquet(
            f"{ordered_dir}/bar_updates.parquet", mode="append"
        )
    with stop_after(job, "process", calls=2):
        job.replay(ordered_dir, batches=3)
    daily_metrics = (
        create_job().replay(ordered_dir, batches=3).orderBy("trade_date").toPandas()
    )

    scored_keys = rows_of(job.scored.read(), "ticker", "trade_date")
    assert len(scored_keys) == len(set(scored_keys)) == daily_metrics["scored"].sum()
    assert set(scored_keys) >= set(
        rows_of(run_sql(awkward, NEW_EXAMPLES_SQL), "ticker", "trade_date")
    )
    initial_model, final_model = (
        OnlineClassifier.load(spark, f"{tmp_path}/classifiers/{i}") for i in (0, 3)
    )
    assert final_model.counts.sum() - initial_model.counts.sum() == len(scored_keys)
    assert (final_model.weights != initial_model.weights).any()
    expected_accuracy = (
        daily_metrics["correct"].cumsum() / daily_metrics["scored"].cumsum()
    )
    assert list(daily_metrics["running_accuracy"]) == pytest.approx(
        list(expected_accuracy)
    )


def test_online_stream_trains_once_per_closed_trading_day(spark, empty, monkeypatch):
    def make_batch(*updates: tuple[int, int, int]):
        """Build a prepared batch from (trade day, received day, hour) tuples."""
        rows = [
            (
                100 * received_day + trade_day,
                *(
                    datetime.combine(day(i), time(hour))
                    for i in (trade_day, received_day)
                ),
            )
            + (str(day(trade_day)), 9.0, 99.0, 1.0, 10.0 + trade_day % 3, 5, "A")
            for trade_day, received_day, hour in updates
        ]
        return job.prepare(small_table(spark, rows, FEED_SCHEMA))

    def fake_learn(classifier, examples, memory):
        learn_calls.append(rows_of(examples, "trade_date"))
        return classifier

    job = scoring.OnlineDirectionJob(spark, read_series(spark, empty))
    learn_calls = []
    monkeypatch.setattr(OnlineClassifier, "learn", fake_learn)
    job.process(
        make_batch((0, 0, 15), (1, 1, 15), (2, 2, 15), (3, 3, 11), (368, 3, 11)), 0
    )
    assert learn_calls == [[(day(1),)], [(day(2),)]]
    job.process(make_batch((1, 3, 18)), 1)
    assert learn_calls[2:] == [[(day(3),)]]
