"""Tests for readers, writers and the jobs that use them."""

import csv
import io
import os
import random
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import regexp_extract, spark_partition_id

from barwright import cli, workspace
from barwright.operators.bars import clean_bars
from barwright.plans import analytics, classification, loading, quality, regression
from barwright.schema import BAR_COLUMNS, CSV_COLUMN_NAMES
from barwright.sources import deliveries, sinks
from barwright.sources.tables import (
    read_bar_files,
    read_history,
    read_prices,
    read_series,
    read_table,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    rows_of,
    unpack_deliveries,
    write_data_folder,
)

# Synthetic test data with deliberate data quality errors.
PRICES_CSV = """\
Ticker,Date,Close,Open,note.text
AAA,2020-01-02,11,10,first
AAA,2020-01-02,12,10,"restated, ""late"" too"
BBB,2020-01-03,N/A,5,
"""


@pytest.fixture(scope="module")
def price_files(awkward, tmp_path_factory) -> str:
    return unpack_deliveries(awkward, tmp_path_factory.mktemp("price_files"))


@pytest.mark.parametrize(
    "split_bytes", ["128m", "700"], ids=["whole files", "split files"]
)
def test_csv_directory_matches_archive(
    spark, configure, awkward, price_files, split_bytes
):
    columns = ("line_no", *BAR_COLUMNS, "bad_fields")
    expected_rows = rows_of(read_bar_files(spark, awkward), "file_id", *columns)
    expected_schemas = rows_of(
        loading.infer_file_schemas(spark, awkward).drop("file_id")
    )

    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    file_id = regexp_extract("file_name", r"(\d+)\.csv", 1).cast("bigint")
    assert_rows_equal(
        read_bar_files(spark, price_files).select(file_id, *columns), expected_rows
    )
    assert_rows_equal(
        loading.infer_file_schemas(spark, price_files).drop("file_id"), expected_schemas
    )


def test_line_numbers_are_preserved_across_partitions(spark, tmp_path, as_if_large):
    text = "\r\n".join(
        [
            "volume",
            *(
                "" if line_no % 1000 == 1 else str(line_no)
                for line_no in range(2, 12_001)
            ),
        ]
    )
    data_dir = write_data_folder(
        tmp_path, bar_files=[(1, "long.csv", datetime(2020, 1, 1), text)]
    )
    bars_df = read_bar_files(spark, data_dir).withColumn("task", spark_partition_id())
    expected = [
        (line_no, line_no) for line_no in range(2, 12_001) if line_no % 1000 != 1
    ]
    assert_rows_equal(bars_df.select("line_no", "volume"), expected)
    assert len(set(rows_of(bars_df, "task"))) > 2


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Generate tickers from characters that stress CSV quoting, escaping and encoding.
    rng = random.Random(11)
    characters = "Ab,\"' \t\\\N{SNOWMAN}"
    files, expected = [], []
    for file_id in range(30):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample([*CSV_COLUMN_NAMES.values(), "note"], 8),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for line_no in range(2, 40):
            ticker, note = (
                "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in "ab"
            )
            prices = [
                rng.uniform(-1, 1) * 10.0 ** rng.randint(-9, 20) for _ in range(4)
            ]
            bar = [
                day(rng.randrange(999)),
                *prices,
                rng.randrange(-(2**63), 2**63),
                ticker,
            ]
            bar = [None if rng.random() < 0.15 else value for value in bar]
            writer.writerow({**dict(zip(CSV_COLUMN_NAMES.values(), bar)), "note": note})
            expected.append((file_id, line_no, *bar, 0))
        files.append((file_id, "prices.csv", datetime(2020, 1, 1), buffer.getvalue()))
    data_dir = write_data_folder(tmp_path, bar_files=files)
    assert_rows_equal(loading.load_bar_files(spark, data_dir), expected, tolerance=0)


def test_fields_are_unquoted_and_parsed_strictly(spark, awkward):
    lines_df = loading.load_bar_files(spark, awkward).filter(
        "file_id = 3 AND line_no < 9"
    )
    assert_rows_equal(
        lines_df.drop("file_id"),
        [
            (2, date(2023, 1, 3), 1.5, 2.0, 1.0, 1.75, None, 'Q"Q', 1),
            (4, date(2023, 1, 3), 1.5, 2.0, 0.5, None, 12, " PAD ", 1),
            (5, date(2023, 1, 4), None, None, None, None, None, "AAA", 5),
            (6, date(2023, 1, 4), 1.0, 2.0, 1.0, 2.0, 2**63 - 1, "BIG", 0),
            (7, None, None, None, None, None, None, "AAA", 6),
            (8, None, None, None, None, None, None, "ticker", 6),
        ],
    )


def test_schema_inference_selects_narrowest_column_type(spark, awkward):
    schema_df = (
        loading.infer_file_schemas(spark, awkward)
        .filter("file_id = 4")
        .orderBy("column_no")
    )
    expected = [
        ("int", 2),
        ("bigint", 2),
        ("double", 2),
        ("date", 2),
        ("int", 1),
        ("string", 0),
    ]
    assert rows_of(schema_df, "inferred_type", "filled") == expected


@pytest.mark.parametrize("infer_schema", [False, True])
def test_read_prices_maps_columns_by_header_name(spark, tmp_path, infer_schema):
    (tmp_path / "prices.csv").write_text(PRICES_CSV)
    bars_df = clean_bars(read_prices(spark, str(tmp_path), infer_schema))
    assert rows_of(bars_df, *BAR_COLUMNS) == [
        (day(1), 10, None, None, 11, None, "AAA"),
        (day(1), 10, None, None, 12, None, "AAA"),
        (day(2), 5, None, None, None, None, "BBB"),
    ]


def test_deduplication_keeps_latest_file_and_line(spark, tmp_path):
    (tmp_path / "z.csv").write_text(PRICES_CSV)
    (tmp_path / "a.csv").write_text(
        PRICES_CSV.splitlines()[0] + "\nBBB,2020-01-03,6,5,\n"
    )
    os.utime(tmp_path / "z.csv", (1000, 1000))
    closes_df = read_series(spark, str(tmp_path)).select("ticker", "close_price")
    assert_rows_equal(closes_df, [("AAA", 12.0), ("BBB", 6.0)])


def test_model_jobs_accept_mixed_headers_and_parse_files_once(spark, tmp_path):
    # Synthetic test data; the price "2d" is deliberately malformed.
    lines_a = [f"{day(i)},9,99,1,{10 + i},AAA" for i in range(30)]
    lines_b = [f"AAA,{10 + i},1,99,9,{day(i)}" for i in range(30, 60)] + [
        f"BBB,2d,,,,{day(0)}"
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(["date,open,high,low,close,ticker", *lines_a])
    )
    (tmp_path / "b.csv").write_text(
        "\n".join(["TICKER,close,low,high,open,date", *lines_b])
    )
    history_df = read_history(spark, str(tmp_path))
    assert (
        history_df.dtypes[0] == ("bar_id", "bigint")
        and len(set(rows_of(history_df, "bar_id"))) == 61
    )
    assert rows_of(history_df.filter("ticker = 'BBB'"), "close_price") == [(None,)]

    with patch.object(
        deliveries, "parse_lines", wraps=deliveries.parse_lines
    ) as parse_spy:
        forecast_df = regression.price_forecast_job(spark, str(tmp_path))
    assert parse_spy.call_count == 1
    assert_rows_equal(forecast_df.select("ticker", "forecast"), [("AAA", 70.0)])
    labelled_df = classification.direction_classifier_job(spark, str(tmp_path))
    assert rows_of(labelled_df, "label") == [("UP",)] * 59


def test_read_prices_raises_on_header_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text(PRICES_CSV)
    (tmp_path / "b.csv").write_text(PRICES_CSV.replace("Close,Open", "Open,Close"))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_prices(spark, str(tmp_path)).collect()


def test_read_table_registers_named_view(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(PRICES_CSV)
    df = read_table(spark, str(tmp_path), view="quotes")
    assert df.is_cached
    opens_df = spark.sql("SELECT typeof(Open), sum(Open) FROM quotes GROUP BY 1")
    assert rows_of(opens_df) == [("int", 25)]
    df.unpersist()

    read_table(spark, str(tmp_path), view="quotes", header=False, cache=False)
    assert spark.table("quotes").count() == 4
    views = spark.catalog.listTables()
    read_table(spark, str(tmp_path), view="", cache=False)
    assert spark.catalog.listTables() == views


def read_csv_rows(output_dir: Path) -> list[dict]:
    parts = sorted(output_dir.glob("part-*"))
    return [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]


def test_analytics_job_overwrites_all_outputs(spark, awkward, price_files, tmp_path):
    jdbc_table = sinks.get_in_memory_database_table(spark, "daily_returns")
    output_dir = tmp_path / "output"
    (tmp_path / "earlier.csv").write_text(PRICES_CSV)
    analytics.market_analytics_job(
        spark, f"{tmp_path}/earlier.csv", str(output_dir), jdbc_table
    )
    result_df = analytics.market_analytics_job(
        spark, price_files, str(output_dir), jdbc_table
    )

    assert_matches_sql(result_df, awkward, analytics.MARKET_ANALYTICS_JOB_SQL)
    market_df = result_df.filter("report = 'market_return'").orderBy("trade_date")
    daily_returns = rows_of(market_df, "trade_date", "value")
    iso_date_rows = [
        (trade_date and trade_date.isoformat(), value)
        for trade_date, value in daily_returns
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/market_return.parquet"), daily_returns
    )
    assert_rows_equal(sinks.read_jdbc(spark, jdbc_table), iso_date_rows)
    csv_dates = [
        row["trade_date"] or None
        for row in read_csv_rows(output_dir / "market_return.csv")
    ]
    assert csv_dates == [trade_date for trade_date, _ in iso_date_rows]
    enriched_df = spark.read.parquet(f"{output_dir}/return_beside_market.parquet")
    assert_rows_equal(
        enriched_df.select("trade_date", "avg_daily_return").distinct(),
        daily_returns[1:],
    )


def test_validation_routes_every_row_to_accepted_or_quarantine(
    spark, awkward, tmp_path
):
    for _ in range(2):
        quality.validate_bars(spark, awkward, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/accepted")
    rejected_df = read_history(spark, awkward).join(accepted_df, "bar_id", "left_anti")
    assert dict(accepted_df.dtypes)["trade_date"] == "date"
    assert (
        accepted_df.count()
        == accepted_df.select("ticker", "trade_date").distinct().count()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").drop("verdict"),
        rows_of(rejected_df),
    )


def test_cli_runs_job_on_csv_file(spark, tmp_path, capsys):
    jdbc_table = sinks.get_in_memory_database_table(spark, "from_command_line")
    (tmp_path / "prices.csv").write_text(PRICES_CSV)
    options = ["--output", f"{tmp_path}/out", "--jdbc-url", jdbc_table.url]
    cli.main(
        [
            "analytics",
            f"{tmp_path}/prices.csv",
            *options,
            "--jdbc-table",
            jdbc_table.table,
        ]
    )
    assert "most_volatile" in capsys.readouterr().out
    assert_rows_equal(
        sinks.read_jdbc(spark, jdbc_table), [("2020-01-02", 15.0), ("2020-01-03", None)]
    )


def test_cli_lists_and_runs_queries(spark, awkward, tmp_path, capsys):
    cli.main(["list"])
    assert "The most traded and the most volatile stock" in capsys.readouterr().out
    cli.main(["query", "market_leaders", awkward, "--output", str(tmp_path)])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_matches_sql(result_df, awkward, analytics.MARKET_LEADERS_SQL)


def test_in_memory_database_is_rejected_on_cluster(spark, empty, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="name a database"):
        sinks.get_in_memory_database_table(spark)
    with pytest.warns(UserWarning, match="files only"):
        analytics.market_analytics_job(spark, empty)


def test_shared_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, name, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.unique_folder_path(spark, "anything")
