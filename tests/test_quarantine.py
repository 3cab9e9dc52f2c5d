"""Tests for quarantining synthetic bar histories with deliberate data quality errors."""

from barwright.operators import quality
from barwright.operators.bars import normalize_date
from barwright.plans.quality import VALIDATE_BARS_SQL, validate_bars
from barwright.schema import HISTORY_SCHEMA
from barwright.workspace import small_table
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    day,
    write_data_folder,
)


def bar(
    bar_id: int, ticker: str | None, trade_date: str | None = "2020-01-01", close=1.0
) -> tuple:
    return bar_id, trade_date, 1.0, 2.0, 1.0, close, 10, ticker


def quarantine(history_df):
    return quality.get_quarantined_bars(history_df, quality.get_valid_bars(history_df))


def test_single_version_bars_are_filtered_before_join(
    spark, tmp_path, as_if_large, monkeypatch
):
    rows = [bar(i, f"T{i % 50}", str(day(i // 50))) for i in range(2000)]
    rows += [bar(2000 + i, "T0", str(day(i))) for i in range(20)]
    data_dir = write_data_folder(tmp_path, daily_bars=rows)
    join_lookup = quality.join_lookup
    join_input_counts = []

    def join_lookup_spy(df, *args):
        join_input_counts.append(df.count())
        return join_lookup(df, *args)

    monkeypatch.setattr(quality, "join_lookup", join_lookup_spy)
    assert_matches_sql(validate_bars(spark, data_dir), data_dir, VALIDATE_BARS_SQL)
    assert 40 <= sum(join_input_counts) <= 60


def test_edge_case_verdicts_do_not_depend_on_bloom_filter_size_limit(spark, configure):
    rejected = [
        (*bar(1, "A"), "superseded"),
        (*bar(1, "A"), "superseded"),
        (*bar(2, "A", close=NAN), "missing_value"),
        (*bar(4, "A", close=9.0), "bad_range"),
        (*bar(5, None), "bad_ticker"),
        (*bar(6, ""), "bad_ticker"),
        (*bar(7, "A", None), "bad_date"),
        (*bar(8, "A", "2020-1-1"), "bad_date"),
        (9, *[None] * 7, "empty"),
        (*bar(10, "B", "0202-01-01"), "superseded"),
    ]
    rows = [
        *(row[:-1] for row in rejected),
        bar(3, "A"),
        bar(3, "A"),
        bar(11, "B", "0202-01-01"),
    ]
    history_df = small_table(spark, rows, HISTORY_SCHEMA)
    assert_rows_equal(quarantine(history_df), rejected)
    configure("spark.sql.optimizer.runtime.bloomFilter.maxNumBits", "1")
    assert_rows_equal(quarantine(history_df), rejected)


def test_detects_superseded_rows_with_typed_dates(spark):
    history_df = normalize_date(
        small_table(spark, [bar(1, "A"), bar(2, "A")], HISTORY_SCHEMA)
    )
    assert_rows_equal(
        quarantine(history_df).select("bar_id", "verdict"), [(1, "superseded")]
    )


def test_quarantines_only_invalid_rows_without_restatements(spark):
    history_df = small_table(spark, [bar(1, "A"), bar(2, None)], HISTORY_SCHEMA)
    assert_rows_equal(quarantine(history_df), [(*bar(2, None), "bad_ticker")])
