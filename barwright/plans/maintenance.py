"""Incrementally update stored tables with new trading days and corrections from the feed.

Each job stores its table under ``output_dir``. Rerunning with the same folder resumes an
interrupted run, and leaves the table unchanged if that run had completed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, struct, when

from barwright import sql_fragments as sql
from barwright.operators.bars import (
    bar_versions,
    clean_bars,
    daily_series,
    dates_as_text,
    has_bar_key,
    updated_series,
)
from barwright.operators.feed import split_by_arrival
from barwright.operators.joins import broadcast_join_calendar
from barwright.operators.returns import compute_daily_market_return
from barwright.operators.series import (
    SMA_LENGTH,
    filter_affected_bars,
    find_earliest_changes,
    lag_column_names,
    build_lag_table,
    filter_changed_with_lookback,
)
from barwright.schema import (
    BAR_KEY,
    BAR_KEY_SCHEMA,
    FEED_VERSION_COLUMNS,
    MEASURE_COLUMNS,
    UPDATED_BAR_SCHEMA,
)
from barwright.sources.stored import PartitionedTable, period_partition_expr
from barwright.sources.tables import read_bars, read_history, read_series, read_updates
from barwright.workspace import materialize, unique_folder_path

_CLOSES = ("close_price", *lag_column_names())


def get_bar_table(
    spark: SparkSession, path: str, period: str = "day"
) -> PartitionedTable:
    """Return the bar table. Rows are versioned so stale updates cannot overwrite newer ones."""
    schema = f"{UPDATED_BAR_SCHEMA}, in_history boolean"
    return PartitionedTable(spark, path, schema, BAR_KEY, period_partition_expr(period))


def store_history(table: PartitionedTable, series: DataFrame) -> None:
    """Initialise the bar table (see :func:`get_bar_table`) from the historical series."""
    history_metadata = {
        "sent_at": lit(None).cast("timestamp_ntz"),
        "update_id": lit(None).cast("bigint"),
        "in_history": lit(True),
    }
    table.create(series.withColumns(history_metadata))


def upsert_updates(table: PartitionedTable, updates: DataFrame) -> None:
    """Upsert a batch of cleaned updates into the bar table (see :func:`get_bar_table`)."""
    valid_updates = updates.filter(has_bar_key()).withColumn("in_history", lit(False))
    table.upsert(valid_updates, FEED_VERSION_COLUMNS, in_history=bool_or("in_history"))


def merge_bar_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    period: str = "day",
) -> DataFrame:
    """Store the history, upsert feed updates in arrival order, and return the merged bars."""
    table = get_bar_table(
        spark, output_dir or unique_folder_path(spark, "merged-bars"), period
    )
    store_history(table, read_series(spark, data_dir))
    for batch in split_by_arrival(
        read_updates(spark, data_dir), "received_at", batches
    ):
        upsert_updates(table, batch)
    upsert_action = when(col("in_history"), "replaced").otherwise("added")
    action = when(col("update_id").isNull(), "kept").otherwise(upsert_action)
    return table.read().select(
        *BAR_KEY, *MEASURE_COLUMNS, action.alias("action"), "update_id"
    )


MERGE_BAR_UPDATES_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.FINAL_BARS_CTE}
SELECT ticker, trade_date, {", ".join(f"f.{name}" for name in MEASURE_COLUMNS)},
       CASE WHEN update_id IS NULL THEN 'kept' WHEN s.bar_id IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       update_id
FROM final_bars f LEFT JOIN series s USING (ticker, trade_date)
"""


def get_market_table(
    spark: SparkSession, path: str, period: str = "month"
) -> PartitionedTable:
    """Return the table that stores the mean return and bar count for each date."""
    schema = "trade_date date, bars bigint, avg_daily_return double"
    return PartitionedTable(
        spark, path, schema, ["trade_date"], period_partition_expr(period)
    )


def refresh_market_table(
    table: PartitionedTable, history: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute and return the market table rows for dates affected by cleaned ``updates``.

    ``history`` must be raw so the filter on its date strings can be pushed down to the scan.
    """
    affected_dates = dates_as_text(
        updates.filter(has_bar_key()).select("trade_date").distinct()
    )
    affected_bars = history.filter(
        col("trade_date").isin([row[0] for row in affected_dates.collect()])
    )
    versions = bar_versions(
        clean_bars(affected_bars), updates, ["open_price", "close_price"]
    )
    return table.upsert(compute_daily_market_return(updated_series(versions)))


def refresh_market_return(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "month",
) -> DataFrame:
    """Store historical daily market returns, apply the feed, and return the old and new values."""
    table = get_market_table(
        spark, output_dir or unique_folder_path(spark, "refreshed-return"), period
    )
    baseline = materialize(compute_daily_market_return(read_series(spark, data_dir)))
    table.create(baseline)
    updates = read_updates(spark, data_dir)
    refreshed = refresh_market_table(table, read_history(spark, data_dir), updates)

    old_returns = baseline.select(
        "trade_date", col("avg_daily_return").alias("old_return")
    )
    affected_dates = refreshed.select("trade_date", lit(True).alias("touched"))
    comparison = broadcast_join_calendar(
        table.read(), old_returns, "trade_date", "left"
    )
    return broadcast_join_calendar(
        comparison, affected_dates, "trade_date", "left"
    ).fillna({"touched": False})


REFRESH_MARKET_RETURN_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.FINAL_BARS_CTE},
old AS (SELECT trade_date, {sql.mean_return()} AS old_return FROM series GROUP BY trade_date)
SELECT trade_date, count(*) AS bars, {sql.mean_return()} AS avg_daily_return, old_return,
       count(update_id) > 0 AS touched
FROM final_bars LEFT JOIN old USING (trade_date) GROUP BY trade_date, old_return
"""


def get_feature_table(
    spark: SparkSession, path: str, period: str = "day"
) -> PartitionedTable:
    """Return the price model's feature table, which includes ten lagged closes per row."""
    feature_schema = ", ".join(f"{name} double" for name in (*_CLOSES, "sma_10"))
    return PartitionedTable(
        spark,
        path,
        f"{BAR_KEY_SCHEMA}, {feature_schema}",
        BAR_KEY,
        period_partition_expr(period),
    )


def refresh_feature_table(
    table: PartitionedTable, history: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply cleaned ``updates`` to the feature table (see :func:`get_feature_table`).

    Features are recomputed and compared only for updated tickers, from each one's earliest
    updated date. Returns the added, changed and removed rows.
    """
    earliest_changes = find_earliest_changes(updates.filter(has_bar_key()))
    versions = filter_changed_with_lookback(
        bar_versions(history, updates, ["close_price"]), earliest_changes, SMA_LENGTH
    )
    new_features = filter_affected_bars(
        build_lag_table(updated_series(versions)), earliest_changes
    )
    old_features = filter_affected_bars(
        table.read_since(earliest_changes.earliest), earliest_changes
    ).select(*BAR_KEY, struct(*_CLOSES).alias("old"), col("sma_10").alias("old_sma_10"))
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("sma_10").isNull(), "removed")
        .when(col("old") != struct(*_CLOSES), "changed")
    )
    comparison = new_features.join(old_features, list(BAR_KEY), "full").withColumn(
        "change_kind", change_kind
    )
    changes = materialize(comparison.filter(col("change_kind").isNotNull()).drop("old"))
    table.upsert(changes.withColumn("deleted", col("change_kind") == "removed"))
    return changes.select(
        *BAR_KEY, "change_kind", "close_price", "sma_10", "old_sma_10"
    )


def refresh_moving_averages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: str = "day",
) -> DataFrame:
    """Store historical moving-average features, apply the feed, and return the changes."""
    table = get_feature_table(
        spark, output_dir or unique_folder_path(spark, "refreshed-features"), period
    )
    history = read_bars(spark, data_dir)
    table.create(build_lag_table(daily_series(history)))
    return refresh_feature_table(table, history, read_updates(spark, data_dir))


def _examples_sql(series: str) -> str:
    return f"""(
    SELECT ticker, trade_date, close_price, {sql.preceding_mean("close_price", 10)} AS sma_10,
           list(close_price) OVER ({sql.TICKER_DATE_WINDOW} ROWS 10 PRECEDING) AS closes
    FROM {series} QUALIFY close_price IS NOT NULL AND sma_10 IS NOT NULL
)"""


REFRESH_MOVING_AVERAGES_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.FINAL_BARS_CTE},
old_examples AS {_examples_sql("series")},
new_examples AS {_examples_sql("final_bars")}
SELECT ticker, trade_date,
       CASE WHEN o.closes IS NULL THEN 'added' WHEN n.closes IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       n.close_price, n.sma_10, o.sma_10 AS old_sma_10
FROM new_examples n FULL JOIN old_examples o USING (ticker, trade_date)
WHERE n.closes IS DISTINCT FROM o.closes
"""
