"""Data quality checks to run on the history before downstream processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright import sql_fragments as sql
from barwright.operators import quality
from barwright.schema import CSV_COLUMN_NAMES, MEASURE_COLUMNS, PRICE_COLUMNS
from barwright.sources.sinks import write_parquet
from barwright.sources.tables import read_bar_files, read_history, read_series
from barwright.workspace import unique_folder_path


def validate_bars(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write one valid bar per ticker and day, quarantine the rest, and return each row's verdict.

    Each run overwrites the ``accepted`` and ``quarantine`` tables under ``output_dir``.
    """
    output_dir = output_dir or unique_folder_path(spark, "validated-bars")

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    history = read_history(spark, source)
    valid_bars = write_and_reload(quality.get_valid_bars(history), "accepted")
    quarantined_bars = write_and_reload(
        quality.get_quarantined_bars(history, valid_bars), "quarantine"
    )
    accepted_verdicts = valid_bars.select("bar_id", lit("accepted").alias("verdict"))
    return accepted_verdicts.union(quarantined_bars.select("bar_id", "verdict"))


VALIDATE_BARS_SQL = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN {" AND ".join(f"{name} IS NULL" for name in (*MEASURE_COLUMNS, "ticker"))} THEN 'empty'
        WHEN ticker IS NULL OR NOT regexp_full_match(ticker, '[A-Z0-9.''-]+') THEN 'bad_ticker'
        WHEN {sql.parse_date("trade_date")} IS NULL THEN 'bad_date'
        WHEN volume IS NULL OR {" OR ".join(f"{sql.finite_or_null(name)} IS NULL" for name in PRICE_COLUMNS)}
            THEN 'missing_value'
        WHEN {" OR ".join(f"{name} <= 0" for name in PRICE_COLUMNS)} THEN 'bad_price'
        WHEN open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
        WHEN volume < 0 THEN 'bad_volume' END AS fault
    FROM daily_bars
)
SELECT bar_id, CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN bar_id < max(bar_id) OVER (PARTITION BY ticker, trade_date, fault) THEN 'superseded'
    ELSE 'accepted' END AS verdict
FROM checked
"""


def history_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find missing trading days in each ticker's history, which make its lags span extra days."""
    return quality.find_history_gaps(read_series(spark, source))


HISTORY_GAPS_SQL = f"""
WITH {sql.SERIES_CTE},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM series)
SELECT ticker, lag(trade_date) OVER ({sql.TICKER_DATE_WINDOW}) AS last_seen, trade_date AS next_seen,
       day_no - lag(day_no) OVER ({sql.TICKER_DATE_WINDOW}) - 1 AS missing_days
FROM numbered QUALIFY missing_days > 0
"""


def reconcile_files_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivered bars with the history and label each as missing, equal or different."""
    return quality.reconcile(
        read_bar_files(spark, data_dir), read_series(spark, data_dir)
    )


_COLUMN_DIFF_EXPRS = ", ".join(
    f"CASE WHEN f.{name} IS DISTINCT FROM s.{name} THEN '{CSV_COLUMN_NAMES[name]}' END"
    for name in MEASURE_COLUMNS
)

RECONCILE_FILES_WITH_HISTORY_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.FILE_BARS_CTE},
delivered AS {sql.deduplicate_bars("file_bars", "delivered_at DESC, file_id DESC, line_no DESC")},
compared AS (
    SELECT ticker, trade_date, file_id, bar_id, concat_ws(',', {_COLUMN_DIFF_EXPRS}) AS names
    FROM delivered f LEFT JOIN series s USING (ticker, trade_date)
)
SELECT ticker, trade_date, file_id,
       CASE WHEN bar_id IS NULL THEN 'missing' WHEN names = '' THEN 'equal' ELSE 'different' END
           AS status,
       CASE WHEN status = 'different' THEN names END AS differing
FROM compared
"""
