"""Import and export bars as CSV price files or as tables in common file formats."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif

from barwright import sql_fragments as sql
from barwright.operators.bars import clean_bars
from barwright.schema import BAR_COLUMNS, CSV_COLUMN_NAMES, MEASURE_COLUMNS
from barwright.sources.deliveries import infer_schemas
from barwright.sources.sinks import LOSSLESS_CSV_OPTIONS, write_csv
from barwright.sources.tables import (
    read_bar_files,
    read_bars,
    read_lines,
    read_prices,
    read_series,
    read_table,
)
from barwright.workspace import unique_folder_path, run_concurrently

_FORMAT_OPTIONS = {"csv": LOSSLESS_CSV_OPTIONS, "json": {}, "orc": {}, "parquet": {}}
_VIEW_NAME = "stored_bars"
_SUMMARY_QUERY = f"""
SELECT :file_format AS file_format, ticker, count(*) AS bars,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       try_sum(volume) AS total_volume, avg(close_price) AS mean_close
FROM {_VIEW_NAME} GROUP BY ticker
"""


def load_bar_files(spark: SparkSession, source: str) -> DataFrame:
    """Read CSV price files into typed bars, mapping columns by each file's header.

    ``source`` is a CSV file, a folder of them, or a data folder with the ``bar_files`` archive.
    """
    return read_bar_files(spark, source).select(
        "file_id", "line_no", *BAR_COLUMNS, "bad_fields"
    )


LOAD_BAR_FILES_SQL = f"""
WITH {sql.FILE_BARS_CTE}
SELECT file_id, line_no, {", ".join(BAR_COLUMNS)}, bad_fields FROM file_bars
"""


def infer_file_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer each price file's column names and types to help detect schema drift."""
    return infer_schemas(read_lines(spark, source))


INFER_FILE_SCHEMAS_SQL = f"""
WITH {sql.FILE_LINES_CTE},
cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS v
    FROM lines
)
SELECT h.file_id, h.column_no, h.v AS column_name,
       CASE WHEN count(c.v) = 0 THEN 'string'
            WHEN bool_and(whole AND try_cast(c.v AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND try_cast(c.v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(c.v, '{sql.DECIMAL_PATTERN}|NaN')) THEN 'double'
            WHEN bool_and({sql.parse_date("c.v")} IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(c.v) AS filled
FROM (SELECT * FROM cells WHERE line_no = 1) h
LEFT JOIN (
    SELECT *, regexp_full_match(v, '{sql.INTEGER}') AS whole
    FROM cells WHERE line_no > 1 AND v <> ''
) c USING (file_id, column_no)
GROUP BY h.file_id, h.column_no, h.v
"""


def export_price_files(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Export the historical series as CSV price files and return the bars read back from them.

    Each run overwrites the folder ``prices.csv`` under ``output_dir``.
    """
    path = f"{output_dir or unique_folder_path(spark, 'price-files')}/prices.csv"
    series = read_series(spark, source).select(*BAR_COLUMNS)
    write_csv(series.withColumnsRenamed(CSV_COLUMN_NAMES), path)
    return clean_bars(read_prices(spark, path, **LOSSLESS_CSV_OPTIONS)).select(
        *BAR_COLUMNS
    )


EXPORT_PRICE_FILES_SQL = f"""
WITH {sql.SERIES_CTE}
SELECT trade_date, {", ".join(MEASURE_COLUMNS)}, nullif(ticker, '') AS ticker FROM series
"""


def query_bars_in_any_format(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bars as CSV, JSON, ORC and Parquet, and summarise each copy in SQL.

    Empty tickers are stored as null because CSV readers do not consistently distinguish the two.
    """
    output_dir = output_dir or unique_folder_path(spark, "bar-formats")
    bars = read_bars(spark, source).select(*BAR_COLUMNS)
    bars = bars.withColumn("ticker", nullif("ticker", lit("")))

    def write_bars(fmt: str) -> None:
        path = f"{output_dir}/bars.{fmt}"
        bars.write.save(path, fmt, "overwrite", header=True, **_FORMAT_OPTIONS[fmt])

    def summarize(fmt: str) -> DataFrame:
        path = f"{output_dir}/bars.{fmt}"
        schema = bars.schema.toDDL()
        read_table(
            spark,
            path,
            fmt,
            _VIEW_NAME,
            cache=False,
            schema=schema,
            **_FORMAT_OPTIONS[fmt],
        )
        return spark.sql(_SUMMARY_QUERY, args={"file_format": fmt})

    run_concurrently(spark, [partial(write_bars, fmt) for fmt in _FORMAT_OPTIONS])
    return reduce(DataFrame.union, map(summarize, _FORMAT_OPTIONS))


QUERY_BARS_IN_ANY_FORMAT_SQL = f"""
WITH {sql.BARS_CTE}
SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS file_format, nullif(ticker, '') AS ticker,
       count(*) AS bars, min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(volume)::BIGINT AS total_volume, avg(close_price) AS mean_close
FROM bars GROUP BY nullif(ticker, '')
"""
