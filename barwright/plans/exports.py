"""Exports of the daily market return to files and to a database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright import sql_fragments as sql
from barwright.operators.bars import dates_as_text
from barwright.operators.returns import avg_daily_return
from barwright.sources.sinks import (
    DatabaseTable,
    get_default_database_table,
    read_database,
    write_csv,
    write_database,
    write_parquet,
)
from barwright.sources.tables import read_bars
from barwright.workspace import materialize, unique_folder_path, run_concurrently


def publish_market_return(
    daily: DataFrame,
    output_dir: str | None = None,
    database: DatabaseTable | None = None,
) -> None:
    """Write ``daily`` to ``output_dir`` and ``database``, if given, overwriting previous exports.

    The output folders are ``market_return.parquet`` and ``market_return.csv``. Dates are written
    to the database as strings. Each sink evaluates ``daily``, so materialize it first when writing
    to more than one.
    """
    writes = []
    if output_dir:
        writes.append(
            partial(write_parquet, daily, f"{output_dir}/market_return.parquet")
        )
        writes.append(partial(write_csv, daily, f"{output_dir}/market_return.csv"))
    if database:
        writes.append(partial(write_database, dates_as_text(daily), database))
    run_concurrently(daily.sparkSession, writes)


def export_market_return_files(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Parquet and CSV exports of the daily market return and read both back."""
    output_dir = output_dir or unique_folder_path(spark, "market-return")
    daily = materialize(avg_daily_return(read_bars(spark, source)))
    publish_market_return(daily, output_dir)

    def read_export(file_format: str) -> DataFrame:
        path = f"{output_dir}/market_return.{file_format}"
        exported = spark.read.load(path, file_format, daily.schema, header=True)
        return exported.select(lit(file_format).alias("sink"), "*")

    return read_export("parquet").union(read_export("csv"))


EXPORT_MARKET_RETURN_FILES_SQL = f"""
WITH {sql.BARS_CTE}
SELECT unnest(['parquet', 'csv']) AS sink, trade_date, {sql.mean_return()} AS avg_daily_return
FROM bars GROUP BY trade_date
"""


def export_market_return_database(
    spark: SparkSession, source: str, database: DatabaseTable | None = None
) -> DataFrame:
    """Overwrite a database table with the daily market return and read it back."""
    database = database or get_default_database_table(spark, "market_return")
    publish_market_return(avg_daily_return(read_bars(spark, source)), database=database)
    return materialize(read_database(spark, database))


EXPORT_MARKET_RETURN_DATABASE_SQL = f"""
WITH {sql.BARS_CTE}
SELECT trade_date::VARCHAR AS trade_date, {sql.mean_return()} AS avg_daily_return
FROM bars GROUP BY trade_date
"""
