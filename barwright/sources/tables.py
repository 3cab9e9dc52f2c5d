"""Readers for the price history, the feed and the watchlists.

A *data folder* holds the Parquet tables ``daily_bars``, ``bar_updates``, ``bar_files`` and
``watchlists``, each as a file or folder named ``<table>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.operators.bars import clean_bars, daily_series, filter_valid_bars
from barwright.schema import (
    CSV_COLUMN_NAMES,
    DELIVERIES_SCHEMA,
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    MEASURE_COLUMNS,
    WATCHLISTS_SCHEMA,
)
from barwright.sources.deliveries import (
    PARSERS,
    explode_archive_lines,
    parse_history,
    read_folder_lines,
    parse_lines,
)
from barwright.workspace import path_exists

TABLE_SCHEMAS = {
    "daily_bars": HISTORY_SCHEMA,
    "bar_updates": FEED_SCHEMA,
    "bar_files": DELIVERIES_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def is_data_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains any known Parquet table, as opposed to CSV price files."""
    return any(path_exists(spark, table_path(path, name)) for name in TABLE_SCHEMAS)


def read_named_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from a data folder using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read raw lines from a CSV file, a folder of CSV files or a data folder's archive."""
    if is_data_folder(spark, source):
        return explode_archive_lines(read_named_table(spark, source, "bar_files"))
    return read_folder_lines(spark, source)


def read_bar_files(spark: SparkSession, source: str) -> DataFrame:
    """Parse the price files at ``source`` into typed bars."""
    return parse_lines(read_lines(spark, source))


def read_history(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw price history from a data folder, a CSV file or a folder of CSV files.

    Each CSV file's columns are resolved from its own header and parsed as in :func:`read_bar_files`.
    """
    if is_data_folder(spark, source):
        return read_named_table(spark, source, "daily_bars")
    return parse_history(read_folder_lines(spark, source))


def read_bars(spark: SparkSession, source: str) -> DataFrame:
    """Read all history rows, parsing dates and setting non-finite prices to null."""
    return clean_bars(read_history(spark, source))


def read_series(spark: SparkSession, source: str) -> DataFrame:
    """Read the history, deduplicated to the last-loaded bar per ticker and valid date."""
    return daily_series(filter_valid_bars(read_history(spark, source)))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw recording of the live feed."""
    return read_named_table(spark, data_dir, "bar_updates")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read feed rows that have a ticker and a valid date, setting non-finite prices to null."""
    return filter_valid_bars(read_feed(spark, data_dir))


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the users' watchlists, one row per entry."""
    return read_named_table(spark, data_dir, "watchlists")


def read_prices(
    spark: SparkSession, path: str, infer_schema: bool = False, **options: str | bool
) -> DataFrame:
    """Read exported CSV files that share a header and may contain multiline fields.

    Columns are matched by name, ignoring case; missing columns and unparseable numbers become null.
    A mismatched header fails the read; use :func:`read_history` for such files. Schema inference
    requires a second pass. ``options`` are passed to Spark's CSV reader.
    """
    reader = spark.read.options(header=True, enforceSchema=False, escape='"').options(
        **options
    )
    df = reader.csv(path, inferSchema=infer_schema)
    source_columns = {name.lower(): df[f"`{name}`"] for name in df.columns}
    string_columns = {
        name: source_columns.get(header, lit(None)).cast("string")
        for name, header in CSV_COLUMN_NAMES.items()
    }
    columns = string_columns | {
        name: PARSERS[name](string_columns[name]) for name in MEASURE_COLUMNS
    }
    return df.select(*(column.alias(name) for name, column in columns.items()))


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df``, unless ``name`` is blank, and return ``df``."""
    if name.strip():
        df.createOrReplaceTempView(name)
    return df


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "csv",
    view: str = "prices",
    header: bool = True,
    infer_schema: bool = True,
    cache: bool = True,
    schema: str | None = None,
    **options: str | bool,
) -> DataFrame:
    """Load a table in any Spark-supported format and register it as the temporary view ``view``.

    Providing a ``schema`` skips inference for text formats. ``options`` are passed to the reader.
    """
    df = spark.read.load(
        path, fmt, schema, header=header, inferSchema=infer_schema, **options
    )
    return register_view(df.cache() if cache else df, view)
