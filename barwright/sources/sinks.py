"""Writers for Parquet folders, CSV folders and database tables. Writes run on the executors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from barwright.sources.sqlite import read_sqlite, write_sqlite
from barwright.workspace import (
    is_write_complete,
    to_local_path,
    unique_folder_path,
    is_local_mode,
)

# Options for a lossless CSV round trip, preserving quotes, whitespace and line breaks.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

DEFAULT_TABLE = "stock_prices"
_MAX_CONNECTIONS = 8
_SQLITE_URL_PREFIX = "sqlite:"


@dataclass(frozen=True)
class DatabaseTable:
    """Connection settings for a database table that is accessible from the executors.

    ``url`` is a JDBC URL, or ``sqlite:`` followed by a file path on a mount shared by all
    executors. For SQLite, ``properties`` are applied as pragmas.
    """

    url: str
    table: str = DEFAULT_TABLE
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)


def get_in_memory_database_table(
    spark: SparkSession, table: str = DEFAULT_TABLE
) -> DatabaseTable:
    """Return a table in an in-memory Derby database, which ships with Spark and needs no server.

    The database is visible only to the session's JVM, so it is suitable only for local testing.
    """
    if not is_local_mode(spark):
        raise ValueError("on a cluster, name a database that the executors can reach")
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return DatabaseTable("jdbc:derby:memory:barwright;create=true", table)


def get_default_database_table(
    spark: SparkSession, table: str = DEFAULT_TABLE
) -> DatabaseTable:
    """Return a table that all of the session's tasks can access without a database server.

    Uses :func:`get_in_memory_database_table` in local mode, and a new SQLite file in the shared
    folder on a cluster.
    """
    if is_local_mode(spark):
        return get_in_memory_database_table(spark, table)
    database_dir = to_local_path(spark, unique_folder_path(spark, "database"))
    if database_dir is None:
        raise ValueError(
            "name a database that the executors can reach, "
            "or set spark.checkpoint.dir to a folder that they all mount"
        )
    return DatabaseTable(f"{_SQLITE_URL_PREFIX}{database_dir}/barwright.db", table)


def write_parquet(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``table`` as a Parquet folder, preserving row order across part files."""
    table.write.mode(mode).parquet(path)


def write_parquet_if_absent(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as Parquet unless a previous run completed the write, then read it back."""
    spark = table.sparkSession
    if not is_write_complete(spark, path):
        write_parquet(table, path)
    return spark.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``table`` as a folder of CSV files with headers, preserving row order."""
    table.write.mode(mode).options(**LOSSLESS_CSV_OPTIONS).csv(path, header=True)


def write_jdbc(
    table: DataFrame,
    url: str,
    table_name: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "overwrite",
) -> None:
    """Create or replace the database table ``table_name``.

    Uses at most eight concurrent connections, unless ``properties`` sets ``numPartitions``.
    """
    jdbc_properties = {"numPartitions": str(_MAX_CONNECTIONS), **(properties or {})}
    table.write.jdbc(url, table_name, mode, jdbc_properties)


def read_jdbc(spark: SparkSession, source: DatabaseTable) -> DataFrame:
    """Read a database table over JDBC."""
    return spark.read.jdbc(source.url, source.table, properties=dict(source.properties))


def write_database(table: DataFrame, target: DatabaseTable) -> None:
    """Create or replace ``target``, using JDBC or SQLite depending on its URL."""
    if target.url.startswith(_SQLITE_URL_PREFIX):
        path = target.url.removeprefix(_SQLITE_URL_PREFIX)
        pragmas = dict(target.properties)
        write_sqlite(table.coalesce(_MAX_CONNECTIONS), path, target.table, pragmas)
    else:
        write_jdbc(table, target.url, target.table, target.properties)


def read_database(spark: SparkSession, source: DatabaseTable) -> DataFrame:
    """Read a table written by :func:`write_database`."""
    if source.url.startswith(_SQLITE_URL_PREFIX):
        path = source.url.removeprefix(_SQLITE_URL_PREFIX)
        pragmas = dict(source.properties)
        return read_sqlite(spark, path, source.table, pragmas, _MAX_CONNECTIONS)
    return read_jdbc(spark, source)
