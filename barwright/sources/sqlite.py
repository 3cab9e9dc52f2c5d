"""Read and write SQLite tables directly from the executors, without a database server.

Every node must mount the database folder at the same path, with working file locks.
"""

import sqlite3
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

_SPARK_TYPES = {"TEXT": StringType(), "INTEGER": LongType(), "REAL": DoubleType()}
_SQLITE_TYPES = {
    spark_type: sqlite_type for sqlite_type, spark_type in _SPARK_TYPES.items()
}

_LOCK_TIMEOUT_SECONDS = 600
_ROW_IDS_PER_TASK = 2**33


def write_sqlite(
    df: DataFrame, path: str, name: str, pragmas: Mapping[str, str]
) -> None:
    """Atomically create or replace the table ``name``.

    Columns must be strings, longs or doubles; SQLite stores NaN as null. Tasks write one at a time
    to a staging table, which then replaces the target table.
    """
    if unsupported_columns := [
        column.name for column in df.schema if column.dataType not in _SQLITE_TYPES
    ]:
        raise TypeError(
            f"cast {', '.join(unsupported_columns)} to string, long or double for SQLite"
        )
    file = Path(path).absolute()
    staging_table = f"staged_{uuid.uuid4().hex}"
    column_defs = ", ".join(
        f"{_quote_identifier(c.name)} {_SQLITE_TYPES[c.dataType]}" for c in df.schema
    )
    columns = ", ".join(map(_quote_identifier, df.columns))
    placeholders = ", ?" * len(df.columns)
    insert_sql = f"INSERT OR REPLACE INTO {staging_table} (_rowid_, {columns}) VALUES (?{placeholders})"

    def write_partition(rows: Iterator[Row]) -> None:
        # Retries are idempotent: a retried task reuses its row IDs and overwrites its earlier rows.
        indexed_rows = enumerate(
            rows, TaskContext.get().partitionId() * _ROW_IDS_PER_TASK
        )
        with _connect(file, pragmas) as conn:
            conn.executemany(
                insert_sql, ((row_id, *row) for row_id, row in indexed_rows)
            )

    file.parent.mkdir(parents=True, exist_ok=True)
    with _connect(file, pragmas, create=True) as conn:
        conn.execute(f"CREATE TABLE {staging_table} ({column_defs})")
    try:
        df.foreachPartition(write_partition)
        with _connect(file, pragmas) as conn:
            # Without this, SQLite rejects the rename if a view references the dropped table.
            conn.execute("PRAGMA legacy_alter_table = ON")
            conn.execute("BEGIN IMMEDIATE")
            conn.execute(f"DROP TABLE IF EXISTS {_quote_identifier(name)}")
            conn.execute(
                f"ALTER TABLE {staging_table} RENAME TO {_quote_identifier(name)}"
            )
    finally:
        with _connect(file, pragmas) as conn:
            conn.execute(f"DROP TABLE IF EXISTS {staging_table}")


def read_sqlite(
    spark: SparkSession,
    path: str,
    name: str,
    pragmas: Mapping[str, str],
    num_partitions: int,
) -> DataFrame:
    """Read a table written by :func:`write_sqlite`, partitioned by row ID range."""
    file = Path(path).absolute()
    quoted_table = _quote_identifier(name)
    with _connect(file, pragmas) as conn:
        (max_row_id,) = conn.execute(
            f"SELECT coalesce(max(_rowid_), 0) FROM {quoted_table}"
        ).fetchone()
        table_info = conn.execute(
            "SELECT name, type FROM pragma_table_info(?)", [name]
        ).fetchall()
    schema = StructType(
        [
            StructField(column, _SPARK_TYPES[sqlite_type])
            for column, sqlite_type in table_info
        ]
    )
    select_sql = f"SELECT * FROM {quoted_table} WHERE _rowid_ >= ? AND _rowid_ < ?"
    stride = max_row_id // num_partitions + 1

    def read_partition(lower_bound: int) -> Iterator[tuple]:
        with _connect(file, pragmas) as conn:
            yield from conn.execute(select_sql, (lower_bound, lower_bound + stride))

    lower_bounds = spark.sparkContext.range(0, max_row_id + 1, stride, num_partitions)
    return spark.createDataFrame(lower_bounds.flatMap(read_partition), schema)


@contextmanager
def _connect(
    file: Path, pragmas: Mapping[str, str], create: bool = False
) -> Iterator[sqlite3.Connection]:
    # An executor that cannot access the file must fail rather than create an empty database.
    uri = f"{file.as_uri()}?mode={'rwc' if create else 'rw'}"
    with closing(
        sqlite3.connect(uri, timeout=_LOCK_TIMEOUT_SECONDS, uri=True)
    ) as conn, conn:
        for pragma, value in pragmas.items():
            conn.execute(
                f"PRAGMA {_quote_identifier(pragma)} = {_quote_identifier(str(value))}"
            )
        yield conn


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
