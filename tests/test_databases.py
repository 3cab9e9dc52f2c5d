"""Tests for exports to a serverless SQLite database shared by multiple executors."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from barwright import workspace
from barwright.plans import exports
from barwright.sources import sinks
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def as_if_on_a_cluster(spark, monkeypatch):
    workspace.shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")


@pytest.fixture
def database(tmp_path):
    return sinks.DatabaseTable(
        f"sqlite:{tmp_path}/new folder?/market.db", 'daily "return"'
    )


def fetch_rows(database: sinks.DatabaseTable, statement: str) -> list[tuple]:
    with closing(sqlite3.connect(database.url.removeprefix("sqlite:"))) as connection:
        return connection.execute(statement).fetchall()


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_cluster_export_uses_default_database(spark, as_if_on_a_cluster, request, data):
    data_dir = request.getfixturevalue(data)
    result = exports.export_market_return_database(spark, data_dir)
    assert_matches_sql(result, data_dir, exports.EXPORT_MARKET_RETURN_DATABASE_SQL)


def test_default_database_on_cluster_requires_shared_mount(
    spark, as_if_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(
        workspace, "shared_folder", lambda spark: "hdfs://localhost/shared"
    )
    with pytest.raises(ValueError, match="name a database"):
        sinks.get_default_database_table(spark)


def test_parallel_write_overwrites_table_and_round_trips(spark, database):
    sinks.write_database(spark.range(5000), database)
    rows = [
        (None, None, None),
        ("it's", -(2**63), 1e308),
        ("007", 0, 2.0),
        ("007", 0, 2.0),
    ]
    rows += [(str(i), i, i / 7) for i in range(1000)]
    df = spark.createDataFrame(rows, "name string, `order` long, share double")
    sinks.write_database(df.repartition(12, "name"), database)

    loaded_df = sinks.read_database(spark, database)
    assert loaded_df.dtypes == df.dtypes
    assert_rows_equal(loaded_df, rows, tolerance=0)
    assert loaded_df.select(spark_partition_id()).distinct().count() > 1
    assert_rows_equal(
        fetch_rows(database, 'SELECT * FROM [daily "return"]'), rows, tolerance=0
    )


def test_task_retries_are_idempotent(spark, database, monkeypatch):
    df = spark.range(0, 100, 1, 4)
    original = type(df).foreachPartition
    monkeypatch.setattr(
        type(df), "foreachPartition", lambda *args: (original(*args), original(*args))
    )
    sinks.write_database(df, database)
    assert_rows_equal(sinks.read_database(spark, database), [(i,) for i in range(100)])


def test_failed_export_preserves_existing_table(spark, database):
    sinks.write_database(spark.range(2), database)
    failing_id = when(col("id") < 99, col("id")).otherwise(
        raise_error("stopped on purpose")
    )
    with pytest.raises(Exception, match="on purpose"):
        sinks.write_database(
            spark.range(0, 100, 1, 4).select(failing_id.alias("id")), database
        )
    assert_rows_equal(sinks.read_database(spark, database), [(0,), (1,)])
    assert fetch_rows(database, "SELECT name FROM sqlite_master") == [(database.table,)]


def test_dependent_view_reflects_latest_export(spark, database):
    sinks.write_database(spark.range(2), database)
    fetch_rows(database, 'CREATE VIEW days AS SELECT count(*) FROM [daily "return"]')
    sinks.write_database(spark.range(3), database)
    assert fetch_rows(database, "SELECT * FROM days") == [(3,)]


def test_connection_properties_are_applied(spark, database):
    configured_table = sinks.DatabaseTable(
        database.url, properties={"page_size": "8192"}
    )
    sinks.write_database(spark.range(2), configured_table)
    assert fetch_rows(configured_table, "PRAGMA page_size") == [(8192,)]
