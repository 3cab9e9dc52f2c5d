"""Shared fixtures for the Spark session and test data directories."""

import pytest
from pyspark.sql import SparkSession

from tests import awkward_market
from tests.support import write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )


@pytest.fixture
def configure(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Simulate large tables: no partition coalescing, no auto broadcast and small Arrow batches."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a directory of synthetic market data with realistic data quality issues."""
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_market.generate_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    """Return a data directory of empty tables."""
    return write_data_folder(tmp_path_factory.mktemp("empty"))
