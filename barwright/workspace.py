"""Helpers for intermediate storage, checkpointing and the Spark session."""

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, suppress
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM, as with a ``local[8]`` master."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="barwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, prefixed with ``purpose``."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with :func:`materialize`, then clean up its shuffle files.

    Otherwise the files stay on the executors' disks until the next garbage collection.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        # A DataFrame captures this setting at creation time, not at execution time.
        return materialize(df.select("*"))
    finally:
        conf.set(_RELEASE_SHUFFLES, original_value)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable post-execution shuffle file cleanup for DataFrames created in this context."""
    original_value = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, original_value)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists. Supports any file system the session can access."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local OS path, or ``None`` for remote storage such as HDFS or S3."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return path_exists(spark, f"{path}/_SUCCESS")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files and directories directly under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def write_marker(spark: SparkSession, folder: str, content: Any) -> None:
    """Atomically publish a small JSON value for ``folder``.

    Writes alternate between two versioned files, so an interrupted write leaves the other valid.
    """
    version = _read_latest_marker(spark, folder)[0] + 1
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{folder}/_marker_{version % 2}.json"
    )
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(json.dumps([version, content]).encode())


def read_marker(spark: SparkSession, folder: str) -> Any:
    """Return the latest value :func:`write_marker` wrote for ``folder``, or ``None`` if absent."""
    return _read_latest_marker(spark, folder)[1]


def _read_latest_marker(spark: SparkSession, folder: str) -> list:
    markers = [[0, None]]
    for slot in (0, 1):
        file_system, hadoop_path = _resolve_hadoop_path(
            spark, f"{folder}/_marker_{slot}.json"
        )
        if file_system.exists(hadoop_path):
            with closing(file_system.open(hadoop_path)) as stream, suppress(
                json.JSONDecodeError
            ):
                markers.append(json.loads(stream.readAllBytes()))
    return max(markers)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of model weights, via Arrow so reads need no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
