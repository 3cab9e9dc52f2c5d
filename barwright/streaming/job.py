"""Base class for streaming jobs, covering startup, checkpoint recovery and table replay."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barwright.sources.stored import PartitionedTable, period_partition_expr
from barwright.sources.tables import read_named_table, table_path
from barwright.workspace import unique_folder_path


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``folder``.

    When restarted with the same folder, the job resumes after its last committed batch. Spark
    reruns an interrupted batch, so :meth:`process` must be idempotent.

    The input stream has the schema of the data folder's ``table``. Each batch rewrites the affected
    ``period`` partitions of a date-partitioned table. ``period`` must not change for a given folder.
    """

    table: str
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, period: str = "day"
    ):
        self.spark = spark
        self.folder = folder or unique_folder_path(spark, type(self).__name__)
        self.period = period

    def dated_table(
        self, name: str, schema: str, key: Sequence[str]
    ) -> PartitionedTable:
        """Define a table in the job's folder, partitioned by the date in the last ``key`` column."""
        partition_expr = period_partition_expr(self.period, key[-1])
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, key, partition_expr
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations before micro-batches are passed to :meth:`process`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has committed so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, running until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self.process)
            .start()
        )

    def replay(self, data_dir: str, batches: int = 3) -> DataFrame:
        """Backfill from the job's source table in a data folder, and return the result.

        The table is streamed in place, with its files split across up to ``batches`` micro-batches.
        Subsequent replays process only newly added files.
        """
        source_df = read_named_table(self.spark, data_dir, self.table)
        files_per_batch = math.ceil(len(source_df.inputFiles()) / batches) or 1
        reader = self.spark.readStream.schema(source_df.schema)
        # The file stream source accepts a single file only as a glob, so wrap the name in braces.
        path_glob = table_path(data_dir, f"{{{self.table}}}")
        stream_df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            path_glob
        )
        self.start(stream_df).awaitTermination()
        return self.result()
