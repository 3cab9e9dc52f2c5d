"""Streaming jobs that ingest bar files, apply feed updates and aggregate intraday bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by, min_by, struct, to_date, window

from barwright import sql_fragments as sql
from barwright.operators.bars import has_bar_key, filter_valid_bars
from barwright.operators.feed import split_by_arrival, extract_ticks
from barwright.operators.joins import join_lookup
from barwright.schema import (
    BAR_KEY,
    BAR_KEY_SCHEMA,
    FEED_VERSION_COLUMNS,
    FILE_VERSION_COLUMNS,
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
    UPDATED_BAR_SCHEMA,
)
from barwright.sources.deliveries import explode_archive_lines, parse_lines
from barwright.sources.sinks import write_parquet_if_absent, write_parquet
from barwright.sources.tables import read_named_table
from barwright.streaming.job import StreamJob
from barwright.workspace import materialize


class FileIngestJob(StreamJob):
    """Upserts bars from CSV deliveries, keeping the most recently delivered version.

    The input stream must have the archive schema, as produced by ``deliveries.read_folder_stream``.
    Lines without a ticker or date are written to ``<folder>/rejected``.
    """

    table = "bar_files"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, period: str = "day"
    ):
        super().__init__(spark, folder, period)
        version_schema = "delivered_at timestamp_ntz, file_id bigint, line_no bigint"
        schema = f"{BAR_KEY_SCHEMA}, {MEASURES_SCHEMA}, {version_schema}"
        self.bars = self.dated_table("bars", schema, BAR_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parse_lines(explode_archive_lines(batch_df)))
        rejected_df = parsed_df.filter(~has_bar_key()).select(
            "file_id", "file_name", "line_no", "line"
        )
        write_parquet(rejected_df, f"{self.folder}/rejected/batch_id={batch_id}")
        self.bars.upsert(parsed_df.filter(has_bar_key()), FILE_VERSION_COLUMNS)

    def result(self) -> DataFrame:
        return self.bars.read().select(*BAR_KEY, *MEASURE_COLUMNS, "file_id")

    def replay(self, data_dir: str, batches: int = 3) -> DataFrame:
        """Replay the archived deliveries, split into ``batches`` ranges of delivery time."""
        archive_df = read_named_table(self.spark, data_dir, self.table)
        landing_dir = f"{self.folder}/landing"
        reader = self.spark.readStream.schema(archive_df.schema)
        for batch_index, deliveries_df in enumerate(
            split_by_arrival(archive_df, "delivered_at", batches)
        ):
            write_parquet_if_absent(deliveries_df, f"{landing_dir}/{batch_index}")
            self.start(
                reader.parquet(landing_dir, recursiveFileLookup=True)
            ).awaitTermination()
        return self.result()


def stream_file_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None, period: str = "day"
) -> DataFrame:
    """Ingest the archived price files in delivery order and return the resulting bars."""
    return FileIngestJob(spark, folder, period).replay(data_dir)


STREAM_FILE_INGEST_SQL = f"""
WITH {sql.FILE_BARS_CTE}
SELECT ticker, trade_date, {", ".join(MEASURE_COLUMNS)}, file_id
FROM {sql.deduplicate_bars("file_bars", "delivered_at DESC, file_id DESC, line_no DESC")}
"""


class FeedJob(StreamJob):
    """Base class for feed jobs. Cleans raw updates and keeps those with a ticker and a valid date."""

    table = "bar_updates"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_bars(stream_df)


class LatestBarsJob(FeedJob):
    """Maintains the latest version of each bar by send time, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, period: str = "day"
    ):
        super().__init__(spark, folder, period)
        self.bars = self.dated_table("bars", UPDATED_BAR_SCHEMA, BAR_KEY)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.bars.upsert(batch_df, FEED_VERSION_COLUMNS)

    def result(self) -> DataFrame:
        return self.bars.read()


def stream_latest_bars(
    spark: SparkSession, data_dir: str, folder: str | None = None, period: str = "day"
) -> DataFrame:
    """Return the latest version of each bar in the feed, handling duplicates, late data and corrections."""
    return LatestBarsJob(spark, folder, period).replay(data_dir)


STREAM_LATEST_BARS_SQL = f"""
WITH {sql.FEED_SERIES_CTE}
SELECT ticker, trade_date, update_id, sent_at, {", ".join(MEASURE_COLUMNS)} FROM feed_series
"""


class FeedWindowsJob(FeedJob):
    """Maintains one price bar per ticker and 15-minute tumbling window.

    Replayed ticks must be deduplicated however late they arrive. Each batch therefore stores its
    ticks partitioned by day, and the affected windows are recomputed from those partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, period: str = "day"
    ):
        super().__init__(spark, folder, period)
        schema = (
            "ticker string, window_start timestamp_ntz, updates bigint,"
            " first_price double, max_price double, min_price double, last_price double"
        )
        self.windows = self.dated_table("windows", schema, ["ticker", "window_start"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_ticks_df = materialize(
            extract_ticks(batch_df)
            .withColumn("window_start", window("sent_at", "15 minutes").start)
            .withColumn("day", to_date("window_start"))
        )
        days = [row.day for row in new_ticks_df.select("day").distinct().collect()]
        if not days:
            return
        ticks_dir = f"{self.folder}/ticks"
        rebalanced_df = new_ticks_df.withColumn("batch_id", lit(batch_id)).hint(
            "rebalance", "day"
        )
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("day", "batch_id").parquet(ticks_dir)

        reader = self.spark.read.schema(rebalanced_df.schema).option(
            "basePath", ticks_dir
        )
        stored_ticks_df = reader.parquet(*(f"{ticks_dir}/day={day}" for day in days))
        affected_windows_df = new_ticks_df.select("window_start").distinct()
        send_order = struct(*FEED_VERSION_COLUMNS)
        self.windows.upsert(
            join_lookup(
                stored_ticks_df, affected_windows_df, ["window_start"], "left_semi"
            )
            .select("ticker", "window_start", *FEED_VERSION_COLUMNS, "close_price")
            .distinct()
            .groupBy("ticker", "window_start")
            .agg(
                count("*").alias("updates"),
                min_by("close_price", send_order).alias("first_price"),
                F.max("close_price").alias("max_price"),
                F.min("close_price").alias("min_price"),
                max_by("close_price", send_order).alias("last_price"),
            )
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def stream_feed_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None, period: str = "day"
) -> DataFrame:
    """Aggregate the feed into 15-minute price bars per ticker."""
    return FeedWindowsJob(spark, folder, period).replay(data_dir)


STREAM_FEED_WINDOWS_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT ticker, time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start, count(*) AS updates,
       first(close_price ORDER BY sent_at, update_id) AS first_price,
       max(close_price) AS max_price, min(close_price) AS min_price,
       last(close_price ORDER BY sent_at, update_id) AS last_price
FROM ticks GROUP BY ticker, window_start
"""
