"""Single-writer Parquet tables with incremental upserts whose cost scales with the change size.

Each change is written once, to inactive folders, and then committed by writing a small marker
file. Commits are atomic: a failure leaves the table in either its old or its new state. Folders
are reused in rotation, so storage stays within about twice the table size, and a read that
overlaps a single commit still sees a consistent snapshot.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by
from pyspark.sql.types import StructType

from barwright.functions.parsing import date_literal
from barwright.operators.bars import VersionSelector, deduplicate_by_version
from barwright.sources.sinks import write_parquet
from barwright.workspace import (
    list_folder,
    materialize,
    read_marker,
    shuffle_partitions,
    small_table,
    write_marker,
)

PARTITION_COLUMN = "part"


def period_partition_expr(period: str = "day", column: str = "trade_date") -> str:
    """Return SQL for a row's partition value: the start of its day, week, month or year, as a string.

    An upsert rewrites every affected partition, so choose the shortest period that still
    fills a few files. A table's partitioning must not change after it is created.
    """
    if period not in ("day", "week", "month", "year"):
        raise ValueError(f"period must be day, week, month or year, not {period!r}")
    period_start = (
        f"to_date({column})" if period == "day" else f"trunc({column}, '{period}')"
    )
    return f"coalesce(string({period_start}), 'none')"


def list_partitions(spark: SparkSession, folder: str) -> list[str]:
    """List the partition values found under ``folder``."""
    split_names = (name.partition("=") for name in list_folder(spark, folder))
    return [value for column, _, value in split_names if column == PARTITION_COLUMN]


def read_parquet_folders(
    spark: SparkSession, schema: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    if not folders:
        return small_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


def repartition_for_write(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` evenly so each task gets few table partitions and all versions of its keys."""
    return df.repartitionByRange(
        shuffle_partitions(df.sparkSession), PARTITION_COLUMN, *key
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``path`` with one row per ``key``, partitioned by :func:`period_partition_expr`.

    An upsert reads and rewrites only the affected partitions. Each partition alternates between
    two ``side`` folders, and the marker records the active one. A deleted row remains as a
    tombstone, flagged ``deleted``, until its partition is next rewritten, because dynamic
    partition overwrite does not replace a partition that receives no rows.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partitioning: str = period_partition_expr()

    @property
    def columns(self) -> list[str]:
        """The column names in the table's schema."""
        return StructType.fromDDL(self.schema).names

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. An unwritten table reads as empty."""
        active_sides = self._sides()
        selected = (
            active_sides if partitions is None else active_sides.keys() & partitions
        )
        folders = [
            f"{self.path}/data/{PARTITION_COLUMN}={part}/side={active_sides[part]}"
            for part in sorted(selected)
        ]
        df = read_parquet_folders(
            self.spark, f"{self.schema}, deleted boolean", folders
        )
        return df.filter(~col("deleted")).select(*self.columns)

    def read_since(self, start_date: date | None) -> DataFrame:
        """Read rows dated on or after ``start_date``, pruning earlier partitions before file listing."""
        partitions = self._sides()
        start_partition = max(
            (part for part in partitions if part <= str(start_date)), default=""
        )
        recent_df = self.read([part for part in partitions if part >= start_partition])
        return recent_df.filter(col("trade_date") >= date_literal(start_date))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. There is at most one per calendar period."""
        return [row[0] for row in df.selectExpr(self.partitioning).distinct().collect()]

    def create(self, df: DataFrame) -> None:
        """Initialize the table from ``df``, unless it is already populated."""
        if not self._sides():
            self._write(
                repartition_for_write(self._conform(df), self.key), lit(0), "static"
            )
            partitions = list_partitions(self.spark, f"{self.path}/data")
            write_marker(self.spark, self.path, dict.fromkeys(partitions, 0))

    def upsert(
        self,
        df: DataFrame,
        version_columns: Sequence[str] = (),
        selector: VersionSelector = max_by,
        settled: Column | None = None,
        **aggregations: Column,
    ) -> DataFrame:
        """Upsert ``df`` by key and return the incoming rows, one per key.

        With ``version_columns``, ``df`` may contain duplicate keys, and
        :func:`deduplicate_by_version` selects among the incoming and stored versions. Rows flagged
        ``deleted`` delete their key. The operation is idempotent.

        Rows that the caller knows have no key conflict are written without a shuffle: stored
        rows for which ``settled`` is true, and incoming rows flagged ``added``. The latter should
        already be distributed so that each task covers few table partitions.
        """
        if version_columns:
            df = deduplicate_by_version(
                self._conform(df), self.key, version_columns, selector, **aggregations
            )
        flag_columns = {"added"}.intersection(df.columns).difference(self.columns)
        df = materialize(self._conform(df, *flag_columns))
        if affected_partitions := self.partitions_of(df):
            stored_df = self._conform(self.read(affected_partitions))
            is_unchanged = lit(False) if settled is None else settled.eqNullSafe(True)
            is_added = col("added").eqNullSafe(True) if flag_columns else lit(False)
            old_df = stored_df.filter(~is_unchanged).withColumn("is_new", lit(False))
            new_df = (
                df.filter(~is_added).drop(*flag_columns).withColumn("is_new", lit(True))
            )
            combined_df = repartition_for_write(old_df.union(new_df), self.key)
            order_by = [*version_columns, "is_new"]
            merged_df = deduplicate_by_version(
                combined_df,
                [PARTITION_COLUMN, *self.key],
                order_by,
                selector,
                **aggregations,
            )
            passthrough_df = stored_df.filter(is_unchanged).union(
                df.filter(is_added).drop(*flag_columns)
            )
            active_sides = self._sides()
            target_sides = {
                part: 1 - active_sides.get(part, 1) for part in affected_partitions
            }
            side = (
                col(PARTITION_COLUMN)
                .isin([part for part in affected_partitions if target_sides[part]])
                .cast("int")
            )
            self._write(
                merged_df.select(*stored_df.columns).union(passthrough_df),
                side,
                "dynamic",
            )
            write_marker(self.spark, self.path, active_sides | target_sides)
        return df.select(*self.columns)

    def _sides(self) -> dict[str, int]:
        return read_marker(self.spark, self.path) or {}

    def _conform(self, df: DataFrame, *flag_columns: str) -> DataFrame:
        is_deleted = col("deleted") if "deleted" in df.columns else lit(False)
        partition = expr(self.partitioning).alias(PARTITION_COLUMN)
        return df.select(
            *self.columns, is_deleted.alias("deleted"), partition, *flag_columns
        )

    def _write(self, df: DataFrame, side: Column, overwrite_mode: str) -> None:
        writer = (
            df.withColumn("side", side)
            .write.mode("overwrite")
            .partitionBy(PARTITION_COLUMN, "side")
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            f"{self.path}/data"
        )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per ``key``, for updates not clustered by date, such as per-ticker data.

    Each upsert writes only a delta, and reads return the latest row for each key. Every
    ``compact_every`` commits, the table is compacted into a full snapshot instead.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    compact_every: int = 16

    def read(self) -> DataFrame:
        """Read the latest row for each key. An unwritten table reads as empty."""
        return self._latest(self._entries()).drop("change")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key."""
        commit_ids = read_marker(self.spark, self.path) or []
        commit_id = commit_ids[-1] + 1 if commit_ids else 0
        commit_column = lit(commit_id).cast("bigint").alias("change")
        entries_df = df.select(*StructType.fromDDL(self.schema).names, commit_column)
        if len(commit_ids) >= self.compact_every:
            entries_df = self._latest(self._entries().union(entries_df))
            commit_ids = []
        write_parquet(entries_df, self._folder(commit_id))
        write_marker(self.spark, self.path, [*commit_ids, commit_id])

    def _folder(self, commit_id: int) -> str:
        return f"{self.path}/changes/{commit_id % (2 * self.compact_every)}"

    def _entries(self) -> DataFrame:
        folders = [
            self._folder(commit_id)
            for commit_id in read_marker(self.spark, self.path) or []
        ]
        return read_parquet_folders(
            self.spark, f"{self.schema}, change bigint", folders
        )

    def _latest(self, entries_df: DataFrame) -> DataFrame:
        return deduplicate_by_version(entries_df, self.key, ["change"]).select(
            *entries_df.columns
        )
