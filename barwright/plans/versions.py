"""A persisted version history of every bar (SCD Type 2), used to reproduce any past report."""

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barwright import sql_fragments as sql
from barwright.operators import versions
from barwright.operators.bars import has_bar_key
from barwright.operators.feed import split_by_arrival
from barwright.operators.joins import join_lookup
from barwright.schema import BAR_KEY, MEASURE_COLUMNS
from barwright.sources.stored import PartitionedTable, period_partition_expr
from barwright.sources.tables import read_series, read_updates
from barwright.workspace import materialize, unique_folder_path, releasing_shuffles


class VersionedBars:
    """A table of bar versions under ``path``, partitioned by the ``period`` of the trade date."""

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        table_spec = (
            versions.VERSION_SCHEMA,
            versions.VERSION_KEY,
            period_partition_expr(period),
        )
        self._table = PartitionedTable(spark, path, *table_spec)

    def create(self, series: DataFrame) -> None:
        """Write the historical bars as initial versions, unless a previous run already did."""
        with releasing_shuffles(series.sparkSession):
            self._table.create(versions.build_initial_versions(series))

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of cleaned updates, closing superseded versions and inserting new ones.

        Batches must be applied in arrival order, but their boundaries are arbitrary. Reapplying any
        batch is a no-op. Only the partitions for the batch's trade dates are read and written.
        """
        # Persist the batch: it is often a filter on the full feed, which each pass would rescan.
        batch = updates.filter(has_bar_key()).persist(StorageLevel.DISK_ONLY)
        try:
            with releasing_shuffles(batch.sparkSession):
                self._revise(batch)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """Return every version with its 1-based version number and validity interval."""
        return self._table.read().drop("confirmed")

    def as_known_at(self, as_of: datetime) -> DataFrame:
        """Return a snapshot of the series, including updates received at or before ``as_of``."""
        return versions.as_known_at(self.read(), as_of)

    def _revise(self, updates: DataFrame) -> None:
        agg_exprs = F.min("received_at").alias("received_at"), count("*").alias("count")
        update_stats = materialize(updates.groupBy(*BAR_KEY).agg(*agg_exprs))
        if affected_partitions := self._table.partitions_of(update_stats):
            is_expired = versions.ended_before(update_stats)
            recent_versions = self._table.read(affected_partitions).filter(~is_expired)
            matched_versions = materialize(
                join_lookup(
                    recent_versions, update_stats.select(*BAR_KEY), BAR_KEY, "left_semi"
                )
            )
            self._table.upsert(
                versions.apply_version_updates(matched_versions, updates, update_stats),
                settled=is_expired,
            )


def bar_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    period: str = "day",
) -> DataFrame:
    """Store the history, apply the feed in arrival order, and return every version of each bar.

    Rerunning with the same ``output_dir`` completes the table left by an interrupted run.
    """
    versioned_bars = VersionedBars(
        spark, output_dir or unique_folder_path(spark, "bar-versions"), period
    )
    versioned_bars.create(read_series(spark, data_dir))
    for batch in split_by_arrival(
        read_updates(spark, data_dir), "received_at", batches
    ):
        versioned_bars.apply(batch)
    return versioned_bars.read()


_MEASURES_SELECT_LIST = ", ".join(MEASURE_COLUMNS)

BAR_VERSION_HISTORY_SQL = f"""
WITH {sql.SERIES_CTE}, {sql.UPDATES_CTE},
claims AS (
    SELECT *, row({_MEASURES_SELECT_LIST}) AS content, row_number() OVER (
        PARTITION BY ticker, trade_date ORDER BY sent_at NULLS FIRST, update_id
    ) AS newness
    FROM (SELECT * FROM updates UNION ALL BY NAME SELECT * FROM series)
    WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
),
accepted AS (
    SELECT * FROM claims QUALIFY newness = max(newness) OVER (
        PARTITION BY ticker, trade_date ORDER BY received_at NULLS FIRST
    )
),
changes AS (
    SELECT * FROM accepted WINDOW in_time AS (PARTITION BY ticker, trade_date ORDER BY newness)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_time
)
SELECT ticker, trade_date, row_number() OVER in_time AS version_no, received_at AS valid_from,
       lead(received_at) OVER in_time AS valid_to, update_id, {_MEASURES_SELECT_LIST}
FROM changes WINDOW in_time AS (PARTITION BY ticker, trade_date ORDER BY newness)
"""
