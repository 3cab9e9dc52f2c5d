"""Version history (SCD Type 2) of each bar, with a validity interval per version.

At any point in time, a bar takes its values from the most recently sent update received so far,
falling back to the historical data. A *version* is a maximal interval in which its prices and
volume are unchanged. It runs from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), where
null means unbounded. ``update_id`` identifies the update that opened it.

A later update may repeat a version's values. ``confirmed`` identifies the latest one that did, so
that an update sent in between is ignored as stale if it arrives out of order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
)

from barwright.schema import (
    BAR_KEY,
    BAR_KEY_SCHEMA,
    FEED_VERSION_COLUMNS,
    MEASURE_COLUMNS,
    MEASURES_SCHEMA,
)
from barwright.workspace import materialize, shuffle_partitions

_CONFIRMED_TYPE = "struct<sent_at: timestamp_ntz, update_id: bigint>"
# Columns shared by version and update records. Compared as a struct, the latest record is the max.
_CLAIM = ("confirmed", "valid_from", "update_id", *MEASURE_COLUMNS)
_STRETCH_KEY = ("trade_date", "ticker", "stretch")
_EARLIER = (Window.unboundedPreceding, -1)

VERSION_KEY = (*BAR_KEY, "version_no")
VERSION_SCHEMA = (
    f"{BAR_KEY_SCHEMA}, version_no bigint, valid_from timestamp_ntz, valid_to timestamp_ntz,"
    f" update_id bigint, {MEASURES_SCHEMA}, confirmed {_CONFIRMED_TYPE}"
)


def build_initial_versions(series: DataFrame) -> DataFrame:
    """Convert historical bars to initial versions with unbounded validity intervals."""
    return series.selectExpr(
        *BAR_KEY,
        "1L AS version_no",
        "CAST(NULL AS timestamp_ntz) AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "CAST(NULL AS bigint) AS update_id",
        *MEASURE_COLUMNS,
        f"CAST(NULL AS {_CONFIRMED_TYPE}) AS confirmed",
    )


def ended_before(updates: DataFrame) -> Column:
    """Return a predicate for versions that closed before the first of ``updates`` arrived.

    The updates cannot affect these versions.
    """
    (earliest,) = updates.agg(F.min("received_at").cast("string")).first()
    return coalesce(col("valid_to") < lit(earliest).cast("timestamp_ntz"), lit(False))


def apply_version_updates(
    versions: DataFrame, updates: DataFrame, bars: DataFrame
) -> DataFrame:
    """Apply cleaned ``updates`` to the existing ``versions`` and return the revised versions.

    Versions that :func:`ended_before` the updates may be omitted. Replaying an applied update is a
    no-op; new updates must not have arrived before those already applied. An update with the same
    arrival time can undo a version, which is then returned flagged as ``deleted``. Versions whose
    number is new for their bar are flagged as ``added``.

    Rows are shuffled once, range-partitioned by date. Skewed bars are split across tasks, based on
    the per-bar update ``count`` in ``bars``.
    """
    update_cols = {
        "valid_from": col("received_at"),
        "confirmed": struct(*FEED_VERSION_COLUMNS),
    }
    records = versions.select(*VERSION_KEY, *_CLAIM).unionByName(
        updates.withColumns(update_cols).select(*BAR_KEY, *_CLAIM),
        allowMissingColumns=True,
    )
    counts = bars.select(*BAR_KEY, "count").union(versions.select(*BAR_KEY, lit(1)))
    boundaries = _find_skewed_bar_boundaries(
        records, counts.groupBy(*BAR_KEY).agg(F.sum("count").alias("count"))
    )
    segmented = _build_segment_versions(_with_time_segment(records, boundaries))
    # The segment versions are only read twice if a skewed bar was split.
    merged = _merge_segment_versions(
        segmented if boundaries is None else materialize(segmented)
    )

    own_no = col("own_no")
    last_no = col("last_no")
    # A bar's current version also emits a tombstone for each higher version number that existed.
    max_no = greatest(own_no, when(col("valid_to").isNull(), last_no))
    is_retained = col("version_no") == own_no
    value_cols = "valid_from", "update_id", *MEASURE_COLUMNS, "valid_to", "confirmed"
    return merged.withColumn("version_no", explode(sequence(own_no, max_no))).select(
        *VERSION_KEY,
        *(when(is_retained, col(name)).alias(name) for name in value_cols),
        (~is_retained).alias("deleted"),
        (own_no > last_no).alias("added"),
    )


def _find_skewed_bar_boundaries(
    records: DataFrame, counts: DataFrame
) -> DataFrame | None:
    """Find the timestamps that split each skewed bar into partition-sized segments.

    A bar is skewed if it has more records than an evenly sized partition would. ``counts`` holds
    each bar's record ``count``. Returns ``None`` if no bar is skewed.
    """
    num_partitions = shuffle_partitions(records.sparkSession)
    stride = floor(counts.agg(F.sum("count")).scalar() / col("count"))
    skewed = counts.select(*BAR_KEY, stride.alias("stride")).filter(
        col("stride") < num_partitions
    )

    fractions = [i / num_partitions for i in range(1, num_partitions + 1)]
    quantiles = percentile_approx("valid_from", fractions, 100 * num_partitions)
    split_points = F.filter(
        quantiles, lambda _, index: (index + 1) % col("stride") == 0
    )
    boundaries = materialize(
        records.join(broadcast(skewed), list(BAR_KEY))
        .groupBy(*BAR_KEY, "stride")
        .agg(array_distinct(split_points).alias("cuts"))
    )
    return None if boundaries.isEmpty() else boundaries


def _with_time_segment(records: DataFrame, boundaries: DataFrame | None) -> DataFrame:
    """Add a time segment index, ``stretch``, by splitting skewed bars at ``boundaries``.

    The index increases with time and is null for other bars. Each boundary timestamp is its own
    segment, with an odd index. Across all bars, there are only a few segments per task.
    """
    if boundaries is None:
        return records.withColumn("stretch", lit(None).cast("int"))
    arrival_time = col("valid_from")
    num_before = array_size(F.filter("cuts", lambda boundary: boundary < arrival_time))
    num_at_or_before = array_size(
        F.filter("cuts", lambda boundary: boundary <= arrival_time)
    )
    joined = records.join(broadcast(boundaries), list(BAR_KEY), "left")
    return joined.select(
        *records.columns, (num_before + num_at_or_before).alias("stretch")
    )


def _build_segment_versions(records: DataFrame) -> DataFrame:
    """Keep the records that open a version, numbering and closing versions within each segment.

    ``last_no`` is the bar's highest existing version number. ``ends`` is set on a segment's first
    version and holds the values that close the preceding version in an earlier segment.
    """
    segments = materialize(
        records.filter(col("stretch").isNotNull())
        .groupBy(*_STRETCH_KEY)
        .agg(
            F.max(struct(*_CLAIM)).alias("newest"),
            F.min("version_no").alias("first_no"),
            F.max("version_no").alias("last_no"),
        )
        .select(*_STRETCH_KEY, "newest.*", "first_no", "last_no")
    )
    # Only the latest record per arrival time can take effect, so each boundary segment is
    # deduplicated to one record, however large it is.
    is_boundary = (col("stretch") % 2).eqNullSafe(1)
    candidates = records.filter(~is_boundary).unionByName(
        segments.filter(is_boundary).select(*_STRETCH_KEY, *_CLAIM),
        allowMissingColumns=True,
    )

    def build_state(window: WindowSpec, first_no_col: str, last_no_col: str) -> Column:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        record = struct("confirmed", struct(*MEASURE_COLUMNS).alias("values"))
        return struct(
            F.max(record).over(window.rowsBetween(*_EARLIER)).alias("standing"),
            F.max("confirmed").over(full_window).alias("newest"),
            F.min(first_no_col).over(full_window).alias("first_no"),
            F.max(last_no_col).over(full_window).alias("last_no"),
        )

    def get_bar_max(field: str) -> Column:
        return greatest(col("inside")[field], col("carried")[field])

    by_arrival = Window.partitionBy(*_STRETCH_KEY).orderBy(
        "valid_from", desc("confirmed")
    )
    bar_state = build_state(_segment_window(), "first_no", "last_no").alias("carried")
    previous = get_bar_max("standing")
    first_no = coalesce("carried.first_no", "inside.first_no", lit(1))
    row_no = row_number().over(by_arrival)
    valid_to = lead("valid_from").over(by_arrival)
    prev_end = struct(
        col("valid_from").alias("valid_to"), previous.confirmed.alias("confirmed")
    )
    return (
        candidates.repartitionByRange(
            shuffle_partitions(records.sparkSession), *_STRETCH_KEY
        )
        .withColumn("inside", build_state(by_arrival, "version_no", "version_no"))
        .join(
            broadcast(segments.select(*_STRETCH_KEY, bar_state)),
            list(_STRETCH_KEY),
            "left",
        )
        .filter(previous.confirmed.isNull() | (col("confirmed") > previous.confirmed))
        .filter(~previous["values"].eqNullSafe(struct(*MEASURE_COLUMNS)))
        .select(
            *_STRETCH_KEY,
            "valid_from",
            "update_id",
            *MEASURE_COLUMNS,
            valid_to.alias("valid_to"),
            when(valid_to.isNull(), get_bar_max("newest"))
            .otherwise(lead(previous.confirmed).over(by_arrival))
            .alias("confirmed"),
            (first_no + row_no - 1).alias("own_no"),
            coalesce(get_bar_max("last_no"), lit(0)).alias("last_no"),
            when(row_no == 1, prev_end).alias("ends"),
        )
    )


def _merge_segment_versions(versions: DataFrame) -> DataFrame:
    """Renumber each bar's versions across segments and close each segment's last version."""
    later_segments = _segment_window().orderBy(desc("stretch")).rowsBetween(*_EARLIER)
    adjustments = (
        versions.filter(col("stretch").isNotNull())
        .groupBy(*_STRETCH_KEY)
        .agg(count("*").alias("size"), first("ends", ignorenulls=True).alias("ends"))
        .select(
            *_STRETCH_KEY,
            F.sum("size")
            .over(_segment_window().rowsBetween(*_EARLIER))
            .alias("earlier"),
            F.min("ends").over(later_segments).alias("end"),
        )
    )
    ends_later = col("valid_to").isNull() & col("end").isNotNull()
    return versions.join(
        broadcast(adjustments), list(_STRETCH_KEY), "left"
    ).withColumns(
        {
            "own_no": col("own_no") + coalesce("earlier", lit(0)),
            "valid_to": coalesce("valid_to", "end.valid_to"),
            "confirmed": when(ends_later, col("end.confirmed")).otherwise(
                col("confirmed")
            ),
        }
    )


def _segment_window() -> WindowSpec:
    return Window.partitionBy(*BAR_KEY).orderBy("stretch")


def as_known_at(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot: each bar's version at ``as_of``, in exchange time."""
    as_of_ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of_ts)
    has_not_ended = col("valid_to").isNull() | (col("valid_to") > as_of_ts)
    return versions.filter(has_started & has_not_ended).select(
        *VERSION_KEY, *MEASURE_COLUMNS
    )
