"""Nightly pipeline that builds one consistent release from the day's files and updates.

A release is a folder under ``<output_dir>/releases`` with these Parquet tables:

``bars``, ``features``
    One valid bar per ticker and day, and the features for both models. A release stores only the
    partitions that changed and references earlier releases for the rest.
``quarantine``
    The rows rejected by this run, with their validation errors.
``market_return``, ``traded_value``, ``volatility``
    The market reports.
``price_model``, ``direction_model``, ``price_metrics``, ``direction_metrics``
    Both retrained models and their test set metrics.
``closing_report``
    Each ticker's latest bar and the model predictions for it.

Readers locate a release through :func:`get_latest_release`, which ignores incomplete releases.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from barwright.models import direction, price
from barwright.models.splits import CLASSIFIER_SHARE, REGRESSION_SHARE, split_train_test
from barwright.operators import returns, series
from barwright.operators.bars import (
    join_by_ticker,
    dates_as_text,
    deduplicate_by_version,
    normalize_date,
)
from barwright.operators.quality import bar_validation_error
from barwright.schema import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_KEY_SCHEMA,
    MEASURES_SCHEMA,
    PRICE_COLUMNS,
)
from barwright.sources.deliveries import explode_archive_lines, parse_lines
from barwright.sources.sinks import write_parquet_if_absent
from barwright.sources.stored import (
    PARTITION_COLUMN,
    period_partition_expr,
    repartition_for_write,
    list_partitions,
    read_parquet_folders,
)
from barwright.sources.tables import read_named_table
from barwright.workspace import (
    is_write_complete,
    materialize,
    unique_folder_path,
    read_marker,
    run_concurrently,
    write_marker,
)

# Historical rows have no timestamp, so any file or update supersedes them. Otherwise, keep the latest.
_VERSION_COLUMNS = ("stated_at", "source", "source_id", "line_no")
_PARTITIONED_TABLE_SCHEMAS = {
    "bars": f"""{BAR_KEY_SCHEMA}, {MEASURES_SCHEMA},
        stated_at timestamp_ntz, source string, source_id bigint, line_no bigint""",
    "features": f"""{BAR_KEY_SCHEMA}, {", ".join(f"{name} double" for name in PRICE_COLUMNS)},
        sma_10 double, label string""",
}
# The ID and arrival timestamp columns of each incrementally loaded source table.
_ARRIVAL_COLUMNS = {
    "bar_files": ("file_id", "delivered_at"),
    "bar_updates": ("update_id", "received_at"),
}

# Table name -> {arrival day: checksum}, or {partition: release name} for ``Release.homes``.
SourceChecksums = dict[str, dict[str, str]]


@dataclass
class Release:
    """Manifest of a release's loaded inputs and partition locations.

    ``loaded`` holds a checksum of the IDs for each source and arrival day. ``homes`` maps each
    table partition to the name of the release that stores it.
    """

    output_dir: str
    name: str = ""
    loaded: SourceChecksums = field(default_factory=dict)
    homes: SourceChecksums = field(default_factory=dict)

    def folder(self, table: str, release_name: str | None = None) -> str:
        """Return a table's path in this release, or in ``release_name`` if given."""
        return f"{self.output_dir}/releases/{release_name or self.name}/{table}"

    def read(
        self, spark: SparkSession, table: str, partitions: set[str] | None = None
    ) -> DataFrame:
        """Read a table as of this release. ``partitions`` filters only ``bars`` and ``features``."""
        if table not in _PARTITIONED_TABLE_SCHEMAS:
            return spark.read.parquet(self.folder(table))
        release_by_partition = self.homes.get(table, {})
        selected_partitions = sorted(
            release_by_partition
            if partitions is None
            else partitions & release_by_partition.keys()
        )
        folders = [
            f"{self.folder(table, release_by_partition[partition])}/{PARTITION_COLUMN}={partition}"
            for partition in selected_partitions
        ]
        return read_parquet_folders(spark, _PARTITIONED_TABLE_SCHEMAS[table], folders)


def get_latest_release(spark: SparkSession, output_dir: str) -> Release:
    """Return the latest published release, or an empty, unnamed release if none exists."""
    return Release(
        **(read_marker(spark, output_dir) or {}) | {"output_dir": output_dir}
    )


def nightly_close_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
    period: str = "week",
) -> DataFrame:
    """Load, validate and merge the new bars, retrain both models, and publish one release.

    Returns the closing report. The release covers data that arrived up to ``as_of`` (all data by
    default). The first run loads the history. Later runs load each source's arrival days whose IDs
    have changed, so no rows are lost to late arrival or clock skew. Only ``period`` partitions
    with changed bars or features are rewritten.

    An interrupted run keeps its completed tables, and a run with no new input is a no-op.
    """
    previous = get_latest_release(
        spark, output_dir or unique_folder_path(spark, "nightly-close")
    )
    sources = {
        name: _read_source_until(spark, data_dir, name, as_of)
        for name in _ARRIVAL_COLUMNS
    }
    previous_checksums = {
        name: previous.loaded.get(name, {}) for name in _ARRIVAL_COLUMNS
    }
    changed_checksums = {
        name: dict(
            _compute_daily_checksums(sources[name]).items()
            - previous_checksums[name].items()
        )
        for name in previous_checksums
    }
    if previous.name and not any(changed_checksums.values()):
        return previous.read(spark, "closing_report")

    # Derive the name from the input so an interrupted run resumes only if its input is unchanged.
    digest = hashlib.sha256(
        json.dumps([previous.name, changed_checksums], sort_keys=True).encode()
    ).hexdigest()
    release_number = int(previous.name.partition("-")[0] or 0) + 1
    loaded_checksums = {
        name: previous_checksums[name] | changed_checksums[name]
        for name in previous_checksums
    }
    release = Release(
        previous.output_dir,
        f"{release_number:06}-{digest[:12]}",
        loaded_checksums,
        {**previous.homes},
    )

    history = None if previous.name else read_named_table(spark, data_dir, "daily_bars")
    files, feed = (
        _filter_by_arrival_days(sources[name], name, list(changed_checksums[name]))
        for name in _ARRIVAL_COLUMNS
    )
    incoming_bars = materialize(
        _union_source_bars(files, feed, history).withColumn(
            "verdict", bar_validation_error()
        )
    )
    write_parquet_if_absent(
        incoming_bars.filter("verdict IS NOT NULL"), release.folder("quarantine")
    )
    valid_bars = normalize_date(incoming_bars.filter("verdict IS NULL"))
    bars = _merge_into_release(release, "bars", valid_bars, _VERSION_COLUMNS, period)

    if previous.name:
        earliest_changes = series.find_earliest_changes(valid_bars)
        new_features = _build_features(
            series.filter_changed_with_lookback(
                bars, earliest_changes, series.SMA_LENGTH
            )
        )
        old_features = series.filter_affected_bars(
            previous.read(spark, "features"), earliest_changes
        )
        changes = series.filter_affected_bars(new_features, earliest_changes).subtract(
            old_features
        )
    else:
        changes = _build_features(bars)
    features = _merge_into_release(
        release, "features", materialize(changes), (), period
    )

    forecasts, directions, _ = run_concurrently(
        spark,
        [
            partial(_forecast_prices, features, release),
            partial(_classify_directions, features, release),
            partial(_write_reports, bars, release),
        ],
    )
    report = write_parquet_if_absent(
        join_by_ticker(forecasts, directions), release.folder("closing_report")
    )
    write_marker(spark, release.output_dir, asdict(release))
    return report


def _read_source_until(
    spark: SparkSession, data_dir: str, source_name: str, until: datetime | None
) -> DataFrame:
    """Read source rows that arrived by ``until``, adding ``id`` and arrival ``day`` columns."""
    id_column, arrival_column = _ARRIVAL_COLUMNS[source_name]
    source_df = read_named_table(spark, data_dir, source_name)
    source_df = (
        source_df.filter(f"{arrival_column} <= TIMESTAMP_NTZ '{until}'")
        if until
        else source_df
    )
    return source_df.selectExpr(
        "*",
        f"{id_column} AS id",
        f"{period_partition_expr('day', arrival_column)} AS day",
    )


def _compute_daily_checksums(source_df: DataFrame) -> dict[str, str]:
    checksum = F.sum(xxhash64("id").cast("decimal(20)")).cast("string")
    return dict(source_df.groupBy("day").agg(checksum).collect())


def _filter_by_arrival_days(
    source_df: DataFrame, source_name: str, days: Sequence[str]
) -> DataFrame:
    # A lower bound on the raw timestamp lets predicate pushdown skip older files.
    lower_bound = lit(min(days, default=None)).try_cast("timestamp_ntz")
    arrival_time = col(_ARRIVAL_COLUMNS[source_name][1])
    return source_df.filter(
        ((arrival_time >= lower_bound) | arrival_time.isNull()) & col("day").isin(*days)
    )


def _union_source_bars(
    files: DataFrame, feed: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Union the raw bars from all sources, with their version columns."""
    file_bars = dates_as_text(parse_lines(explode_archive_lines(files)))
    sources = {
        "file": file_bars.withColumnsRenamed(
            {"delivered_at": "stated_at", "file_id": "source_id"}
        ),
        "feed": feed.withColumnsRenamed(
            {"sent_at": "stated_at", "update_id": "source_id"}
        ),
    }
    if history is not None:
        sources["history"] = history.withColumnRenamed("bar_id", "source_id")
    tagged_sources = [
        df.withColumn("source", lit(name)) for name, df in sources.items()
    ]
    all_bars = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_sources
    )
    return all_bars.select(*_VERSION_COLUMNS, *BAR_COLUMNS, "line")


def _build_features(bars: DataFrame) -> DataFrame:
    sma = series.preceding_mean(
        "close_price", series.SMA_LENGTH, series.ticker_date_window()
    )
    return series.with_direction(bars).select(
        *BAR_KEY, *PRICE_COLUMNS, sma.alias("sma_10"), "label"
    )


def _merge_into_release(
    release: Release,
    table: str,
    changes: DataFrame,
    version_columns: Sequence[str],
    period: str,
) -> DataFrame:
    """Upsert ``changes`` into ``release`` using copy-on-write partitions and return the table."""
    spark = changes.sparkSession
    folder = release.folder(table)
    partition_expr = expr(period_partition_expr(period))
    if not is_write_complete(spark, folder):
        affected_partitions = {
            row[0] for row in changes.select(partition_expr).distinct().collect()
        }
        existing = release.read(spark, table, affected_partitions)
        incoming = changes.select(*existing.columns, lit(True).alias("is_new"))
        combined = incoming.union(existing.withColumn("is_new", lit(False))).withColumn(
            PARTITION_COLUMN, partition_expr
        )
        merged = deduplicate_by_version(
            repartition_for_write(combined, BAR_KEY),
            [PARTITION_COLUMN, *BAR_KEY],
            [*version_columns, "is_new"],
        )
        merged.drop("is_new").write.mode("overwrite").partitionBy(
            PARTITION_COLUMN
        ).parquet(folder)
    written_partitions = dict.fromkeys(list_partitions(spark, folder), release.name)
    release.homes[table] = release.homes.get(table, {}) | written_partitions
    return release.read(spark, table)


def _write_reports(bars: DataFrame, release: Release) -> None:
    write_parquet_if_absent(
        returns.avg_daily_return(bars), release.folder("market_return")
    )
    write_parquet_if_absent(
        returns.compute_avg_traded_value(bars), release.folder("traded_value")
    )
    write_parquet_if_absent(
        returns.compute_annualized_volatility(bars), release.folder("volatility")
    )


def _forecast_prices(features: DataFrame, release: Release) -> DataFrame:
    spark = features.sparkSession
    path = release.folder("price_model")
    train, test = split_train_test(
        features.filter("sma_10 IS NOT NULL"), REGRESSION_SHARE
    )
    if not is_write_complete(spark, path):
        price.fit_price_model(train).save(path)
    model = price.PriceModel.load(spark, path)
    metrics = price.regression_metrics(price.predict_price(model, test))
    write_parquet_if_absent(metrics, release.folder("price_metrics"))
    return price.forecast_next_close(model, features).drop("closes_used")


def _classify_directions(features: DataFrame, release: Release) -> DataFrame:
    spark = features.sparkSession
    path = release.folder("direction_model")
    examples = features.filter("label IS NOT NULL")
    train, test = split_train_test(examples, CLASSIFIER_SHARE)
    if not is_write_complete(spark, path):
        direction.fit_direction_model(train).save(spark, path)
    model = direction.DirectionModel.load(spark, path)
    metrics = direction.classification_metrics(direction.predict_direction(model, test))
    write_parquet_if_absent(metrics, release.folder("direction_metrics"))
    latest_predictions = direction.predict_direction(
        model, series.get_latest_bars(examples, 1)
    )
    return latest_predictions.select("ticker", "label", "predicted_label")
