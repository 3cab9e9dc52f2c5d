"""Streaming jobs for model inference and online training on the live feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    struct,
    to_date,
    when,
)

from barwright import sql_fragments as sql
from barwright.functions.parsing import date_literal
from barwright.functions.prices import DIRECTIONS
from barwright.models.direction import (
    PROBABILITIES,
    DirectionModel,
    direction_examples,
    predict_direction,
)
from barwright.models.online import OnlineClassifier
from barwright.models.price import PriceModel, fit_price_model
from barwright.operators.bars import join_by_ticker, feed_series, deduplicate_by_version
from barwright.operators.joins import broadcast_join_calendar
from barwright.operators.ordering import with_running_totals
from barwright.operators.series import (
    SMA_LENGTH,
    filter_affected_bars,
    find_earliest_changes,
    get_latest_bars,
    filter_changed_with_lookback,
    with_sma,
)
from barwright.schema import (
    BAR_KEY,
    BAR_KEY_SCHEMA,
    FEED_VERSION_COLUMNS,
    PRICE_COLUMNS,
)
from barwright.sources.sinks import write_parquet_if_absent
from barwright.sources.stored import MergeOnReadTable
from barwright.sources.tables import read_series
from barwright.streaming.bars import FeedJob, LatestBarsJob
from barwright.workspace import (
    is_write_complete,
    materialize,
    read_marker,
    small_table,
    write_marker,
)

# The trading session ends at 16:00; allow a grace period for late-arriving updates.
_DAY_CLOSE_TIME = timedelta(hours=16, minutes=30)
_MIN_PROBABILITY = 1e-15


class PriceForecastJob(FeedJob):
    """Maintains a next-close forecast for each updated ticker, using a model fitted on history.

    The model and each ticker's ten latest closes are persisted once and reloaded on restart.
    A bar that drops out of the latest ten can never re-enter that window, so the per-ticker
    state holds only those ten bars and the forecast.
    """

    def __init__(
        self, spark: SparkSession, history: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        closes = history.select(*BAR_KEY, "close_price")
        if not is_write_complete(spark, f"{self.folder}/model"):
            fit_price_model(with_sma(closes)).save(f"{self.folder}/model")
        self.model = PriceModel.load(spark, f"{self.folder}/model")
        self.last_closes = write_parquet_if_absent(
            get_latest_bars(closes).drop("place"), f"{self.folder}/history"
        )
        self.forecasts = MergeOnReadTable(
            spark,
            f"{self.folder}/forecasts",
            "ticker string, last_date date, current_sma double, forecast double,"
            " newest array<struct<trade_date: date, sent_at: timestamp_ntz, update_id: bigint,"
            " close_price: double>>",
            ["ticker"],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        updates = materialize(
            feed_series(batch.select(*BAR_KEY, *FEED_VERSION_COLUMNS, "close_price"))
        )
        existing_bars = (
            self.forecasts.read()
            .select("ticker", inline("newest"))
            .unionByName(self.last_closes, allowMissingColumns=True)
            .join(updates.select("ticker").distinct(), "ticker")
        )
        series = deduplicate_by_version(
            existing_bars.unionByName(updates), BAR_KEY, FEED_VERSION_COLUMNS
        )
        bar_struct = struct("trade_date", *FEED_VERSION_COLUMNS, "close_price")
        ticker_state = (
            get_latest_bars(series, SMA_LENGTH)
            .groupBy("ticker")
            .agg(
                F.max("trade_date").alias("last_date"),
                avg("close_price").alias("current_sma"),
                collect_list(bar_struct).alias("newest"),
            )
        )
        self.forecasts.upsert(
            self.model.value_at(ticker_state, "current_sma", "forecast")
        )

    def result(self) -> DataFrame:
        return self.forecasts.read().drop("newest")


def stream_price_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the feed and forecast each updated ticker's next close with a saved price model."""
    return PriceForecastJob(spark, read_series(spark, data_dir), folder).replay(
        data_dir
    )


STREAM_PRICE_FORECAST_SQL = f"""
WITH {sql.PRICE_EXAMPLES_CTE}, {sql.price_model_cte("examples")}, {sql.FINAL_BARS_CTE},
current_averages AS (
    SELECT ticker, max(trade_date) AS last_date, avg(close_price) AS current_sma
    FROM (SELECT * FROM final_bars QUALIFY row_number() OVER ({sql.TICKER_DATE_WINDOW} DESC) <= 10)
    WHERE ticker IN (SELECT ticker FROM feed_series) GROUP BY ticker
)
SELECT ticker, last_date, current_sma, slope * current_sma + ticker_offset AS forecast
FROM current_averages LEFT JOIN model USING (ticker)
"""


class OnlineDirectionJob(LatestBarsJob):
    """Scores each new bar before training the classifier on it (prequential evaluation).

    A bar is new if it is dated after its ticker's history. It is processed once its day has closed,
    based on ``received_at``, and the classifier is updated once per day, in date order. Each bar is
    scored once; later corrections do not change its score. The classifier and the last closed date
    are checkpointed by batch ID, so a retried batch starts from the same state.
    ``memory`` is the forgetting factor: the weight that past data retains from day to day.
    """

    def __init__(
        self,
        spark: SparkSession,
        history: DataFrame,
        folder: str | None = None,
        period: str = "day",
        memory: float = 0.9,
    ):
        super().__init__(spark, folder, period)
        self.memory = memory
        if not is_write_complete(spark, self._classifier_before(0)):
            initial_classifier = OnlineClassifier.fit(
                materialize(direction_examples(history))
            )
            initial_classifier.save(spark, self._classifier_before(0))
        last_bars = get_latest_bars(history.select(*BAR_KEY, *PRICE_COLUMNS), 1).drop(
            "place"
        )
        self.last_bars = write_parquet_if_absent(last_bars, f"{self.folder}/history")
        score_schema = (
            "batch_id bigint, label string, predicted_label string, log_loss double"
        )
        self.scored = self.dated_table(
            "scored", f"{BAR_KEY_SCHEMA}, {score_schema}", BAR_KEY
        )

    def replay(self, data_dir: str, batches: int = 1) -> DataFrame:
        """Backfill in one batch, since out-of-order files could close an incomplete day."""
        return super().replay(data_dir, batches)

    def _classifier_before(self, batch_id: int) -> str:
        return f"{self.folder}/classifiers/{batch_id}"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state_path, next_state_path = map(
            self._classifier_before, (batch_id, batch_id + 1)
        )
        prev_watermark = date.fromordinal(read_marker(self.spark, state_path) or 1)
        batch_watermark = batch.agg(
            to_date(F.max("received_at") - _DAY_CLOSE_TIME)
        ).first()[0]
        watermark = max(prev_watermark, batch_watermark or prev_watermark)

        changed = self.bars.upsert(batch, FEED_VERSION_COLUMNS)
        pending = self.bars.read_since(prev_watermark + timedelta(days=1))
        unscored = self._due_examples(changed.union(pending), watermark, batch_id)
        # Partition by date so that each training step reads only that day's examples.
        unscored.write.mode("overwrite").partitionBy("trade_date").parquet(
            f"{self.folder}/due"
        )
        unscored = self.spark.read.schema(unscored.schema).parquet(f"{self.folder}/due")

        classifier = OnlineClassifier.load(self.spark, state_path)
        daily_weights = []
        for (day,) in sorted(unscored.select("trade_date").distinct().collect()):
            daily_weights.append((day, classifier.weights.tolist()))
            examples = unscored.filter(col("trade_date") == date_literal(day))
            classifier = classifier.learn(examples, self.memory)
        scored = self._score(unscored, daily_weights)
        self.scored.upsert(scored.withColumn("batch_id", lit(batch_id).cast("bigint")))
        classifier.save(self.spark, next_state_path)
        write_marker(self.spark, next_state_path, watermark.toordinal())

    def _score(
        self, examples: DataFrame, daily_weights: list[tuple[date, list]]
    ) -> DataFrame:
        """Score each example using the model weights as of the start of its trade date."""
        weights_df = small_table(
            self.spark, daily_weights, "trade_date date, weights array<array<double>>"
        )
        weight_columns = {
            label: [col("weights")[row][term] for term in range(1 + len(PRICE_COLUMNS))]
            for row, label in enumerate(DIRECTIONS)
        }
        model = DirectionModel(PRICE_COLUMNS, weight_columns, {})
        label_probs = [
            when(col("label") == label, col(p)) for label, p in PROBABILITIES.items()
        ]
        scored = predict_direction(
            model, broadcast_join_calendar(examples, weights_df, "trade_date")
        )
        return scored.withColumn(
            "log_loss", -log(greatest(*label_probs, lit(_MIN_PROBABILITY)))
        )

    def _due_examples(
        self, candidates: DataFrame, watermark: date, batch_id: int
    ) -> DataFrame:
        """Return unscored examples from each ticker's first candidate bar through ``watermark``."""
        is_closed = col("trade_date") <= date_literal(watermark)
        changes = find_earliest_changes(candidates.filter(is_closed))
        bars = filter_changed_with_lookback(
            self.bars.read().filter(is_closed), changes, depth=1
        )

        history_ends = self.last_bars.select(
            "ticker", col("trade_date").alias("history_end")
        )
        # Keep corrections to the last historical bar: it gives the first new bar's previous close.
        recent_bars = join_by_ticker(bars, history_ends).filter(
            col("history_end").isNull() | (col("trade_date") >= col("history_end"))
        )
        versions = recent_bars.select(
            *BAR_KEY, *FEED_VERSION_COLUMNS, *PRICE_COLUMNS
        ).unionByName(self.last_bars, allowMissingColumns=True)
        examples = direction_examples(
            deduplicate_by_version(versions, BAR_KEY, FEED_VERSION_COLUMNS)
        )
        already_scored = self.scored.read_since(changes.earliest).filter(
            col("batch_id") < batch_id
        )
        unscored = filter_affected_bars(examples, changes).join(
            already_scored, list(BAR_KEY), "left_anti"
        )
        return unscored.hint("rebalance", "trade_date")

    def result(self) -> DataFrame:
        daily_metrics = (
            self.scored.read()
            .groupBy("trade_date")
            .agg(
                count("*").alias("scored"),
                count_if(col("label") == col("predicted_label")).alias("correct"),
                avg("log_loss").alias("log_loss"),
            )
        )
        running_totals = {"all_scored": col("scored"), "all_correct": col("correct")}
        return with_running_totals(
            daily_metrics, ["trade_date"], running_totals
        ).select(
            *daily_metrics.columns,
            (col("correct") / col("scored")).alias("accuracy"),
            (col("all_correct") / col("all_scored")).alias("running_accuracy"),
        )


def stream_online_direction_model(
    spark: SparkSession, data_dir: str, folder: str | None = None, period: str = "day"
) -> DataFrame:
    """Replay the feed and return the online classifier's daily out-of-sample metrics."""
    return OnlineDirectionJob(
        spark, read_series(spark, data_dir), folder, period
    ).replay(data_dir)
