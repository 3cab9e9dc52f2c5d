"""Least-squares price model: ``close = slope * sma_10 + ticker_offset``.

This is equivalent to regressing on the moving average and a one-hot encoded ticker, without
building the encoding. The slope is fitted on examples centered on their ticker's means, and each
offset follows from those means (the Frisch-Waugh-Lovell theorem). It needs only one aggregation
by ticker, so the fit is exact for any number of tickers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    lead,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    var_pop,
    when,
)

from barwright.functions.statistics import (
    is_constant,
    regression_moments,
    squared_error,
    has_variation,
)
from barwright.operators.bars import join_by_ticker
from barwright.operators.series import (
    SMA_LENGTH,
    Scope,
    ticker_date_window,
    current_sma,
)
from barwright.sources.sinks import write_parquet
from barwright.workspace import materialize

_SAVED_SCHEMA = "ticker string, ticker_offset double, slope double"


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. ``slope`` and all offsets are null if they are not identifiable.

    ``offsets`` has ``ticker`` and ``ticker_offset`` for each ticker in the training data.
    """

    slope: float | None
    offsets: DataFrame

    def value_at(self, rows: DataFrame, sma: str, name: str) -> DataFrame:
        """Add the prediction from column ``sma`` as column ``name``; null for unseen tickers."""
        prediction = lit(self.slope).cast("double") * col(sma) + col("ticker_offset")
        return (
            join_by_ticker(rows, self.offsets)
            .withColumn(name, prediction)
            .drop("ticker_offset")
        )

    def save(self, path: str) -> None:
        """Write the model as a Parquet table with one row per ticker, overwriting any existing one."""
        write_parquet(
            self.offsets.withColumn("slope", lit(self.slope).cast("double")), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a model written by :meth:`save`."""
        saved = spark.read.schema(_SAVED_SCHEMA).parquet(path)
        first_row = saved.first()
        return cls(first_row and first_row["slope"], saved.drop("slope"))


def fit_price_model(train: DataFrame) -> PriceModel:
    """Fit the price model on examples from :func:`barwright.operators.series.with_sma`."""
    moments = regression_moments(col("sma_10"), col("close_price"))
    ticker_stats = materialize(train.groupBy("ticker").agg(*moments))
    varying_tickers = ticker_stats.filter(has_variation(col("min_x"), col("max_x")))
    slope = varying_tickers.agg(try_divide(F.sum("xy"), F.sum("xx"))).first()[0]
    offset = col("mean_y") - lit(slope).cast("double") * col("mean_x")
    return PriceModel(
        slope, ticker_stats.select("ticker", offset.alias("ticker_offset"))
    )


def coefficients(model: PriceModel, counts: DataFrame) -> DataFrame:
    """Return the intercept, slope and ticker effects of the equivalent one-hot regression.

    ``counts`` has each ticker's number of ``examples``. The trained ticker indexed last by
    descending frequency is the baseline, whose offset becomes the intercept.
    """
    baseline = (
        model.offsets.join(counts, "ticker")
        .agg(
            max_by("ticker_offset", struct(-col("examples"), "ticker")).alias("offset")
        )
        .transform(materialize)
    )
    shared_terms = baseline.select(
        lit(None).cast("string").alias("ticker"),
        col("offset").alias("intercept"),
        lit(model.slope).cast("double").alias("sma_10"),
    ).unpivot("ticker", ["intercept", "sma_10"], "term", "coefficient")
    ticker_terms = model.offsets.select(
        lit("ticker").alias("term"),
        "ticker",
        (col("ticker_offset") - baseline.scalar()).alias("coefficient"),
    )
    return shared_terms.select(*ticker_terms.columns).union(ticker_terms)


def predict_price(model: PriceModel, examples: DataFrame) -> DataFrame:
    """Add each example's ``prediction``."""
    return model.value_at(examples, "sma_10", "prediction")


def with_residuals(model: PriceModel, examples: DataFrame) -> DataFrame:
    """Add each example's ``prediction`` and ``residual`` (close minus prediction)."""
    residual = col("close_price") - col("prediction")
    return predict_price(model, examples).withColumn("residual", residual)


def regression_metrics(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute ``rmse`` and ``r2`` over the ``scored`` examples, with ``r2`` relative to their mean."""
    close = when(col("prediction").isNotNull(), col("close_price"))
    mse = avg((close - col("prediction")) ** 2)
    return predictions.groupBy(*by).agg(
        count("prediction").alias("scored"),
        sqrt(mse).alias("rmse"),
        when(~is_constant(close), 1 - try_divide(mse, var_pop(close))).alias("r2"),
    )


def training_summary(model: PriceModel, train: DataFrame) -> DataFrame:
    """Return a single row of regression metrics on the training examples."""
    return regression_metrics(predict_price(model, train))


def forecast_next_close(
    model: PriceModel, series: DataFrame, n: int = SMA_LENGTH, scope: Scope = "ticker"
) -> DataFrame:
    """Return each ticker's current moving average and the ``forecast`` of its next close."""
    return model.value_at(current_sma(series, n, scope), "current_sma", "forecast")


def forecast_ranges(
    model: PriceModel, series: DataFrame, test: DataFrame, coverage_percent: int = 90
) -> DataFrame:
    """Return each ticker's forecast with a split conformal prediction interval (``low``, ``high``).

    The margin is the quantile of the ticker's absolute ``test`` residuals that covers a similar new
    example ``coverage_percent`` percent of the time. It is null if there are too few test examples.
    """
    rank = ceil((count("*") + 1) * coverage_percent / 100).cast("int")
    sorted_errors = sort_array(collect_list(F.abs("residual")))
    margins = (
        with_residuals(model, test)
        .filter(col("residual").isNotNull())
        .groupBy("ticker")
        .agg(
            count("*").alias("tested"),
            try_element_at(sorted_errors, rank).alias("margin"),
        )
    )
    return join_by_ticker(forecast_next_close(model, series), margins).selectExpr(
        "ticker",
        "coalesce(tested, 0) AS tested",
        "forecast",
        "forecast - margin AS low",
        "forecast + margin AS high",
    )


def fit_per_ticker(
    examples: DataFrame,
    is_train: Column,
    min_examples: int = 20,
    min_sma_range: float = 1e-6,
) -> DataFrame:
    """Fit a separate regression per ticker, with its test RMSE and forecast, in one aggregation."""
    sma, close = col("sma_10"), col("close_price")
    is_recent = lead("trade_date", SMA_LENGTH).over(ticker_date_window()).isNull()
    ticker_stats = (
        examples.withColumns({"is_train": is_train, "among_newest": is_recent})
        .groupBy("ticker")
        .agg(
            struct(*regression_moments(when(col("is_train"), sma), close)).alias(
                "train"
            ),
            struct(*regression_moments(when(~col("is_train"), sma), close)).alias(
                "test"
            ),
            avg(when(col("among_newest"), close)).alias("current_sma"),
        )
    )
    train, test = col("train"), col("test")
    slope = try_divide(train.xy, train.xx)
    intercept = train.mean_y - slope * train.mean_x
    bias = test.mean_y - slope * test.mean_x - intercept
    residual_variance = try_divide(
        squared_error(test.xx, test.xy, test.yy, slope), test.n
    )
    has_enough_data = (train.n >= min_examples) & (
        train.max_x - train.min_x > min_sma_range
    )
    return ticker_stats.filter(has_enough_data).select(
        "ticker",
        train.n.alias("train_examples"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        sqrt(residual_variance + bias * bias).alias("test_rmse"),
        (slope * col("current_sma") + intercept).alias("forecast"),
    )
