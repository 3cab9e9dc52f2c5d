"""Training, evaluation and inference for the price model and its variants."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline, lit

from barwright import sql_fragments as sql
from barwright.models import price
from barwright.models.encoding import ticker_encodings
from barwright.models.holdout import fit_and_test
from barwright.models.robust import fit_robust_price_model
from barwright.models.splits import REGRESSION_SHARE, is_train
from barwright.operators.bars import join_by_ticker, daily_series, filter_valid_bars
from barwright.operators.profile import profile_history, row_count
from barwright.operators.series import lag_column_names, build_lag_table, with_sma
from barwright.plans.features import TICKER_CODES_CTE
from barwright.schema import BAR_KEY
from barwright.sources.sinks import write_parquet
from barwright.sources.tables import read_history, read_series
from barwright.workspace import (
    materialize,
    unique_folder_path,
    run_concurrently,
    small_table,
)


def _build_examples_and_fit_model(
    series: DataFrame,
) -> tuple[DataFrame, price.PriceModel]:
    train_flag = is_train(REGRESSION_SHARE).alias("is_train")
    examples = with_sma(series).select(*BAR_KEY, train_flag, "close_price", "sma_10")
    examples = materialize(examples)
    return examples, price.fit_price_model(examples.filter("is_train"))


_SCORED_CTE = f"""{sql.PRICE_EXAMPLES_CTE}, {sql.price_model_cte("examples WHERE is_train")},
scored AS (
    SELECT *, slope * sma_10 + ticker_offset AS prediction, close_price - prediction AS residual,
           model.ticker IS NOT NULL AS trained
    FROM examples LEFT JOIN model USING (ticker)
)"""
_RMSE_EXPR = "sqrt(avg(residual * residual))"
_R2_EXPR = """CASE WHEN min(close_price) < max(close_price)
    THEN 1 - avg(residual * residual) / var_pop(close_price) END"""
_CURRENT_SMA_CTE = f"""
current_averages AS (
    SELECT ticker, avg(close_price) AS current_sma
    FROM (SELECT * FROM examples QUALIFY row_number() OVER ({sql.TICKER_DATE_WINDOW} DESC) <= 10)
    GROUP BY ticker
)"""


def price_forecast_job(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the bars, train and test the price model, and forecast every ticker's next close.

    ``source`` is a data folder or CSV with a header. Each run overwrites these Parquet tables under
    ``output_dir``: ``profile``, ``row_counts``, ``correlations``, ``coefficients``,
    ``training_residuals``, ``training_metrics``, ``forecasts`` (including each ticker's one-hot
    encoding), and the saved ``model``.
    """
    output_dir = output_dir or unique_folder_path(spark, "price-forecast")
    history = read_history(spark, source)
    (examples, model), profile_stats = run_concurrently(
        spark,
        [
            partial(
                _build_examples_and_fit_model, daily_series(filter_valid_bars(history))
            ),
            lambda: materialize(profile_history(history)),
        ],
    )
    train = examples.filter("is_train")
    test = examples.filter("NOT is_train")
    encodings = ticker_encodings(examples)
    forecasts = materialize(
        join_by_ticker(encodings, price.forecast_next_close(model, examples))
    )

    example_count = row_count(examples).scalar().alias("examples")
    reports = {
        "profile": profile_stats.select(inline("profile")),
        "row_counts": profile_stats.select(inline("audit"), example_count),
        "correlations": profile_stats.select(inline("correlations")),
        "forecasts": forecasts,
        "coefficients": price.coefficients(model, encodings),
        "training_residuals": price.with_residuals(model, train).select(
            *BAR_KEY, "residual"
        ),
        "training_metrics": price.training_summary(model, train),
    }
    write_tasks = [
        partial(write_parquet, reports[name], f"{output_dir}/{name}")
        for name in reports
    ]
    run_concurrently(spark, [*write_tasks, partial(model.save, f"{output_dir}/model")])

    test_metrics = price.regression_metrics(price.predict_price(model, test)).first()
    return forecasts.select(
        "ticker",
        "ticker_index",
        "current_sma",
        "forecast",
        lit(test_metrics["rmse"]).cast("double").alias("test_rmse"),
        lit(test_metrics["r2"]).cast("double").alias("test_r2"),
    )


PRICE_FORECAST_JOB_SQL = f"""
WITH {_SCORED_CTE}, {TICKER_CODES_CTE}, {_CURRENT_SMA_CTE},
tested AS (SELECT * FROM scored WHERE trained AND NOT is_train)
SELECT ticker, ticker_index, current_sma, slope * current_sma + ticker_offset AS forecast,
       (SELECT {_RMSE_EXPR} FROM tested) AS test_rmse, (SELECT {_R2_EXPR} FROM tested) AS test_r2
FROM codes JOIN current_averages USING (ticker) LEFT JOIN model USING (ticker)
"""


def ticker_forecast_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each ticker's one-hot encoding, current moving average and next-close forecast."""
    examples, model = _build_examples_and_fit_model(read_series(spark, source))
    forecasts = price.forecast_next_close(model, examples)
    report = join_by_ticker(ticker_encodings(examples), forecasts)
    return report.select("ticker", "slots", "hot_slot", "current_sma", "forecast")


TICKER_FORECAST_REPORT_SQL = f"""
WITH {_SCORED_CTE}, {TICKER_CODES_CTE}, {_CURRENT_SMA_CTE}
SELECT ticker, slots, hot_slot, current_sma, slope * current_sma + ticker_offset AS forecast
FROM codes JOIN current_averages USING (ticker) LEFT JOIN model USING (ticker)
"""


def price_forecast_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return each ticker's forecast with a 90% prediction interval calibrated on its test set."""
    examples, model = _build_examples_and_fit_model(read_series(spark, source))
    return price.forecast_ranges(model, examples, examples.filter("NOT is_train"))


PRICE_FORECAST_RANGES_SQL = f"""
WITH {_SCORED_CTE}, {_CURRENT_SMA_CTE},
margins AS (
    SELECT ticker, count(*) AS tested,
           list(abs(residual) ORDER BY abs(residual))[(9 * (count(*) + 1) + 9) // 10] AS margin
    FROM scored WHERE NOT is_train AND residual IS NOT NULL GROUP BY ticker
)
SELECT ticker, coalesce(tested, 0) AS tested, slope * current_sma + ticker_offset AS forecast,
       forecast - margin AS low, forecast + margin AS high
FROM current_averages LEFT JOIN model USING (ticker) LEFT JOIN margins USING (ticker)
"""


def price_model_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return the price model's intercept, moving-average slope and ticker coefficients."""
    examples, model = _build_examples_and_fit_model(read_series(spark, source))
    return price.coefficients(
        model, examples.groupBy("ticker").agg(count("*").alias("examples"))
    )


PRICE_MODEL_COEFFICIENTS_SQL = f"""
WITH {_SCORED_CTE}, {TICKER_CODES_CTE},
baseline AS (
    SELECT arg_max(ticker_offset, ticker_index) AS level FROM model JOIN codes USING (ticker)
)
SELECT 'intercept' AS term, NULL::VARCHAR AS ticker, level AS coefficient FROM baseline
UNION ALL
SELECT 'sma_10', NULL, min(slope) FROM model
UNION ALL
SELECT 'ticker', ticker, ticker_offset - (SELECT level FROM baseline) FROM model
"""


def price_model_residuals(spark: SparkSession, source: str) -> DataFrame:
    """Return every training and test example with the price model's prediction and residual."""
    examples, model = _build_examples_and_fit_model(read_series(spark, source))
    return price.with_residuals(model, examples).drop("sma_10")


PRICE_MODEL_RESIDUALS_SQL = f"""
WITH {_SCORED_CTE}
SELECT ticker, trade_date, is_train, close_price, prediction, residual FROM scored
"""


def price_model_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Return the price model's train and test metrics, with a naive previous-close baseline."""
    examples = build_lag_table(read_series(spark, source))
    fit = fit_and_test(examples, ["sma_10"], is_train(REGRESSION_SHARE))
    metrics_schema = (
        "examples bigint, scored bigint, rmse double, r2 double, naive_rmse double"
    )
    rows = [("train", *fit.train), ("test", *fit.test)]
    return small_table(spark, rows, f"data_set string, {metrics_schema}")


PRICE_MODEL_METRICS_SQL = f"WITH {_SCORED_CTE}" + "\nUNION ALL".join(
    f"""
SELECT '{split_name}' AS data_set, (SELECT count(*) FROM examples WHERE {predicate}) AS examples,
       count(*) AS scored, {_RMSE_EXPR} AS rmse, {_R2_EXPR} AS r2,
       sqrt(avg((close_price - prev_close) ** 2)) AS naive_rmse
FROM scored WHERE trained AND {predicate}"""
    for split_name, predicate in (("train", "is_train"), ("test", "NOT is_train"))
)


def lag_regression(spark: SparkSession, source: str) -> DataFrame:
    """Fit a weight for each of ten lagged closes to check whether equal weights predict best."""
    examples = build_lag_table(read_series(spark, source))
    fit = fit_and_test(examples, lag_column_names(), is_train(REGRESSION_SHARE))
    rows = [
        (lag, weight, fit.test.rmse) for lag, weight in enumerate(fit.weights, start=1)
    ]
    return small_table(spark, rows, "bars_back int, weight double, test_rmse double")


def per_ticker_price_models(spark: SparkSession, source: str) -> DataFrame:
    """Fit a separate moving-average regression for each ticker instead of one shared slope."""
    return price.fit_per_ticker(
        with_sma(read_series(spark, source)), is_train(REGRESSION_SHARE)
    )


PER_TICKER_PRICE_MODELS_SQL = f"""
WITH {sql.PRICE_EXAMPLES_CTE}, {_CURRENT_SMA_CTE},
fitted AS (
    SELECT ticker, count(*) AS train_examples, regr_slope(close_price, sma_10) AS slope,
           regr_intercept(close_price, sma_10) AS intercept
    FROM examples WHERE is_train
    GROUP BY ticker HAVING count(*) >= 20 AND max(sma_10) - min(sma_10) > 1e-6
)
SELECT ticker, train_examples, slope, intercept,
       sqrt(avg((close_price - slope * sma_10 - intercept) ** 2) FILTER (NOT is_train))
           AS test_rmse,
       slope * current_sma + intercept AS forecast
FROM fitted JOIN examples USING (ticker) JOIN current_averages USING (ticker)
GROUP BY ticker, train_examples, slope, intercept, current_sma
"""


def robust_price_model(spark: SparkSession, source: str) -> DataFrame:
    """Fit the price model by least absolute deviations for robustness to bad ticks and splits."""
    return fit_robust_price_model(with_sma(read_series(spark, source)))
