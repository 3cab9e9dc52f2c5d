"""Tests for the price model, its features and its variants."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, RFormula, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit

from barwright import sql_fragments as sql
from barwright.models import encoding, price
from barwright.models.holdout import fit_and_test
from barwright.models.robust import fit_robust_price_model
from barwright.models.splits import is_train, split_train_test
from barwright.operators.series import (
    current_sma,
    lag_column_names,
    build_lag_table,
    with_sma,
)
from barwright.plans import regression
from barwright.sources.tables import read_series
from barwright.workspace import materialize, small_table
from tests import brute_force
from tests.support import assert_rows_equal, day, rows_of


def make_price_series(spark, close_fn=lambda k, t: 100 * k + t, tickers=5):
    """Build closing prices for tickers T1, T2, ... on days 1 to 30."""
    rows = [
        (f"T{k}", day(t), close_fn(k, t))
        for k in range(1, tickers + 1)
        for t in range(1, 31)
    ]
    return small_table(
        spark, rows, "ticker string, trade_date date, close_price double"
    )


def test_moving_average_excludes_current_bar(spark):
    examples = with_sma(make_price_series(spark))
    assert rows_of(examples.selectExpr("close_price - sma_10")) == [(5.5,)] * 100


def test_null_close_drops_its_bar_and_next_ten(spark):
    examples = with_sma(
        make_price_series(spark, lambda k, t: None if t == 15 else t, tickers=1)
    )
    expected = [(day(t),) for t in (*range(11, 15), *range(26, 31))]
    assert_rows_equal(examples.select("trade_date"), expected)


@pytest.mark.parametrize(
    ("scope", "mean", "next_close"), [("ticker", 25.5, 31), ("overall", 29.5, 35)]
)
def test_forecast_extrapolates_linear_trend(spark, scope, mean, next_close):
    examples = with_sma(make_price_series(spark))
    forecast = price.forecast_next_close(
        price.fit_price_model(examples), examples, scope=scope
    )
    expected = [(f"T{k}", 100 * k + mean, 100.0 * k + next_close) for k in range(1, 6)]
    assert_rows_equal(forecast.select("ticker", "current_sma", "forecast"), expected)


def test_current_sma_raises_on_unknown_scope(spark):
    with pytest.raises(ValueError, match="scope"):
        current_sma(make_price_series(spark), scope="everything")


@pytest.mark.parametrize("tickers", [1, 2, 12])
def test_save_and_load_preserve_per_ticker_offsets(spark, tmp_path, tickers):
    examples = with_sma(
        make_price_series(spark, lambda k, t: 100 * k + k * t, tickers).repartition(7)
    )
    price.fit_price_model(examples).save(str(tmp_path))
    model = price.PriceModel.load(spark, str(tmp_path))
    forecast = price.forecast_next_close(model, examples).select("ticker", "forecast")
    assert_rows_equal(forecast, [(f"T{k}", 131.0 * k) for k in range(1, tickers + 1)])
    assert_rows_equal(
        price.training_summary(model, examples), [(20 * tickers, 0.0, 1.0)]
    )


@pytest.mark.parametrize(
    "close", [lambda k, t: 0.1 * k, lambda k, t: 0.1 * k + 0.37 * (t % 10)]
)
def test_constant_moving_average_yields_null_slope(spark, close):
    examples = build_lag_table(make_price_series(spark, close))
    model = price.fit_price_model(examples)
    assert model.slope is None
    assert rows_of(price.training_summary(model, examples)) == [(0, None, None)]
    assert fit_and_test(examples, ["sma_10"], is_train(0.75)).weights == [None]


def test_collinear_lags_yield_null_weights(spark):
    fit = fit_and_test(
        build_lag_table(make_price_series(spark)), lag_column_names(), is_train(0.75)
    )
    assert fit.weights == [None] * 10
    assert (fit.test.rmse, fit.test.naive_rmse) == (None, 1.0)


def test_design_matrix_and_coefficients_match_mllib(spark, awkward):
    examples = with_sma(read_series(spark, awkward).where("ticker != ''"))
    examples = materialize(
        examples.select("ticker", "trade_date", "close_price", "sma_10")
    )
    stages = [
        StringIndexer(inputCol="ticker", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="code"),
        RFormula(formula="close_price ~ sma_10 + code"),
    ]
    mllib_design = Pipeline(stages=stages).fit(examples).transform(examples)
    actual_design = encoding.with_sparse_features(encoding.design_matrix(examples))

    def to_dense_rows(design):
        rows = rows_of(design, "ticker", "trade_date", "label", "features")
        return [(*row, vector.toArray().tolist()) for *row, vector in rows]

    assert_rows_equal(to_dense_rows(actual_design), to_dense_rows(mllib_design))

    mllib_model = LinearRegression().fit(actual_design)
    encodings = encoding.ticker_encodings(examples)
    slope, *offsets = [*mllib_model.coefficients.toArray().tolist(), 0.0]
    expected = [("intercept", None, mllib_model.intercept), ("sma_10", None, slope)]
    expected += [
        ("ticker", t, offsets[i])
        for t, i in rows_of(encodings, "ticker", "ticker_index")
    ]
    assert_rows_equal(
        price.coefficients(price.fit_price_model(examples), encodings), expected, 1e-6
    )


@pytest.mark.parametrize("method", ["hash", "random"])
def test_splits_are_disjoint_and_cover_all_rows(spark, method):
    bars = make_price_series(spark, tickers=20)
    train, test = map(rows_of, split_train_test(bars, 0.75, method))
    assert_rows_equal(train + test, rows_of(bars))
    assert 0.65 < len(train) / 600 < 0.85


def test_lag_regression_matches_dense_least_squares(spark, awkward):
    bars = brute_force.series(awkward)
    closes = bars.groupby("ticker")["close_price"]
    lags = pd.concat([closes.shift(lag) for lag in range(1, 11)], axis=1)
    design = np.hstack([lags, pd.get_dummies(bars["ticker"])])
    valid_mask = lags.notna().all(axis=1) & bars["close_price"].notna()
    train_mask = (
        np.array(list(map(brute_force.digest, bars["ticker"], bars["trade_date"])))
        < "c000"
    )
    solution = np.linalg.lstsq(
        design[valid_mask & train_mask], bars["close_price"][valid_mask & train_mask]
    )[0]
    test_mask = (
        valid_mask
        & ~train_mask
        & bars["ticker"].isin(bars["ticker"][valid_mask & train_mask])
    )
    rmse = np.sqrt(((bars["close_price"] - design @ solution)[test_mask] ** 2).mean())

    expected = [(lag, solution[lag - 1], rmse) for lag in range(1, 11)]
    assert_rows_equal(regression.lag_regression(spark, awkward), expected, 1e-8)


def min_absolute_error(examples: pd.DataFrame) -> float:
    """Minimize absolute error by ternary search over the slope, with per-ticker median offsets."""

    def compute_error(slope: float) -> float:
        residuals = examples["close_price"] - slope * examples["sma_10"]
        return (
            (residuals - residuals.groupby(examples["ticker"]).transform("median"))
            .abs()
            .sum()
        )

    low, high = -1e4, 1e4
    for _ in range(100):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (low, right) if compute_error(left) < compute_error(right) else (left, high)
        )
    return compute_error(low)


def assert_robust_fit(fitted: pd.DataFrame, examples: pd.DataFrame) -> None:
    merged = examples.merge(fitted, on="ticker")
    errors = merged.eval("close_price - slope * sma_10 - ticker_offset").abs()
    assert errors.sum() <= 1.0001 * min_absolute_error(examples) + 1e-8
    assert np.allclose(
        errors.groupby(merged["ticker"]).transform("mean"), merged["mean_abs_error"]
    )
    assert dict(fitted[["ticker", "examples"]].values) == dict(
        examples["ticker"].value_counts()
    )


def test_robust_model_minimizes_absolute_error(spark, awkward):
    examples = brute_force.table(awkward, sql.PRICE_EXAMPLES_CTE, "examples")
    assert_robust_fit(
        regression.robust_price_model(spark, awkward).toPandas(), examples
    )


@pytest.mark.parametrize(("slope", "noise"), [(-321.7, 5.0), (47.3, 0.0), (0.0, 0.0)])
def test_robust_model_fits_slope_far_from_one(spark, slope, noise):
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(
        {"ticker": ["A"] * 20 + ["B"] * 9 + ["C"], "sma_10": rng.random(30)}
    )
    examples["close_price"] = (
        3 + slope * examples["sma_10"] + noise * rng.standard_cauchy(30)
    )
    assert_robust_fit(
        fit_robust_price_model(spark.createDataFrame(examples)).toPandas(), examples
    )


def test_forecast_job_reads_csv_and_writes_reports(spark, tmp_path):
    bars = make_price_series(spark).select(
        col("trade_date").alias("Date"),
        "ticker",
        *[col("close_price").alias(name) for name in ("close", "open", "high", "low")],
        lit(10).alias("volume"),
    )
    bars.toPandas().to_csv(tmp_path / "prices.csv", index=False)
    result = regression.price_forecast_job(
        spark, f"{tmp_path}/prices.csv", f"{tmp_path}/out"
    )

    def read_report(name: str):
        return spark.read.parquet(f"{tmp_path}/out/{name}")

    expected = [
        (f"T{k}", k - 1, 100 * k + 25.5, 100 * k + 31.0, 0.0, 1.0) for k in range(1, 6)
    ]
    assert_rows_equal(result, expected)
    assert rows_of(read_report("row_counts"), "row_count", "all_null", "examples") == [
        (150, 0, 100)
    ]
    shared_coefficients = read_report("coefficients").where("ticker IS NULL")
    assert_rows_equal(
        shared_coefficients, [("intercept", None, 5.5), ("sma_10", None, 1.0)]
    )
    assert (read_report("profile").count(), read_report("correlations").count()) == (
        7,
        16,
    )
    assert_rows_equal(
        read_report("training_metrics"),
        [(read_report("training_residuals").count(), 0.0, 1.0)],
    )


def test_models_handle_empty_input(spark, empty):
    assert rows_of(regression.robust_price_model(spark, empty)) == []
    expected = [(lag, None, None) for lag in range(1, 11)]
    assert rows_of(regression.lag_regression(spark, empty)) == expected
