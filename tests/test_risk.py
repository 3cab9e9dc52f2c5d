"""Test sketches, similarity search, factors, clusters and volatility models against brute force."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, greatest, lit

from barwright import sql_fragments as sql
from barwright.models.clusters import RISK_FEATURES, cluster_tickers
from barwright.models.factors import market_factors
from barwright.operators import sketches
from barwright.operators.similarity import find_similar_pairs
from barwright.plans import activity, risk
from barwright.workspace import small_table
from tests import brute_force
from tests.support import assert_rows_equal, rows_of, sample_data_dir


def assert_quantiles_match(
    actual: list[tuple], returns_by_period: dict[str, np.ndarray]
) -> None:
    assert sorted(row[:2] for row in actual) == sorted(
        itertools.product(returns_by_period, (1, 5, 50, 95, 99))
    )
    for period, percentile, n, estimate in actual:
        ranks = np.flatnonzero(np.sort(returns_by_period[period]) == estimate) + 1
        assert n == len(returns_by_period[period])
        assert np.abs(ranks - n * percentile / 100).min() <= 0.001 * n + 1


def test_quantiles_are_observed_returns_within_rank_error(spark, awkward):
    bars_pdf = brute_force.table(awkward, sql.BARS_CTE, "bars")
    bars_pdf = bars_pdf.dropna(subset=["trade_date", "daily_return"])
    returns_by_month = bars_pdf["daily_return"].groupby(
        bars_pdf["trade_date"].map("{:%Y-%m}".format)
    )
    returns_by_period = {
        "all": bars_pdf["daily_return"],
        **dict(iter(returns_by_month)),
    }
    assert_quantiles_match(
        rows_of(risk.approx_return_quantiles(spark, awkward)), returns_by_period
    )


def test_quantiles_stay_within_rank_error_after_sketch_compaction(spark):
    n = 300_000
    bars_df = spark.range(n, numPartitions=6).selectExpr(
        "DATE '2020-01-01' AS trade_date",
        "100D AS open_price",
        "100 + id / 1e4 AS close_price",
    )
    returns_by_period = dict.fromkeys(["2020-01", "all"], np.arange(n) / 1e4)
    assert_quantiles_match(
        rows_of(sketches.estimate_return_quantiles(bars_df)), returns_by_period
    )


def test_active_ticker_counts_are_exact_at_low_cardinality(spark, awkward):
    bars_pdf = brute_force.table(awkward, sql.BARS_CTE, "bars").dropna(
        subset=["ticker", "trade_date"]
    )
    bars_pdf = bars_pdf[bars_pdf["volume"] > 0]
    expected = [
        (period, len(tickers), tickers.nunique())
        for period_format in ("{:%Y-%m-%d}", "{:%Y-%m}", "all")
        for period, tickers in bars_pdf["ticker"].groupby(
            bars_pdf["trade_date"].map(period_format.format)
        )
    ]
    assert_rows_equal(activity.approx_active_tickers(spark, awkward), expected)


def test_active_ticker_counts_are_within_tolerance_at_high_cardinality(spark):
    bars_df = spark.range(200_000).selectExpr(
        "DATE '2020-01-01' + int(id % 2) AS trade_date",
        "string(id div 2) AS ticker",
        "1 AS volume",
    )
    estimates = rows_of(sketches.estimate_distinct_tickers(bars_df), "tickers")
    assert len(estimates) == 4
    assert np.allclose(estimates, 100_000, rtol=0.03)


def test_finds_frequent_tickers_in_long_tailed_distribution(spark):
    counts = {"HOT": 100_000, "": 301, "EDGE": 300, "QUIET": 149}
    tickers = [ticker for ticker, count in counts.items() for _ in range(count)]
    tickers += [f"RARE{i}" for i in range(300_000 - len(tickers))] + [None] * 5000
    np.random.default_rng(0).shuffle(tickers)
    actual = rows_of(
        sketches.find_frequent_tickers(
            small_table(spark, zip(tickers), "ticker string")
        )
    )
    assert {ticker for ticker, _, _ in actual} == {"HOT", "", "EDGE"}
    assert all(
        abs(n - counts[ticker]) <= 150 and total == 300_000
        for ticker, n, total in actual
    )


def pairs_from(profiles: pd.DataFrame) -> list[tuple]:
    similarity = profiles.T @ profiles
    pairs = itertools.combinations(sorted(profiles.columns), 2)
    return [(a, b, similarity[a][b]) for a, b in pairs if similarity[a][b] >= 0.8]


def make_profiles_df(spark, profiles: pd.DataFrame):
    rows = [
        (ticker, list(profiles.index), list(values))
        for ticker, values in profiles.items()
    ]
    return small_table(
        spark, rows, "ticker string, days array<int>, returns array<double>"
    )


def generate_sector_profiles(
    tickers: int, sectors: int, days: int, own: float
) -> pd.DataFrame:
    rng = np.random.default_rng(3)
    sector_returns = rng.normal(size=(days, sectors))[
        :, rng.integers(sectors, size=tickers)
    ]
    returns = sector_returns + own * rng.normal(size=(days, tickers))
    ticker_names = [f"T{i}" for i in range(tickers)]
    return pd.DataFrame(
        returns / np.linalg.norm(returns, axis=0), range(-5, days - 5), ticker_names
    )


def test_correlated_pairs_match_brute_force_on_dirty_data(spark, awkward):
    expected = pairs_from(brute_force.compute_return_profiles(awkward))
    assert expected
    assert_rows_equal(risk.approx_correlated_pairs(spark, awkward), expected)


def test_finds_pairs_near_threshold_when_buckets_are_split(spark, as_if_large):
    profiles = generate_sector_profiles(tickers=150, sectors=6, days=1100, own=0.5)
    expected = {(a, b): value for a, b, value in pairs_from(profiles)}
    actual = rows_of(
        find_similar_pairs(make_profiles_df(spark, profiles), block_size=4)
    )
    assert len(expected) > 300
    assert len({row[:2] for row in actual}) == len(actual) >= 0.95 * len(expected)
    assert all(value == pytest.approx(expected[a, b]) for a, b, value in actual)


def assert_factors_match(
    actual_pdf: pd.DataFrame, profiles: pd.DataFrame, num_factors: int
) -> None:
    scores = actual_pdf.pivot(
        index="trade_date", columns="factor", values="score"
    ).to_numpy()
    explained_variance = actual_pdf.groupby("factor")["explained"].first()
    eigenvalues = np.linalg.svdvals(profiles) ** 2 / profiles.shape[1]
    assert np.allclose(scores.T @ scores, np.eye(num_factors))
    assert np.allclose(explained_variance, ((profiles.T @ scores) ** 2).mean())
    assert np.allclose(explained_variance, eigenvalues[:num_factors], rtol=1e-3)


def test_factors_match_svd_on_dirty_data(spark, awkward):
    assert_factors_match(
        risk.market_factors(spark, awkward).toPandas(),
        brute_force.compute_return_profiles(awkward),
        3,
    )


def test_iterative_factors_match_svd_for_long_date_range(spark):
    profiles = generate_sector_profiles(tickers=80, sectors=2, days=1100, own=2.0)
    assert_factors_match(
        market_factors(make_profiles_df(spark, profiles).coalesce(2)).toPandas(),
        profiles,
        3,
    )


def test_factor_count_is_capped_by_profile_matrix_rank(spark):
    profiles = generate_sector_profiles(tickers=9, sectors=2, days=70, own=0.0)
    assert_factors_match(
        market_factors(make_profiles_df(spark, profiles)).toPandas(), profiles, 2
    )


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def min_kmeans_inertia(points: np.ndarray) -> float:
    """Return the lowest inertia across random restarts of Lloyd's algorithm."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(300):
        centers = rng.choice(points, 5, replace=False)
        for _ in range(15):
            labels = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


@pytest.mark.parametrize("data", ["awkward", "sf0.001", "sf0.01"])
def test_cluster_inertia_is_near_optimal(spark, awkward, data):
    data_dir = awkward if data == "awkward" else sample_data_dir(data)
    bars_pdf = brute_force.series(data_dir).dropna(subset="daily_return")
    bars_pdf = bars_pdf.query("close_price > 0 and volume > 0").eval(
        "traded = close_price * volume"
    )
    bars_by_ticker = bars_pdf.groupby("ticker")
    stats_pdf = bars_by_ticker.agg(
        {"daily_return": "std", "traded": "mean", "close_price": "mean"}
    )
    expected_pdf = np.log1p(stats_pdf[bars_by_ticker.size() >= 20])

    actual_pdf = (
        risk.ticker_risk_clusters(spark, data_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    assert list(actual_pdf.index) == list(expected_pdf.index)
    assert np.allclose(actual_pdf[list(RISK_FEATURES)], expected_pdf)
    assert set(actual_pdf["cluster_no"]) == set(range(min(5, len(actual_pdf))))
    points = (expected_pdf / expected_pdf.std()).to_numpy()
    assert (
        compute_inertia(points, actual_pdf["cluster_no"].to_numpy())
        <= 1.15 * min_kmeans_inertia(points) + 1e-12
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct):
    # Most tickers duplicate the first, which makes it hard to sample five distinct initial centers.
    feature_value = greatest(col("id") - 500, lit(0)) ** 3
    features_df = spark.range(500 + distinct).select(
        "id", *[feature_value.alias(f) for f in RISK_FEATURES]
    )
    actual = rows_of(
        cluster_tickers(features_df.withColumn("log_price", lit(0.1))), "cluster_no"
    )
    assert {label for (label,) in actual} == set(range(min(5, distinct)))


def reference_garch(returns: np.ndarray, alpha, beta):
    """Return the GARCH(1,1) loss and next-step variance for scalar or array parameters."""
    mean_square = variance = (returns**2).mean()
    loss = 0
    for r in returns:
        loss = loss + np.log(variance) + r**2 / variance
        variance = mean_square * (1 - alpha - beta) + alpha * r**2 + beta * variance
    return loss / len(returns), variance


@pytest.mark.parametrize("data", ["awkward", "sf0.01"])
def test_garch_loss_is_within_tolerance_of_grid_search(spark, awkward, data):
    data_dir = awkward if data == "awkward" else sample_data_dir(data)
    bars_pdf = (
        brute_force.series(data_dir)
        .dropna(subset="daily_return")
        .query("daily_return != 0")
    )
    returns_by_ticker = {
        t: r.to_numpy()
        for t, r in bars_pdf.groupby("ticker")["daily_return"]
        if len(r) >= 100
    }
    alphas, betas = np.meshgrid(*[np.linspace(0, 0.999, 100)] * 2)
    is_stationary = alphas + betas <= 0.999 + 1e-12

    fits = risk.volatility_forecast_model(spark, data_dir).collect()
    assert sorted(fit.ticker for fit in fits) == sorted(returns_by_ticker)
    for fit in fits:
        returns = returns_by_ticker[fit.ticker]
        loss, variance = reference_garch(returns, fit.alpha, fit.beta)
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert (fit.return_count, fit.loss) == pytest.approx((len(returns), loss))
        assert fit.next_volatility == pytest.approx(np.sqrt(variance))
        assert (
            fit.loss
            <= reference_garch(returns, alphas[is_stationary], betas[is_stationary])[
                0
            ].min()
            + 0.005
        )


@pytest.mark.parametrize(
    "query",
    [
        activity.approx_active_tickers,
        activity.approx_busiest_tickers,
        risk.approx_return_quantiles,
        risk.approx_correlated_pairs,
        risk.market_factors,
        risk.ticker_risk_clusters,
        risk.volatility_forecast_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert rows_of(query(spark, empty)) == []
