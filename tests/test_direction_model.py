"""Tests for the direction classifier, the next-day model and the model search."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from barwright import sql_fragments as sql
from barwright.functions.prices import DIRECTIONS
from barwright.models import logistic
from barwright.models.direction import (
    PROBABILITIES,
    SCORES,
    DirectionModel,
    fit_direction_model,
    predict_direction,
)
from barwright.models.search import search_direction_models
from barwright.plans import classification
from barwright.schema import PRICE_COLUMNS
from tests import brute_force
from tests.support import assert_rows_equal, rows_of, sample_data_dir, write_data_folder

PROBABILITY_COLUMNS = list(PROBABILITIES.values())


@pytest.fixture(scope="module")
def examples(awkward) -> pd.DataFrame:
    return brute_force.table(awkward, sql.DIRECTION_EXAMPLES_CTE, "examples")


@pytest.fixture(scope="module")
def best_weights(examples) -> np.ndarray:
    return brute_force.fit_direction_weights(examples[examples["is_train"]])


def predict_directions(scores) -> list[str]:
    return [DIRECTIONS[class_index] for class_index in np.argmax(scores, axis=1)]


def test_classifier_job_matches_reference_probabilities(
    spark, awkward, tmp_path, examples, best_weights
):
    result = classification.direction_classifier_job(
        spark, awkward, str(tmp_path)
    ).toPandas()
    merged = examples.merge(result, on=["ticker", "trade_date", "is_train", "label"])
    assert len(merged) == len(examples) == len(result)
    assert np.allclose(
        merged[PROBABILITY_COLUMNS],
        np.exp(brute_force.compute_log_probabilities(merged, best_weights)),
        atol=5e-3,
    )
    assert np.allclose(merged[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert list(merged["predicted_label"]) == predict_directions(
        merged[PROBABILITY_COLUMNS]
    )

    test = merged[~merged["is_train"]]
    accuracy = (test["label"] == test["predicted_label"]).mean()
    assert set(merged["test_accuracy"]) == {accuracy}
    metrics = spark.read.parquet(f"{tmp_path}/metrics")
    assert_rows_equal(
        metrics.select("accuracy", "test_error"), [(accuracy, 1 - accuracy)]
    )
    min_loss = brute_force.log_loss(examples[examples["is_train"]], best_weights)
    training_metrics = metrics.selectExpr("passes BETWEEN 2 AND 30", "training_loss")
    assert_rows_equal(training_metrics, [(True, min_loss)], 1e-5)

    predictions = spark.read.parquet(f"{tmp_path}/test_predictions").toPandas()
    labels_by_frequency = examples["label"].value_counts().index
    assert len(predictions) == len(test)
    assert list(labels_by_frequency[predictions["label_index"]]) == list(
        predictions["label"]
    )
    assert list(
        labels_by_frequency[predictions["predicted_index"]]
    ) == predict_directions(predictions[list(SCORES.values())])

    loaded_model = DirectionModel.load(spark, f"{tmp_path}/model")
    rescored = predict_direction(
        loaded_model, spark.createDataFrame(test[list(PRICE_COLUMNS)])
    ).toPandas()
    assert np.allclose(rescored[PROBABILITY_COLUMNS], test[PROBABILITY_COLUMNS])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_coefficients_minimize_log_loss(spark, scale):
    examples = brute_force.table(
        sample_data_dir(scale), sql.DIRECTION_EXAMPLES_CTE, "examples"
    )
    train = examples[examples["is_train"]]
    coefficients = classification.direction_model_coefficients(
        spark, sample_data_dir(scale)
    ).toPandas()
    coefficients = coefficients.set_index("label").loc[list(DIRECTIONS)]
    min_loss = brute_force.log_loss(train, brute_force.fit_direction_weights(train))
    assert (
        brute_force.log_loss(train, coefficients.iloc[:, 1:].to_numpy())
        < min_loss + 1e-5
    )
    assert dict(coefficients["examples"]) == dict(train["label"].value_counts())


def test_fit_converges_with_bad_ticks(spark, examples):
    train = examples[["label", *PRICE_COLUMNS]].copy()
    train.loc[::150, "close_price"] *= 1000
    model = fit_direction_model(spark.createDataFrame(train))
    weights = np.array([model.weights[label] for label in DIRECTIONS])
    min_loss = brute_force.log_loss(train, brute_force.fit_direction_weights(train))
    assert brute_force.log_loss(train, weights) < min_loss + 1e-5


@pytest.mark.parametrize("price", [1e10, 1e15, 1e160])
@pytest.mark.parametrize("column", PRICE_COLUMNS)
def test_fit_converges_with_single_extreme_outlier(spark, examples, column, price):
    train = examples[["label", *PRICE_COLUMNS]].copy()
    reference_weights = brute_force.fit_direction_weights(train)
    # Inject the outlier into a bar whose label it favours, so the optimal weights remain reachable.
    favoured_label = DIRECTIONS[
        reference_weights[:, 1 + PRICE_COLUMNS.index(column)].argmax()
    ]
    train.loc[train.index[train["label"] == favoured_label][0], column] = price
    model = fit_direction_model(spark.createDataFrame(train).coalesce(2))
    loss = brute_force.log_loss(
        train, np.array([model.weights[label] for label in DIRECTIONS])
    )
    assert loss == pytest.approx(model.training_loss)
    assert loss < brute_force.log_loss(train, reference_weights) + 1e-4


def test_fit_converges_with_conflicting_outliers(spark, examples):
    train = examples[["label", *PRICE_COLUMNS]].copy()
    ablated_train = train.assign(high_price=0.0)
    train.loc[train.drop_duplicates("label").index, "high_price"] = 1e160
    model = fit_direction_model(spark.createDataFrame(train).coalesce(1))
    min_loss = brute_force.log_loss(
        ablated_train, brute_force.fit_direction_weights(ablated_train)
    )
    assert model.training_loss < min_loss + 1e-3


@pytest.mark.parametrize("labels", [("UP", "UNCHANGED"), ("DOWN", "UNCHANGED")])
def test_outliers_in_two_classes_force_equal_weights(spark, examples, labels):
    def fit_with_outliers(price: float) -> tuple[pd.DataFrame, DirectionModel]:
        train = examples[["label", *PRICE_COLUMNS]].copy()
        outlier_index = (
            train[train["label"].isin(labels)].drop_duplicates("label").index
        )
        train.loc[outlier_index, "close_price"] = price if "UP" in labels else -price
        return train, fit_direction_model(spark.createDataFrame(train).coalesce(1))

    train, model = fit_with_outliers(1e160)
    assert model.weights[labels[0]][-1] == model.weights[labels[1]][-1]
    assert model.training_loss < fit_with_outliers(1e6)[1].training_loss + 0.01
    predictions = predict_direction(model, spark.createDataFrame(train)).toPandas()
    true_label_probs = predictions[PROBABILITY_COLUMNS].to_numpy()[
        predictions["label"].to_numpy()[:, None] == np.array(DIRECTIONS)
    ]
    assert -np.log(true_label_probs).mean() == pytest.approx(model.training_loss)


def test_training_summary_loss_decreases_from_baseline_to_minimum(
    spark, awkward, empty, examples, best_weights
):
    train = examples[examples["is_train"]]
    priors = train["label"].value_counts(normalize=True)
    [summary] = classification.direction_training_summary(spark, awkward).collect()
    losses = summary.loss_history
    assert summary.train_examples == len(train)
    assert summary.baseline_loss == losses[0] == pytest.approx(-priors @ np.log(priors))
    assert summary.train_loss == losses[-1]
    assert summary.train_loss == pytest.approx(
        brute_force.log_loss(train, best_weights), abs=1e-5
    )
    assert len(losses) == summary.passes + 1 and losses == sorted(losses, reverse=True)
    assert classification.direction_training_summary(spark, empty).isEmpty()


def test_fit_raises_when_not_converged(spark, examples, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_direction_model(spark.createDataFrame(examples[["label", *PRICE_COLUMNS]]))


@pytest.mark.parametrize(
    ("labels", "closes", "p_up"),
    [
        (["UP", "UP"], [1, 2], [1, 1]),
        (["UP", "DOWN", "UP", "DOWN"], [6, 4, 7, 3], [1, 0, 1, 0]),
        (["UP", "UP", "UP", "DOWN"], [5, 5, 5, 5], [0.75] * 4),
    ],
    ids=["one label", "two labels that separate", "constant prices"],
)
def test_degenerate_training_sets(spark, labels, closes, p_up):
    rows = [
        (label, 5.0, 9.0, 0.0, float(close)) for label, close in zip(labels, closes)
    ]
    train = spark.createDataFrame(rows, ["label", *PRICE_COLUMNS]).coalesce(2)
    predictions = predict_direction(fit_direction_model(train), train).toPandas()
    assert np.allclose(
        predictions[PROBABILITY_COLUMNS], [(p, 1 - p, 0) for p in p_up], atol=1e-4
    )


def test_confusion_matrix_counts_match_test_set(spark, awkward, examples, best_weights):
    test = examples[~examples["is_train"]]
    reference_accuracy = (
        test["label"]
        == predict_directions(brute_force.compute_log_probabilities(test, best_weights))
    ).mean()
    matrix = classification.direction_model_confusion(spark, awkward).toPandas()
    num_correct = matrix.query("label == predicted_label")["examples"].sum()
    assert len(matrix) == 9
    assert list(matrix["label_total"]) == list(
        test["label"].value_counts()[matrix["label"]]
    )
    assert list(matrix["label_total"]) == list(
        matrix.groupby("label")["examples"].transform("sum")
    )
    assert np.allclose(matrix["accuracy"], num_correct / len(test))
    assert np.allclose(matrix["test_error"], 1 - reference_accuracy, atol=0.005)


def test_calibration_totals_match_test_set(spark, awkward, examples):
    test = examples[~examples["is_train"]]
    bins = classification.direction_model_calibration(spark, awkward).toPandas()
    observed_counts = (
        (bins["examples"] * bins["observed_share"]).groupby(bins["label"]).sum()
    )
    assert dict(observed_counts) == pytest.approx(dict(test["label"].value_counts()))
    assert bins["examples"] @ bins["mean_probability"] == pytest.approx(len(test))
    assert (bins["mean_probability"] - bins["band_start"]).between(0, 0.1).all()


def test_next_day_model_beats_class_prior_baseline_on_holdout(spark):
    bars = brute_force.series(sample_data_dir("sf0.01"))
    bars["following"] = bars.groupby("ticker")["label"].shift(-1)
    dates = sorted(set(bars["trade_date"]))
    train_mask = bars["trade_date"] <= dates[-(-7 * len(dates) // 10) - 1]

    result = classification.next_day_direction_model(
        spark, sample_data_dir("sf0.01")
    ).toPandas()
    merged = bars[~train_mask].merge(result, on=["ticker", "trade_date"])
    assert len(merged) == len(result) == (~train_mask).sum()
    assert list(merged["next_label"].fillna("")) == list(merged["following"].fillna(""))
    assert np.allclose(merged[PROBABILITY_COLUMNS].sum(axis=1), 1)
    assert list(merged["predicted_label"]) == predict_directions(
        merged[PROBABILITY_COLUMNS]
    )

    labelled = merged.dropna(subset="next_label")
    true_label_probs = labelled[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(labelled)), labelled["next_label"].map(DIRECTIONS.index)
    ]
    priors = bars["label"][train_mask].value_counts(normalize=True)[
        labelled["next_label"]
    ]
    assert -np.log(true_label_probs).mean() < -np.log(priors).mean() - 0.02


def test_next_day_model_has_no_lookahead_bias(spark, awkward, tmp_path):
    history = rows_of(pq.read_table(f"{awkward}/daily_bars.parquet"))
    modified_bars = [
        (
            (*row[:2], 1.0, 9.0, 1.0, 1.0 + row[0] % 5, 0, row[7])
            if (row[1] or "") > "2023-03-20"
            else row
        )
        for row in history
    ]
    before, after = (
        classification.next_day_direction_model(spark, data_dir)
        .where("trade_date <= '2023-03-20'")
        .drop("next_label")
        for data_dir in (awkward, write_data_folder(tmp_path, daily_bars=modified_bars))
    )
    assert before.count() > 100
    assert_rows_equal(after, rows_of(before), 1e-7)


def test_search_saves_candidate_with_lowest_cv_loss(spark, awkward, tmp_path, examples):
    candidates = classification.direction_model_search(
        spark, awkward, str(tmp_path)
    ).toPandas()
    (best_candidate,) = candidates[candidates["is_best"]].itertuples()
    assert set(candidates["family"]) == {"logistic", "random_forest"}
    assert best_candidate.cv_log_loss == candidates["cv_log_loss"].min()

    test = examples[~examples["is_train"]]
    unlabelled = spark.createDataFrame(test[list(PRICE_COLUMNS)])
    predictions = PipelineModel.load(f"{tmp_path}/model").transform(unlabelled)
    predicted_labels = [label for (label,) in rows_of(predictions, "predicted_label")]
    assert best_candidate.test_accuracy == pytest.approx(
        (test["label"] == predicted_labels).mean()
    )
    assert (
        best_candidate.test_accuracy
        > test["label"].value_counts(normalize=True).max() + 0.2
    )


def test_search_raises_on_too_few_examples(spark, examples):
    with pytest.raises(ValueError, match="too few examples"):
        search_direction_models(spark.createDataFrame(examples[:1]))


def test_classifiers_handle_empty_input(spark, empty):
    for query in (
        classification.direction_classifier_job,
        classification.direction_model_coefficients,
        classification.next_day_direction_model,
        classification.direction_model_search,
    ):
        assert rows_of(query(spark, empty)) == []
    matrix = classification.direction_model_confusion(spark, empty)
    assert rows_of(matrix, "examples", "accuracy") == [(0, None)] * 9
