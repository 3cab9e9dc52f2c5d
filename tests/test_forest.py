"""Tests for random forests that bundle similar examples into weighted rows, on synthetic data."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, transform, when, xxhash64

from barwright.models.forest import BundledForest
from barwright.models.search import Candidate
from tests.support import assert_rows_equal, rows_of

FOREST_PARAMS = {"labelCol": "label_index", "numTrees": 5, "maxDepth": 4, "seed": 1}


def examples(spark, start: int, end: int) -> DataFrame:
    """Generate examples labelled 2 if the first feature is 0, otherwise by its sign with noise."""

    def uniform(salt: int):
        return pmod(xxhash64("id", lit(salt)), lit(10**9)) / 10**9 - 0.5

    signal = when(col("id") % 10 == 0, 0.0).otherwise(uniform(1))
    label = when(signal == 0, 2.0).otherwise((signal > uniform(2) / 2).cast("double"))
    features = array_to_vector(array(signal, uniform(3)))
    return spark.range(start, end).select(
        features.alias("features"), label.alias("label_index")
    )


def test_candidate_trains_on_fewer_rows_and_preserves_class_weights(spark, monkeypatch):
    original_fit = RandomForestClassifier._fit
    fit_inputs = []

    def spy_fit(estimator, df):
        fit_inputs.append(df)
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "_fit", spy_fit)
    train = examples(spark, 0, 600_000)
    model = (
        Candidate("random_forest", {"numTrees": 2, "maxDepth": 2})
        .estimator()
        .fit(train)
    )
    (weighted_df,) = fit_inputs
    assert weighted_df.count() < 210_000
    weights = weighted_df.groupBy("label_index").sum(model.getWeightCol())
    assert_rows_equal(
        weights, rows_of(train.groupBy("label_index").agg(F.sum(lit(1.0))))
    )


def test_bundling_does_not_increase_holdout_log_loss(spark):
    train = examples(spark, 0, 30_000)
    test = examples(spark, 30_000, 40_000)
    bundled = BundledForest(bundles=5000, **FOREST_PARAMS).fit(train).transform(test)
    baseline = RandomForestClassifier(**FOREST_PARAMS).fit(train).transform(test)
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label_index", metricName="logLoss"
    )
    assert evaluator.evaluate(bundled) <= evaluator.evaluate(baseline)
    assert bundled.filter("(prediction = 2) != (label_index = 2)").count() == 0


def test_bundled_forest_matches_mllib_with_same_bins_and_no_bootstrap(spark):
    binned = transform(
        vector_to_array(col("features")), lambda value: F.round(value * 4)
    )
    train = examples(spark, 0, 9000).withColumn("features", array_to_vector(binned))
    bundled = BundledForest(bundles=200, bootstrap=False, **FOREST_PARAMS).fit(train)
    baseline = RandomForestClassifier(bootstrap=False, **FOREST_PARAMS).fit(train)
    scores = [
        rows_of(model.transform(train), "probability") for model in (bundled, baseline)
    ]
    assert scores[0] == scores[1]


def test_small_training_set_is_not_bundled(spark):
    train = examples(spark, 0, 2000)
    bundled = BundledForest(**FOREST_PARAMS).fit(train).transform(train)
    baseline = RandomForestClassifier(**FOREST_PARAMS).fit(train).transform(train)
    assert rows_of(bundled, "probability") == rows_of(baseline, "probability")
