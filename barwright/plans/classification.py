"""Training, evaluation and scoring of price direction classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from barwright import sql_fragments as sql
from barwright.models import direction
from barwright.models.encoding import sort_labels_by_frequency, encode_label
from barwright.models.next_day import forecast_next_direction
from barwright.models.search import CANDIDATES, search_direction_models
from barwright.models.splits import CLASSIFIER_SHARE, is_train
from barwright.schema import BAR_KEY
from barwright.sources.sinks import write_parquet
from barwright.sources.tables import read_series
from barwright.workspace import (
    materialize,
    unique_folder_path,
    run_concurrently,
    small_table,
)


def _load_examples(spark: SparkSession, source: str) -> DataFrame:
    examples = direction.direction_examples(read_series(spark, source)).drop(
        "prev_close"
    )
    return materialize(examples.withColumn("is_train", is_train(CLASSIFIER_SHARE)))


def direction_classifier_job(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Label the bars, train on a 70% split, and predict class probabilities for every example.

    ``source`` is a data folder or a CSV with a header. Each run overwrites these Parquet tables
    under ``output_dir``: ``test_predictions`` (raw scores and label indices), ``metrics``
    (accuracy, test error, training passes and training loss), and the saved ``model``.
    """
    output_dir = output_dir or unique_folder_path(spark, "direction-classifier")
    examples = _load_examples(spark, source)
    label_counts = (
        examples.groupBy("label").agg(F.count("*"), count_if("is_train")).collect()
    )
    labels = sort_labels_by_frequency(
        {label: total for label, total, _ in label_counts}
    )
    train_counts = {label: count for label, _, count in label_counts if count}
    model = direction.fit_direction_model(
        examples.filter("is_train"), counts=train_counts
    )
    predictions = direction.predict_direction(model, examples)

    index_cols = {
        "label_index": encode_label(col("label"), labels),
        "predicted_index": encode_label(col("predicted_label"), labels),
    }
    test_predictions = (
        predictions.filter("NOT is_train").drop("is_train").withColumns(index_cols)
    )
    fit_stats = {
        "passes": lit(model.passes).cast("int"),
        "training_loss": lit(model.training_loss).cast("double"),
    }
    metrics = materialize(
        direction.classification_metrics(test_predictions).withColumns(fit_stats)
    )
    run_concurrently(
        spark,
        [
            partial(write_parquet, test_predictions, f"{output_dir}/test_predictions"),
            partial(write_parquet, metrics, f"{output_dir}/metrics"),
            partial(model.save, spark, f"{output_dir}/model"),
        ],
    )
    return predictions.select(
        *BAR_KEY,
        "is_train",
        "label",
        *direction.PROBABILITIES.values(),
        "predicted_label",
        metrics.select("accuracy").scalar().alias("test_accuracy"),
    )


def _train_model(spark: SparkSession, source: str) -> direction.DirectionModel:
    examples = direction.direction_examples(read_series(spark, source))
    train = examples.filter(is_train(CLASSIFIER_SHARE)).drop(*BAR_KEY, "prev_close")
    return direction.fit_direction_model(materialize(train))


def direction_training_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize classifier training to check convergence; empty if there are no examples.

    Training starts from the class priors, whose log loss is ``baseline_loss``. ``loss_history``
    continues with the best loss reached after each pass, ending at ``train_loss``.
    """
    model = _train_model(spark, source)
    num_train = sum(model.examples.values())
    losses = model.loss_history
    return small_table(
        spark,
        (
            [(num_train, losses[0], model.passes, losses, model.training_loss)]
            if num_train
            else []
        ),
        "train_examples bigint, baseline_loss double, passes int, loss_history array<double>,"
        " train_loss double",
    )


def direction_model_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Return the classifier's coefficients on unscaled prices, for scoring any bar directly."""
    model = _train_model(spark, source)
    return small_table(
        spark,
        [
            (label, model.examples[label], *weights)
            for label, weights in model.weights.items()
        ],
        "label string, examples bigint, intercept double,"
        " open_weight double, high_weight double, low_weight double, close_weight double",
    )


def _predict_test_set(spark: SparkSession, source: str) -> DataFrame:
    examples = _load_examples(spark, source)
    model = direction.fit_direction_model(examples.filter("is_train"))
    return direction.predict_direction(model, examples.filter("NOT is_train"))


def direction_model_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Compute the classifier's confusion matrix and accuracy on the test set."""
    return direction.confusion_matrix(_predict_test_set(spark, source))


def direction_model_calibration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the calibration curve of the classifier's probabilities on the test set."""
    return direction.calibration_curve(_predict_test_set(spark, source))


def direction_rule_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute the test accuracy of three baseline rules that the classifier should beat."""
    examples = direction.direction_examples(read_series(spark, source))
    return direction.baseline_accuracy(examples, is_train(CLASSIFIER_SHARE))


_BASELINE_RULES = {
    "majority": """(
        SELECT label FROM examples WHERE is_train
        GROUP BY label ORDER BY count(*) DESC, label LIMIT 1
    )""",
    "intraday": sql.direction_label("close_price", "open_price"),
    "overnight": sql.direction_label("open_price", "prev_close"),
}

DIRECTION_RULE_ACCURACY_SQL = f"WITH {sql.DIRECTION_EXAMPLES_CTE}" + "\nUNION ALL".join(
    f"""
SELECT '{name}' AS rule_name, count(*) AS tested, count(*) FILTER (label = guess) AS correct,
       correct / nullif(tested, 0) AS accuracy, 1 - accuracy AS test_error
FROM (SELECT label, {prediction_expr} AS guess FROM examples WHERE NOT is_train)"""
    for name, prediction_expr in _BASELINE_RULES.items()
)


def next_day_direction_model(spark: SparkSession, source: str) -> DataFrame:
    """Train on the first 70% of dates and predict next-day direction probabilities for the rest."""
    return forecast_next_direction(read_series(spark, source))


def direction_model_search(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate regularized logistic regressions and random forests, and save the best.

    The best model overwrites the MLlib ``PipelineModel`` at ``<output_dir>/model``. Returns one
    row per candidate, with ``test_accuracy`` set only for the best. The result is empty if there
    are no examples, and an error is raised if there are too few to fill every fold.
    """
    examples = _load_examples(spark, source)
    result = search_direction_models(examples.filter("is_train"))
    rows = []
    if result:
        output_dir = output_dir or unique_folder_path(spark, "direction-search")
        result.model.write().overwrite().save(f"{output_dir}/model")
        predictions = result.model.transform(examples.filter("NOT is_train"))
        accuracy = direction.classification_metrics(predictions).first()["accuracy"]
        for i, candidate in enumerate(CANDIDATES):
            outcome = (True, accuracy) if i == result.best else (False, None)
            cv_scores = result.log_losses[i], result.spreads[i]
            rows.append((candidate.family, candidate.settings(), *cv_scores, *outcome))
    return small_table(
        spark,
        rows,
        "family string, settings string, cv_log_loss double, cv_spread double, is_best boolean,"
        " test_accuracy double",
    )
