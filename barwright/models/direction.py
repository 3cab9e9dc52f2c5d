"""The direction classifier: a multinomial logistic regression for UP, DOWN and UNCHANGED.

With the default OHLC features it classifies the current day rather than forecasting: the close is
both a feature and an input to the label (target leakage). For a forecast see
:mod:`barwright.models.next_day`.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from barwright.functions.prices import DIRECTIONS, price_direction
from barwright.models.encoding import encode_label
from barwright.models.logistic import fit_logistic
from barwright.operators.bars import drop_incomplete
from barwright.operators.series import with_prev_close
from barwright.schema import BAR_KEY, PRICE_COLUMNS
from barwright.sources.sinks import write_parquet
from barwright.workspace import small_table

PROBABILITIES = {label: f"p_{label.lower()}" for label in DIRECTIONS}
SCORES = {label: f"score_{label.lower()}" for label in DIRECTIONS}

_SAVED_SCHEMA = (
    "label string, examples bigint, features array<string>, weights array<double>"
)


@dataclass(frozen=True)
class DirectionModel:
    """A fitted classifier. Labels unseen in training have no entry and get probability 0.

    Each label's ``weights`` are its intercept followed by one weight per unscaled feature.
    ``examples`` counts each label's training examples. A newly fitted model also has a
    ``loss_history``: the initial mean training loss, then the best loss so far after each pass.
    """

    features: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    examples: Mapping[str, int]
    loss_history: Sequence[float] = ()

    @property
    def passes(self) -> int | None:
        """The number of passes over the training examples."""
        return len(self.loss_history) - 1 if self.loss_history else None

    @property
    def training_loss(self) -> float | None:
        """The mean log loss of the weights on the training examples."""
        return self.loss_history[-1] if self.loss_history else None

    def save(self, spark: SparkSession, path: str) -> None:
        """Create or replace a Parquet table of the model, with one row per label."""
        rows = [
            (label, self.examples[label], list(self.features), list(weights))
            for label, weights in self.weights.items()
        ]
        write_parquet(small_table(spark, rows, _SAVED_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DirectionModel":
        """Load a model written by :meth:`save`."""
        rows = spark.read.schema(_SAVED_SCHEMA).parquet(path).collect()
        return cls(
            tuple(rows[0]["features"]) if rows else (),
            {row["label"]: row["weights"] for row in rows},
            {row["label"]: row["examples"] for row in rows},
        )


def direction_examples(series: DataFrame) -> DataFrame:
    """Return the bars that have all four OHLC prices and a direction ``label``."""
    labelled = with_prev_close(series).select(
        *BAR_KEY, *PRICE_COLUMNS, "prev_close", "label"
    )
    return drop_incomplete(labelled, PRICE_COLUMNS)


def _score(weights: Sequence[float | Column], features: Sequence[str]) -> Column:
    terms = (col(name) * weight for weight, name in zip(weights[1:], features))
    return sum(terms, lit(weights[0]))


def fit_direction_model(
    train_df: DataFrame,
    features: Sequence[str] = PRICE_COLUMNS,
    penalty: float = 0.0,
    counts: Mapping[str, int] | None = None,
) -> DirectionModel:
    """Fit the classifier on labelled examples. Materialize them first, as they are read repeatedly.

    ``counts`` optionally gives the precomputed number of examples per label.
    """
    counts = dict(
        sorted(
            counts.items() if counts else train_df.groupBy("label").count().collect()
        )
    )
    if not counts:
        return DirectionModel(tuple(features), {}, {})
    encoded_df = train_df.select(
        encode_label(col("label"), list(counts)).alias("label"), *features
    )
    fit = fit_logistic(encoded_df, list(counts.values()), penalty)
    weights = dict(zip(counts, fit.weights.tolist()))
    return DirectionModel(tuple(features), weights, counts, fit.losses)


def predict_direction(model: DirectionModel, df: DataFrame) -> DataFrame:
    """Add each label's raw score and probability, and the most probable as ``predicted_label``."""
    weights = model.weights or dict.fromkeys(DIRECTIONS, [0.0])
    scores = {
        name: _score(weights.get(label, [-math.inf]), model.features)
        for label, name in SCORES.items()
    }
    max_score = greatest(*scores)
    exp_scores = {label: exp(col(name) - max_score) for label, name in SCORES.items()}
    total = sum(exp_scores.values())
    probabilities = {
        name: exp_scores[label] / total for label, name in PROBABILITIES.items()
    }
    predicted = coalesce(
        *[when(col(name) == max_score, label) for label, name in SCORES.items()]
    )
    return df.withColumns(scores).withColumns(
        {**probabilities, "predicted_label": predicted}
    )


def _accuracy(predicted: Column, is_test: Column) -> list[Column]:
    n_correct = count_if(is_test & (col("label") == predicted))
    accuracy = try_divide(n_correct, count_if(is_test))
    return [
        count_if(is_test).alias("tested"),
        n_correct.alias("correct"),
        accuracy.alias("accuracy"),
        (1 - accuracy).alias("test_error"),
    ]


def classification_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the tested and correct prediction counts, accuracy and test error."""
    return predictions.agg(*_accuracy(col("predicted_label"), lit(True)))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return example counts for all nine (label, predicted label) pairs, with overall accuracy."""
    label = col("label")
    predicted = col("predicted_label")
    cells = [
        struct(
            lit(actual_class).alias("label"),
            lit(predicted_class).alias("predicted_label"),
            count_if((label == actual_class) & (predicted == predicted_class)).alias(
                "examples"
            ),
            count_if(label == actual_class).alias("label_total"),
        )
        for actual_class in DIRECTIONS
        for predicted_class in DIRECTIONS
    ]
    totals = predictions.agg(
        array(*cells).alias("cells"), *_accuracy(predicted, lit(True))
    )
    return totals.select(inline("cells"), "accuracy", "test_error")


def calibration_curve(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the mean predicted probability and observed frequency per label and probability bin."""
    class_probabilities = [
        struct(lit(label).alias("claimed"), col(name).alias("probability"))
        for label, name in PROBABILITIES.items()
    ]
    bin_index = least(floor(col("probability") * n_bins), lit(n_bins - 1))
    return (
        predictions.select("label", inline(array(*class_probabilities)))
        .groupBy("claimed", (bin_index / n_bins).alias("band_start"))
        .agg(
            count("*").alias("examples"),
            avg("probability").alias("mean_probability"),
            avg((col("label") == col("claimed")).cast("double")).alias(
                "observed_share"
            ),
        )
        .withColumnRenamed("claimed", "label")
    )


def baseline_accuracy(examples: DataFrame, train_condition: Column) -> DataFrame:
    """Evaluate three baseline classifiers on the test examples in a single pass.

    ``majority`` always predicts the most frequent training label, ``intraday`` the direction from
    open to close, and ``overnight`` the direction from the previous close to the open.
    """
    open_price = col("open_price")
    is_train = col("is_train")

    def evaluate_rule(rule: str, predicted: Column) -> Column:
        return struct(lit(rule).alias("rule_name"), *_accuracy(predicted, ~is_train))

    def evaluate_constant(label: str | None) -> Column:
        constant = lit(label).cast("string")
        train_count = count_if(is_train & (col("label") == constant))
        return struct(
            -train_count, constant, evaluate_rule("majority", constant).alias("outcome")
        )

    outcomes = array(
        least(*[evaluate_constant(label) for label in (None, *DIRECTIONS)]).outcome,
        evaluate_rule("intraday", price_direction(col("close_price"), open_price)),
        evaluate_rule("overnight", price_direction(open_price, col("prev_close"))),
    )
    totals = examples.withColumn("is_train", train_condition).agg(
        outcomes.alias("outcomes")
    )
    return totals.select(inline("outcomes"))
