"""An online direction classifier, updated in one pass per batch of new examples.

Each batch takes a gradient descent step, preconditioned by the inverse of the features' accumulated
Gram matrix. Half of that matrix bounds the Hessian of the loss (Böhning, 1992), so a step never
overshoots and there is no learning rate to tune.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr

from barwright.functions.prices import DIRECTIONS
from barwright.models.direction import (
    PROBABILITIES,
    DirectionModel,
    fit_direction_model,
    predict_direction,
)
from barwright.schema import PRICE_COLUMNS
from barwright.sources.sinks import write_parquet
from barwright.workspace import small_table

_TERMS = ("1D", *PRICE_COLUMNS)
_SAVED_SCHEMA = (
    "weights array<array<double>>, products array<array<double>>, counts array<bigint>"
)


@dataclass(frozen=True)
class OnlineClassifier:
    """Per-direction ``weights`` and example ``counts``, and the running Gram matrix ``products``."""

    weights: np.ndarray
    products: np.ndarray
    counts: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> "OnlineClassifier":
        """Initialize from a full fit on materialized ``examples``, or zeros if a class is missing."""
        num_terms = len(_TERMS)
        fitted = fit_direction_model(examples).weights
        has_all_classes = len(fitted) == len(DIRECTIONS)
        weights = np.array(
            [
                fitted[label] if has_all_classes else [0.0] * num_terms
                for label in DIRECTIONS
            ]
        )
        classifier = cls(
            weights, np.zeros((num_terms, num_terms)), np.zeros(len(DIRECTIONS), int)
        )
        return classifier.learn(examples)

    @property
    def model(self) -> DirectionModel:
        """The current state as a ``DirectionModel``."""
        weights = self.weights.tolist()
        counts = self.counts.tolist()
        return DirectionModel(
            PRICE_COLUMNS, dict(zip(DIRECTIONS, weights)), dict(zip(DIRECTIONS, counts))
        )

    def learn(self, examples: DataFrame, memory: float = 1.0) -> "OnlineClassifier":
        """Return the classifier updated on ``examples``, weighting past data by ``memory`` (0 to 1).

        A batch is skipped if it is empty or its prices overflow when multiplied.
        """
        residuals = [
            f"({p} - double(label = '{label}'))" for label, p in PROBABILITIES.items()
        ]
        gradient, products, counts = (
            predict_direction(self.model, examples)
            .agg(
                array(*[expr(f"sum({a} * {b})") for a in residuals for b in _TERMS]),
                array(*[expr(f"sum({a} * {b})") for a in _TERMS for b in _TERMS]),
                array(*[count_if(col("label") == label) for label in DIRECTIONS]),
            )
            .first()
        )
        if not any(counts) or not np.isfinite(gradient + products).all():
            return self
        products = memory * self.products + np.reshape(products, self.products.shape)
        step = 2 * np.reshape(gradient, self.weights.shape) @ np.linalg.pinv(products)
        return OnlineClassifier(self.weights - step, products, self.counts + counts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier as a single-row Parquet table, overwriting any existing one."""
        row = (self.weights.tolist(), self.products.tolist(), self.counts.tolist())
        write_parquet(small_table(spark, [row], _SAVED_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OnlineClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(
            *map(np.array, spark.read.schema(_SAVED_SCHEMA).parquet(path).first())
        )
