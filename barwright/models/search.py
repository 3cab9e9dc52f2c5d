"""Select an MLlib classifier for the direction label by cross-validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame

from barwright.functions.prices import DIRECTIONS
from barwright.models.forest import BundledForest
from barwright.workspace import materialize

# These are scaled to a percentage of the open, so they are comparable across price levels.
_CANDLESTICK_FEATURES = {
    "body": "close_price - open_price",
    "upper_wick": "high_price - greatest(open_price, close_price)",
    "lower_wick": "least(open_price, close_price) - low_price",
    "body_size": "abs(close_price - open_price)",
}
_CLIP_PERCENT = 10

# The logistic convergence tolerance is well below the variation between folds.
_FAMILIES = {
    "logistic": partial(LogisticRegression, tol=1e-4),
    "random_forest": partial(BundledForest, seed=1),
}


@dataclass(frozen=True)
class Candidate:
    """A candidate model: its family (``logistic`` or ``random_forest``) and MLlib parameters."""

    family: str
    parameters: Mapping[str, float]

    def estimator(self) -> Estimator:
        """Create a new estimator with these parameters."""
        return _FAMILIES[self.family](labelCol="label_index", **self.parameters)

    def settings(self) -> str:
        """Format the parameters as comma-separated ``name=value`` pairs."""
        return ", ".join(f"{name}={value}" for name, value in self.parameters.items())


CANDIDATES = (
    Candidate("logistic", {"regParam": 0.001, "elasticNetParam": 0.0}),
    Candidate("logistic", {"regParam": 0.1, "elasticNetParam": 0.0}),
    Candidate("logistic", {"regParam": 0.01, "elasticNetParam": 1.0}),
    Candidate("random_forest", {"numTrees": 10, "maxDepth": 4}),
    Candidate("random_forest", {"numTrees": 20, "maxDepth": 7}),
)


@dataclass(frozen=True)
class SearchResult:
    """Each candidate's log loss (mean and standard deviation across folds), and the best one's index.

    ``model`` is the best candidate refitted on all training examples. It adds ``probability`` and
    ``predicted_label`` to any DataFrame with the four OHLC price columns.
    """

    log_losses: list[float]
    spreads: list[float]
    best: int
    model: PipelineModel


def search_direction_models(
    train: DataFrame, candidates: Sequence[Candidate] = CANDIDATES, num_folds: int = 3
) -> SearchResult | None:
    """Cross-validate ``candidates`` on direction examples; return ``None`` if ``train`` is empty.

    Raises ``ValueError`` if ``train`` is non-empty but has too few examples to populate every fold.
    """
    feature_sql = ", ".join(
        f"greatest(-{_CLIP_PERCENT}, least({_CLIP_PERCENT},"
        f" coalesce(try_divide({expr}, open_price) * 100, 0))) AS {name}"
        for name, expr in _CANDLESTICK_FEATURES.items()
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        VectorAssembler(inputCols=list(_CANDLESTICK_FEATURES), outputCol="features"),
    ]
    label_indexer = StringIndexerModel.from_labels(
        list(DIRECTIONS), "label", "label_index"
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=DIRECTIONS
    )
    # Use a different hash from the train/test split; reusing it would leave one fold undersized.
    fold_expr = f"CAST(pmod(xxhash64(ticker, trade_date), {num_folds}) AS INT) AS fold"
    prepared = PipelineModel([*feature_stages, label_indexer]).transform(train)
    prepared = materialize(prepared.selectExpr("features", "label_index", fold_expr))
    nonempty_folds = prepared.select("fold").distinct().count()
    if nonempty_folds == 0:
        return None
    if nonempty_folds < num_folds:
        raise ValueError(
            f"too few examples: only {nonempty_folds} of {num_folds} folds have any"
        )

    pipeline = Pipeline(stages=[])
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[
            {pipeline.stages: [candidate.estimator()]} for candidate in candidates
        ],
        evaluator=MulticlassClassificationEvaluator(
            labelCol="label_index", metricName="logLoss"
        ),
        numFolds=num_folds,
        foldCol="fold",
        parallelism=len(candidates),
    ).fit(prepared)
    losses = [float(loss) for loss in cv_model.avgMetrics]
    return SearchResult(
        losses,
        [float(stddev) for stddev in cv_model.stdMetrics],
        losses.index(min(losses)),
        PipelineModel([*feature_stages, *cv_model.bestModel.stages, label_decoder]),
    )
