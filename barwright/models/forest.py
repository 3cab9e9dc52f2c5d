"""A random forest whose cost per training pass does not grow with the number of examples.

MLlib discretizes each feature into a few dozen bins, then runs every example through every tree
once per level. Examples with the same label and bins are indistinguishable to a tree, so they are
pre-aggregated into *bundles*, rows weighted by their example count, and the forest is trained on
those. Every example keeps its full weight. The bootstrap samples whole bundles, so the variance
between trees matches that of a table with one row per bundle.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, least, lit, sequence

from barwright.workspace import materialize

_QUANTILE_ERROR = 0.002
# Relative width of the dedicated bin for a very frequent value.
_NARROW = 1e-9


class BundledForest(Estimator):
    """A ``RandomForestClassifier`` configured by ``params``, for few features and many rows.

    Trains on at most ``bundles`` rows, plus one per combination of label and bins. Falls back to
    the standard MLlib fit if there are at most ``bundles`` examples, ``weightCol`` is set, or
    ``minInstancesPerNode`` is greater than 1.
    """

    def __init__(self, bundles: int = 2**18, **params):
        super().__init__()
        self._bundles = bundles
        self._forest = RandomForestClassifier(**params)

    def _fit(self, examples: DataFrame) -> RandomForestClassificationModel:
        forest = self._forest
        bundle_size = math.ceil(examples.count() / self._bundles)
        if (
            bundle_size <= 1
            or forest.isSet("weightCol")
            or forest.getMinInstancesPerNode() > 1
        ):
            return forest.fit(examples)

        features_col = forest.getFeaturesCol()
        label_col = forest.getLabelCol()
        names = [f"feature_{i}" for i in range(len(examples.first()[features_col]))]
        flat_df = examples.select(
            label_col, vector_to_array(col(features_col)).alias(features_col)
        ).select(
            label_col,
            *(col(features_col)[i].alias(name) for i, name in enumerate(names)),
        )
        centres = _compute_bin_centres(flat_df, names, forest.getMaxBins())
        bundles = _bundle_rows(
            flat_df, label_col, dict(zip(names, centres)), bundle_size
        )
        param_map = {forest.weightCol: "weight", forest.maxBins: max(map(len, centres))}
        return forest.fit(
            bundles.withColumn(features_col, array_to_vector(array(*names))), param_map
        )


def _compute_bin_centres(
    df: DataFrame, names: Sequence[str], n_bins: int
) -> list[list[float]]:
    """Compute the centres of approximately equal-frequency bins for each feature.

    Zero is always included, as MLlib treats it as a value of every feature.
    """
    probabilities = [i / (2 * n_bins) for i in range(2 * n_bins + 1)]
    centres = []
    for quantiles in df.approxQuantile(list(names), probabilities, _QUANTILE_ERROR):
        frequent = {low for low, high in pairwise(quantiles) if low == high}
        neighbours = {
            x + offset * max(abs(x), 1)
            for x in frequent
            for offset in (-_NARROW, _NARROW)
        }
        centres.append(sorted({0.0, *quantiles[1::2], *frequent, *neighbours}))
    return centres


def _bundle_rows(
    df: DataFrame, label_col: str, centres: dict[str, list[float]], bundle_size: int
) -> DataFrame:
    """Snap values to the nearest bin centre and merge identical rows, up to a ``weight`` of ``bundle_size``.

    Trees split halfway between two centres, so a raw value takes the same branch as its centre.
    """
    bin_cols = [f"{name}_bin" for name in centres]
    edges = [
        [
            -math.inf,
            *(math.nextafter((a + b) / 2, math.inf) for a, b in pairwise(col_centres)),
            math.inf,
        ]
        for col_centres in centres.values()
    ]
    bucketizer = Bucketizer(
        splitsArray=edges, inputCols=list(centres), outputCols=bin_cols
    )
    count = col("count")
    # Bootstrap sampling depends on row order, so a deterministic order makes the forest reproducible.
    return materialize(
        bucketizer.transform(df)
        .groupBy(label_col, *bin_cols)
        .count()
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, label_col, *bin_cols
        )
        .sortWithinPartitions(*bin_cols, label_col)
        .withColumn("start", explode(sequence(lit(0), count - 1, lit(bundle_size))))
        .select(
            label_col,
            *(
                lit(col_centres)[col(f"{name}_bin").cast("int")].alias(name)
                for name, col_centres in centres.items()
            ),
            least(count - col("start"), lit(bundle_size))
            .cast("double")
            .alias("weight"),
        )
    )
