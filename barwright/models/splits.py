"""Train/test splitting and cross-validation fold assignment.

The default split hashes each bar's ticker and date, so it is independent of row order,
partitioning and dataset size. It is not chronological: training bars can postdate test bars, so
its metrics are not a backtest. Use :mod:`barwright.models.backtest` for that.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import conv, expr, floor

from barwright.workspace import materialize

REGRESSION_SHARE = 0.75
CLASSIFIER_SHARE = 0.70

_HASH_BUCKETS = 16**4


def _hash_bucket() -> Column:
    """Return a bar's hash bucket: the first four hex digits of the MD5 of ``ticker|date``."""
    return expr("left(md5(concat(ticker, '|', string(trade_date))), 4)")


def is_train(train_fraction: float) -> Column:
    """Return whether a bar is in the training set. Smaller sets are subsets of larger ones."""
    return _hash_bucket() <= f"{int(train_fraction * _HASH_BUCKETS) - 1:04x}"


def assign_fold(num_folds: int) -> Column:
    """Return a bar's zero-based cross-validation fold."""
    return floor(
        conv(_hash_bucket(), 16, 10).cast("int") * num_folds / _HASH_BUCKETS
    ).cast("int")


def split_train_test(
    df: DataFrame,
    train_fraction: float,
    method: Literal["hash", "random"] = "hash",
    seed: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint training and test sets that together cover every row."""
    if method == "hash":
        return df.filter(is_train(train_fraction)), df.filter(~is_train(train_fraction))
    if method != "random":
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    # Materialize so that both splits sample the same partitions, even after an executor is lost.
    train, test = materialize(df).randomSplit(
        [train_fraction, 1 - train_fraction], seed
    )
    return train, test
