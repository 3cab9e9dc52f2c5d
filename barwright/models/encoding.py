"""Categorical encoding and feature vector assembly.

Follows MLlib's conventions, but keeps the categories in a DataFrame. ``StringIndexer``,
``OneHotEncoder`` and ``RFormula`` hold one entry per category in driver memory and in
every task, which does not scale to an unbounded number of tickers.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    count,
    desc,
    from_json,
    get,
    lit,
    nullif,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from barwright.operators.bars import join_by_ticker
from barwright.operators.ordering import with_global_row_number
from barwright.workspace import materialize


def assemble_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``features``, an MLlib vector of the numeric ``cols``. Null values raise an error."""
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(df)


def index_category(df: DataFrame, col: str) -> DataFrame:
    """Return each value of ``col`` with its ``examples`` count and ``<col>_index`` (0 = most frequent)."""
    counts = materialize(df.groupBy(col).agg(count("*").alias("examples")))
    return with_global_row_number(
        counts, [desc("examples"), col], f"{col}_index", first=0
    )


def one_hot_encode(categories: DataFrame, index_col: str) -> DataFrame:
    """Add each indexed category's one-hot vector size (``slots``) and active index (``hot_slot``).

    The last category is encoded as all zeros to avoid collinearity with a model's intercept.
    """
    slots = categories.agg(count("*") - 1).scalar()
    hot_slot = when(F.col(index_col) < F.col("slots"), F.col(index_col))
    return categories.withColumn("slots", slots).withColumn("hot_slot", hot_slot)


def ticker_encodings(examples: DataFrame) -> DataFrame:
    """Return each ticker's example count, index and one-hot encoding."""
    return one_hot_encode(index_category(examples, "ticker"), "ticker_index")


def design_matrix(
    examples: DataFrame, label: str = "close_price", terms: Sequence[str] = ("sma_10",)
) -> DataFrame:
    """Build a label and a sparse vector per example for the formula ``label ~ terms + ticker``.

    The vector holds the numeric ``terms`` followed by the ticker's one-hot encoding.
    """
    hot_index = F.col("hot_slot").cast("int") + len(terms)
    positions = array(*[lit(position) for position in range(len(terms))], hot_index)
    values = array(
        *[F.col(term).cast("double") for term in terms],
        when(hot_index.isNotNull(), 1.0),
    )
    return join_by_ticker(examples, ticker_encodings(examples)).select(
        "ticker",
        "trade_date",
        F.col(label).alias("label"),
        (F.col("slots").cast("int") + len(terms)).alias("feature_count"),
        array_compact(positions).alias("feature_positions"),
        array_compact(values).alias("feature_values"),
    )


def with_sparse_features(design_df: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector to a :func:`design_matrix`, for use with any MLlib estimator."""
    # Parsing is the only way to build a sparse MLlib vector without a Python UDF.
    sparse = struct(
        lit(0).alias("type"),
        F.col("feature_count").alias("size"),
        F.col("feature_positions").alias("indices"),
        F.col("feature_values").alias("values"),
    )
    parsed = from_json(to_json(array(sparse)), ArrayType(VectorUDT()))
    return design_df.withColumn("features", parsed[0])


def label_order(examples: DataFrame) -> list[str]:
    """Return the distinct class labels by descending frequency, breaking ties alphabetically."""
    return sort_labels_by_frequency(dict(examples.groupBy("label").count().collect()))


def sort_labels_by_frequency(counts: Mapping[str, int]) -> list[str]:
    """Sort labels as in :func:`label_order`, using precomputed counts."""
    return sorted(counts, key=lambda label: (-counts[label], label))


def encode_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``labels``, or null if it is not found."""
    position = array_position(_label_array(labels), label)
    return (nullif(position, lit(0)) - 1).cast("int")


def decode_label(index: Column, labels: Sequence[str]) -> Column:
    """Return the label at ``index`` in ``labels``."""
    return get(_label_array(labels), index.cast("int"))


def _label_array(labels: Sequence[str]) -> Column:
    return lit(list(labels)).cast("array<string>")
