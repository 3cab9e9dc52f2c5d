"""Joins that handle key skew on the larger side.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
Here the smaller side is usually aggregated on the join key, so skew must be handled manually.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from barwright.workspace import materialize, shuffle_partitions

_WORD_BYTES = 8


def broadcast_join_calendar(
    rows: DataFrame, calendar: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join a narrow table keyed by date, month or year, without shuffling ``rows``.

    Four-digit years allow 3.7 million dates and a century of trading has 25,000, regardless of the
    number of tickers. That bound makes the broadcast safe.
    """
    return rows.join(broadcast(calendar), on, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` that has few rows per key.

    Uses a broadcast join if the lookup's estimated size is within
    ``spark.sql.autoBroadcastJoinThreshold``, and a salted join otherwise.
    """
    lookup = materialize(lookup)
    size_bytes = (
        lookup.agg(F.sum(_estimate_size_bytes(struct("*"), lookup.schema))).first()[0]
        or 0
    )
    if size_bytes <= _get_broadcast_threshold(rows.sparkSession):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``rows`` in proportion to its row count.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions, and only their lookup rows are replicated. The salt is a hash of the whole row,
    which is deterministic across task retries; rows should therefore be distinct. ``how`` must be
    an inner join or a left join variant.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(*on).agg(count("*").alias("_rows"))
    rows_per_partition = ceil(key_counts.agg(F.sum("_rows")).scalar() / num_partitions)
    salt_counts = key_counts.select(
        *on, ceil(col("_rows") / rows_per_partition).alias("_salts")
    )
    hot_keys = broadcast(materialize(salt_counts.filter(col("_salts") > 1)))

    num_salts = coalesce("_salts", lit(1))
    # Spark cannot hash map or variant columns.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map<|variant\b)", dtype)
    ]
    salted_rows = rows.join(hot_keys, list(on), "left").select(
        *rows.columns, pmod(xxhash64(*hashable_cols), num_salts).alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, list(on), "left").select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def _estimate_size_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of ``value`` within a row, in bytes."""
    if isinstance(dtype, StringType):
        payload_bytes = octet_length(value)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_size_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda total, item: total + _estimate_size_bytes(item, dtype.elementType),
        )
    else:
        return lit(_WORD_BYTES)
    return coalesce(payload_bytes.cast("bigint"), lit(0)) + _WORD_BYTES


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
