"""Each ticker's returns as one sparse vector over days, for linear algebra inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    size,
    sqrt,
    stddev_pop,
    struct,
    transform,
    unix_date,
)

from barwright.functions.statistics import clip, is_constant
from barwright.operators.returns import get_non_null_returns

MIN_DAYS = 60
# Comparisons of tickers count larger moves as this size, so that one bad tick does not decide.
CLIP_PERCENT = 10.0

_DAYS_PER_CHUNK = 1024


def pack_returns(
    returns: DataFrame, min_days: int = MIN_DAYS, **figures: Column
) -> DataFrame:
    """One row per ticker with ``min_days`` returns: its ``days`` and ``returns``, in no order.

    ``figures`` are further aggregates to take along.
    """
    entry = struct(unix_date("trade_date").alias("day"), "daily_return")
    extra = [figure.alias(name) for name, figure in figures.items()]
    return (
        returns.groupBy("ticker")
        .agg(collect_list(entry).alias("entries"), *extra)
        .filter(size("entries") >= min_days)
        .selectExpr(
            "ticker", "entries.day AS days", "entries.daily_return AS returns", *figures
        )
    )


def unpack_returns(vectors: DataFrame) -> DataFrame:
    """Packed returns as one row per ``trade_date`` again, with the table's other columns."""
    entries = vectors.withColumn("entry", explode(arrays_zip("days", "returns")))
    unpacked = (
        "date_from_unix_date(entry.days) AS trade_date",
        "entry.returns AS daily_return",
    )
    return entries.selectExpr("*", *unpacked).drop("days", "returns", "entry")


def get_clipped_returns(series: DataFrame) -> DataFrame:
    """The bars that have a return, with it held to :data:`CLIP_PERCENT` either way."""
    clipped = clip(col("daily_return"), CLIP_PERCENT)
    return get_non_null_returns(series).withColumn("daily_return", clipped)


def build_normalized_return_vectors(
    series: DataFrame, min_days: int = MIN_DAYS
) -> DataFrame:
    """Packed clipped returns, less their mean and scaled to length 1. Flat tickers have none."""
    packed = pack_returns(
        get_clipped_returns(series),
        min_days,
        mean=avg("daily_return"),
        length=stddev_pop("daily_return") * sqrt(count("*")),
        flat=is_constant(col("daily_return")),
    )
    scaled = transform("returns", lambda r: (r - col("mean")) / col("length"))
    return packed.filter("NOT flat").select("ticker", "days", scaled.alias("returns"))


def iter_dense_chunks(
    vectors: pa.Table | pa.RecordBatch, absent: float = 0.0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spread packed returns into matrices with one row per ticker and one column per day.

    Yields the days and the matrix of a limited stretch at a time, so memory does not grow with
    the calendar.
    """
    lengths = pc.list_value_length(vectors["days"]).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    values = pc.list_flatten(vectors["returns"]).to_numpy()
    calendar, columns = np.unique(
        pc.list_flatten(vectors["days"]).to_numpy(), return_inverse=True
    )
    for start in range(0, len(calendar), _DAYS_PER_CHUNK):
        days = calendar[start : start + _DAYS_PER_CHUNK]
        inside = (columns >= start) & (columns < start + len(days))
        slab = np.full((len(lengths), len(days)), absent)
        slab[rows[inside], columns[inside] - start] = values[inside]
        yield days, slab
