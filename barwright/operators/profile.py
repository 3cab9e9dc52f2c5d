"""Data profiling for price tables. Each summary scans once and shuffles only partial aggregates."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnan,
    lit,
    size,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from barwright.functions.parsing import finite_or_null, parse_date
from barwright.functions.statistics import correlation, is_constant
from barwright.operators.bars import normalize_date
from barwright.schema import BAR_COLUMNS, MEASURE_COLUMNS, PRICE_COLUMNS

# The close price is the target variable, so it is excluded from the features.
CANDIDATE_FEATURES = ("open_price", "high_price", "low_price", "volume")
_AUDIT_COLUMNS = (*MEASURE_COLUMNS, "ticker")


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias("row_count"))


def audit_nulls(df: DataFrame, cols: Sequence[str] = _AUDIT_COLUMNS) -> DataFrame:
    """Return a single row counting the empty, incomplete and undated rows of a raw price table.

    ``all_null`` and ``any_null`` check ``cols``; NaN and empty strings do not count as null.
    """
    conditions = _build_audit_conditions(cols, col("trade_date"))
    daily_counts = (
        normalize_date(df)
        .groupBy("trade_date")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return daily_counts.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in conditions],
        count("trade_date").alias("trading_days"),
    )


def _build_audit_conditions(
    cols: Sequence[str], trade_date: Column
) -> dict[str, Column]:
    null_checks = [col(name).isNull() for name in cols]
    any_null = reduce(operator.or_, null_checks)
    has_nan = reduce(operator.or_, [isnan(name) for name in PRICE_COLUMNS])
    is_undated = trade_date.isNull()
    return {
        "row_count": lit(True),
        "all_null": reduce(operator.and_, null_checks),
        "any_null": any_null,
        "nan_rows": has_nan,
        "undated": is_undated,
        "complete": ~(any_null | has_nan | is_undated),
    }


def profile(df: DataFrame, cols: Sequence[str] = BAR_COLUMNS) -> DataFrame:
    """Return one row per column with its counts, min and max, plus mean and stddev if numeric.

    Unlike ``describe``, the statistics keep their types and NaN values are ignored.
    """
    return df.agg(_summarize_columns(df, cols).alias("summaries")).select(
        inline("summaries")
    )


def profile_history(history: DataFrame) -> DataFrame:
    """Compute the ``profile``, ``audit`` and ``correlations`` of a raw history in a single scan.

    The result is one row of arrays holding the output of :func:`profile`, :func:`audit_nulls` and
    :func:`compute_correlation_matrix`, respectively.
    """
    trade_date = col("day")
    counts = [
        count_if(condition).alias(name)
        for name, condition in _build_audit_conditions(
            _AUDIT_COLUMNS, trade_date
        ).items()
    ]
    # The set's size is bounded by the number of calendar dates.
    trading_days = size(collect_set(trade_date)).cast("bigint").alias("trading_days")
    df = _with_complete_case_columns(history, CANDIDATE_FEATURES)
    return df.withColumn("day", parse_date(col("trade_date"))).agg(
        _summarize_columns(history, BAR_COLUMNS).alias("profile"),
        array(struct(*counts, trading_days)).alias("audit"),
        _build_correlation_cells(CANDIDATE_FEATURES).alias("correlations"),
    )


def _summarize_columns(df: DataFrame, cols: Sequence[str]) -> Column:
    numeric_flags = [isinstance(df.schema[name].dataType, NumericType) for name in cols]
    return array(*map(_summarize_column, cols, numeric_flags))


def _summarize_column(name: str, numeric: bool) -> Column:
    value = (
        finite_or_null(col(name).cast("double"))
        if numeric
        else col(name).cast("string")
    )
    numeric_aggs = {
        "mean_value": avg,
        "stddev_value": stddev_samp,
        "min_number": F.min,
        "max_number": F.max,
    }
    string_aggs = {"min_text": F.min, "max_text": F.max}
    null_double = lit(None).cast("double")
    null_string = lit(None).cast("string")
    return struct(
        lit(name).alias("column_name"),
        count("*").alias("row_count"),
        count(value).alias("filled"),
        *[
            (agg(value) if numeric else null_double).alias(label)
            for label, agg in numeric_aggs.items()
        ],
        *[
            (null_string if numeric else agg(value)).alias(label)
            for label, agg in string_aggs.items()
        ],
    )


def compute_correlation_matrix(
    df: DataFrame, cols: Sequence[str] = CANDIDATE_FEATURES
) -> DataFrame:
    """Compute Pearson correlations, one row per matrix cell, where all ``cols`` are finite."""
    return (
        _with_complete_case_columns(df, cols)
        .agg(_build_correlation_cells(cols).alias("cells"))
        .select(inline("cells"))
    )


def _with_complete_case_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a ``complete_<name>`` copy of each of ``cols``, null unless all of them are finite."""
    numeric_cols = {f"complete_{name}": col(name).cast("double") for name in cols}
    is_complete = reduce(
        operator.and_,
        [finite_or_null(value).isNotNull() for value in numeric_cols.values()],
    )
    return df.withColumns(
        {name: when(is_complete, value) for name, value in numeric_cols.items()}
    )


def _build_correlation_cells(cols: Sequence[str]) -> Column:
    correlations = {}
    for a, b in combinations_with_replacement(cols, 2):
        x = col(f"complete_{a}")
        y = col(f"complete_{b}")
        correlations[a, b] = correlations[b, a] = (
            when(~is_constant(x), 1.0) if a == b else correlation(x, y)
        )
    cells = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            count(f"complete_{cols[0]}").alias("rows_used"),
            correlations[a, b].alias("correlation"),
        )
        for a in cols
        for b in cols
    ]
    return array(*cells)
