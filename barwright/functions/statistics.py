"""Least-squares regression and correlation aggregates that never raise on constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    regr_syy,
    stddev_pop,
    try_divide,
    when,
)

# Relative differences below this are floating-point summation error, not price variation.
NOISE_TOLERANCE = 1e-12


def is_constant(value: Column) -> Column:
    """Check whether a group is constant. Variance merged across tasks may not be exactly 0."""
    return F.min(value) == F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate two non-null columns to their Pearson correlation; null if either is constant."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(~is_constant(x) & ~is_constant(y), clip(pearson, 1.0))


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def has_variation(low: Column, high: Column) -> Column:
    """Check whether ``high`` exceeds ``low`` by more than the relative ``NOISE_TOLERANCE``."""
    return high - low > NOISE_TOLERANCE * greatest(F.abs(low), F.abs(high))


def regression_moments(x: Column, y: Column) -> list[Column]:
    """Aggregate the sufficient statistics to fit or score a linear regression of ``y`` on ``x``.

    ``xx``, ``xy`` and ``yy`` are sums of products centered on the group means. Rows with a null
    ``x`` are ignored.
    """
    return [
        count(x).alias("n"),
        avg(x).alias("mean_x"),
        regr_avgy(y, x).alias("mean_y"),
        regr_sxx(y, x).alias("xx"),
        regr_sxy(y, x).alias("xy"),
        regr_syy(y, x).alias("yy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    ]


def squared_error(xx: Column, xy: Column, yy: Column, slope: Column) -> Column:
    """Compute a line's sum of squared errors from sums of products centered on a point on it."""
    error = yy - 2 * slope * xy + slope * slope * xx
    return when(error < 0, 0.0).otherwise(error)
