"""Column expressions for price analysis: returns, traded value and direction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnan,
    rint,
    try_divide,
    try_sum,
    when,
)

from barwright.functions.parsing import finite_or_null

RETURN_PLACES = 4
TRADING_DAYS_PER_YEAR = 252

UP, DOWN, UNCHANGED = "UP", "DOWN", "UNCHANGED"
DIRECTIONS = (UP, DOWN, UNCHANGED)

_UNITS_PER_PERCENT = 10**RETURN_PLACES
_COMPARED_PLACES = 9


def round_half_away(value: Column, places: int) -> Column:
    """Round a double half away from zero, matching Spark's ``round`` but several times faster.

    ``round`` converts every value to decimal, which is only necessary very close to a tie.
    """
    scaled = value * 10**places
    nearest = rint(scaled)
    is_far_from_tie = F.abs(scaled - nearest) + F.abs(scaled) * 1e-12 < 0.499
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_far_from_tie, nearest / 10**places + 0.0).otherwise(
        F.round(value, places)
    )


def round_for_comparison(value: Column) -> Column:
    """Round off floating-point error so that mathematically equal values compare equal."""
    return F.round(value, _COMPARED_PLACES)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from ``old`` to ``new``, or null if it is not finite."""
    return finite_or_null(try_divide(new - old, old) * 100)


def open_to_close_return() -> Column:
    """Compute a bar's unrounded open-to-close return in percent."""
    return percent_change(col("close_price"), col("open_price"))


def mean_return(returns: Column, rounded: bool = True) -> Column:
    """Aggregate daily returns to their exact mean, rounded to ``RETURN_PLACES`` by default.

    Returns are summed as integer ten-thousandths, so the result is independent of row order, even
    on a rounding tie. Falls back to averaging doubles on integer overflow.
    """
    units = rint(returns * _UNITS_PER_PERCENT).try_cast("bigint")
    total = when(count(units) == count(returns), try_sum(units))
    exact_mean = try_divide(total.cast("decimal(20, 0)"), count(returns))
    approx_mean = avg(returns)
    if rounded:
        exact_mean = F.round(exact_mean)
        approx_mean = F.round(approx_mean, RETURN_PLACES)
    return coalesce(exact_mean.cast("double") / _UNITS_PER_PERCENT, approx_mean)


def traded_value() -> Column:
    """Compute a bar's traded value as close price times volume."""
    return col("close_price") * col("volume")


def traded_thousands() -> Column:
    """Aggregate to the traded value per bar with a non-null volume, in thousands.

    Unlike ``avg``, a bar with a volume but a null close still counts in the denominator.
    """
    return try_divide(F.sum(traded_value()), count("volume")) / 1000


def price_direction(close: Column, prev_close: Column) -> Column:
    """Classify the price change as UP, DOWN or UNCHANGED; NaN is UNCHANGED and null stays null."""
    change = close - prev_close
    return (
        when(isnan(change) | (change == 0), UNCHANGED)
        .when(change > 0, UP)
        .when(change < 0, DOWN)
    )


def direction_label() -> Column:
    """Return a bar's direction relative to ``prev_close``, or null if that is null or 0."""
    prev_close = col("prev_close")
    return when(prev_close != 0, price_direction(col("close_price"), prev_close))
