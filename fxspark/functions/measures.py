"""Column expressions for basic financial and statistical formulas."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    get,
    shiftright,
    sort_array,
    sqrt,
    try_divide,
    when,
)

# Relative differences below these tolerances are floating-point noise, not market moves.
AVERAGE_TOLERANCE = 1e-9
RATE_TOLERANCE = 1e-12


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from `start` to `end`, or null if `start` is null or zero."""
    return try_divide(end - start, start) * 100


def sharpe_ratio(mean_return: Column, stddev: Column) -> Column:
    """Return the Sharpe ratio (no risk-free rate, not annualised), or 0 unless `stddev` > 0."""
    return when(stddev > 0, mean_return / stddev).otherwise(0.0)


def is_above(short_ma: Column, long_ma: Column) -> Column:
    """Check whether the short moving average exceeds the long one by more than the tolerance."""
    return short_ma - long_ma > AVERAGE_TOLERANCE * long_ma


def zero_if_negligible(difference: Column, rate: Column) -> Column:
    """Return the rate difference, or 0 if it is negligible relative to `rate`."""
    return when(F.abs(difference) < RATE_TOLERANCE * rate, 0.0).otherwise(difference)


def blend_forecast(weight: Column | float, rate: Column, recent_mean: Column) -> Column:
    """Forecast the next day's rate as a weighted mean of the latest rate and its recent average."""
    return weight * rate + (1 - weight) * recent_mean


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp `value` to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def series_median(value: Column | str) -> Column:
    """Aggregate a series to its exact median. Sorting a list outperforms `median`'s hash map."""
    sorted_values = sort_array(collect_list(value))
    count = F.count(value).cast("int")
    lower, upper = (get(sorted_values, shiftright(n, 1)) for n in (count - 1, count))
    return (lower + upper) / 2


def root_mean_square(value: Column) -> Column:
    """Aggregate the non-null values to their root mean square."""
    return sqrt(avg(value * value))
