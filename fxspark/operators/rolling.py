"""Date-ordered window specs, rolling means and rolling standard deviations.

Spark recomputes a sliding frame for every row, so a 30-row standard deviation costs 30 updates.
Here each row first computes the moments of its last 5 values, then merges 6 such partial aggregates
spaced 5 rows apart, using 9 lags and some generated arithmetic. Unlike differencing cumulative
sums, this keeps full precision after a spike and gives exactly 0 for constant values.
"""

from collections.abc import Iterable
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, row_number

from fxspark.schemas import SERIES_KEY

# Up to this window size, lagging each value individually is cheaper than two passes.
_SINGLE_PASS_LIMIT = 8
_SERIES_WINDOW_SQL = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY trade_date)"


class _Moments(NamedTuple):
    """SQL expressions for the count, mean and sum of squared deviations of a set of values.

    The mean is null when the values would fall before the start of the series.
    """

    count: str
    mean: str
    squares: str


_MERGED_MOMENTS = _Moments("_count", "_mean", "_squares")


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("trade_date")


def series_window_desc() -> WindowSpec:
    """Return a window partitioned by series and ordered by descending date."""
    return Window.partitionBy(*SERIES_KEY).orderBy(desc("trade_date"))


def expanding_window() -> WindowSpec:
    """Return a window from the first quote of a series through the current row."""
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_position(quotes: DataFrame) -> DataFrame:
    """Add `position`, the 1-based row number of each quote within its series."""
    return quotes.withColumn("position", row_number().over(series_window()))


def last_quotes(quotes: DataFrame, count: int) -> DataFrame:
    """Return the last `count` quotes per series. Spark prunes most others before the shuffle."""
    ranked = quotes.withColumn("_age", row_number().over(series_window_desc()))
    return ranked.where(col("_age") <= count).drop("_age")


def with_rolling_stats(
    quotes: DataFrame,
    column: str,
    window_size: int,
    *,
    mean: str | None = None,
    deviation: str | None = None,
    full_only: bool = False,
) -> DataFrame:
    """Add the rolling mean and sample standard deviation of the last `window_size` values.

    `mean` and `deviation` name the output columns. `column` must not contain nulls. Partial
    windows at the start of a series use the available values, or yield null if `full_only` is set.
    The standard deviation of a single value is null.
    """
    if window_size < 1:
        raise ValueError("a trailing window holds at least one value")
    block_size = (
        window_size if window_size <= _SINGLE_PASS_LIMIT else isqrt(window_size)
    )
    aligned_size = window_size - window_size % block_size
    value_sql = f"`{column}`"

    df = _merge_moments(
        quotes,
        _single_value_moments(value_sql),
        value_sql,
        value_lags=range(1, block_size),
    )
    if block_size < window_size:
        df = _merge_moments(
            df,
            _MERGED_MOMENTS,
            value_sql,
            range(aligned_size, window_size),
            range(block_size, aligned_size, block_size),
        )

    min_periods = window_size if full_only else 1
    stat_exprs = {mean: "_mean", deviation: "sqrt(try_divide(_squares, _count - 1))"}
    return df.selectExpr(
        *(f"`{name}`" for name in quotes.columns if name not in stat_exprs),
        *(
            f"IF(_count >= {min_periods}, {sql}, NULL) `{name}`"
            for name, sql in stat_exprs.items()
            if name
        ),
    )


def _single_value_moments(value_sql: str) -> _Moments:
    return _Moments(count="1", mean=value_sql, squares="0")


def _merge_moments(
    df: DataFrame,
    current: _Moments,
    value_sql: str,
    value_lags: Iterable[int],
    moment_lags: Iterable[int] = (),
) -> DataFrame:
    """Merge each row's `current` moments with the individual values and moments at the given lags.

    The formulas are SQL strings, which Spark parses in one call instead of one call per operator.
    """
    lag_exprs, lagged_moments = [], []
    for lag in value_lags:
        lag_exprs.append(f"lag({value_sql}, {lag}) {_SERIES_WINDOW_SQL} AS _value{lag}")
        lagged_moments.append(_single_value_moments(f"_value{lag}"))
    for lag in moment_lags:
        lag_exprs += [
            f"lag({name}, {lag}) {_SERIES_WINDOW_SQL} AS {name}{lag}"
            for name in _MERGED_MOMENTS
        ]
        lagged_moments.append(_Moments(*(f"{name}{lag}" for name in _MERGED_MOMENTS)))

    # Center on the current row's mean so that equal values cancel exactly.
    count = current.count
    sum_deltas = "0"
    sum_squares = current.squares
    for moments in lagged_moments:
        is_missing = f"{moments.mean} IS NULL"
        delta = f"({moments.mean} - {current.mean})"
        count += f" + IF({is_missing}, 0, {moments.count})"
        sum_deltas += f" + IF({is_missing}, 0, {moments.count} * {delta})"
        sum_squares += f" + IF({is_missing}, 0, {moments.squares} + {moments.count} * {delta} * {delta})"
    return df.selectExpr("*", *lag_exprs).selectExpr(
        *(f"`{name}`" for name in df.columns if name not in _MERGED_MOMENTS),
        f"{count} AS _count",
        f"{current.mean} + ({sum_deltas}) / ({count}) AS _mean",
        f"{sum_squares} - ({sum_deltas}) * ({sum_deltas}) / ({count}) AS _squares",
    )
