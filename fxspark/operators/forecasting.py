"""Next-day rate forecasting, backtesting and per-series parameter tuning."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    min_by,
    row_number,
    size,
    try_divide,
    when,
)

from fxspark.functions.calendar import naive_timestamp
from fxspark.functions.measures import (
    blend_forecast,
    clamp,
    zero_if_negligible,
    root_mean_square,
)
from fxspark.operators.features import LONG_SPAN, SHORT_SPAN, slice_rates
from fxspark.operators.packed import pack_series
from fxspark.operators.rolling import series_window, series_window_desc, with_position
from fxspark.schemas import BASE, SERIES_KEY, TARGET
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Defaults for the daily forecast: the currencies covered and the weight of the latest rate.
DEFAULT_CURRENCIES = ("USD", "INR", "AUD", "GBP", "SGD", "JPY")
LAST_RATE_WEIGHT = 0.7
ALPHAS = tuple(step / 10 for step in range(1, 11))
_ERROR_TIE_TOLERANCE = 1e-9


def next_day_forecast(
    quotes: DataFrame,
    as_of: datetime,
    currencies: Sequence[str] = DEFAULT_CURRENCIES,
    weight: float = LAST_RATE_WEIGHT,
) -> DataFrame:
    """Forecast the next rate as a weighted average of the latest rate and the 7-quote mean.

    Only series with more than 30 quotes are included. The forecast is dated the day after
    `as_of`, even if the latest quote is stale.
    """
    recency_rank = col("age")
    rate = col("exchange_rate")
    series_stats = (
        slice_rates(quotes, currencies=currencies)
        .withColumn("age", row_number().over(series_window_desc()))
        .where(recency_rank <= LONG_SPAN + 1)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("quotes"),
            min_by(rate, recency_rank).alias("current_rate"),
            avg(when(recency_rank <= SHORT_SPAN, rate)).alias("average_7_day"),
            avg(when(recency_rank <= LONG_SPAN, rate)).alias("average_30_day"),
        )
    )
    return series_stats.where(col("quotes") > LONG_SPAN).select(
        BASE,
        col(TARGET).alias("currency"),
        lit(as_of.date() + timedelta(days=1)).alias("forecast_date"),
        blend_forecast(weight, col("current_rate"), col("average_7_day")).alias(
            "predicted_rate"
        ),
        "current_rate",
        "average_7_day",
        "average_30_day",
        naive_timestamp(as_of).alias("forecast_timestamp"),
    )


def forecast_backtest(
    processed: DataFrame, weight: float = LAST_RATE_WEIGHT
) -> DataFrame:
    """Backtest the blended forecast against a naive no-change baseline over the full history."""
    errors = _backtest_cases(processed).withColumns(
        {"error": _absolute_error(weight), "naive": _absolute_error(1.0)}
    )
    return errors.groupBy(*SERIES_KEY).agg(
        count("*").alias("forecasts"),
        avg("error").alias("mae"),
        root_mean_square(col("error")).alias("rmse"),
        avg(col("error") / col("next_rate") * 100).alias("mape_percent"),
        avg("naive").alias("naive_mae"),
    )


def fit_forecast_weight(
    processed: DataFrame, test_size: int = 20, min_train_size: int = 20
) -> DataFrame:
    """Fit a least-squares blend weight in [0, 1] per series and evaluate it on a holdout set.

    The last `test_size` backtest cases of each series are held out. The error is linear in the
    weight, so the closed-form solution is a ratio of two sums.
    """
    rate = col("exchange_rate")
    moving_avg = col("moving_avg_7d")
    is_test = lead("trade_date", test_size + 1).over(series_window()).isNull()
    cases = _backtest_cases(processed.withColumn("is_test", is_test))

    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regressor = when(~col("is_test"), zero_if_negligible(rate - moving_avg, rate))
    ols_weight = try_divide(
        F.sum(regressor * (col("next_rate") - moving_avg)).over(full_window),
        F.sum(regressor * regressor).over(full_window),
    )
    fitted = cases.withColumn("weight", coalesce(ols_weight, lit(LAST_RATE_WEIGHT)))
    weight = clamp(col("weight"), 0.0, 1.0)
    series_stats = fitted.groupBy(*SERIES_KEY).agg(
        count_if(~col("is_test")).alias("train_cases"),
        F.max(weight).alias("fitted_weight"),
        root_mean_square(when(col("is_test"), _absolute_error(weight))).alias(
            "test_rmse"
        ),
        root_mean_square(when(col("is_test"), _absolute_error(LAST_RATE_WEIGHT))).alias(
            "default_rmse"
        ),
    )
    return series_stats.where(col("train_cases") >= min_train_size)


def tune_smoothing(quotes: DataFrame, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Grid-search the exponential smoothing alpha per series and forecast the next rate.

    Only series with more than 30 quotes are included. Near-ties in squared error resolve to the
    largest alpha. The level is recursive and cannot be expressed as a window function, so each
    task runs the recurrence vectorised over a batch of series.
    """
    candidates = np.sort(np.asarray(alphas, dtype=float))[::-1]

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, mse = _smooth(batch["values"], candidates)
            is_near_min = mse <= mse.min(axis=1, keepdims=True) * (
                1 + _ERROR_TIE_TOLERANCE
            )
            best_idx = np.arange(len(batch)), is_near_min.argmax(axis=1)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in SERIES_KEY},
                    "alpha": candidates[best_idx[1]],
                    "rmse": np.sqrt(mse[best_idx]),
                    "predicted_rate": levels[best_idx],
                }
            )

    series = (
        pack_series(quotes, "exchange_rate")
        .where(size("values") > LONG_SPAN)
        .drop("days")
    )
    metrics_schema = "alpha DOUBLE, rmse DOUBLE, predicted_rate DOUBLE"
    return series.mapInArrow(
        fit_batches, f"{BASE} STRING, {TARGET} STRING, {metrics_schema}"
    )


def _smooth(series: pa.ListArray, alphas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the final smoothed level and the mean squared error for each series and alpha."""
    rates = series.flatten().to_numpy()
    lengths = pc.list_value_length(series).to_numpy()
    offsets = lengths.cumsum() - lengths
    levels = np.repeat(rates[offsets, None], len(alphas), axis=1)
    sse = np.zeros_like(levels)
    for step in range(1, lengths.max(initial=0)):
        active_idx = np.flatnonzero(lengths > step)
        errors = rates[offsets[active_idx] + step, None] - levels[active_idx]
        sse[active_idx] += errors**2
        levels[active_idx] += alphas * errors
    return levels, sse / (lengths[:, None] - 1)


def _backtest_cases(processed: DataFrame) -> DataFrame:
    """Return quotes with enough history for a forecast and a `next_rate` to evaluate against."""
    labelled = with_position(processed).withColumn(
        "next_rate", lead("exchange_rate").over(series_window())
    )
    return labelled.where((col("position") > LONG_SPAN) & col("next_rate").isNotNull())


def _absolute_error(weight: Column | float) -> Column:
    rate = col("exchange_rate")
    return F.abs(
        zero_if_negligible(
            blend_forecast(weight, rate, col("moving_avg_7d")) - col("next_rate"), rate
        )
    )
