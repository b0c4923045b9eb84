"""Risk models trained on pooled data from all currencies and evaluated on later dates.

A mistyped rate inflates volatility a hundredfold for 30 quotes. Both models use ratios, so that
series with such outliers and low- and high-volatility currencies all carry similar weight.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    create_map,
    dayofmonth,
    exp,
    floor,
    greatest,
    lead,
    lit,
    log,
    log2,
    max_by,
    month,
    ntile,
    rint,
    try_divide,
    when,
    year,
)

from fxspark.functions.calendar import month_start, trade_month
from fxspark.functions.measures import clamp, is_finite, root_mean_square
from fxspark.functions.taxonomy import RISK_LEVELS, risk_level
from fxspark.operators.features import LONG_SPAN
from fxspark.operators.groups import counted_medians
from fxspark.operators.rolling import series_window, expanding_window, with_position
from fxspark.schemas import BASE, MONTH_KEY, QUOTE_KEY, SERIES_KEY, TARGET

# Volatility is binned from 1/16 to 64 times `typical_move`, in log2 steps of 0.25.
_LOG2_VOLATILITY_RANGE = (-4, 6)
_BINS_PER_OCTAVE = 4
_BINS = range(
    _LOG2_VOLATILITY_RANGE[0] * _BINS_PER_OCTAVE,
    _LOG2_VOLATILITY_RANGE[1] * _BINS_PER_OCTAVE + 1,
)
# Smoothing weight of an example in an adjacent bin, relative to its own bin.
_NEIGHBOUR_WEIGHT = 0.1
_RISK_FEATURES = ("closing_volatility", "month_moves", "late_moves", "typical_move")
_MID_MONTH = 15


def volatility_examples(processed: DataFrame, horizon: int = LONG_SPAN) -> DataFrame:
    """Label quotes that have a full volatility window with the volatility `horizon` quotes later.

    The label is null for the last `horizon` quotes of a series. `typical_move` is the expanding
    geometric mean of the series' nonzero absolute returns.
    """
    labelled = with_position(processed).select(
        *QUOTE_KEY,
        "position",
        "volatility_30d",
        lead("volatility_30d", horizon)
        .over(series_window())
        .alias("future_volatility"),
        lead("trade_date", horizon).over(series_window()).alias("label_date"),
        exp(avg(_log_abs_return()).over(expanding_window())).alias("typical_move"),
    )
    return labelled.where(col("position") > LONG_SPAN).drop("position")


@dataclass(frozen=True)
class VolatilityModel:
    """Mean-reversion model that maps each current volatility bin to its median future volatility.

    Both are expressed as log2(volatility / `typical_move`). Medians minimise absolute error and
    are computed exactly from one histogram, so training takes a single pass.
    """

    octaves_by_bin: Mapping[int, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "VolatilityModel":
        """Fit on `volatility_examples` output, smoothing bins weighted by their example counts.

        Sparse bins shrink towards their neighbours, and empty bins are filled from nearby ones.
        """
        is_valid = col("future_volatility").isNotNull() & (col("typical_move") > 0)
        binned = examples.where(is_valid).withColumn("bin", _volatility_bin())
        label = rint(_log2_volatility("future_volatility") * 100) / 100
        medians = counted_medians(binned, ["bin"], label, "octaves")
        bin_stats = sorted(medians.select("bin", "group_size", "octaves").collect())
        if not bin_stats:
            return cls({})
        bins, counts, log2_medians = map(np.array, zip(*bin_stats))
        weights = counts * _NEIGHBOUR_WEIGHT ** np.abs(np.array(_BINS)[:, None] - bins)
        return cls(
            dict(zip(_BINS, (weights @ log2_medians / weights.sum(axis=1)).tolist()))
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Return `predicted_volatility` for each example.

        Falls back to current volatility if the model is untrained or the series has no nonzero
        returns yet.
        """
        map_args = [
            lit(value)
            for entry in sorted(self.octaves_by_bin.items())
            for value in entry
        ]
        log2_ratio = create_map(*map_args).cast("map<bigint, double>")[
            _volatility_bin()
        ]
        candidates = col("typical_move") * F.pow(2.0, log2_ratio), col("volatility_30d")
        predicted = coalesce(
            *(when(is_finite(value), value) for value in candidates), lit(0.0)
        )
        return examples.select(
            *QUOTE_KEY,
            "volatility_30d",
            "future_volatility",
            predicted.alias("predicted_volatility"),
        )


def monthly_risk(processed: DataFrame) -> DataFrame:
    """Compute the risk `level`, month-end features and next-month labels per series and month.

    `next_level` and `next_volatility` are null unless the next calendar month has quotes.
    """
    daily_return = col("daily_return")
    late_month_return = when(dayofmonth("trade_date") > _MID_MONTH, daily_return)
    daily = processed.withColumns(trade_month())
    monthly = daily.groupBy(*SERIES_KEY, *MONTH_KEY).agg(
        avg("volatility_30d").alias("mean_volatility"),
        max_by("volatility_30d", "trade_date").alias("closing_volatility"),
        root_mean_square(daily_return).alias("month_moves"),
        coalesce(
            root_mean_square(late_month_return), root_mean_square(daily_return)
        ).alias("late_moves"),
        F.sum(_log_abs_return()).alias("log_moves"),
        count(_log_abs_return()).alias("moves"),
    )
    month_window = Window.partitionBy(*SERIES_KEY).orderBy(*MONTH_KEY)
    next_month = add_months(month_start(), 1)
    has_next_month = lead(month_start()).over(month_window) == next_month
    typical_move = exp(
        try_divide(
            F.sum("log_moves").over(month_window), F.sum("moves").over(month_window)
        )
    )
    return monthly.withColumn(
        "level", _risk_level_by(col("mean_volatility"))
    ).withColumns(
        {
            "typical_move": coalesce(typical_move, lit(0.0)),
            "next_month": next_month,
            "next_level": when(has_next_month, lead("level").over(month_window)),
            "next_volatility": when(
                has_next_month, lead("mean_volatility").over(month_window)
            ),
        }
    )


@dataclass(frozen=True)
class RiskLevelModel:
    """Linear model of next month's mean volatility that ranks each base's series into terciles.

    Much of that volatility is already determined, because late-month returns stay in the
    rolling window for most of the next month.
    """

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, monthly: DataFrame) -> "RiskLevelModel":
        """Fit on `monthly_risk` output, or return a persistence baseline if it has no examples."""
        scale = greatest("next_volatility", *_RISK_FEATURES)
        valid_examples = monthly.where(
            col("next_volatility").isNotNull() & (scale > 0) & is_finite(scale)
        )
        if valid_examples.isEmpty():
            return cls({"mean_volatility": 1.0})
        features = array_to_vector(
            array(*(col(name) / scale for name in _RISK_FEATURES))
        )
        training = valid_examples.select(
            features.alias("features"), (col("next_volatility") / scale).alias("label")
        )
        model = LinearRegression(fitIntercept=False, solver="normal").fit(training)
        return cls(dict(zip(_RISK_FEATURES, model.coefficients.toArray().tolist())))

    def predict(self, monthly: DataFrame) -> DataFrame:
        """Return the predicted, previous and actual risk level for the month after each input row.

        Terciles are computed over the input month's series, since it is not yet known which will
        still be quoted the next month. The actual level is null for those that are not.
        """
        predicted_volatility = sum(
            weight * col(name) for name, weight in self.weights.items()
        )
        return monthly.select(
            *SERIES_KEY,
            year("next_month").alias("year"),
            month("next_month").alias("month"),
            col("level").alias("previous_level"),
            col("next_level").alias("actual_level"),
            _risk_level_by(predicted_volatility).alias("predicted_level"),
        )


def _log_abs_return() -> Column:
    """Compute the log of the absolute daily return, or null if the return is zero."""
    return log(F.abs("daily_return"))


def _log2_volatility(volatility_col: str) -> Column:
    log2_ratio = log2(try_divide(volatility_col, "typical_move"))
    return clamp(
        coalesce(log2_ratio, lit(_LOG2_VOLATILITY_RANGE[0])), *_LOG2_VOLATILITY_RANGE
    )


def _volatility_bin() -> Column:
    return floor(_log2_volatility("volatility_30d") * _BINS_PER_OCTAVE)


def _risk_level_by(volatility: Column) -> Column:
    rank_window = Window.partitionBy(BASE, *MONTH_KEY).orderBy(
        volatility.desc(), TARGET
    )
    return risk_level(ntile(len(RISK_LEVELS)).over(rank_window))
