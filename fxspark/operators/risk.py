"""Per-series risk metrics: return outliers, high-volatility periods and tail risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
)

from fxspark.operators.features import LONG_SPAN
from fxspark.operators.rolling import series_window, expanding_window, with_position
from fxspark.schemas import QUOTE_KEY, SERIES_KEY

# 95% value at risk is based on the worst 5% (1 in 20) of returns.
_QUOTES_PER_TAIL_RETURN = 20


def return_outliers(processed: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Find returns whose magnitude exceeds `threshold` times the prior quote's full-window volatility."""
    df = with_position(processed).withColumns(
        {
            "previous_rate": lag("exchange_rate").over(series_window()),
            "previous_volatility": lag("volatility_30d").over(series_window()),
        }
    )
    daily_return = col("daily_return")
    previous_volatility = col("previous_volatility")
    outliers = df.where(
        (col("position") > LONG_SPAN)
        & (previous_volatility > 0)
        & (F.abs(daily_return) > threshold * previous_volatility)
    )
    return outliers.select(
        *QUOTE_KEY,
        "exchange_rate",
        "previous_rate",
        daily_return,
        previous_volatility,
        (daily_return / previous_volatility).alias("score"),
    )


def high_volatility_spells(
    processed: DataFrame, factor: float = 1.5, min_quotes: int = 5
) -> DataFrame:
    """Find runs of consecutive quotes whose volatility exceeds `factor` times the series' mean."""
    unbounded_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = with_position(processed).withColumns(
        {
            "usual": avg("volatility_30d").over(unbounded_window),
            "length": count("*").over(unbounded_window),
        }
    )
    volatile_quotes = df.where(col("volatility_30d") > factor * col("usual"))
    period_id = col("position") - row_number().over(series_window())
    periods = (
        volatile_quotes.withColumn("calm_before", period_id)
        .groupBy(*SERIES_KEY, "calm_before")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            count("*").alias("quotes"),
            F.max("volatility_30d").alias("peak_volatility"),
            bool_or(col("position") == col("length")).alias("is_open"),
        )
    )
    return periods.where(col("quotes") >= min_quotes).drop("calm_before")


def tail_risk(returns: DataFrame) -> DataFrame:
    """Compute historical 95% value at risk, expected shortfall and maximum drawdown per series.

    Only series with more than 30 quotes are included. VaR and expected shortfall are signed returns.
    """
    running_max = F.max("exchange_rate").over(expanding_window())
    df = returns.withColumn(
        "drawdown", (running_max - col("exchange_rate")) / running_max * 100
    )
    series_stats = df.groupBy(*SERIES_KEY).agg(
        count("*").alias("quotes"),
        sort_array(collect_list("daily_return")).alias("ascending"),
        F.max("drawdown").alias("max_drawdown_percent"),
        F.min(struct(-col("drawdown"), "trade_date")).trade_date.alias("trough_date"),
    )
    tail_size = ceil(col("quotes") / _QUOTES_PER_TAIL_RETURN).cast("int")
    tail_sum = aggregate(
        F.slice("ascending", 1, tail_size), lit(0.0), lambda acc, x: acc + x
    )
    return series_stats.where(col("quotes") > LONG_SPAN).select(
        *SERIES_KEY,
        "quotes",
        element_at("ascending", tail_size).alias("var_95"),
        (tail_sum / tail_size).alias("expected_shortfall_95"),
        "max_drawdown_percent",
        "trough_date",
    )
