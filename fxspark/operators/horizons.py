"""Trailing returns over horizons from one week to one year."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_sub,
    inline,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from fxspark.functions.measures import percent_change
from fxspark.schemas import SERIES_KEY


def trailing_returns(quotes: DataFrame, as_of: date) -> DataFrame:
    """Compute each series' 1W, 1M, 3M, 1Y and YTD percent returns up to `as_of`.

    Each `horizon` runs from the latest quote on or before its anchor date, however old, to the
    latest on or before `as_of`. It is omitted unless these are two different quotes. A single
    aggregation covers all horizons, so each task shuffles only one row per series.
    """
    as_of_date = lit(as_of)
    anchor_dates = {
        "1W": date_sub(as_of_date, 7),
        "1M": add_months(as_of_date, -1),
        "3M": add_months(as_of_date, -3),
        "1Y": add_months(as_of_date, -12),
        "YTD": date_sub(trunc(as_of_date, "year"), 1),
    }
    start_quotes = (
        struct(lit(horizon).alias("horizon"), *_latest_quote(anchor_date, "start"))
        for horizon, anchor_date in anchor_dates.items()
    )
    return (
        quotes.where(col("trade_date") <= as_of_date)
        .groupBy(*SERIES_KEY)
        .agg(array(*start_quotes).alias("starts"), *_latest_quote(as_of_date, "end"))
        .select(*SERIES_KEY, inline("starts"), "end_date", "end_rate")
        .where(col("start_date") < col("end_date"))
        .withColumn(
            "return_percent", percent_change(col("start_rate"), col("end_rate"))
        )
    )


def _latest_quote(cutoff_date: Column, prefix: str) -> tuple[Column, Column]:
    """Build aggregates for the date and rate of the latest quote on or before `cutoff_date`."""
    eligible_date = when(col("trade_date") <= cutoff_date, col("trade_date"))
    rate = max_by("exchange_rate", eligible_date)
    return F.max(eligible_date).alias(f"{prefix}_date"), rate.alias(f"{prefix}_rate")
