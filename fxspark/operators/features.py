"""Build the processed table: quotes with returns, moving averages, volatility and calendar fields.

Window spans are measured in rows, not days, and continue across date gaps and year boundaries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    isnan,
    isnull,
    lag,
    last,
    lead,
    lit,
    quarter,
    sequence,
    when,
)

from fxspark.functions.calendar import (
    date_literal,
    day_of_week,
    month_name,
    month_start,
    trade_month,
)
from fxspark.functions.measures import percent_change
from fxspark.operators.rolling import (
    series_window,
    expanding_window,
    with_rolling_stats,
)
from fxspark.schemas import BASE, MONTH_KEY, PROCESSED, SERIES_KEY, TARGET, column_names

SHORT_SPAN = 7
LONG_SPAN = 30
ANALYSIS_START = date(2023, 1, 1)
# The major currencies, whose rolling statistics are tracked.
MAJORS = ("USD", "GBP", "JPY", "CAD", "AUD", "CHF")


def with_daily_return(quotes: DataFrame) -> DataFrame:
    """Add `daily_return`, the percent change from the previous quote (0 for the first quote)."""
    lagged = quotes.withColumn("_previous", lag("exchange_rate").over(series_window()))
    change = percent_change(col("_previous"), col("exchange_rate"))
    return lagged.withColumn("daily_return", coalesce(change, lit(0.0))).drop(
        "_previous"
    )


def with_moving_averages(
    quotes: DataFrame, spans: Sequence[int] = (SHORT_SPAN, LONG_SPAN)
) -> DataFrame:
    """Add `moving_avg_<span>d`, the rolling mean of up to `span` rates, for each span."""
    for span in spans:
        quotes = with_rolling_stats(
            quotes, "exchange_rate", span, mean=f"moving_avg_{span}d"
        )
    return quotes


def with_volatility(returns: DataFrame, span: int = LONG_SPAN) -> DataFrame:
    """Add `volatility_<span>d`, the rolling sample standard deviation of up to `span` returns.

    The value is 0 for the first quote of each series.
    """
    output_col = f"volatility_{span}d"
    df = with_rolling_stats(returns, "daily_return", span, deviation=output_col)
    return df.withColumn(output_col, coalesce(output_col, lit(0.0)))


def with_calendar(quotes: DataFrame) -> DataFrame:
    """Add `day_of_week`, `month_name`, `quarter`, `year` and `month` of the trade date."""
    return quotes.withColumns(
        {
            "day_of_week": day_of_week("trade_date"),
            "month_name": month_name("trade_date"),
            "quarter": quarter("trade_date"),
            **trade_month(),
        }
    )


def enrich(quotes: DataFrame) -> DataFrame:
    """Build the 13 columns of the processed table. All windows share one shuffle and one sort."""
    return (
        quotes.transform(with_daily_return)
        .transform(with_moving_averages)
        .transform(with_volatility)
        .transform(with_calendar)
        .select(*column_names(PROCESSED))
    )


def slice_rates(
    rows: DataFrame,
    start: date | None = None,
    end: date | None = None,
    currencies: Sequence[str] | None = None,
    bases: Sequence[str] | None = None,
) -> DataFrame:
    """Filter by inclusive date range and target or base currency, pruning month partitions.

    Call this after `enrich`, so that window features include the quotes before `start`.
    """
    has_month_cols = set(MONTH_KEY) <= set(rows.columns)
    if start:
        rows = rows.where(col("trade_date") >= date_literal(start))
    if end:
        rows = rows.where(col("trade_date") <= date_literal(end))
    if start and has_month_cols:
        rows = rows.where(month_start() >= date_literal(start.replace(day=1)))
    if end and has_month_cols:
        rows = rows.where(month_start() <= date_literal(end))
    if currencies is not None:
        rows = rows.where(col(TARGET).isin(list(currencies)))
    if bases is not None:
        rows = rows.where(col(BASE).isin(list(bases)))
    return rows


def analysis_frame(
    processed: DataFrame, since: date | None = ANALYSIS_START
) -> DataFrame:
    """Select rate, return and volatility from `since` onward for the statistical analyses."""
    return slice_rates(processed, start=since).select(
        *SERIES_KEY, "trade_date", "exchange_rate", "daily_return", "volatility_30d"
    )


def forward_fill(
    rows: DataFrame, column: str = "volatility_30d", default: float = 0.0
) -> DataFrame:
    """Fill nulls and NaNs with the series' last valid value, or `default` if there is none yet.

    `was_missing` flags the rows that were filled.
    """
    valid_value = when(~isnan(column), col(column))
    last_valid = last(valid_value, ignorenulls=True).over(expanding_window())
    return rows.withColumns(
        {
            column: coalesce(last_valid, lit(default)),
            "was_missing": valid_value.isNull(),
        }
    )


def missing_counts(filled: DataFrame, column: str = "volatility_30d") -> DataFrame:
    """Return one row with the missing value counts before and after `forward_fill`."""
    return filled.agg(
        count_if("was_missing").alias("missing_before"),
        count_if(isnull(column) | isnan(column)).alias("missing_after"),
    )


def rolling_stats(frame: DataFrame, currencies: Sequence[str] = MAJORS) -> DataFrame:
    """Compute rolling statistics for the given currencies.

    Each statistic is null until its window is full within `frame`. `rolling_volatility_30d` is
    the 7-quote moving average of the 30-quote volatility.
    """
    df = slice_rates(frame, currencies=currencies)
    for column, span, mean_col, stddev_col in (
        ("exchange_rate", SHORT_SPAN, "rolling_mean_7d", "rolling_std_7d"),
        ("volatility_30d", SHORT_SPAN, "rolling_volatility_30d", None),
        ("exchange_rate", LONG_SPAN, "rolling_mean_30d", None),
    ):
        df = with_rolling_stats(
            df, column, span, mean=mean_col, deviation=stddev_col, full_only=True
        )
    return df.select(
        BASE,
        "trade_date",
        col(TARGET).alias("currency"),
        "exchange_rate",
        "rolling_mean_7d",
        "rolling_std_7d",
        "rolling_mean_30d",
        "rolling_volatility_30d",
        "daily_return",
        "volatility_30d",
    )


def calendar_fill(quotes: DataFrame) -> DataFrame:
    """Forward-fill rates for every calendar day from each series' first quote to its last."""
    days_valid = datediff(lead("trade_date").over(series_window()), "trade_date")
    intervals = quotes.withColumn("days_valid", coalesce(days_valid, lit(1)))
    daily = intervals.withColumn(
        "age_days", explode(sequence(lit(0), col("days_valid") - 1))
    )
    return daily.select(
        *SERIES_KEY,
        date_add("trade_date", "age_days").alias("calendar_date"),
        "exchange_rate",
        col("trade_date").alias("source_date"),
        "age_days",
    )
