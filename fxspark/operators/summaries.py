"""Descriptive statistics per base, series, month and weekday."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count_distinct,
    date_from_unix_date,
    desc,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from fxspark.functions.calendar import day_of_week, weekday_order
from fxspark.functions.measures import percent_change, series_median, sharpe_ratio
from fxspark.operators.groups import distinct_days, sort_without_recompute
from fxspark.schemas import BASE, MONTH_KEY, SERIES_KEY, TARGET

# Decimal places of published metrics. Rankings compare at this precision, so that ties
# in the published values are broken by currency code.
STATISTIC_PLACES = 6
TOTAL_RETURN_PLACES = 4

_AGG_FUNCTIONS = {
    "count": F.count,
    "mean": avg,
    "std": stddev_samp,
    "min": F.min,
    "max": F.max,
    "median": series_median,
}
# The statistics reported for each column.
_STATISTICS_BY_COLUMN = {
    "exchange_rate": ("count", "mean", "std", "min", "max", "median"),
    "daily_return": ("mean", "std", "min", "max", "median"),
    "volatility_30d": ("mean", "max", "std", "count"),
}


def overview(quotes: DataFrame) -> DataFrame:
    """Compute the quote count, target count, date range and mean rate per base."""
    return quotes.groupBy(BASE).agg(
        F.count("*").alias("total_records"),
        count_distinct(TARGET).alias("unique_currencies"),
        F.min("trade_date").alias("earliest_date"),
        F.max("trade_date").alias("latest_date"),
        avg("exchange_rate").alias("avg_exchange_rate"),
    )


def series_status(processed: DataFrame) -> DataFrame:
    """Compute the quote count, latest quote, mean return and mean volatility per series."""
    return processed.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("quotes"),
        F.max("trade_date").alias("last_date"),
        max_by("exchange_rate", "trade_date").alias("last_rate"),
        avg("daily_return").alias("avg_daily_return"),
        avg("volatility_30d").alias("avg_volatility"),
    )


def top_volatile(processed: DataFrame, count: int = 10) -> DataFrame:
    """Return each base's most volatile currencies, with their largest daily gain and loss."""
    metrics = {
        "avg_volatility": avg("volatility_30d"),
        "max_daily_gain": F.max("daily_return"),
        "max_daily_loss": F.min("daily_return"),
    }
    non_null_df = processed.where(col("volatility_30d").isNotNull())
    series_df = non_null_df.groupBy(*SERIES_KEY).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    rank_window = Window.partitionBy(BASE).orderBy(desc("avg_volatility"), TARGET)
    ranked_df = series_df.select(
        *SERIES_KEY, row_number().over(rank_window).alias("volatility_rank"), *metrics
    )
    return ranked_df.where(col("volatility_rank") <= count)


def monthly_performance(processed: DataFrame) -> DataFrame:
    """Compute each series' monthly mean rate, return and volatility, sorted by base, month and target."""
    year = F.year("trade_date").alias("year")
    month = F.month("trade_date").alias("month")
    monthly_df = processed.groupBy(BASE, year, month, TARGET).agg(
        avg("exchange_rate").alias("avg_rate"),
        avg("daily_return").alias("avg_daily_return"),
        avg("volatility_30d").alias("avg_volatility"),
    )
    return sort_without_recompute(monthly_df, [BASE, *MONTH_KEY, TARGET])


def weekday_effect(processed: DataFrame) -> DataFrame:
    """Compute mean return and volatility per base and weekday. `trading_days` counts quotes."""
    weekday_stats_df = processed.groupBy(
        BASE, day_of_week("trade_date").alias("day_of_week")
    ).agg(
        avg("daily_return").alias("avg_return"),
        avg("volatility_30d").alias("avg_volatility"),
        F.count("*").alias("trading_days"),
    )
    return weekday_stats_df.orderBy(BASE, weekday_order(col("day_of_week")))


def series_profile(frame: DataFrame) -> DataFrame:
    """Return one row per series with all the statistics used by the per-currency reports.

    Several reports can share one profile. For a single report, the optimiser prunes the
    unused aggregates.
    """
    return frame.groupBy(*SERIES_KEY).agg(
        *(
            _AGG_FUNCTIONS[statistic](column).alias(f"{column}_{statistic}")
            for column, statistics in _STATISTICS_BY_COLUMN.items()
            for statistic in statistics
        ),
        min_by("exchange_rate", "trade_date").alias("start_rate"),
        max_by("exchange_rate", "trade_date").alias("end_rate"),
    )


def summary_stats(profile: DataFrame) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact median per series."""
    return profile.drop("start_rate", "end_rate")


def volatility_rank_window() -> WindowSpec:
    """Return a window over `series_profile` rows, partitioned by base, most volatile first."""
    rounded_volatility = bround("volatility_30d_mean", STATISTIC_PLACES)
    return Window.partitionBy(BASE).orderBy(rounded_volatility.desc(), TARGET)


def volatility_ranking(profile: DataFrame) -> DataFrame:
    """Rank each base's currencies by mean volatility, and include their return statistics."""
    return profile.select(
        *SERIES_KEY,
        col("volatility_30d_mean").alias("avg_volatility"),
        col("volatility_30d_max").alias("max_volatility"),
        col("volatility_30d_std").alias("volatility_std"),
        "volatility_30d_count",
        col("daily_return_std").alias("return_volatility"),
        "daily_return_mean",
        "daily_return_min",
        "daily_return_max",
        row_number().over(volatility_rank_window()).alias("volatility_rank"),
    )


def performance_metrics(profile: DataFrame) -> DataFrame:
    """Compute the total return and Sharpe ratio of each series with at least two quotes."""
    return profile.where(col("exchange_rate_count") > 1).select(
        BASE,
        col(TARGET).alias("currency"),
        percent_change(col("start_rate"), col("end_rate")).alias(
            "total_return_percent"
        ),
        "start_rate",
        "end_rate",
        col("exchange_rate_count").alias("total_days"),
        col("daily_return_mean").alias("avg_daily_return"),
        col("volatility_30d_mean").alias("avg_volatility"),
        sharpe_ratio(col("daily_return_mean"), col("daily_return_std")).alias(
            "sharpe_ratio"
        ),
    )


def report_summary(frame: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute the summary metrics for each base.

    The best performer is the target whose rate rose most, which is the one that weakened most
    against the base. It is `N/A` if no series has at least two quotes.
    """
    days_df = distinct_days(
        frame.select(BASE, unix_date("trade_date").alias("day")), [BASE]
    )
    date_stats_df = days_df.groupBy(BASE).agg(
        date_from_unix_date(F.min("day")).alias("first_date"),
        date_from_unix_date(F.max("day")).alias("last_date"),
        F.count("*").alias("trading_days"),
    )
    quote_count = col("exchange_rate_count")
    means = {
        "avg_exchange_rate": col("exchange_rate_mean"),
        "avg_daily_return": col("daily_return_mean"),
        "avg_volatility": col("volatility_30d_mean"),
    }
    total_return = bround(
        percent_change(col("start_rate"), col("end_rate")), TOTAL_RETURN_PLACES
    )
    scores = {
        "most_volatile_currency": bround("volatility_30d_mean", STATISTIC_PLACES),
        "best_performing_currency": when(quote_count > 1, total_return),
    }
    base_stats_df = profile.groupBy(BASE).agg(
        F.sum(quote_count).alias("total_records"),
        F.count("*").alias("unique_currencies"),
        *(
            (F.sum(quote_count * mean) / F.sum(quote_count)).alias(name)
            for name, mean in means.items()
        ),
        *(
            min_by(TARGET, when(score.isNotNull(), struct(-score, TARGET))).alias(name)
            for name, score in scores.items()
        ),
    )
    summary_df = base_stats_df.join(date_stats_df, BASE).fillna("N/A", list(scores))
    date_cols = date_stats_df.columns[1:]
    return summary_df.select(
        BASE, "total_records", "unique_currencies", *date_cols, *means, *scores
    )
