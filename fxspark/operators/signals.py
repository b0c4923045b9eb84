"""Trading signals, backtests and significance tests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    get,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from fxspark.functions.calendar import day_of_week
from fxspark.functions.measures import is_above
from fxspark.operators.features import LONG_SPAN
from fxspark.operators.rolling import series_window, with_position
from fxspark.schemas import QUOTE_KEY, SERIES_KEY


def moving_average_crossovers(processed: DataFrame) -> DataFrame:
    """Return quotes where the short moving average crosses the long one, once both windows are full."""
    crossovers_df = _with_signal(processed).where(
        (col("position") > LONG_SPAN) & (col("above") != col("was_above"))
    )
    direction = when(col("above"), "BULLISH").otherwise("BEARISH")
    return crossovers_df.select(
        *QUOTE_KEY,
        direction.alias("direction"),
        "exchange_rate",
        "moving_avg_7d",
        "moving_avg_30d",
    )


def crossover_backtest(processed: DataFrame) -> DataFrame:
    """Backtest holding only while the short moving average is above the long one.

    Each step runs from one quote to the next, starting when the long window is first full.
    `hold_growth` is the buy-and-hold growth over all steps. Transaction costs are ignored.
    """
    signals_df = _with_signal(processed).withColumn(
        "next_rate", lead("exchange_rate").over(series_window())
    )
    steps_df = signals_df.where(
        (col("position") >= LONG_SPAN) & col("next_rate").isNotNull()
    )
    is_held = col("above")
    is_entry = is_held & ((col("position") == LONG_SPAN) | ~col("was_above"))
    log_growth = when(is_held, log(col("next_rate") / col("exchange_rate"))).otherwise(
        0.0
    )
    start_rate = min_by("exchange_rate", "position")
    end_rate = max_by("next_rate", "position")
    return steps_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("total_steps"),
        count_if(is_held).alias("held_steps"),
        count_if(is_entry).alias("entries"),
        exp(F.sum(log_growth)).alias("strategy_growth"),
        (end_rate / start_rate).alias("hold_growth"),
    )


def weekday_significance(returns: DataFrame) -> DataFrame:
    """Run Welch's t-test of each weekday's returns against the series' returns on other days.

    The other days' moments are merged from at most six weekday aggregates. Subtracting a weekday
    from the series' total would cause catastrophic cancellation if that weekday has an outlier.
    """
    weekday_stats_df = returns.groupBy(
        *SERIES_KEY, day_of_week("trade_date").alias("day_of_week")
    ).agg(
        F.count("*").alias("quotes"),
        when(F.min("daily_return") == F.max("daily_return"), F.min("daily_return"))
        .otherwise(avg("daily_return"))
        .alias("avg_return"),
        (var_pop("daily_return") * F.count("*")).alias("squares"),
    )
    all_weekdays = collect_list(
        struct("day_of_week", "quotes", "avg_return", "squares")
    )
    df = weekday_stats_df.withColumn(
        "week", all_weekdays.over(Window.partitionBy(*SERIES_KEY))
    ).withColumn(
        "others", F.filter("week", lambda day: day.day_of_week != col("day_of_week"))
    )

    def sum_other_days(term) -> Column:
        return aggregate("others", lit(0.0), lambda acc, day: acc + term(day))

    def variance_of_mean(sum_squares: Column, count: Column) -> Column:
        return try_divide(sum_squares, count * (count - 1))

    count = sum_other_days(lambda day: day.quotes)
    reference_mean = get("others", 0).avg_return
    shifted_sum = sum_other_days(
        lambda day: day.quotes * (day.avg_return - reference_mean)
    )
    df = df.withColumn(
        "other_avg_return", reference_mean + try_divide(shifted_sum, count)
    )

    other_mean = col("other_avg_return")
    sum_squares = sum_other_days(
        lambda day: day.squares + day.quotes * (day.avg_return - other_mean) ** 2
    )
    std_error = sqrt(
        variance_of_mean(col("squares"), col("quotes"))
        + variance_of_mean(sum_squares, count)
    )
    return df.select(
        *SERIES_KEY,
        "day_of_week",
        "quotes",
        "avg_return",
        other_mean,
        try_divide(col("avg_return") - other_mean, std_error).alias("t_statistic"),
    )


def _with_signal(processed: DataFrame) -> DataFrame:
    short_above_long = is_above(col("moving_avg_7d"), col("moving_avg_30d"))
    df = with_position(processed.withColumn("above", short_above_long))
    return df.withColumn("was_above", lag("above").over(series_window()))
