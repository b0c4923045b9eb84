"""Source tables for the dashboard's worksheets, KPIs and filters."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    format_string,
    grouping,
    grouping_id,
    lag,
    lit,
    max_by,
    ntile,
    pmod,
    row_number,
    unix_date,
    when,
)

from fxspark.functions.taxonomy import RISK_LEVELS, risk_level
from fxspark.operators.features import with_daily_return
from fxspark.operators.groups import with_median
from fxspark.operators.rolling import series_window, last_quotes, expanding_window
from fxspark.operators.summaries import volatility_rank_window, performance_metrics
from fxspark.schemas import BASE, QUOTE_KEY, SERIES_KEY, TARGET

ALL = "*"


def market_snapshot(processed: DataFrame) -> DataFrame:
    """Return each series' latest quote and how many days it lags its base's latest date."""
    metric_cols = ("exchange_rate", "daily_return", "volatility_30d")
    latest = processed.groupBy(*SERIES_KEY).agg(
        F.max("trade_date").alias("trade_date"),
        *(max_by(name, "trade_date").alias(name) for name in metric_cols),
    )
    latest_base_date = F.max("trade_date").over(Window.partitionBy(BASE))
    return latest.withColumn("days_behind", datediff(latest_base_date, "trade_date"))


def latest_moves(quotes: DataFrame) -> DataFrame:
    """Return each series' latest quote, its previous quote if any, and the return between them."""
    with_previous = with_daily_return(quotes).select(
        *QUOTE_KEY,
        "exchange_rate",
        lag("trade_date").over(series_window()).alias("previous_date"),
        lag("exchange_rate").over(series_window()).alias("previous_rate"),
        "daily_return",
    )
    return last_quotes(with_previous, 1)


def market_kpis(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Aggregate `market_snapshot` per base: active currencies, share rising and data freshness."""
    is_active = col("days_behind") == 0
    is_rising = is_active & (col("daily_return") > 0)
    return snapshot.groupBy(BASE).agg(
        F.max("trade_date").alias("latest_date"),
        count_if(is_active).alias("active_currencies"),
        count("*").alias("total_currencies"),
        count_if(is_rising).alias("rising_currencies"),
        (count_if(is_rising) / count_if(is_active)).alias("sentiment"),
        datediff(lit(as_of), F.max("trade_date")).alias("days_since_update"),
    )


def daily_sentiment(returns: DataFrame) -> DataFrame:
    """Count rising and falling currencies per base and day, and add the advance-decline line."""
    daily_counts = returns.groupBy(BASE, "trade_date").agg(
        count("*").alias("active_currencies"),
        count_if(col("daily_return") > 0).alias("rising"),
        count_if(col("daily_return") < 0).alias("falling"),
    )
    cumulative_window = Window.partitionBy(BASE).orderBy("trade_date")
    return daily_counts.withColumns(
        {
            "sentiment": col("rising") / col("active_currencies"),
            "advance_decline_line": F.sum(col("rising") - col("falling")).over(
                cumulative_window
            ),
        }
    )


def rate_trends(processed: DataFrame) -> DataFrame:
    """Return rate history with both moving averages and an index that starts each series at 100."""
    rate_index = (
        col("exchange_rate") / first("exchange_rate").over(expanding_window()) * 100
    )
    return processed.select(
        *QUOTE_KEY,
        "exchange_rate",
        "moving_avg_7d",
        "moving_avg_30d",
        rate_index.alias("rate_index"),
    )


def risk_levels(profile: DataFrame) -> DataFrame:
    """Assign risk levels by volatility tercile per base. Earlier terciles take any extra rows."""
    return profile.select(
        *SERIES_KEY,
        col("volatility_30d_mean").alias("avg_volatility"),
        row_number().over(volatility_rank_window()).alias("volatility_rank"),
        risk_level(ntile(len(RISK_LEVELS)).over(volatility_rank_window())).alias(
            "risk_level"
        ),
    )


def risk_return_quadrants(profile: DataFrame) -> DataFrame:
    """Assign each currency a quadrant relative to its base's median return and volatility."""

    def classify_by_median(metric_col: str, median_col: str) -> Column:
        return when(col(metric_col) > col(median_col), "HIGH").otherwise("LOW")

    metrics = (
        performance_metrics(profile)
        .withColumnRenamed("currency", TARGET)
        .transform(with_median, [BASE], "avg_daily_return", "median_return")
        .transform(with_median, [BASE], "avg_volatility", "median_volatility")
    )
    quadrant = format_string(
        "%s_RETURN_%s_RISK",
        classify_by_median("avg_daily_return", "median_return"),
        classify_by_median("avg_volatility", "median_volatility"),
    )
    return metrics.select(
        *SERIES_KEY,
        "avg_daily_return",
        "avg_volatility",
        "sharpe_ratio",
        quadrant.alias("quadrant"),
    )


def quarterly_performance(returns: DataFrame) -> DataFrame:
    """Compute each currency's mean daily return by year and quarter."""
    year = F.year("trade_date").alias("year")
    quarter = F.quarter("trade_date").alias("quarter")
    return returns.groupBy(*SERIES_KEY, year, quarter).agg(
        count("*").alias("quotes"), avg("daily_return").alias("avg_daily_return")
    )


def filter_totals(processed: DataFrame) -> DataFrame:
    """Compute dashboard totals for every combination of the base, target and quarter filters.

    A rolled-up dimension shows `*` and adds 4, 2 or 1, respectively, to `rolled_up`. Cubing the
    quotes to count distinct dates would multiply the rows by eight. Instead, each series and
    quarter is pre-aggregated to one row, with its dates in two 64-bit bitmaps that roll up by
    bitwise OR. Distinct date counts are additive across quarters.
    """
    epoch_day = unix_date("trade_date")
    sum_cols = ("quotes", "returns", "volatilities")
    bitmap_cols = ("even_days", "odd_days")
    with_date_bit = processed.withColumn(
        "bit", expr("shiftleft(1L, (unix_date(trade_date) >> 1) & 63)")
    )
    series_quarters = with_date_bit.groupBy(
        *SERIES_KEY,
        F.year("trade_date").alias("year"),
        F.quarter("trade_date").alias("quarter"),
    ).agg(
        count("*").alias("quotes"),
        F.sum("daily_return").alias("returns"),
        F.sum("volatility_30d").alias("volatilities"),
        *(
            bit_or(when(pmod(epoch_day, 2) == parity, col("bit")).otherwise(0)).alias(
                name
            )
            for parity, name in enumerate(bitmap_cols)
        ),
    )
    quarter_col = "year_quarter"
    key_subsets = ([*SERIES_KEY], [BASE], [TARGET], [])
    per_quarter = (
        series_quarters.withColumn(
            quarter_col, format_string("%d-Q%d", "year", "quarter")
        )
        .groupingSets(
            [[*subset, quarter_col] for subset in key_subsets], *SERIES_KEY, quarter_col
        )
        .agg(
            grouping_id().alias("left_out"),
            sum(bit_count(bit_or(name)) for name in bitmap_cols).alias("days"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    keys = ["left_out", *SERIES_KEY]
    totals = per_quarter.groupingSets(
        [[*keys, quarter_col], keys], *keys, quarter_col
    ).agg(
        grouping(quarter_col).alias("all_quarters"),
        *(F.sum(name).alias(name) for name in (*sum_cols, "days")),
    )
    return totals.fillna(ALL, [*SERIES_KEY, quarter_col]).select(
        (col("left_out") + col("all_quarters")).cast("int").alias("rolled_up"),
        *SERIES_KEY,
        quarter_col,
        "quotes",
        col("days").alias("trading_days"),
        (col("returns") / col("quotes")).alias("avg_daily_return"),
        (col("volatilities") / col("quotes")).alias("avg_volatility"),
    )
