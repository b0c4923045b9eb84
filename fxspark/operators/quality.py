"""Data quality checks: completeness, calendar fields and consistency across bases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    element_at,
    flatten,
    get,
    lag,
    lit,
    month,
    size,
    sort_array,
    transform,
    unix_date,
    when,
    year,
)

from fxspark.operators.features import with_calendar
from fxspark.operators.groups import join_group_aggregate, sketched_medians, with_median
from fxspark.operators.packed import build_base_calendars
from fxspark.operators.quotes import valid_records, with_rejection_reason
from fxspark.operators.rolling import series_window, expanding_window, with_position
from fxspark.schemas import BASE, MONTH_KEY, QUOTE_KEY, SERIES_KEY, TARGET
from fxspark.workspace import materialize

# Date range around a year boundary used to check calendar fields.
YEAR_END_RANGE = (date(2022, 12, 30), date(2023, 1, 5))
# Maximum number of values a single task sorts to compute a median.
MEDIAN_SORT_LIMIT = 1_000_000
# Maximum number of quotes to broadcast in a join (about 50 MB).
BROADCAST_QUOTE_LIMIT = 1_000_000


def daily_ingestion_metrics(records: DataFrame, stale_after_days: int = 7) -> DataFrame:
    """Compute record volume, invalid record counts and quote age metrics per ingestion date.

    Supports both batch and streaming DataFrames.
    """
    ingest_date = col("ingested_at").cast("date")
    age_days = when(col("reason").isNull(), datediff(ingest_date, "trade_date"))
    record_ages = with_rejection_reason(records).select(
        ingest_date.alias("ingest_date"), age_days.alias("age")
    )
    return record_ages.groupBy("ingest_date").agg(
        count("*").alias("records"),
        count_if(col("age").isNull()).alias("invalid_records"),
        count_if(col("age") == 0).alias("same_day_records"),
        count_if(col("age") > stale_after_days).alias("old_records"),
        F.max("age").alias("max_age_days"),
    )


def year_boundary_check(
    records: DataFrame, start: date = YEAR_END_RANGE[0], end: date = YEAR_END_RANGE[1]
) -> DataFrame:
    """Return calendar fields for quotes in a date range, to check they match the trade date.

    `in_other_folder` flags quotes ingested by a run from a different month. Valid date strings
    sort chronologically, so the range filter uses the raw column to allow predicate pushdown.
    """
    in_range = records.where(
        col("quote_date").between(start.isoformat(), end.isoformat())
    )
    run_month_differs = (col("run_year") != year("trade_date")) | (
        col("run_month") != month("trade_date")
    )
    quotes = (
        valid_records(in_range)
        .groupBy(*QUOTE_KEY)
        .agg(bool_or(run_month_differs).alias("in_other_folder"))
    )
    return with_calendar(quotes).select(
        *QUOTE_KEY,
        *MONTH_KEY,
        "quarter",
        "month_name",
        "day_of_week",
        "in_other_folder",
    )


def series_completeness(quotes: DataFrame) -> DataFrame:
    """Compute each series' missing base trading days, longest gap and longest constant-rate run."""
    position = col("position")
    rate_changed = ~col("exchange_rate").eqNullSafe(
        lag("exchange_rate").over(series_window())
    )
    df = with_position(quotes).withColumn("moved", rate_changed)
    run_start = F.max(when(col("moved"), position)).over(expanding_window())
    series = (
        df.withColumn("flat_run", position - run_start + 1)
        .groupBy(*SERIES_KEY)
        .agg(
            sort_array(collect_list(unix_date("trade_date"))).alias("days"),
            F.max("flat_run").cast("long").alias("longest_flat_run"),
        )
    )
    series = materialize(series)

    # Map each quote to its trading day index; non-consecutive indices indicate a gap.
    lookups = build_base_calendars(series).select(
        BASE,
        get("calendar", 0).alias("start"),
        _build_trading_day_index(col("calendar")).alias("lookup"),
    )
    day_indices = transform("days", lambda day: get("lookup", day - col("start")))
    indexed = join_group_aggregate(series, lookups, [BASE]).withColumn(
        "places", day_indices
    )
    quote_count = size("days").cast("long")
    expected_count = element_at("places", -1) - get("places", 0) + 1
    gaps = transform(
        "places", lambda day_index, i: day_index - get("places", i - 1) - 1
    )
    return indexed.select(
        *SERIES_KEY,
        date_from_unix_date(get("days", 0)).alias("first_date"),
        date_from_unix_date(element_at("days", -1)).alias("last_date"),
        quote_count.alias("quotes"),
        (expected_count - quote_count).alias("missing_days"),
        coalesce(array_max(gaps), lit(0)).cast("long").alias("longest_gap"),
        (quote_count / expected_count).alias("completeness"),
        "longest_flat_run",
    )


def cross_rate_consensus(
    quotes: DataFrame,
    anchor: str = "USD",
    tolerance: float = 0.01,
    sort_limit: int = MEDIAN_SORT_LIMIT,
) -> DataFrame:
    """Rebase all quotes to `anchor` and compare implied rates across bases per target and date.

    Each quote is rebased using its base's same-day anchor quote. `deviating_sources` counts
    implied rates whose relative difference from the exact median exceeds `tolerance`.

    Group size grows with the number of bases and is estimated from the daily anchor quote count.
    Once it reaches `sort_limit`, medians are computed without shuffling a whole group to one task.
    """
    keys = ["trade_date", TARGET]
    rate = col("exchange_rate")
    anchor_quotes = materialize(
        quotes.where(col(TARGET) == anchor).select(
            BASE, "trade_date", rate.alias("anchor_rate")
        )
    )
    daily_counts = anchor_quotes.groupBy("trade_date").count()
    total_count, max_daily_count = daily_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if (total_count or 0) <= BROADCAST_QUOTE_LIMIT:
        anchor_quotes = broadcast(anchor_quotes)

    rebased_rate = when(col(BASE) == anchor, rate).otherwise(rate / col("anchor_rate"))
    implied_rates = (
        quotes.where(col(TARGET) != anchor)
        .join(anchor_quotes, [BASE, "trade_date"], "left")
        .select(*keys, rebased_rate.alias("implied"))
        .where(col("implied").isNotNull())
    )
    if (max_daily_count or 0) < sort_limit:
        rates_with_median = with_median(implied_rates, keys, "implied", "median_rate")
    else:
        implied_rates = materialize(implied_rates)
        rates_with_median = join_group_aggregate(
            implied_rates,
            sketched_medians(implied_rates, keys, "implied", "median_rate"),
            keys,
        )

    median = col("median_rate")
    exceeds_tolerance = F.abs(col("implied") - median) > tolerance * median
    return rates_with_median.groupBy(TARGET, "trade_date").agg(
        count("*").alias("sources"),
        F.max(median).alias("median_rate"),
        F.min("implied").alias("min_rate"),
        F.max("implied").alias("max_rate"),
        count_if(exceeds_tolerance).alias("deviating_sources"),
    )


def _build_trading_day_index(calendar: Column) -> Column:
    """Build an array mapping each day offset from the calendar start to its latest trading day index."""

    def forward_fill_index(day: Column, index: Column) -> Column:
        return array_repeat(index, coalesce(get(calendar, index + 1) - day, lit(1)))

    return flatten(transform(calendar, forward_fill_index))
