"""Find the months of the processed table affected by a change and recompute them incrementally.

A quote affects the features of the next 30 quotes: volatility spans 30 returns, and the oldest
return depends on the preceding rate. Each month is represented by its first day.
"""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from fxspark.functions.calendar import date_literal, in_months, month_start
from fxspark.operators.features import LONG_SPAN, enrich
from fxspark.operators.rolling import series_window, last_quotes
from fxspark.partitioning import repartition_by_series
from fxspark.schemas import QUOTE_KEY, SERIES_KEY
from fxspark.sources.tables import collect_months
from fxspark.workspace import stage_as_parquet

# Long enough to cover 30 quotes for nearly every series.
_LOOKBACK_PERIOD = timedelta(days=183)


def affected_months(
    history: DataFrame, months: Sequence[date], is_changed: Column
) -> list[date]:
    """Return the history's `months` that contain a changed quote or one of the 30 after it.

    The per-series window is skipped unless an unchanged month follows the first changed one.
    """
    changed_months = collect_months(history.where(is_changed))
    last_unchanged = max(set(months) - set(changed_months), default=date.min)
    if not changed_months or last_unchanged <= changed_months[0]:
        return changed_months
    candidates = history.where(_in_month_range(changed_months[0], last_unchanged))
    is_affected = F.max(is_changed).over(series_window().rowsBetween(-LONG_SPAN, 0))
    flagged = candidates.withColumn("reached", is_affected)
    return sorted({*changed_months, *collect_months(flagged.where("reached"))})


def enrich_months(history: DataFrame, months: Sequence[date]) -> DataFrame:
    """Compute the processed rows for `months`, reading only limited extra history.

    `months` must be non-empty and sorted in ascending order.
    """
    enriched_dfs = (
        enrich(
            repartition_by_series(_with_lookback(history, group[0], group[-1]))
        ).where(in_months(group))
        for group in _group_nearby_months(months)
    )
    return reduce(lambda acc, df: acc.union(df), enriched_dfs)


def _group_nearby_months(months: Sequence[date]) -> Iterator[list[date]]:
    """Group months at most one lookback period apart, as they are cheaper to compute together."""
    group = [months[0]]
    for month in months[1:]:
        if month - group[-1] > _LOOKBACK_PERIOD:
            yield group
            group = []
        group.append(month)
    yield group


def _with_lookback(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the quotes in a month range plus at least 30 prior ones per series, if available.

    Older history is included only for series with too few quotes in the lookback period.
    """
    columns = (*QUOTE_KEY, "exchange_rate")
    lookback_start = first_month - min(_LOOKBACK_PERIOD, first_month - date.min)
    recent_quotes = history.where(_in_month_range(lookback_start, last_month)).select(
        *columns
    )
    older_quotes = history.where(month_start() < date_literal(lookback_start)).select(
        *columns
    )
    if older_quotes.isEmpty():
        return recent_quotes
    is_lookback = col("trade_date") < date_literal(first_month)
    counts = recent_quotes.groupBy(*SERIES_KEY).agg(
        count_if(is_lookback).alias("past"), count_if(~is_lookback).alias("wanted")
    )
    sparse_series = counts.where(
        (col("past") < LONG_SPAN) & (col("wanted") > 0)
    ).select(*SERIES_KEY)
    extra_history = older_quotes.join(
        stage_as_parquet(sparse_series), list(SERIES_KEY), "semi"
    )
    return recent_quotes.unionByName(last_quotes(extra_history, LONG_SPAN))


def _in_month_range(start: date, end: date) -> Column:
    return month_start().between(date_literal(start), date_literal(end))
