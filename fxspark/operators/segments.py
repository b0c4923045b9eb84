"""Tag currencies with their groups, and compare groups with each other and with their members."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    sqrt,
    stddev_samp,
    trunc,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from fxspark.functions.measures import clamp
from fxspark.functions.taxonomy import (
    MARKET_GROUPS,
    OTHER,
    REGIONS,
    Taxonomy,
    currency_group,
)
from fxspark.operators.features import LONG_SPAN
from fxspark.operators.groups import with_median
from fxspark.operators.rolling import with_position
from fxspark.partitioning import repartition_by_size
from fxspark.schemas import BASE, QUOTE_KEY, SERIES_KEY, TARGET

SEGMENT = "segment_name"
_SEGMENT_MONTH_KEY = (BASE, SEGMENT, "_month")


def with_region(df: DataFrame, regions: Taxonomy = REGIONS) -> DataFrame:
    """Add the target's `currency_region`."""
    return df.withColumn("currency_region", currency_group(col(TARGET), regions))


def with_market_group(df: DataFrame, groups: Taxonomy = MARKET_GROUPS) -> DataFrame:
    """Add the target's `currency_group`."""
    return df.withColumn("currency_group", currency_group(col(TARGET), groups))


def with_segment(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the target's `segment_name` from a lookup table with one row per `currency_code`.

    Unmatched codes and null names default to `OTHER`. There is no broadcast hint: Spark
    broadcasts the table automatically if it is small enough, as a currency list normally is.
    """
    lookup_df = segments.select(col("currency_code").alias(TARGET), SEGMENT)
    return df.join(lookup_df, TARGET, "left").fillna(OTHER, [SEGMENT])


def segment_performance(processed: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute mean return and volatility per segment and quarter, across all bases."""
    year = F.year("trade_date").alias("year")
    quarter = F.quarter("trade_date").alias("quarter")
    series_totals_df = processed.groupBy(*SERIES_KEY, year, quarter).agg(
        count("*").alias("quotes"),
        F.sum("daily_return").alias("returns"),
        F.sum("volatility_30d").alias("volatilities"),
    )
    return (
        with_segment(series_totals_df, segments)
        .groupBy(SEGMENT, "year", "quarter")
        .agg(
            count_distinct(TARGET).alias("currencies"),
            count("*").alias("series_count"),
            F.sum("quotes").alias("quotes"),
            (F.sum("returns") / F.sum("quotes")).alias("avg_daily_return"),
            (F.sum("volatilities") / F.sum("quotes")).alias("avg_volatility"),
        )
    )


def peer_volatility_alerts(
    processed: DataFrame, segments: DataFrame, factor: float = 2.0, min_peers: int = 3
) -> DataFrame:
    """Return quotes whose volatility exceeds `factor` times their peer group's median.

    Peers share a base, date and segment, so a group has at most one row per currency. Quotes
    are included only once their series' volatility window is full.
    """
    full_window_df = with_position(processed).where(col("position") > LONG_SPAN)
    peer_key = ["trade_date", *_SEGMENT_MONTH_KEY]
    # Spark compares full rows only when the sort prefix ties, so sort by a hash of the group first.
    peer_stats_df = with_median(
        _group_by_segment_month(full_window_df, segments).withColumn(
            "_sort_key", xxhash64(*peer_key)
        ),
        ["_sort_key", *peer_key],
        "volatility_30d",
        "peer_median",
    )
    peer_count = col("group_size")
    median = col("peer_median")
    alerts_df = peer_stats_df.where(
        (peer_count >= min_peers)
        & (median > 0)
        & (col("volatility_30d") > factor * median)
    )
    return alerts_df.select(
        *QUOTE_KEY, SEGMENT, "volatility_30d", peer_count.alias("peers"), median
    )


def basket_diversification(returns: DataFrame, segments: DataFrame) -> DataFrame:
    """Compare equal-weight basket volatility with mean member volatility, per base and segment.

    A member's missing returns on the basket's dates are treated as 0. No covariance matrix is
    needed: one pass aggregates each basket by date and by member, and the zeros are accounted
    for analytically. The input is first repartitioned by basket and month; otherwise a task
    would hold a partial aggregate for nearly every quote.
    """
    basket_key = [BASE, SEGMENT]
    marginals_df = (
        _group_by_segment_month(returns, segments)
        .groupingSets(
            [[*basket_key, "trade_date"], [*basket_key, TARGET]],
            *basket_key,
            "trade_date",
            TARGET
        )
        .agg(
            count("*").alias("quotes"),
            F.sum("daily_return").alias("total"),
            var_pop("daily_return").alias("variance"),
        )
        .withColumn("days", count("trade_date").over(Window.partitionBy(*basket_key)))
    )
    quotes = col("quotes")
    total = col("total")
    days = col("days")
    sum_squares = quotes * col("variance") + total * total * (days - quotes) / (
        quotes * days
    )
    is_member = col(TARGET).isNotNull()
    member_volatility = when(is_member, sqrt(try_divide(sum_squares, days - 1)))
    baskets_df = marginals_df.groupBy(*basket_key).agg(
        count(TARGET).alias("members"),
        count("trade_date").alias("trading_days"),
        (stddev_samp(when(~is_member, total)) / count(TARGET)).alias(
            "basket_volatility"
        ),
        avg(member_volatility).alias("avg_member_volatility"),
    )
    ratio = try_divide("basket_volatility", "avg_member_volatility")
    return baskets_df.withColumn("risk_ratio", clamp(ratio, 0.0, 1.0))


def _group_by_segment_month(df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add segment and month columns, then repartition by base, segment and month."""
    tagged_df = with_segment(df, segments).withColumn(
        "_month", trunc("trade_date", "month")
    )
    return repartition_by_size(tagged_df, *_SEGMENT_MONTH_KEY)
