"""Correlation between currency groups, pooled over all same-day quote pairs.

The pairs are never materialized. Each daily sum in Pearson's formula is a product of the two
groups' counts, sums and sums of squares, which take only one row per base and day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sqrt, struct, trunc, when

from fxspark.functions.measures import clamp
from fxspark.functions.taxonomy import MARKET_GROUPS, OTHER, REGIONS, Taxonomy
from fxspark.operators.correlation import CORRELATION_PLACES
from fxspark.operators.segments import with_market_group, with_region
from fxspark.partitioning import repartition_by_size
from fxspark.schemas import BASE, TARGET


def region_correlation(
    returns: DataFrame, regions: Taxonomy = REGIONS, exclude: Sequence[str] = ("EUR",)
) -> DataFrame:
    """Compute pooled correlations between different regions, sorted strongest first per base.

    `overlapping_days` counts quote pairs, not dates. Targets in `exclude` are filtered out.
    """
    tagged = with_region(returns.where(~col(TARGET).isin(list(exclude))), regions)
    pooled = pooled_correlation(tagged, "currency_region", regions).where(
        "group1 < group2"
    )
    renamed = pooled.toDF(
        BASE, "region1", "region2", "inter_region_correlation", "overlapping_days"
    )
    abs_correlation_desc = F.abs("inter_region_correlation").desc()
    return renamed.sortWithinPartitions(
        BASE, abs_correlation_desc, "region1", "region2"
    )


def region_cohesion(returns: DataFrame, regions: Taxonomy = REGIONS) -> DataFrame:
    """Compute the pooled correlation within each region over its same-day `quote_pairs`.

    A high value means that diversifying within the region removes little risk.
    """
    pooled = pooled_correlation(
        with_region(returns, regions), "currency_region", regions
    )
    return pooled.where("group1 = group2").select(
        BASE,
        col("group1").alias("region"),
        col("correlation").alias("internal_correlation"),
        F.expr("pairs DIV 2").alias("quote_pairs"),
    )


def market_group_correlation(
    returns: DataFrame, groups: Taxonomy = MARKET_GROUPS
) -> DataFrame:
    """Compute rounded pooled correlations within and between market groups, sorted by name."""
    pooled = pooled_correlation(
        with_market_group(returns, groups), "currency_group", groups
    )
    return pooled.select(
        BASE,
        "group1",
        "group2",
        F.round("correlation", CORRELATION_PLACES).alias("inter_group_correlation"),
        col("pairs").alias("overlapping_pairs"),
    ).sortWithinPartitions(BASE, "group1", "group2")


def pooled_correlation(
    returns: DataFrame, group_column: str, taxonomy: Taxonomy
) -> DataFrame:
    """Compute the `correlation` and number of quote `pairs` per base and `group1 <= group2`.

    `group_column` holds the taxonomy's labels. Within a group, each pair of distinct quotes is
    counted in both orders. The correlation is null if either side is constant. The result is
    partitioned by base.

    Rows are repartitioned by base and quarter before the daily aggregation. A task that holds
    whole series rarely sees the same base and day twice, so partial aggregation would keep a
    wide buffer for nearly every quote.
    """

    def aggregate_moments(label: str) -> Column:
        group_return = when(col(group_column) == label, col("daily_return"))
        return struct(
            lit(label).alias("name"),
            F.count(group_return).alias("count"),
            F.sum(group_return).alias("total"),
            F.sum(group_return * group_return).alias("squares"),
            F.min(group_return).alias("least"),
            F.max(group_return).alias("greatest"),
        )

    group_moments = array(*map(aggregate_moments, sorted({*taxonomy, OTHER})))
    non_empty_groups = F.filter(group_moments, lambda moments: moments["count"] > 0)
    partition_keys = (BASE, "quarter_start")
    with_quarter = returns.withColumn("quarter_start", trunc("trade_date", "quarter"))
    daily_moments = (
        repartition_by_size(with_quarter, *partition_keys)
        .groupBy(*partition_keys, "trade_date")
        .agg(non_empty_groups.alias("groups"))
    )
    group_pairs = daily_moments.withColumn("x", explode("groups")).withColumn(
        "y", explode("groups")
    )
    same_group = (col("x.name") == col("y.name")).cast("int")
    pairs_per_quote = {
        "x": col("y.count") - same_group,
        "y": col("x.count") - same_group,
    }
    agg_specs = {
        "pairs": (F.sum, col("x.count") * pairs_per_quote["x"]),
        "products": (
            F.sum,
            col("x.total") * col("y.total") - same_group * col("x.squares"),
        ),
    }
    for side, count in pairs_per_quote.items():
        agg_specs |= {
            f"{side}_total": (F.sum, col(f"{side}.total") * count),
            f"{side}_squares": (F.sum, col(f"{side}.squares") * count),
            f"{side}_least": (F.min, col(f"{side}.least")),
            f"{side}_greatest": (F.max, col(f"{side}.greatest")),
        }
    pooled_moments = (
        group_pairs.where((col("x.name") <= col("y.name")) & (pairs_per_quote["x"] > 0))
        .groupBy(
            *partition_keys,
            col("x.name").alias("group1"),
            col("y.name").alias("group2"),
        )
        .agg(
            *(
                agg_func(expr).alias(name)
                for name, (agg_func, expr) in agg_specs.items()
            )
        )
        .repartition(BASE)
        .groupBy(BASE, "group1", "group2")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()))
    )
    pair_count = col("pairs")

    def compute_centered_norm(side: str) -> Column:
        sum_squares = col(f"{side}_squares") - col(f"{side}_total") ** 2 / pair_count
        has_variance = col(f"{side}_least") < col(f"{side}_greatest")
        return when(has_variance & (sum_squares > 0), sqrt(sum_squares))

    co_moment = col("products") - col("x_total") * col("y_total") / pair_count
    correlation = clamp(
        co_moment / compute_centered_norm("x") / compute_centered_norm("y"), -1.0, 1.0
    )
    return pooled_moments.select(
        BASE, "group1", "group2", correlation.alias("correlation"), pair_count
    )
