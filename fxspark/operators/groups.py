"""Join, sort and aggregation helpers for grouped data that may be skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
)

from fxspark.functions.measures import clamp

# Maximum rank error of the quantile sketch that bounds the median, as a fraction of group size.
_SKETCH_ERROR = 1e-4


def join_group_aggregate(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates back to their rows without forcing a group into a single task.

    Adaptive query execution broadcasts the aggregates if they are small and otherwise splits
    skewed partitions. It skips the split if an upstream or downstream aggregation can share the
    join's partitioning. Using a struct as the join key prevents both cases.
    """
    join_key = struct(*keys)
    keyed_aggregates = aggregates.withColumn("_group", join_key).drop(*keys)
    return (
        rows.withColumn("_group", join_key)
        .join(keyed_aggregates, "_group")
        .drop("_group")
    )


def sort_without_recompute(
    df: DataFrame, unique_key: Sequence[str], *sort_cols: Column | str
) -> DataFrame:
    """Sort a small but expensive result by `sort_cols`, breaking ties by `unique_key`.

    A global sort first samples its input, running the last stage twice. With a shuffle in
    between, that stage only reads shuffle files. Partitioning by key keeps each row in the same
    partition on task retries, even if a floating-point sum differs in its last digit.
    """
    return df.repartition(*unique_key).orderBy(*sort_cols, *unique_key)


def distinct_days(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct epoch `day` values of each group.

    Duplicates are rare within a partition, so a plain `distinct` would shuffle nearly every
    row. Packing 64 days into one bitmap reduces the shuffle size.
    """
    bitmaps = rows.groupBy(*keys, expr("day & -64").alias("start")).agg(
        expr("bit_or(shiftleft(1L, day & 63))").alias("bits")
    )
    days = bitmaps.withColumn("day", explode(sequence("start", col("start") + 63)))
    return days.where("getbit(bits, day & 63) = 1").select(*keys, "day")


def with_median(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Add each group's exact median and `group_size`, sorting each group in a single task.

    Use this for groups of a known, moderate size and `sketched_medians` otherwise.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "_rank": row_number().over(ordered_window),
            "group_size": count("*").over(full_window),
        }
    )
    middle_value = when(
        _contains_median_rank(col("_rank"), lit(1), col("group_size")), col(column)
    )
    return ranked.withColumn(name, avg(middle_value).over(full_window)).drop("_rank")


def counted_medians(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute each group's exact median and `group_size` from counts of low-cardinality values."""
    counts = rows.groupBy(*keys, value.alias("_value")).count()
    ordered_window = Window.partitionBy(*keys).orderBy("_value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = counts.withColumns(
        {
            "_rank": F.sum("count").over(ordered_window),
            "group_size": F.sum("count").over(full_window),
        }
    )
    middle_rows = ranked.where(
        _contains_median_rank(col("_rank"), col("count"), col("group_size"))
    )
    return middle_rows.groupBy(*keys, "group_size").agg(avg("_value").alias(name))


def sketched_medians(
    rows: DataFrame, keys: Sequence[str], column: str, name: str
) -> DataFrame:
    """Compute the exact median and `group_size` for groups of any size. Scans `rows` twice.

    A quantile sketch gives tight lower and upper bounds on the median. Clamping to that range
    preserves the median and reduces cardinality to about one distinct value per thousand rows.
    The upper bound is computed from the negated values because the sketch rounds ranks in one
    direction.
    """
    value = col(column)
    lower_quantile = 0.5 - 4 * _SKETCH_ERROR
    accuracy = int(1 / _SKETCH_ERROR)
    bounds = rows.groupBy(*keys).agg(
        percentile_approx(value, lower_quantile, accuracy).alias("_low"),
        (-percentile_approx(-value, lower_quantile, accuracy)).alias("_high"),
    )
    clamped = clamp(value, col("_low"), col("_high"))
    return counted_medians(
        join_group_aggregate(rows, bounds, keys), keys, clamped, name
    )


def _contains_median_rank(
    last_rank: Column, value_count: Column, group_size: Column
) -> Column:
    """Check whether a run of equal values ending at `last_rank` includes a median rank."""
    return (last_rank >= group_size / 2) & (last_rank - value_count <= group_size / 2)
