"""Approximate aggregates using mergeable sketches, whose size does not grow with the row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from fxspark.schemas import QUOTE_KEY, SERIES_KEY, TARGET

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def return_quantiles(returns: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate return quantiles per target across all bases, with rank error at most `1 / accuracy`."""
    quantiles_df = returns.groupBy(TARGET).agg(
        count("*").alias("return_count"),
        percentile_approx("daily_return", list(QUANTILES.values()), accuracy).alias(
            "values"
        ),
    )
    quantile_cols = (
        col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return quantiles_df.select(TARGET, "return_count", *quantile_cols)


def raw_cardinalities(valid_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct series and quotes per run month, plus cumulative distinct quotes.

    Uses HyperLogLog sketches with `2 ** precision` registers; 14 gives a standard error of 0.8%.
    The running total merges the monthly sketches, one row each, instead of rereading records.
    """
    partition_cols = ("run_year", "run_month")
    monthly_df = valid_df.groupBy(*partition_cols).agg(
        count("*").alias("valid_records"),
        hll_sketch_agg(xxhash64(*SERIES_KEY), precision).alias("series"),
        hll_sketch_agg(xxhash64(*QUOTE_KEY), precision).alias("quotes"),
    )
    cumulative_df = monthly_df.withColumn(
        "to_date", hll_union_agg("quotes").over(Window.orderBy(*partition_cols))
    )
    return cumulative_df.select(
        *partition_cols,
        "valid_records",
        _estimate_cardinality("series").alias("approx_series"),
        _estimate_cardinality("quotes").alias("approx_quotes"),
        _estimate_cardinality("to_date").alias("approx_quotes_to_date"),
    )


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate the distinct count, merging the sketch with itself so input order has no effect."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
