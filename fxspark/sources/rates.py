"""Readers that load processed rates for analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators.features import (
    ANALYSIS_START,
    analysis_frame,
    enrich,
    slice_rates,
)
from fxspark.operators.quotes import latest_quotes, valid_records
from fxspark.partitioning import read_with_small_splits, repartition_by_series
from fxspark.schemas import PROCESSED, column_names


def is_processed(df: DataFrame) -> bool:
    """Return whether `df` has every column in the processed schema."""
    return set(column_names(PROCESSED)) <= set(df.columns)


def read_processed(
    spark: SparkSession, location: str, by_series: bool = False
) -> DataFrame:
    """Read processed rates, deriving them on the fly if `location` contains raw records.

    With `by_series`, the result is partitioned by series. Derived rates always are.
    """
    df = read_with_small_splits(spark, location)
    if not is_processed(df):
        return enrich(repartition_by_series(latest_quotes(valid_records(df))))
    return repartition_by_series(df) if by_series else df


def load_rates(
    spark: SparkSession,
    table_name: str,
    since: date | None = ANALYSIS_START,
    base_currencies: Sequence[str] | None = None,
) -> DataFrame:
    """Load a registered processed table for analysis, pruning month partitions before `since`."""
    return analysis_frame(
        slice_rates(spark.table(table_name), bases=base_currencies), since
    )
