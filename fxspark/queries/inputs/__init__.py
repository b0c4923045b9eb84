"""Loaders for the input tables and the enriched DataFrames that queries build on."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fxspark import schemas
from fxspark.operators import features
from fxspark.operators.quotes import latest_quotes, valid_records
from fxspark.partitioning import read_with_small_splits, repartition_by_series
from fxspark.sources.tables import read_table, stream_table

TABLE_SCHEMAS = {
    "raw_rates": schemas.RAW_RATES,
    "stored_rates": schemas.STORED_RATES,
    "rate_payloads": schemas.RATE_PAYLOADS,
    "raw_files": schemas.RAW_FILES,
    "currency_segments": schemas.CURRENCY_SEGMENTS,
}

# Queries use fixed dates for reproducibility; jobs take these dates as arguments.
AS_OF = datetime(2024, 7, 1)
EARLIER_LOAD_CUTOFF = datetime(2024, 1, 1)
HOLDOUT_START = date(2024, 1, 1)


def location(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_table(spark, location(data_dir, name), TABLE_SCHEMAS[name])


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_table(spark, location(data_dir, name), TABLE_SCHEMAS[name])


def load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid raw records with typed columns, without deduplicating."""
    return valid_records(
        read_with_small_splits(
            spark, location(data_dir, "raw_rates"), schemas.RAW_RATES
        )
    )


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes, deduplicated to the latest rate per base, target and date."""
    return latest_quotes(load_valid_records(spark, data_dir))


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes, repartitioned by series for window functions."""
    return repartition_by_series(quotes(spark, data_dir))


def load_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes with short and long moving averages."""
    return features.with_moving_averages(series(spark, data_dir))


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes with daily returns."""
    return features.with_daily_return(series(spark, data_dir))


def load_recent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes with daily returns, filtered to the analysis period."""
    return features.slice_rates(load_returns(spark, data_dir), features.ANALYSIS_START)


def load_volatilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes with daily returns and volatility."""
    return features.with_volatility(load_returns(spark, data_dir))


def frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes with daily returns and volatility, filtered to the analysis period."""
    return features.analysis_frame(load_volatilities(spark, data_dir))
