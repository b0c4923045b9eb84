"""Queries that run the ingestion jobs, from provider responses to the processed table."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.plans import cataloguing, refresh
from fxspark.queries import inputs
from fxspark.sources.rates import load_rates
from fxspark.workspace import scratch_dir


def rates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a history table with the stored rates, then upsert the raw records into it."""
    history_dir = scratch_dir(spark)
    refresh.upsert_rates(inputs.table(spark, data_dir, "stored_rates"), history_dir)
    return refresh.upsert_rates(inputs.table(spark, data_dir, "raw_rates"), history_dir)


def processed_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed table from the stored rates, then refresh it with the raw records."""
    paths = {"history_dir": scratch_dir(spark), "processed_dir": scratch_dir(spark)}
    refresh.refresh_processed(inputs.table(spark, data_dir, "stored_rates"), **paths)
    return refresh.refresh_processed(
        inputs.table(spark, data_dir, "raw_rates"), **paths
    )
