"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.queries import inputs
from fxspark.streaming import landing, rates
from fxspark.workspace import scratch_dir


def stream_payload_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the raw zone and return landed and failed counts per run month."""
    payloads = inputs.read_stream(spark, data_dir, "rate_payloads")
    work_dir = scratch_dir(spark)
    return landing.land_payload_stream(
        payloads, f"{work_dir}/raw", f"{work_dir}/ledger", f"{work_dir}/checkpoint"
    )


def stream_new_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each raw file once and append only new observations to the clean table."""
    files = inputs.read_stream(spark, data_dir, "raw_files")
    work_dir = scratch_dir(spark)
    return landing.append_new_observations(
        files, f"{work_dir}/clean", f"{work_dir}/quarantine", f"{work_dir}/checkpoint"
    )


def stream_processed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the processed table from a stream, including late-arriving and revised records."""
    records = inputs.read_stream(spark, data_dir, "raw_rates")
    work_dir = scratch_dir(spark)
    return rates.maintain_processed_table(
        records,
        f"{work_dir}/history",
        f"{work_dir}/processed",
        f"{work_dir}/checkpoint",
    )


def stream_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a snapshot of each currency's latest rate and return."""
    records = inputs.read_stream(spark, data_dir, "raw_rates")
    work_dir = scratch_dir(spark)
    return rates.maintain_latest_snapshot(
        records, f"{work_dir}/snapshot", f"{work_dir}/checkpoint"
    )


def stream_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's daily volume, invalid records and ingestion lag."""
    records = inputs.read_stream(spark, data_dir, "raw_rates")
    work_dir = scratch_dir(spark)
    return rates.monitor_ingestion(
        records, f"{work_dir}/monitor", f"{work_dir}/checkpoint"
    )


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each quote whose rate the provider has revised."""
    records = inputs.read_stream(spark, data_dir, "raw_rates")
    work_dir = scratch_dir(spark)
    return rates.alert_on_revisions(
        records,
        f"{work_dir}/observations",
        f"{work_dir}/alerts",
        f"{work_dir}/checkpoint",
    )
