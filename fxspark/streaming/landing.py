"""Streaming jobs that write to and read from the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month, year

from fxspark.functions.calendar import trade_month
from fxspark.operators.payloads import parse_payloads, payload_outcomes
from fxspark.operators.quotes import split_valid_invalid
from fxspark.operators.snapshots import checked_records, corrupt_files, snapshot_entries
from fxspark.plans.concurrency import run_together
from fxspark.plans.ingest import land_payloads
from fxspark.schemas import MONTH_KEY, OBSERVATIONS, column_names
from fxspark.sources.raw_zone import read_landed
from fxspark.sources.tables import (
    with_isolated_append,
    month_partitioned_writer,
    month_partition_filter,
    read_table_or_empty,
    replace_table,
)
from fxspark.streaming.runner import process_available_batches
from fxspark.workspace import cached

_RUN_MONTH_KEY = ["run_year", "run_month"]
_COUNT_COLUMNS = ("payloads", "failed_payloads", "empty_payloads")
_LEDGER_SCHEMA = "run_year INT, run_month INT, payloads LONG, failed_payloads LONG, empty_payloads LONG"
_CLEAN_SCHEMA = f"{OBSERVATIONS}, year INT, month INT"


def land_payload_stream(
    payloads: DataFrame, raw_dir: str, ledger_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Stream payloads into the raw zone, record outcome counts in a ledger, and return the totals."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fetch_date = col("fetched_at").cast("date")
        record_count = col("records_processed")
        counts_df = (
            payload_outcomes(parse_payloads(batch_df))
            .groupBy(
                year(fetch_date).alias("run_year"), month(fetch_date).alias("run_month")
            )
            .agg(
                count("*"), count_if(record_count.isNull()), count_if(record_count == 0)
            )
            .toDF(*_RUN_MONTH_KEY, *_COUNT_COLUMNS)
        )
        steps = [
            lambda: land_payloads(batch_df, raw_dir),
            lambda: replace_table(counts_df, f"{ledger_dir}/batch={batch_id}"),
        ]
        run_together(batch_df.sparkSession, steps)

    process_available_batches(payloads, checkpoint_dir, process_batch)
    return landing_totals(payloads.sparkSession, raw_dir, ledger_dir)


def landing_totals(spark: SparkSession, raw_dir: str, ledger_dir: str) -> DataFrame:
    """Return total, failed and empty payload counts and the current landed record count per run month."""
    ledger_df = read_table_or_empty(spark, ledger_dir, _LEDGER_SCHEMA)
    totals_df = ledger_df.groupBy(_RUN_MONTH_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    landed_counts_df = (
        read_landed(spark, raw_dir)
        .groupBy(_RUN_MONTH_KEY)
        .agg(count("*").alias("landed_records"))
    )
    return totals_df.join(landed_counts_df, _RUN_MONTH_KEY, "left").fillna(
        0, ["landed_records"]
    )


def append_new_observations(
    files: DataFrame, clean_dir: str, quarantine_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Append new observations from unprocessed snapshot files to the clean table and return it.

    A revised rate counts as a new observation. Rows are deduplicated against the table itself,
    so a retried batch appends only what the previous attempt did not write.
    """
    columns = column_names(OBSERVATIONS)

    def append_deduplicated(valid_df: DataFrame) -> None:
        incoming_df = valid_df.select(*columns).withColumns(trade_month())
        clean_df = read_table_or_empty(valid_df.sparkSession, clean_dir, _CLEAN_SCHEMA)
        existing_df = clean_df.where(
            month_partition_filter(incoming_df, clean_dir)
        ).select(*columns)
        with_isolated_append(
            month_partitioned_writer(
                incoming_df.distinct().join(existing_df, columns, "anti")
            )
        ).parquet(clean_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(snapshot_entries(batch_df)) as entries_df:
            valid_df, invalid_df = split_valid_invalid(checked_records(entries_df))
            append_deduplicated(valid_df)
            replace_table(
                invalid_df, f"{quarantine_dir}/invalid_records/batch={batch_id}"
            )
            replace_table(
                corrupt_files(entries_df),
                f"{quarantine_dir}/corrupt_files/batch={batch_id}",
            )

    process_available_batches(files, checkpoint_dir, process_batch)
    return read_table_or_empty(files.sparkSession, clean_dir, _CLEAN_SCHEMA).drop(
        *MONTH_KEY
    )
