"""Tables maintained incrementally from a stream of raw records."""

from datetime import date

from pyspark.sql import DataFrame

from fxspark.functions.calendar import in_months, trade_month
from fxspark.operators.dashboard import latest_moves
from fxspark.operators.quality import daily_ingestion_metrics
from fxspark.operators.quotes import changed_observations, latest_quotes, valid_records
from fxspark.operators.revisions import revision_alerts
from fxspark.operators.rolling import last_quotes
from fxspark.plans.refresh import read_refreshed, refresh_processed
from fxspark.schemas import OBSERVATIONS, column_names
from fxspark.sources.journal import JournaledTable
from fxspark.sources.tables import (
    month_partition_filter,
    read_table_or_empty,
    replace_months,
    replace_table,
)
from fxspark.streaming.runner import process_available_batches

# A streaming aggregation keeps one state store per shuffle partition, regardless of state size.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
_LAST_QUOTES_SCHEMA = f"{OBSERVATIONS}, ingested_at TIMESTAMP_NTZ"
_SEEN_OBSERVATIONS_SCHEMA = f"{OBSERVATIONS}, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, year INT, month INT"
_ALERTS_SCHEMA = (
    "base_currency STRING, target_currency STRING, trade_date DATE, distinct_rates BIGINT, "
    "first_rate DOUBLE, latest_rate DOUBLE, spread_percent DOUBLE"
)


def maintain_processed_table(
    records: DataFrame, history_dir: str, processed_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Upsert each micro-batch, overwrite the affected months, and return the processed table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        refresh_processed(batch_df, history_dir, processed_dir)

    process_available_batches(records, checkpoint_dir, process_batch)
    return read_refreshed(records.sparkSession, processed_dir)


def maintain_latest_snapshot(
    records: DataFrame, snapshot_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Maintain the two latest quotes per series and return each series' latest rate change.

    An older quote can never re-enter the latest two, so no other history is retained.
    """
    table = JournaledTable(
        records.sparkSession, snapshot_dir, _LAST_QUOTES_SCHEMA, partition_by=()
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        def merge_quotes(existing_df: DataFrame) -> DataFrame:
            return last_quotes(
                latest_quotes(batch_df.select(existing_df.columns).union(existing_df)),
                2,
            )

        table.update(merge_quotes)

    process_available_batches(valid_records(records), checkpoint_dir, process_batch)
    return latest_moves(table.read())


def monitor_ingestion(
    records: DataFrame, monitor_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Maintain and return a table of daily ingestion metrics. Streaming state is one row per day."""

    def write_metrics(batch_df: DataFrame, _: int) -> None:
        replace_table(batch_df, monitor_dir)

    metrics_df = daily_ingestion_metrics(records)
    process_available_batches(
        metrics_df,
        checkpoint_dir,
        write_metrics,
        output_mode="complete",
        defaults=_SMALL_STATE_SETTINGS,
    )
    return read_table_or_empty(
        records.sparkSession, monitor_dir, metrics_df.schema.toDDL()
    )


def alert_on_revisions(
    records: DataFrame, observations_dir: str, alerts_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Maintain and return a table of alerts for quotes whose rate was revised.

    A revision may arrive years later, so observed rates are stored in a table partitioned by trade
    month rather than in streaming state. Each micro-batch rewrites only the partitions it changes.
    """
    spark = records.sparkSession

    def write_alerts(observations_df: DataFrame, months: list[date]) -> None:
        alerts_df = revision_alerts(observations_df.where(in_months(months)))
        replace_months(alerts_df.withColumns(trade_month()), alerts_dir)

    observations_table = JournaledTable(
        spark, observations_dir, _SEEN_OBSERVATIONS_SCHEMA, on_update=write_alerts
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        def get_changes(existing_df: DataFrame) -> DataFrame:
            affected_df = existing_df.where(
                month_partition_filter(batch_df, observations_dir)
            )
            return changed_observations(affected_df, batch_df).withColumns(
                trade_month()
            )

        observations_table.upsert(get_changes, column_names(OBSERVATIONS))

    process_available_batches(valid_records(records), checkpoint_dir, process_batch)
    return read_table_or_empty(spark, alerts_dir, _ALERTS_SCHEMA)
