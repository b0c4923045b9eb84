"""Incremental loads that upsert new records into the rate history and the processed table.

Each merge increments the history's version, and each quote stores the version that last changed
its rate. A processed table tracks its source history and last applied version under `_follows`.
This lets a refresh detect all pending changes, regardless of which job merged them.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fxspark.functions.calendar import in_months, trade_month
from fxspark.operators.features import enrich
from fxspark.operators.incremental import affected_months, enrich_months
from fxspark.operators.quotes import UNCHANGED, merge_quotes, valid_records
from fxspark.partitioning import repartition_by_series
from fxspark.schemas import MONTH_KEY, OBSERVATIONS, PROCESSED, SERIES_KEY
from fxspark.sources import storage
from fxspark.sources.journal import JournaledTable
from fxspark.sources.tables import (
    month_partition_filter,
    list_month_partitions,
    read_table_or_empty,
    replace_months,
)
from fxspark.sources.versions import Version
from fxspark.workspace import stage_as_parquet, staging_scope

HISTORY_SCHEMA = (
    f"{OBSERVATIONS}, ingested_at TIMESTAMP_NTZ, merge_action STRING, changed_in BIGINT, "
    "year INT, month INT"
)

log = logging.getLogger(__name__)


def upsert_rates(records: DataFrame, history_dir: str) -> DataFrame:
    """Upsert raw or typed records into the rate history, which holds one row per quote.

    New quotes are inserted, newer records update existing ones, and stale or invalid records are
    ignored. Only the month partitions covered by the records are read, and only those that change
    are rewritten. Returns the full history, with each row's `merge_action` for this merge.
    """
    spark = records.sparkSession
    updates = valid_records(records)
    previous_version = (
        Version.latest(spark, _merge_log_dir(history_dir)) or Version.of_new_table()
    )
    version = previous_version._replace(number=previous_version.number + 1)
    version.record(spark, _merge_log_dir(history_dir))

    def merge_updates(existing: DataFrame) -> DataFrame:
        affected_rows = existing.where(month_partition_filter(updates, history_dir))
        return merge_quotes(affected_rows, updates, version.number).withColumns(
            trade_month()
        )

    history = JournaledTable(spark, history_dir, HISTORY_SCHEMA)
    history.rewrite(merge_updates)
    action = when(col("changed_in") == version.number, col("merge_action")).otherwise(
        UNCHANGED
    )
    return (
        history.read().withColumn("merge_action", action).drop("changed_in", *MONTH_KEY)
    )


def refresh_processed(
    records: DataFrame, history_dir: str, processed_dir: str
) -> DataFrame:
    """Upsert records into the history, then incrementally refresh and return the processed table.

    Only month partitions affected by new or revised quotes are overwritten. Within them, only the
    changed series are recomputed, unless most series changed. The result matches a full rebuild.
    Raises `ValueError` if the table already has data that was not built from this history.
    """
    spark = records.sparkSession
    started_dir, applied_dir = (
        f"{processed_dir}/_follows/{step}" for step in ("begun", "applied")
    )
    started = Version.latest(spark, started_dir)
    applied = Version.latest(spark, applied_dir)
    if (
        started or list_month_partitions(spark, processed_dir)
    ) and not _has_reached_version(spark, history_dir, started):
        raise ValueError(
            f"{processed_dir} was not built from {history_dir}, so replacing its months could "
            "drop quotes; upsert all records into the history and update a new folder from it"
        )

    upsert_rates(records, history_dir)
    version = Version.latest(spark, _merge_log_dir(history_dir))
    version.record(spark, started_dir)
    if applied:
        _apply_pending_merges(
            spark,
            history_dir,
            processed_dir,
            applied.number,
            is_intact=started == applied,
        )
    else:
        history = read_table_or_empty(spark, history_dir, HISTORY_SCHEMA)
        replace_months(
            enrich(repartition_by_series(history)), processed_dir, rebalance=False
        )
    version.record(spark, applied_dir)
    return read_refreshed(spark, processed_dir)


def read_refreshed(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Read an incrementally maintained processed table, which is empty before the first load."""
    return read_table_or_empty(spark, processed_dir, PROCESSED)


def _merge_log_dir(history_dir: str) -> str:
    return storage.sibling_path(history_dir, "journal/merges")


def _has_reached_version(
    spark: SparkSession, history_dir: str, version: Version | None
) -> bool:
    """Return whether `version` belongs to this history and the history is at or past it."""
    latest = Version.latest(spark, _merge_log_dir(history_dir))
    if not (version and latest and storage.exists(spark, history_dir)):
        return False
    return latest.table == version.table and latest.number >= version.number


def _apply_pending_merges(
    spark: SparkSession,
    history_dir: str,
    processed_dir: str,
    applied: int,
    is_intact: bool,
) -> None:
    """Apply merges newer than version `applied` to the processed table.

    Existing rows are not reused after an interrupted refresh, which may have lost whole partitions,
    or when most series changed, since selecting the unchanged ones costs more than it saves.
    """
    history = read_table_or_empty(spark, history_dir, HISTORY_SCHEMA)
    is_changed = col("changed_in") > applied
    with staging_scope():
        changed_series = stage_as_parquet(
            history.where(is_changed).select(*SERIES_KEY).distinct()
        )
        changed_history = history.join(changed_series, list(SERIES_KEY), "semi")
        months = affected_months(
            changed_history, list_month_partitions(spark, history_dir), is_changed
        )
        log.info("replacing %d months of %s", len(months), processed_dir)
        if not months:
            return
        series_in_months = (
            history.where(in_months(months)).select(*SERIES_KEY).distinct()
        )
        if is_intact and 2 * changed_series.count() <= series_in_months.count():
            existing = read_refreshed(spark, processed_dir).where(in_months(months))
            unchanged = existing.join(changed_series, list(SERIES_KEY), "anti")
            replace_months(
                enrich_months(changed_history, months).unionByName(unchanged),
                processed_dir,
            )
        else:
            replace_months(
                enrich_months(history, months), processed_dir, rebalance=False
            )
