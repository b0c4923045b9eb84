"""Crash-safe updates to plain Parquet tables using a write-ahead journal.

Overwriting a partition deletes it before its replacement is moved in, so a crash in between
would lose data. New rows are therefore written to a journal next to the table first. If the
journal was not fully applied, the next update replays it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fxspark.functions.calendar import in_months
from fxspark.schemas import MONTH_KEY, column_names
from fxspark.session import SORT_SPLIT_SETTINGS, default_settings
from fxspark.sources import storage
from fxspark.sources.tables import (
    COMPRESSION,
    list_month_partitions,
    collect_months,
    read_table_or_empty,
)
from fxspark.workspace import stage_as_parquet, staging_scope

OnUpdate = Callable[[DataFrame, list[date]], None]


@dataclass(frozen=True)
class JournaledTable:
    """A single-writer journaled table that any Parquet reader can read.

    `on_update` refreshes data derived from a month-partitioned table. It receives the table's rows
    and the overwritten months. It runs again on journal replay, so it must be idempotent.
    """

    spark: SparkSession
    location: str
    schema: str
    partition_by: Sequence[str] = MONTH_KEY
    on_update: OnUpdate | None = None

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return read_table_or_empty(self.spark, self.location, self.schema)

    def update(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the partitions for which `merge_fn(existing_df)` returns rows."""
        self._recover()
        self._replace(merge_fn(self.read()))

    def upsert(
        self, get_changes: Callable[[DataFrame], DataFrame], key_columns: Sequence[str]
    ) -> None:
        """Upsert `get_changes(existing_df)` into a month-partitioned table on `key_columns`.

        Changes are computed first so that unaffected partitions are not rewritten.
        """
        self._recover()
        existing_df = self.read()
        if not storage.exists(self.spark, self.location) and not self.on_update:
            self._replace(get_changes(existing_df))
            return
        with staging_scope():
            changes_df = stage_as_parquet(
                get_changes(existing_df).select(existing_df.columns)
            )
            if months := collect_months(changes_df):
                unchanged_df = existing_df.where(in_months(months)).join(
                    changes_df, list(key_columns), "anti"
                )
                self._replace(unchanged_df.unionByName(changes_df))

    def rewrite(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the month partitions where `merge_fn(existing_df)` flags any row as `is_new`.

        `merge_fn` must return all rows for those months. Unlike `upsert`, this needs no join or shuffle.
        """
        self._recover()
        merged_df = merge_fn(self.read())
        if not storage.exists(self.spark, self.location) and not self.on_update:
            self._replace(merged_df, rebalance=False)
            return
        with staging_scope(), default_settings(self.spark, SORT_SPLIT_SETTINGS):
            merged_df = stage_as_parquet(merged_df, COMPRESSION)
            if months := collect_months(merged_df.where("is_new")):
                self._replace(merged_df.where(in_months(months)), rebalance=False)

    def _recover(self) -> None:
        if storage.size(self.spark, self._pending_flag):
            self._apply_journal()

    def _replace(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions present in `df` through the journal.

        The initial write cannot lose data, so it is journaled only to allow replaying `on_update`.
        """
        df = df.select(*column_names(self.schema))
        if self.partition_by and rebalance:
            df = df.hint("rebalance", *self.partition_by)
        if storage.exists(self.spark, self.location) or self.on_update:
            self._write(df, self._journal, "static")
            storage.write_text(self.spark, self._pending_flag, "pending")
            self._apply_journal()
        else:
            self._write(df, self.location, "static")

    @property
    def _journal(self) -> str:
        return storage.sibling_path(self.location, "journal/rows")

    @property
    def _pending_flag(self) -> str:
        """Path of a marker file that is non-empty while a complete journal is waiting to be applied."""
        return storage.sibling_path(self.location, "journal/pending")

    def _apply_journal(self) -> None:
        journal_df = read_table_or_empty(self.spark, self._journal, self.schema)
        with default_settings(self.spark, SORT_SPLIT_SETTINGS):
            self._write(journal_df, self.location, "dynamic")
        if self.on_update:
            with staging_scope():
                self.on_update(
                    self.read(), list_month_partitions(self.spark, self._journal)
                )
        storage.write_text(self.spark, self._pending_flag, "")

    def _write(self, df: DataFrame, location: str, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.partitionBy(*self.partition_by).parquet(
            location, compression=COMPRESSION
        )
