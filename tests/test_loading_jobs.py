"""Tests for incremental load jobs: partition overwrites, idempotency and crash recovery."""

import json
import shutil
from datetime import date, datetime

import numpy as np
import pytest

from fxspark.operators.features import enrich
from fxspark.operators.quotes import latest_quotes, valid_records
from fxspark.plans import refresh
from fxspark.queries import inputs
from fxspark.queries.definitions import load_sql_definition
from fxspark.schemas import RAW_FILES, RAW_RATES, TARGET
from fxspark.session import default_settings
from fxspark.sources import storage
from fxspark.workspace import shared_dir
from tests import market
from tests.comparison import assert_same_rows, run_sql
from tests.stops import list_data_files, crash_after


def test_upsert_recovers_from_crash_during_overwrite(spark, awkward_dir, tmp_path):
    history_dir = str(tmp_path / "history")
    changes = inputs.table(spark, awkward_dir, "raw_rates")
    refresh.upsert_rates(inputs.table(spark, awkward_dir, "stored_rates"), history_dir)
    with crash_after(storage, "write_text", calls=2):
        refresh.upsert_rates(changes, history_dir)
    assert (tmp_path / "history_journal/pending").read_text()
    shutil.rmtree(tmp_path / "history/year=2023/month=1")

    merged = refresh.upsert_rates(changes, history_dir)
    expected = run_sql(load_sql_definition("rates_upsert"), awkward_dir)
    assert_same_rows(merged.drop("merge_action"), expected.drop(["merge_action"]))
    assert merged.where("merge_action <> 'UNCHANGED'").isEmpty()


def test_incremental_refresh_with_sparse_changes_matches_full_rebuild(spark, tmp_path):
    rng, records = np.random.default_rng(0), []
    for run, batch_size in enumerate([400, 3, 1, 6]):
        targets = rng.choice(
            ["USD", "GBP", "JPY"], batch_size, p=[0.8, 0.15, 0.05]
        ).tolist()
        batch = [
            market.record(
                day, "EUR", target, rng.uniform(1, 2), datetime(2026, 1, 1 + run)
            )
            for day, target in zip(
                rng.choice(market.date_range(900), batch_size), targets
            )
        ]
        records += batch
        processed = refresh.refresh_processed(
            market.frame(spark, batch, RAW_RATES),
            f"{tmp_path}/history",
            f"{tmp_path}/processed",
        )
    valid_df = valid_records(market.frame(spark, records, RAW_RATES))
    assert_same_rows(processed, enrich(latest_quotes(valid_df)))


class TestRefresh:
    """Incremental refresh tests. One series has a two-year gap, forcing a long lookback."""

    STORED = [
        *market.make_random_walks(
            "EUR", ["USD", "GBP"], 150, seed=1, start=date(2023, 1, 1)
        ),
        *market.make_random_walks("EUR", ["GAP"], 45, seed=2, start=date(2021, 1, 1)),
        *market.make_random_walks("EUR", ["GAP"], 10, seed=3, start=date(2023, 4, 1)),
        *market.series("EUR", "OLD", range(1, 200), date(2020, 1, 1)),
    ]
    CHANGES = [
        # Partition boundaries: the 30th quotes after these two fall on 1 February and 31 May.
        market.record(date(2020, 1, 2), "EUR", "OLD", 7.5, datetime(2024, 1, 1)),
        market.record(date(2020, 5, 1), "EUR", "OLD", 7.5, datetime(2024, 1, 1)),
        market.record(date(2023, 3, 20), "EUR", "USD", 5.0, datetime(2024, 1, 1)),
        market.record(date(2023, 7, 1), "EUR", "NEW", 5.0),
        market.record(*STORED[0][:4], datetime(2024, 1, 1)),
        market.record(*STORED[1][:3], 9.0, datetime(2000, 1, 1)),
    ]

    @pytest.fixture
    def apply(self, spark, tmp_path):
        def apply_changes(records):
            df = market.frame(spark, records, RAW_RATES)
            return refresh.refresh_processed(
                df, f"{tmp_path}/history", f"{tmp_path}/processed"
            )

        with default_settings(
            spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
        ):
            apply_changes(self.STORED)
            yield apply_changes
        assert not list_data_files(tmp_path, "**/_SUCCESS")

    @pytest.fixture
    def rebuilt(self, spark):
        records = market.frame(spark, self.STORED + self.CHANGES, RAW_RATES)
        return enrich(latest_quotes(valid_records(records)))

    def test_overwrites_only_affected_partitions(self, apply, rebuilt, tmp_path):
        files_before = list_data_files(tmp_path / "processed")
        assert_same_rows(apply(self.CHANGES), rebuilt)
        files_after = list_data_files(tmp_path / "processed")
        assert {"/".join(file.parts[-3:-1]) for file in files_before - files_after} == {
            "year=2020/month=1",
            "year=2020/month=2",
            "year=2020/month=5",
            "year=2023/month=3",
            "year=2023/month=4",
        }

        files_before_replay = list_data_files(tmp_path, "**/part-*")
        apply(self.STORED + self.CHANGES)
        assert list_data_files(tmp_path, "**/part-*") == files_before_replay

    def test_revision_enriches_only_affected_series_and_cleans_up_staging(
        self, spark, apply, monkeypatch
    ):
        enriched_targets = set()
        original_enrich_months = refresh.enrich_months

        def enrich_months_spy(history, months):
            enriched_targets.update(row[TARGET] for row in history.collect())
            return original_enrich_months(history, months)

        monkeypatch.setattr(refresh, "enrich_months", enrich_months_spy)
        staging_paths = storage.glob_paths(spark, f"{shared_dir(spark)}/fxspark-*")
        apply(self.CHANGES[2:3])
        assert enriched_targets == {"USD"}
        assert (
            storage.glob_paths(spark, f"{shared_dir(spark)}/fxspark-*") == staging_paths
        )

    def test_timestamp_only_change_updates_history_but_not_processed(
        self, spark, apply, tmp_path
    ):
        files_before = list_data_files(tmp_path / "processed")
        apply(self.CHANGES[4:5])
        assert (
            spark.read.parquet(f"{tmp_path}/history")
            .where("ingested_at >= '2024'")
            .count()
            == 1
        )
        assert list_data_files(tmp_path / "processed") == files_before

    def test_refresh_includes_changes_from_earlier_upsert(
        self, spark, apply, rebuilt, tmp_path
    ):
        earlier_changes = market.frame(spark, self.CHANGES[:3], RAW_RATES)
        refresh.upsert_rates(earlier_changes, f"{tmp_path}/history")
        assert_same_rows(apply(self.CHANGES[3:]), rebuilt)

    def test_rebuilds_partition_lost_in_crash(self, apply, rebuilt, tmp_path):
        with crash_after(refresh, "replace_months"):
            apply(self.CHANGES)
        shutil.rmtree(tmp_path / "processed/year=2023/month=4")
        assert_same_rows(apply([]), rebuilt)
