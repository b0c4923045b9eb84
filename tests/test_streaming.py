"""Test that streaming results match batch results regardless of batching, restarts or replays."""

import os

import pytest

from fxspark.plans import refresh
from fxspark.queries import inputs
from fxspark.schemas import RAW_FILES
from fxspark.sources.journal import JournaledTable
from fxspark.sources.tables import stream_table
from fxspark.streaming import landing, rates
from fxspark.streaming.runner import process_available_batches
from tests import market
from tests.stops import list_data_files

# Modification time for a late-arriving file copied with its original timestamp preserved.
OLD_TIMESTAMP = 10**9
# Stream name -> (input table, job, number of path arguments, write after which to interrupt it).
STREAMS = {
    "stream_payload_landing": (
        "rate_payloads",
        landing.land_payload_stream,
        3,
        (landing, "land_payloads"),
    ),
    "stream_new_snapshots": (
        "raw_files",
        landing.append_new_observations,
        3,
        (landing, "replace_table"),
    ),
    "stream_processed_refresh": (
        "raw_rates",
        rates.maintain_processed_table,
        3,
        (refresh, "affected_months"),
    ),
    "stream_market_snapshot": (
        "raw_rates",
        rates.maintain_latest_snapshot,
        2,
        (JournaledTable, "update"),
    ),
    "stream_arrival_monitor": (
        "raw_rates",
        rates.monitor_ingestion,
        2,
        (rates, "replace_table"),
    ),
    "stream_revision_alerts": (
        "raw_rates",
        rates.alert_on_revisions,
        3,
        (rates, "replace_months"),
    ),
}


def test_replay_does_not_rewrite_observations_or_alerts(spark, tmp_path):
    output_paths = [
        str(tmp_path / "out" / name) for name in ("seen", "alerts", "checkpoint")
    ]
    records = market.make_edge_case_tables()["raw_rates"]
    file_listings = []
    for name in ("first", "replay"):
        market.write_table(tmp_path / "in" / name, "raw_rates", records)
        stream = stream_table(
            spark, str(tmp_path / "in"), inputs.TABLE_SCHEMAS["raw_rates"]
        )
        rates.alert_on_revisions(stream, *output_paths)
        file_listings.append(list_data_files(tmp_path / "out", "**/part-*"))
    assert file_listings[0] and file_listings[0] == file_listings[1]


def test_stream_defaults_are_unset_in_caller_session_after_start(
    spark, sample_dir, tmp_path
):
    config_key = "spark.sql.files.maxRecordsPerFile"
    observed_values = []

    def process_batch(batch_df, _):
        batch_df.count()
        observed_values.extend(
            session.conf.get(config_key, None)
            for session in (batch_df.sparkSession, spark)
        )

    stream = inputs.read_stream(spark, sample_dir, "currency_segments")
    process_available_batches(
        stream, str(tmp_path), process_batch, defaults={config_key: "5"}
    )
    assert observed_values == ["5", None]
