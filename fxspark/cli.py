"""Command-line interface: `python -m fxspark <job> <locations>`.

Each job is a function whose first parameter is the SparkSession. Its other parameters become CLI
arguments: positional if they are required, and options if they have a default.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fxspark.plans import (
    cataloguing,
    daily,
    dashboard,
    ingest,
    processing,
    refresh,
    reports,
)
from fxspark.plans.analyses import ANALYSES, run_analysis, save_analysis
from fxspark.queries.index import QUERIES
from fxspark.schemas import RATE_PAYLOADS, RAW_RATES
from fxspark.session import build_session, default_settings, shuffle_size
from fxspark.sources import storage
from fxspark.sources.rates import read_processed
from fxspark.sources.raw_zone import read_snapshots, stream_snapshots
from fxspark.sources.tables import replace_table, stream_table
from fxspark.streaming import landing, rates


def audit(spark: SparkSession, raw_dir: str, quarantine_dir: str) -> DataFrame:
    """Report each snapshot file's contribution and copy corrupt files to quarantine."""
    return ingest.audit_files(read_snapshots(spark, raw_dir), quarantine_dir)


def retain(
    spark: SparkSession, raw_dir: str, retained_dir: str, report_dir: str
) -> DataFrame:
    """Copy snapshots that still contribute a quote to a new zone and report on every file."""
    return ingest.retain_files(read_snapshots(spark, raw_dir), retained_dir, report_dir)


def upsert(spark: SparkSession, records_path: str, history_dir: str) -> DataFrame:
    """Upsert raw or typed records into the rate history."""
    return refresh.upsert_rates(spark.read.parquet(records_path), history_dir)


def update(
    spark: SparkSession, records_path: str, history_dir: str, processed_dir: str
) -> DataFrame:
    """Upsert records into the rate history and overwrite affected processed month partitions."""
    return refresh.refresh_processed(
        spark.read.parquet(records_path), history_dir, processed_dir
    )


def follow_payloads(
    spark: SparkSession,
    payloads_dir: str,
    raw_dir: str,
    ledger_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Ingest provider responses received since the last run into the raw zone."""
    payloads = stream_table(spark, payloads_dir, RATE_PAYLOADS, files_per_batch)
    return landing.land_payload_stream(payloads, raw_dir, ledger_dir, checkpoint_dir)


def follow_snapshots(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Append previously unseen observations from new snapshot files to the clean table."""
    files = stream_snapshots(spark, raw_dir, files_per_batch)
    return landing.append_new_observations(
        files, clean_dir, quarantine_dir, checkpoint_dir
    )


def follow_processed(
    spark: SparkSession,
    records_dir: str,
    history_dir: str,
    processed_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally update the processed table with records received since the last run."""
    records = stream_table(spark, records_dir, RAW_RATES, files_per_batch)
    return rates.maintain_processed_table(
        records, history_dir, processed_dir, checkpoint_dir
    )


def follow_market(
    spark: SparkSession,
    records_dir: str,
    snapshot_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update the snapshot of each currency's latest rate and return."""
    records = stream_table(spark, records_dir, RAW_RATES, files_per_batch)
    return rates.maintain_latest_snapshot(records, snapshot_dir, checkpoint_dir)


def follow_arrivals(
    spark: SparkSession,
    records_dir: str,
    monitor_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update the daily ingestion metrics: volume, invalid records and quote age."""
    records = stream_table(spark, records_dir, RAW_RATES, files_per_batch)
    return rates.monitor_ingestion(records, monitor_dir, checkpoint_dir)


def follow_revisions(
    spark: SparkSession,
    records_dir: str,
    seen_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update the revision alerts for quotes received with conflicting rates."""
    records = stream_table(spark, records_dir, RAW_RATES, files_per_batch)
    return rates.alert_on_revisions(records, seen_dir, alerts_dir, checkpoint_dir)


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str = ""
) -> DataFrame:
    """Run a predefined query on a directory of tables and optionally save the result as Parquet."""
    return _write_and_reload(
        QUERIES[_validate_choice(QUERIES, name)](spark, data_dir), output_dir
    )


def analysis(
    spark: SparkSession,
    name: str,
    rates_path: str,
    output_dir: str = "",
    as_of: date | None = None,
    since: date | None = None,
    parameters: str = "{}",
) -> DataFrame:
    """Run an analysis on a processed table and optionally save the result as Parquet.

    Pass parameters other than the two dates as a JSON object, such as {"currencies": ["USD"]}.
    """
    dates = {key: day for key, day in {"as_of": as_of, "since": since}.items() if day}
    name = _validate_choice(ANALYSES, name)
    kwargs = json.loads(parameters) | dates
    if output_dir:
        return save_analysis(spark, name, rates_path, output_dir, **kwargs)
    return run_analysis(name, read_processed(spark, rates_path), **kwargs)


def _validate_choice(choices: Collection[str], name: str) -> str:
    if name not in choices:
        raise SystemExit(f"{name} is unknown; choose from {', '.join(sorted(choices))}")
    return name


def _write_and_reload(df: DataFrame, output_dir: str) -> DataFrame:
    if not output_dir:
        return df
    replace_table(df, output_dir)
    return df.sparkSession.read.parquet(output_dir)


JOBS: Mapping[str, Callable[..., object]] = {
    "daily": daily.run_daily,
    "ingest": ingest.ingest,
    "catalog": cataloguing.catalog_raw_zone,
    "audit": audit,
    "validate": ingest.validate_records,
    "compact": ingest.compact_records,
    "retain": retain,
    "process": processing.process_raw_zone,
    "rebuild": processing.rebuild_processed,
    "upsert": upsert,
    "update": update,
    "register": processing.register_processed,
    "analysis": analysis,
    "analyses": reports.run_standard_analyses,
    "report": reports.run_statistical_report,
    "matrices": reports.export_square_matrices,
    "dashboard": dashboard.refresh_dashboard,
    "follow-payloads": follow_payloads,
    "follow-snapshots": follow_snapshots,
    "follow-processed": follow_processed,
    "follow-market": follow_market,
    "follow-arrivals": follow_arrivals,
    "follow-revisions": follow_revisions,
    "query": query,
}

# Path arguments for datasets that a job may scan in full.
_INPUT_PARAMETERS = {
    "data_dir",
    "history_dir",
    "payloads_dir",
    "payloads_path",
    "rates_path",
    "raw_dir",
    "records_dir",
    "records_path",
    "seen_dir",
    "snapshot_dir",
}
_ARGUMENT_TYPES = {
    str: str,
    int: int,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="fxspark")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            converter = _ARGUMENT_TYPES[parameter.annotation]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            else:
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option, type=converter, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print a preview of its result."""
    arguments = vars(build_parser().parse_args(argv))
    job_name = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(f"fxspark {job_name}")
    input_bytes = sum(
        storage.size(spark, arguments[key])
        for key in _INPUT_PARAMETERS & arguments.keys()
    )
    with default_settings(spark, shuffle_size(spark, input_bytes)):
        result = JOBS[job_name](spark, **arguments)
        if isinstance(result, DataFrame):
            result.show()
        else:
            print(result)
