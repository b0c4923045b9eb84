"""Tests for the command-line interface."""

import inspect
from datetime import date, datetime

import pytest

from fxspark import cli
from fxspark.operators.features import enrich
from fxspark.queries.definitions import load_sql_definition
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_parsed_arguments_match_job_signature():
    args = cli.build_parser().parse_args(
        "report in out 2024-07-01 --since 2023-06-01".split()
    )
    assert vars(args) == {
        "job": "report",
        "rates_path": "in",
        "output_dir": "out",
        "as_of": datetime(2024, 7, 1),
        "since": date(2023, 6, 1),
    }


def test_query_writes_and_prints_result(spark, sample_dir, tmp_path, capsys):
    cli.main(["query", "rates_overview", sample_dir, "--output-dir", str(tmp_path)])

    assert "unique_currencies" in capsys.readouterr().out
    expected = run_sql(load_sql_definition("rates_overview"), sample_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


def test_unknown_query_error_lists_available_queries(sample_dir):
    with pytest.raises(SystemExit, match="rates_overview"):
        cli.main(["query", "nonsense", sample_dir])


@pytest.mark.parametrize(
    "job, tables_read",
    [
        ("upsert", 2),
        ("update", 2),
        ("follow-payloads", 2),
        ("follow-snapshots", 1),
        ("follow-processed", 2),
        ("follow-market", 2),
        ("follow-arrivals", 1),
        ("follow-revisions", 2),
    ],
)
def test_merge_and_streaming_shuffles_use_total_input_size(
    tmp_path, monkeypatch, job, tables_read
):
    def exit_with_input_size(spark, input_bytes):
        raise SystemExit(f"{input_bytes} bytes")

    monkeypatch.setattr(cli, "shuffle_size", exit_with_input_size)
    (tmp_path / "table").write_bytes(bytes(100))
    _, *parameters = inspect.signature(cli.JOBS[job]).parameters.values()
    paths = [str(tmp_path) for param in parameters if param.default is param.empty]
    options = ["--files-per-batch", "3"] if job.startswith("follow") else []
    with pytest.raises(SystemExit, match=f"^{100 * tables_read} bytes"):
        cli.main([job, *paths, *options])
