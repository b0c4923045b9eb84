"""Test that task count, not task size, grows with the input and that jobs avoid extra shuffles."""

import re
from datetime import date, datetime
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    collect_list,
    size,
    spark_partition_id,
    struct,
    unix_date,
)

from fxspark import partitioning
from fxspark.operators import features, quotes, similarity
from fxspark.operators.features import enrich
from fxspark.plans.refresh import refresh_processed
from fxspark.queries import inputs
from fxspark.queries.definitions import load_sql_definition
from fxspark.queries.index import QUERIES
from fxspark.schemas import RAW_RATES, SERIES_KEY
from fxspark.sources import storage
from fxspark.sources.rates import read_processed
from fxspark.workspace import cached, materialize
from tests import market
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def many_tasks(spark, awkward_dir, monkeypatch):
    """Size tasks so the edge-case dataset needs three per core, and return the total task count."""
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    input_bytes = storage.size(spark, inputs.location(awkward_dir, "raw_rates"))
    monkeypatch.setattr(partitioning, "BYTES_PER_TASK", input_bytes / (num_tasks - 0.5))
    return num_tasks


@pytest.fixture
def writes(monkeypatch, plan_of):
    """Return a list that captures the physical plan of each Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def run_and_verify(spark, name, data_dir):
    """Run a query, verify it against its SQL definition and return the result."""
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(result.select("*"), run_sql(load_sql_definition(name), data_dir))
    return result


def count_shuffles(*plans):
    return sum(len(re.findall(r"\bExchange ", plan)) for plan in plans)


def test_series_partition_count_scales_with_input_size(spark, awkward_dir, many_tasks):
    rates = inputs.load_volatilities(spark, awkward_dir)
    series_partitions = rates.select(*SERIES_KEY, spark_partition_id()).distinct()

    assert rates.rdd.getNumPartitions() == many_tasks
    assert series_partitions.count() == rates.select(*SERIES_KEY).distinct().count()


def test_repartition_by_size_ignores_join_size_estimates(spark, plan_of):
    ids = spark.range(100_000)
    joined = ids.join(ids, "id")
    with cached(joined.where("id > 0")) as lazily_cached:
        for df in (lazily_cached, materialize(joined)):
            assert "REPARTITION_BY_COL" in plan_of(
                partitioning.repartition_by_size(df, col("id") % 7)
            )


def test_input_of_unknown_size_uses_few_partitions(spark, many_tasks):
    records = spark.createDataFrame(market.series("EUR", "USD", [1.0, 2.0]), RAW_RATES)
    repartitioned = partitioning.repartition_by_size(records, *SERIES_KEY)

    assert repartitioned.rdd.getNumPartitions() < many_tasks
    assert_same_rows(repartitioned, records)


def test_upsert_shuffles_once_per_merge_without_joins(spark, awkward_dir, writes):
    run_and_verify(spark, "rates_upsert", awkward_dir)
    assert count_shuffles(*writes) == 2 and "Join" not in "".join(writes)


def test_merge_deduplicates_before_shuffling(spark, monkeypatch):
    day = date(2023, 1, 2)
    early = datetime(2023, 1, 2)
    late = datetime(2023, 1, 3)
    observations = [(9.0, None), (8.0, early), (2.0, late), (1.0, late)] * 5
    rows = [
        (day.isoformat(), "EUR", "USD", rate, 2023, 1, ingested_at)
        for rate, ingested_at in observations
    ]
    records = quotes.valid_records(market.frame(spark, rows, RAW_RATES)).toArrow()
    monkeypatch.setattr(quotes, "_PORTION", 8)
    deduplicated = quotes._deduplicate_batches(records.combine_chunks().to_batches(4))

    assert [batch["exchange_rate"].to_pylist() for batch in deduplicated] == [[2.0]] * 3


def test_refreshing_most_series_shuffles_quotes_once(spark, tmp_path, writes):
    existing_records = market.make_random_walks(
        "EUR", ["USD", "GBP", "JPY"], 40, seed=1, start=date(2023, 1, 1)
    )
    new_records = market.make_random_walks(
        "EUR", ["USD", "GBP"], 5, seed=2, start=date(2023, 2, 20)
    )
    for records in (existing_records, new_records):
        batch_df = market.frame(spark, records, RAW_RATES)
        processed = refresh_processed(
            batch_df, f"{tmp_path}/history", f"{tmp_path}/processed"
        )

    assert [count_shuffles(plan) for plan in writes if "Window" in plan] == [1, 1]
    assert_same_rows(
        processed, enrich(market.quotes(spark, existing_records + new_records))
    )


POOLED_QUERIES = ["market_group_correlation", "region_cohesion", "region_correlation"]


@pytest.mark.parametrize("name", [*POOLED_QUERIES, "basket_diversification"])
def test_daily_aggregation_runs_only_after_shuffle(spark, awkward_dir, plan_of, name):
    stages = re.split(r"\bExchange ", plan_of(run_and_verify(spark, name, awkward_dir)))
    (series_stage,) = (stage for stage in stages if "lag(" in stage)
    assert "Aggregate" not in series_stage


@pytest.mark.parametrize(
    "name", ["return_outliers", "peer_volatility_alerts", "rate_trends"]
)
def test_series_window_task_count_scales_with_input_size(
    spark, awkward_dir, many_tasks, name
):
    assert run_and_verify(spark, name, awkward_dir).rdd.getNumPartitions() == many_tasks


def test_similarity_search_does_not_shuffle_series_to_compute_cell_sizes(
    spark, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    series_with_cells = session.createDataFrame(
        [
            ("EUR", "USD", [1, 2], [3.0, 4.0], [0]),
            ("GBP", "USD", [1, 2], [4.0, 3.0], [0]),
        ],
        [*SERIES_KEY, "days", "values", "cells"],
    )
    matches = similarity._search_probed_cells(
        series_with_cells, series_with_cells, count=1, cell_size=2
    )

    assert "SortMergeJoin" not in plan_of(matches)
    assert [row.similarity for row in matches.collect()] == pytest.approx([0.96, 0.96])


@pytest.fixture
def large_input(spark, tmp_path, monkeypatch):
    """Return a session and a data directory whose one rates file needs about four tasks per core."""
    cores = spark.sparkContext.defaultParallelism
    targets = ["USD", "CAD", "GBP", "JPY"]
    records = [
        row
        for n in range(4 * cores)
        for row in market.make_random_walks(f"B{n}", targets, 60, seed=n)
    ]
    records += market.make_edge_case_records()
    data_dir = market.write_input_tables(tmp_path, raw_rates=records)
    path = inputs.location(data_dir, "raw_rates")
    pq.write_table(pq.read_table(path), path, row_group_size=25)
    monkeypatch.setattr(
        partitioning, "BYTES_PER_TASK", storage.size(spark, path) / (3.5 * cores)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return session, data_dir


def track_sort_task_shares(monkeypatch, module):
    """Record each `latest_quotes` input partition's row count relative to the per-core average."""
    shares = []

    def latest_quotes_spy(valid_df):
        counts = [
            row["count"]
            for row in valid_df.groupBy(spark_partition_id()).count().collect()
        ]
        cores = valid_df.sparkSession.sparkContext.defaultParallelism
        shares.extend(count * cores / sum(counts) for count in counts)
        return quotes.latest_quotes(valid_df)

    monkeypatch.setattr(f"{module}.latest_quotes", latest_quotes_spy)
    return shares


SORTING_QUERIES = [
    "region_cohesion",
    "region_correlation",
    "return_outliers",
    "rate_trends",
]


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_sort_task_count_scales_with_input_size(large_input, monkeypatch, name):
    session, data_dir = large_input
    original_conf = session.conf.getAll
    shares = track_sort_task_shares(monkeypatch, "fxspark.queries.inputs")
    run_and_verify(session, name, data_dir)
    assert max(shares) < 0.5 and session.conf.getAll == original_conf


@pytest.fixture
def scattering(spark):
    """Return a session with AQE coalescing disabled, so even short series span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def has_contiguous_sorted_series(rates):
    """Return whether the rows of each series are contiguous and sorted by date."""
    rows = rates.select(struct(*SERIES_KEY), unix_date("trade_date")).collect()
    runs = [[day for _, day in run] for _, run in groupby(rows, key=lambda row: row[0])]
    return len(runs) == len({row[0] for row in rows}) and all(
        run == sorted(run) for run in runs
    )


def spy_on_feature(monkeypatch, function_name):
    """Patch a function in `features` and return a list that captures its input DataFrames."""
    input_dfs = []
    original_fn = getattr(features, function_name)

    def feature_spy(rates):
        input_dfs.append(rates)
        return original_fn(rates)

    monkeypatch.setattr(features, function_name, feature_spy)
    return input_dfs


@pytest.mark.parametrize("name", ["return_outliers"])
def test_returns_are_computed_from_contiguous_sorted_series(
    scattering, awkward_dir, monkeypatch, name
):
    input_dfs = spy_on_feature(monkeypatch, "with_daily_return")
    run_and_verify(scattering, name, awkward_dir)
    assert list(map(has_contiguous_sorted_series, input_dfs)) == [True]


def test_sort_key_collisions_do_not_mix_series(spark):
    candidates = spark.range(500_000).selectExpr(
        "'EUR' base_currency",
        "md5(string(id)) target_currency",
        "DATE'2023-01-02' trade_date",
    )
    targets = collect_list("target_currency").alias("targets")
    targets_by_sort_key = candidates.groupBy(partitioning.quote_sort_key()).agg(targets)
    colliding_targets = targets_by_sort_key.where(size("targets") > 1).first().targets
    rates = market.quotes(
        spark, market.make_random_walks("EUR", colliding_targets, 40, seed=1)
    )

    assert_same_rows(enrich(partitioning.repartition_by_series(rates)), enrich(rates))


def test_trends_are_computed_from_contiguous_sorted_series(
    scattering, awkward_dir, tmp_path, monkeypatch
):
    input_dfs = spy_on_feature(monkeypatch, "with_moving_averages")
    run_and_verify(scattering, "rate_trends", awkward_dir)
    derived = read_processed(scattering, inputs.location(awkward_dir, "raw_rates"))
    derived.repartition(4).write.parquet(f"{tmp_path}/processed")
    stored = read_processed(scattering, f"{tmp_path}/processed", by_series=True)

    assert list(map(has_contiguous_sorted_series, [*input_dfs, stored])) == [True] * 3
