"""Test that the plans for skewed groups return the same rows as the default plans."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fxspark.operators import (
    correlation,
    groups,
    matrices,
    networks,
    quality,
    revisions,
)
from fxspark.operators.quotes import valid_records
from fxspark.queries import inputs
from fxspark.queries.definitions import load_sql_definition
from tests import market
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_tiles_of_one_base_span_multiple_partitions(
    spark, awkward_dir, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast_limit)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    returns = inputs.load_returns(session, awkward_dir)
    pairs = correlation.pair_correlations(
        returns.where("base_currency = 'EUR'"), block_size=2
    )
    assert len(set(pairs.select(spark_partition_id()).collect())) > 4


def test_tiled_pair_correlations(spark, awkward_dir):
    pairs = correlation.pair_correlations(
        inputs.load_returns(spark, awkward_dir), block_size=2
    )
    expected = run_sql(load_sql_definition("pair_correlation_strength"), awkward_dir)
    assert_same_rows(correlation.with_correlation_strength(pairs), expected)


def test_tiled_matrices(spark, awkward_dir):
    actual = matrices.return_matrices(
        inputs.load_recent_returns(spark, awkward_dir), 2
    ).toArrow()
    for measure in matrices.MEASURES:
        expected = run_sql(load_sql_definition(f"{measure}_matrix"), awkward_dir)
        assert_same_rows(actual.select([*correlation.PAIR, measure]), expected)


def test_tiled_clusters(spark, awkward_dir):
    clusters = networks.correlation_clusters(
        inputs.load_returns(spark, awkward_dir), block_size=2
    )
    assert_same_rows(
        clusters, run_sql(load_sql_definition("correlation_clusters"), awkward_dir)
    )


def test_consensus_without_sorting_or_broadcasting_any_group(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(quality, "BROADCAST_QUOTE_LIMIT", 0)
    consensus = quality.cross_rate_consensus(
        inputs.quotes(spark, awkward_dir), sort_limit=0
    )
    assert_same_rows(
        consensus, run_sql(load_sql_definition("usd_cross_rate_consensus"), awkward_dir)
    )


def test_sketched_medians_are_exact(spark):
    rng = np.random.default_rng(0)
    values = {
        "even": rng.lognormal(size=60_000),
        "odd": rng.normal(size=30_001),
        "tied": rng.integers(0, 3, 20_000).astype(float),
        "split": np.repeat([1.0, 2.0], 10_000),
        "pair": np.array([1.0, 4.0]),
        "single": np.array([3.0]),
    }
    rows = ((key, value) for key, column in values.items() for value in column)
    df = market.frame(spark, rows, "key STRING, value DOUBLE").repartition(6)
    medians = groups.sketched_medians(df, ["key"], "value", "median").collect()

    assert {row.key: (row.median, row.group_size) for row in medians} == {
        key: (np.median(column), len(column)) for key, column in values.items()
    }


def test_revision_history_with_hot_key(spark, tmp_path):
    rng = np.random.default_rng(0)
    day = date(2023, 1, 2)
    seconds = np.sort(rng.integers(0, 20_000, 3000)).tolist()
    rates = (1.0 + np.cumsum(rng.random(3000) < 0.1) % 3).tolist()
    records = [
        market.record(
            day, "EUR", "USD", rate, datetime(2023, 1, 2) + timedelta(seconds=second)
        )
        for second, rate in zip(seconds, rates)
    ]
    records += market.series("EUR", "GBP", [1, 2])
    data_dir = market.write_input_tables(tmp_path, raw_rates=records)
    valid_df = valid_records(inputs.table(spark, data_dir, "raw_rates"))

    history = revisions.revision_history(valid_df, hot_records=100)
    assert_same_rows(
        history, run_sql(load_sql_definition("rate_revision_history"), data_dir)
    )
