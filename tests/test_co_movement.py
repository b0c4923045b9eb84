"""Test correlations, graphs and the dominant factor against manual and brute-force results."""

import csv
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql.functions import lit

from fxspark.functions.taxonomy import correlation_strength
from fxspark.operators import correlation, factors, matrices, networks, pooled
from fxspark.operators.features import with_daily_return
from fxspark.plans.reports import export_square_matrices
from fxspark.queries import inputs
from fxspark.queries.definitions import load_sql_definition
from tests import market
from tests.comparison import run_sql


def test_pairwise_and_zero_filled_correlations_differ_on_worked_example(spark):
    returns = with_daily_return(market.make_worked_example(spark))
    (pairwise,) = correlation.pair_correlations(returns, min_overlap=0).collect()
    zero_filled = (
        matrices.return_matrices(returns).where("currency1 < currency2").first()
    )

    assert (pairwise.overlapping_days, pairwise.correlation) == (
        4,
        pytest.approx(0.973329),
    )
    assert (zero_filled.correlation, zero_filled.covariance) == pytest.approx(
        (0.645497, 75)
    )


def test_pair_correlation_requires_more_than_50_overlapping_days(spark):
    rates = np.random.default_rng(0).uniform(1, 2, 60)
    lengths = {"AAA": 60, "BBB": 51, "CCC": 50}
    records = [
        row
        for code, n in lengths.items()
        for row in market.series("EUR", code, rates[:n])
    ]
    pairs = correlation.pair_correlations(
        with_daily_return(market.quotes(spark, records))
    )

    assert [(pair.currency1, pair.currency2) for pair in pairs.collect()] == [
        ("AAA", "BBB")
    ]


def test_correlation_strength_thresholds_are_exclusive(spark):
    labels = {
        0.81: "VERY_STRONG_POSITIVE",
        0.8: "STRONG_POSITIVE",
        0.2: "NEUTRAL",
        -0.4: "MODERATE_NEGATIVE",
        -0.8: "VERY_STRONG_NEGATIVE",
    }
    row = (
        spark.range(1)
        .select(*(correlation_strength(lit(value)) for value in labels))
        .first()
    )
    assert list(row) == list(labels.values())


def test_region_correlation_accepts_custom_regions(spark):
    returns = with_daily_return(market.make_worked_example(spark))
    (row,) = pooled.region_correlation(returns, regions={"ISLES": ["GBP"]}).collect()
    assert row[1:] == ("ISLES", "OTHER", pytest.approx(0.973329), 4)


def test_long_chain_of_correlated_series_forms_one_cluster(spark):
    noise = np.random.default_rng(0).normal(size=(60, 300))
    records = []
    for index in range(50):
        rates = np.exp(noise[index : index + 10].sum(axis=0).cumsum() / 1000)
        records += market.series("EUR", f"C{index * 7 % 50:02}", rates)
    returns = with_daily_return(market.quotes(spark, records))
    clusters = networks.correlation_clusters(returns, block_size=8).collect()

    assert {(row.cluster_id, row.cluster_size) for row in clusters} == {("C00", 50)}


@pytest.mark.parametrize("block_size", [3, 256])
def test_spanning_forest_matches_kruskal(spark, awkward_dir, block_size):
    pairs = run_sql(load_sql_definition("correlating_pairs"), awkward_dir).to_pylist()
    edges = [
        (
            pair["base_currency"],
            pair["currency1"],
            pair["currency2"],
            round(pair["pearson"], 4),
        )
        for pair in pairs
        if pair["currency1"] < pair["currency2"]
    ]
    components, expected = {}, []
    for base, src, dst, weight in sorted(edges, key=lambda edge: (-edge[3], edge)):
        left, right = (components.get((base, code), {code}) for code in (src, dst))
        if left != right:
            components.update({(base, code): left | right for code in left | right})
            expected.append((base, src, dst, weight))

    forest = networks.maximum_spanning_forest(
        inputs.load_returns(spark, awkward_dir), block_size=block_size
    )
    assert sorted(map(tuple, forest.collect())) == sorted(expected)


def assert_leading_eigenvectors(returns, result):
    returns_pdf = returns.toPandas()
    result = result.toPandas()
    eligible = returns_pdf.groupby(["base_currency", "target_currency"]).filter(
        lambda series: len(series) > 50 and series.daily_return.any()
    )
    assert set(result.base_currency) == set(eligible.base_currency)
    for base, quotes in eligible.groupby("base_currency"):
        pivoted = quotes.pivot(
            index="trade_date", columns="target_currency", values="daily_return"
        )
        matrix = pivoted.fillna(0).corr().to_numpy()
        eigenvalue = np.linalg.eigvalsh(matrix)[-1]
        actual = result[result.base_currency == base].sort_values("target_currency")

        assert list(actual.target_currency) == list(pivoted.columns)
        assert set(actual.members) == {len(matrix)}
        np.testing.assert_allclose(actual.explained_share, eigenvalue / len(matrix))
        np.testing.assert_allclose(
            matrix @ actual.loading, eigenvalue * actual.loading, atol=1e-9
        )
        assert np.linalg.norm(actual.loading) == pytest.approx(1)
        assert actual.loading.sum() >= 0


@pytest.mark.parametrize("block_size", [3, 4096])
def test_loadings_form_the_leading_eigenvector(spark, awkward_dir, block_size):
    returns = inputs.load_returns(spark, awkward_dir)
    assert_leading_eigenvectors(
        returns, factors.dominant_factor(returns, block_size=block_size)
    )


def test_dominant_factor_with_more_series_than_days(spark):
    records = market.make_random_walks(
        "EUR", [f"C{index}" for index in range(200)], 64, seed=0
    )
    returns = with_daily_return(market.quotes(spark, records))
    assert_leading_eigenvectors(
        returns, factors.dominant_factor(returns, block_size=100)
    )


def test_loadings_of_anticorrelated_pairs_have_non_negative_sum(spark):
    records = []
    for seed in range(30):
        log_rates, noise = (
            np.random.default_rng(seed).normal(size=(2, 60)).cumsum(axis=1) / 100
        )
        records += market.series(f"B{seed}", "UP", np.exp(log_rates))
        records += market.series(f"B{seed}", "DOWN", np.exp(noise / 2 - log_rates))
    returns = with_daily_return(market.quotes(spark, records))
    assert_leading_eigenvectors(returns, factors.dominant_factor(returns))


@pytest.mark.parametrize("measure", matrices.MEASURES)
def test_exported_csv_matrices_match_sql_definitions(
    spark, awkward_dir, tmp_path, measure
):
    export_square_matrices(
        spark, inputs.location(awkward_dir, "raw_rates"), str(tmp_path)
    )

    cells = {}
    for partition_dir in Path(tmp_path, f"measure={measure}").iterdir():
        (file,) = partition_dir.glob("*.csv")
        base = unquote(partition_dir.name.partition("=")[2]).replace(
            "__HIVE_DEFAULT_PARTITION__", ""
        )
        (index_name, *codes), *rows = csv.reader(
            file.read_text(encoding="utf-8").splitlines()
        )
        assert index_name == "currency" and [row[0] for row in rows] == codes == sorted(
            codes
        )
        for label, *values in rows:
            for code, value in zip(codes, values, strict=True):
                cells[base, label, code] = float(value) if value else None

    expected = run_sql(
        load_sql_definition(f"{measure}_matrix"), awkward_dir
    ).to_pylist()
    assert cells == pytest.approx(
        {tuple(row.values())[:3]: row[measure] for row in expected}
    )
