"""Test that approximate operators stay within their documented error bounds."""

import itertools
from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fxspark.operators import similarity, sketches
from fxspark.operators.features import with_daily_return
from fxspark.operators.portfolios import minimum_risk_portfolio
from fxspark.operators.segmentation import cluster_series
from fxspark.operators.similarity import similar_series
from fxspark.queries import inputs, risk
from fxspark.schemas import QUOTE_KEY, SERIES_KEY
from tests import market
from tests.comparison import assert_same_rows


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_returns_within_rank_error(spark, data_dir):
    returns = inputs.load_returns(spark, data_dir)
    returns_by_currency = dict(
        list(returns.toPandas().groupby("target_currency").daily_return)
    )
    estimates = sketches.return_quantiles(returns).collect()

    assert len(estimates) == len(returns_by_currency)
    for row in estimates:
        values = np.sort(returns_by_currency[row.target_currency])
        assert row.return_count == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_cardinalities_are_within_five_percent(spark, data_dir):
    valid_df = inputs.load_valid_records(spark, data_dir)
    estimates = sorted(sketches.raw_cardinalities(valid_df).collect())
    seen_keys = set()
    partitions = valid_df.toPandas().groupby(["run_year", "run_month"])
    for row, (partition_key, records) in zip(estimates, partitions, strict=True):
        quote_keys = set(records[list(QUOTE_KEY)].itertuples(index=False))
        seen_keys |= quote_keys
        assert row[:3] == (*partition_key, len(records))
        exact_counts = (
            len({key[:2] for key in quote_keys}),
            len(quote_keys),
            len(seen_keys),
        )
        assert row[3:] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_cardinalities_ignore_duplicates_and_row_order(spark, larger_sample_dir):
    valid_df = inputs.load_valid_records(spark, larger_sample_dir)
    variants = (
        valid_df,
        valid_df.union(valid_df).repartition(7),
        valid_df.orderBy("exchange_rate").coalesce(1),
    )
    expected, *results = (
        sketches.raw_cardinalities(df).drop("valid_records") for df in variants
    )
    for actual in results:
        assert_same_rows(actual, expected)


def assert_near_optimal_matches(returns, matches):
    grouped = returns.toPandas().groupby(list(SERIES_KEY))
    eligible = grouped.filter(
        lambda series: len(series) > 50 and series.daily_return.any()
    )
    pivoted = eligible.pivot(
        index=list(SERIES_KEY), columns="trade_date", values="daily_return"
    ).fillna(0)
    vectors = pivoted.to_numpy() / np.linalg.norm(pivoted, axis=1, keepdims=True)
    bases = pivoted.index.get_level_values(0).to_numpy()
    cosines = np.where(bases[:, None] != bases, vectors @ vectors.T, -np.inf)

    actual = matches.toPandas().sort_values([*SERIES_KEY, "similarity_rank"])
    query_idx = pivoted.index.get_indexer(
        list(zip(actual.base_currency, actual.target_currency))
    )
    match_idx = pivoted.index.get_indexer(
        list(zip(actual.other_base, actual.other_target))
    )
    counts = np.minimum(5, np.isfinite(cosines).sum(axis=1))

    assert list(actual.similarity_rank) == [
        rank + 1 for count in counts for rank in range(count)
    ]
    assert len(set(zip(query_idx, match_idx))) == len(actual)
    assert (actual.groupby(list(SERIES_KEY)).similarity.diff().dropna() <= 0).all()
    np.testing.assert_allclose(
        actual.similarity, cosines[query_idx, match_idx], atol=1e-12
    )
    assert (
        actual.similarity.clip(0).sum() >= 0.9 * np.sort(cosines)[:, -5:].clip(0).sum()
    )


@pytest.mark.parametrize(
    "index", [{}, {"cell_size": 4}, {"cell_size": 4, "branching": 3}]
)
def test_similar_series_returns_near_optimal_matches(spark, data_dir, index):
    returns = inputs.load_returns(spark, data_dir)
    assert_near_optimal_matches(returns, similar_series(returns, **index))


def make_returns(spark, return_matrix, bases):
    """Build a daily returns DataFrame with one series per row of `return_matrix`."""
    num_series, num_days = return_matrix.shape
    columns = {
        "base_currency": np.repeat(bases.astype(str), num_days),
        "target_currency": np.repeat(np.arange(num_series).astype(str), num_days),
        "trade_date": market.date_range(num_days) * num_series,
        "daily_return": return_matrix.ravel(),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(4)


@pytest.mark.parametrize("cohesion, most_probes", [(2, 8), (0, 32)])
def test_similar_series_scales_with_and_without_clusters(
    spark, monkeypatch, cohesion, most_probes
):
    rng = np.random.default_rng(0)
    route_spy = Mock(wraps=similarity._route)
    centroids = rng.choice(rng.normal(size=(40, 60)), 3000)
    return_matrix = cohesion * centroids + rng.normal(size=centroids.shape)
    returns = make_returns(spark, return_matrix, np.arange(3000) // 10)
    monkeypatch.setattr(similarity, "_route", route_spy)

    assert_near_optimal_matches(returns, similar_series(returns))
    assert route_spy.call_args.args[-1] <= most_probes


def assert_minimum_variance(returns, portfolio):
    """Assert that each portfolio's variance is at most its covariance with any member, within tolerance."""
    portfolios_by_base = dict(
        list(portfolio.toPandas().set_index("target_currency").groupby("base_currency"))
    )
    for base, quotes in returns.toPandas().groupby("base_currency"):
        pivoted = quotes.pivot(
            index="trade_date", columns="target_currency", values="daily_return"
        )
        member_returns = pivoted.loc[
            :, (pivoted.count() > 50) & (pivoted.nunique() > 1)
        ].fillna(0)
        if member_returns.empty:
            continue
        actual = portfolios_by_base.pop(base).sort_index()
        portfolio_returns = member_returns @ actual.weight
        assert actual.weight.min() >= 0 and actual.weight.sum() == pytest.approx(
            1, abs=1e-9
        )
        np.testing.assert_allclose(actual.member_volatility, member_returns.std())
        np.testing.assert_allclose(
            actual.portfolio_volatility, portfolio_returns.std(), atol=1e-12
        )
        assert (
            portfolio_returns.std() < 1e-6
            or portfolio_returns.var()
            <= 1.001 * member_returns.apply(portfolio_returns.cov).min()
        )
    assert not portfolios_by_base


def test_portfolios_have_minimum_variance(spark, data_dir):
    returns = inputs.load_recent_returns(spark, data_dir)
    assert_minimum_variance(returns, risk.minimum_risk_portfolio(spark, data_dir))


def test_portfolios_converge_when_series_count_exceeds_block_size(spark):
    # One base has a non-diversifiable common factor; the other can be hedged to zero variance.
    rng = np.random.default_rng(0)
    bases = np.arange(600) // 300
    return_matrix = rng.normal(size=(600, 60)) + np.outer(
        bases, 2 * rng.normal(size=60)
    )
    return_matrix *= 10 ** rng.uniform(-1, 2, size=(600, 1))
    return_matrix[301] = return_matrix[300]
    returns = make_returns(spark, return_matrix, bases)
    assert_minimum_variance(returns, minimum_risk_portfolio(returns, block_size=32))


def test_similar_series_is_empty_for_single_base_currency(spark):
    records = market.make_random_walks(
        "EUR", [f"C{index}" for index in range(12)], 70, seed=0
    )
    assert similar_series(
        with_daily_return(market.quotes(spark, records)), cell_size=4
    ).isEmpty()


def test_similar_series_handles_base_currency_skew(spark):
    records = market.make_random_walks(
        "EUR", [f"C{index}" for index in range(80)], 70, seed=0
    )
    usd_start = market.FIRST_DAY + timedelta(60)
    records += market.make_random_walks(
        "USD", ["AAA", "BBB", "CCC"], 70, seed=1, start=usd_start
    )
    returns = with_daily_return(market.quotes(spark, records))
    assert_near_optimal_matches(returns, similar_series(returns, cell_size=4))


def standardize_features(segments):
    features = np.column_stack([np.log(segments.avg_volatility), segments.sharpe_ratio])
    return (features - features.mean(axis=0)) / features.std(axis=0)


def compute_inertia(points, labels):
    return sum(
        np.var(points[labels == k], axis=0).sum() * np.sum(labels == k)
        for k in set(labels)
    )


def make_profile(spark, features):
    rows = ((str(index), *pair) for index, pair in enumerate(features))
    schema = (
        "target_currency STRING, volatility_30d_mean DOUBLE, daily_return_mean DOUBLE"
    )
    constants = {
        "base_currency": "EUR",
        "exchange_rate_count": 99,
        "daily_return_std": 1.0,
    }
    columns = {name: lit(value) for name, value in constants.items()}
    return market.frame(spark, rows, schema).withColumns(columns)


def test_segmentation_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    segments = risk.currency_segmentation(spark, data_dir).toPandas()
    points = standardize_features(segments)
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(200):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(25):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        best_inertia = min(best_inertia, compute_inertia(points, labels))

    assert set(segments.cluster_id) == set(range(5))
    assert (
        compute_inertia(points, segments.cluster_id.to_numpy()) <= 1.05 * best_inertia
    )


def test_segmentation_is_optimal_for_near_identical_series(spark):
    features = [
        (1.0, 0.0),
        (1.0001, 0.0),
        (1.0004, 0.0),
        (1.001, 0.0),
        (1.001, 0.0),
        (9.0, 1.0),
    ]
    features.append((9.0, 1.002))
    segments = cluster_series(make_profile(spark, features)).toPandas()
    points = standardize_features(segments)
    assignments = itertools.product(
        *(range(min(index + 1, 5)) for index in range(len(points)))
    )
    best_inertia = min(
        compute_inertia(points, np.array(labels)) for labels in assignments
    )

    assert compute_inertia(points, segments.cluster_id.to_numpy()) == pytest.approx(
        best_inertia
    )


def test_identical_series_share_one_cluster(spark):
    rows = cluster_series(make_profile(spark, [(0.3, 0.1)] * 9)).collect()
    assert [row.cluster_id for row in rows] == [0] * 9
