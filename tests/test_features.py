"""Tests for returns, rolling statistics, slicing and forward fill."""

from datetime import date

import pytest
from pyspark.sql.functions import avg, col, stddev_samp

from fxspark.operators import features
from fxspark.operators.quotes import (
    latest_quotes,
    split_valid_invalid,
    valid_records,
    with_rejection_reason,
)
from fxspark.operators.rolling import series_window, with_rolling_stats
from fxspark.operators.summaries import performance_metrics, series_profile
from fxspark.queries import inputs
from fxspark.schemas import QUOTE_KEY
from tests import market
from tests.comparison import assert_same_rows


def test_enrich_worked_example_across_year_boundary(spark):
    enriched = (
        features.enrich(market.make_worked_example(spark))
        .orderBy(*QUOTE_KEY)
        .toPandas()
    )

    assert list(enriched.daily_return) == pytest.approx(
        [0, 10, -20, 25, 0, 0, 10, -10, 0]
    )
    assert list(enriched.moving_avg_7d) == pytest.approx(
        [50, 52.5, 149 / 3, 51, 51.8, 100, 105, 103, 102]
    )
    assert list(enriched.volatility_30d) == pytest.approx(
        [0, 7.071068, 15.275252, 18.874586, 16.431677, 0, 7.071068, 10, 8.164966]
    )
    calendar = enriched[
        ["day_of_week", "month_name", "quarter", "year", "month"]
    ].values.tolist()
    assert calendar[:2] == [
        ["Fri", "December", 4, 2022, 12],
        ["Mon", "January", 1, 2023, 1],
    ]


def test_performance_metrics_match_worked_example(spark):
    profile = series_profile(features.enrich(market.make_worked_example(spark)))
    metrics = performance_metrics(profile).orderBy("currency").toPandas()

    assert list(metrics.total_return_percent) == pytest.approx([10, -1])
    assert list(metrics.sharpe_ratio) == pytest.approx([0.182574, 0], abs=1e-6)


@pytest.mark.parametrize("size", [1, 2, 7, 9, 11, 30, 47])
def test_rolling_stats_match_builtin_window_aggregates(spark, size):
    quotes = market.quotes(
        spark, market.make_random_walks("EUR", ["USD", "GBP"], 70, seed=size)
    )
    window = series_window().rowsBetween(1 - size, 0)
    expected = quotes.withColumns(
        {
            "m": avg("exchange_rate").over(window),
            "d": stddev_samp("exchange_rate").over(window),
        }
    )
    actual = with_rolling_stats(quotes, "exchange_rate", size, mean="m", deviation="d")
    assert_same_rows(actual, expected)


def test_outlier_outside_window_does_not_affect_rolling_stats(spark):
    quotes = market.quotes(spark, market.series("EUR", "USD", [0.1, 1e12] + [0.1] * 40))
    stats = with_rolling_stats(
        quotes, "exchange_rate", 30, mean="m", deviation="d"
    ).orderBy("trade_date")

    assert {(row.m, row.d) for row in stats.collect()[31:]} == {(0.1, 0.0)}


def test_returns_and_volatility_are_scale_invariant(spark):
    quotes = market.quotes(spark, market.make_random_walks("EUR", ["USD"], 50, seed=1))
    scaled = quotes.withColumn("exchange_rate", col("exchange_rate") * 1234.5)
    columns = (*QUOTE_KEY, "daily_return", "volatility_30d")

    assert_same_rows(*(features.enrich(df).select(*columns) for df in (quotes, scaled)))


def test_latest_quotes_ignores_duplicates_and_row_order(spark, awkward_dir):
    valid_df = inputs.load_valid_records(spark, awkward_dir)
    assert_same_rows(
        latest_quotes(valid_df.union(valid_df).repartition(5)), latest_quotes(valid_df)
    )


def test_split_valid_invalid_matches_valid_records(spark, awkward_dir):
    records = inputs.table(spark, awkward_dir, "raw_rates")
    assert_same_rows(
        split_valid_invalid(with_rejection_reason(records))[0], valid_records(records)
    )


def test_slice_rates_is_inclusive_and_preserves_precomputed_returns(spark):
    processed = features.enrich(market.make_worked_example(spark))
    sliced = features.slice_rates(
        processed, date(2023, 1, 2), date(2023, 1, 3), ["USD"], ["EUR"]
    )

    assert [row.daily_return for row in sliced.orderBy("trade_date").collect()] == [
        10,
        -10,
    ]
    assert features.slice_rates(processed, bases=["USD"]).isEmpty()


def test_forward_fill_stays_within_a_series(spark):
    values = {"GBP": [None, 2.0, market.NAN, 3.0], "USD": [None, None, 5.0, None]}
    rows = [
        ("EUR", target, day, value)
        for target, column in values.items()
        for day, value in zip(market.date_range(4), column)
    ]
    schema = "base_currency STRING, target_currency STRING, trade_date DATE, volatility_30d DOUBLE"
    filled = features.forward_fill(market.frame(spark, rows, schema))
    sorted_rows = filled.orderBy(*QUOTE_KEY).collect()

    assert [row.volatility_30d for row in sorted_rows] == [0, 2, 2, 3, 0, 0, 5, 5]
    assert tuple(features.missing_counts(filled).first()) == (5, 0)
