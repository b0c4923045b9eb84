"""Test the physical plan properties that determine how jobs scale."""

import re

import pytest

from fxspark.operators import dashboard, signals
from fxspark.operators.features import enrich
from fxspark.queries import inputs
from fxspark.queries.index import QUERIES
from fxspark.sources.rates import read_processed
from fxspark.workspace import cached

# Queries that need only two shuffles: one to deduplicate quotes and one to partition by series.
PER_SERIES_QUERIES = [
    "rate_trends",
    "rates_calendar_fill",
    "quarterly_performance",
    "moving_average_crossovers",
    "return_outliers",
    "high_volatility_spells",
    "tail_risk_profile",
    "forecast_backtest",
    "forecast_weight_fit",
    "crossover_backtest",
    "weekday_effect_significance",
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_enrichment_aggregates_before_shuffling_and_sorts_series_once(
    spark, sample_dir, plan_of
):
    window_stage, dedup_stage, scan_stage = plan_of(
        enrich(inputs.quotes(spark, sample_dir))
    ).split("Exchange")

    assert window_stage.count("Window [") == 3 and window_stage.count("Sort [") == 1
    assert "Window" not in dedup_stage
    assert "partial_max" in scan_stage


def test_validation_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(inputs.quotes(spark, sample_dir), "formatted")
    assert "GreaterThan(exchange_rate,0.0)" in plan and "run_year" not in plan


def test_year_boundary_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["year_boundary_check"](spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(quote_date,2022-12-30)" in plan


@pytest.mark.parametrize("name", PER_SERIES_QUERIES)
def test_per_series_queries_reuse_partitioning_and_stay_in_jvm(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange") == 2
    assert not re.search("Python|Arrow|Pandas|Join", plan)


@pytest.mark.parametrize("name", ["region_correlation", "market_group_correlation"])
def test_pooled_correlations_avoid_joins(spark, sample_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert "Join" not in plan and plan.count("FileScan") == 1
    assert plan.count("Exchange") == 4 and "rangepartitioning" not in plan


def test_worksheets_reuse_cached_table_partitioning(
    spark, sample_dir, tmp_path, plan_of
):
    enrich(inputs.quotes(spark, sample_dir)).write.parquet(f"{tmp_path}/processed")
    with cached(
        read_processed(spark, f"{tmp_path}/processed", by_series=True)
    ) as processed:
        processed.count()
        for worksheet in (dashboard.rate_trends, signals.moving_average_crossovers):
            assert (
                "Exchange"
                not in plan_of(worksheet(processed)).split("InMemoryRelation")[0]
            )
