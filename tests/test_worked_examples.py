"""Test thresholds, weights and tie-breaking against hand-computed results, independently of SQL."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from fxspark.operators import dashboard, forecasting, risk, signals
from fxspark.operators.features import enrich
from fxspark.operators.summaries import series_profile
from fxspark.plans.reports import repair_volatility
from tests import market

METRICS_SCHEMA = "target_currency STRING, trade_date DATE, daily_return DOUBLE, volatility_30d DOUBLE"
DAYS = market.date_range(50)


def make_processed(spark, **rates):
    records = (
        row for target in rates for row in market.series("EUR", target, rates[target])
    )
    return enrich(market.quotes(spark, records))


def make_series_with_metrics(spark, **series):
    """Build one EUR-based series per target currency from (daily return, volatility) pairs."""
    rows = [
        (name, day, *pair)
        for name, pairs in series.items()
        for day, pair in zip(DAYS, pairs)
    ]
    constants = {"base_currency": lit("EUR"), "exchange_rate": lit(1.0)}
    return market.frame(spark, rows, METRICS_SCHEMA).withColumns(constants)


def collect_by_target(df, *columns):
    rows = df.select("target_currency", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1:] for row in rows}


def test_crossover_detection_starts_at_31st_quote(spark):
    rates = make_processed(
        spark,
        AT30=[1] * 29 + [2, 2],
        AT31=[1] * 30 + [2],
        FALL=[1] * 29 + [1.1, 0.5],
        TINY=[1] * 30 + [1 + 5e-9],
        SLIM=[1] * 30 + [1 + 2e-8],
    )
    assert collect_by_target(
        signals.moving_average_crossovers(rates), "trade_date", "direction"
    ) == {
        "AT31": (DAYS[30], "BULLISH"),
        "FALL": (DAYS[30], "BEARISH"),
        "SLIM": (DAYS[30], "BULLISH"),
    }


def test_outlier_detection_starts_at_31st_quote_and_flags_returns_above_five_sigma(
    spark,
):
    baseline = [(0.0, 2.0)]
    df = make_series_with_metrics(
        spark,
        AT30=baseline * 29 + [(99.0, 2.0)] + baseline,
        AT31=baseline * 30 + [(-10.5, 9.0)],
        FIVE=baseline * 30 + [(10.0, 1.0)],
        FLAT=[(0.0, 0.0)] * 30 + [(99.0, 9.0)],
    )
    actual = collect_by_target(risk.return_outliers(df), "trade_date", "score")
    assert actual == {"AT31": (DAYS[30], -5.25)}


def test_forecast_backtest_starts_at_31st_quote(spark):
    # The only forecast is 0.7 * 8 + 0.3 * 2 = 6.2, and the next rate is 5.
    rates = make_processed(spark, NONE=[1] * 31, ONE=[1] * 30 + [8, 5])
    columns = ("forecasts", "mae", "rmse", "mape_percent", "naive_mae")
    actual = collect_by_target(forecasting.forecast_backtest(rates), *columns)
    assert actual == {"ONE": pytest.approx((1, 1.2, 1.2, 24, 3))}


def test_next_day_forecast_requires_at_least_31_quotes(spark):
    rates = make_processed(spark, GBP=[1] * 30, USD=[99] + [1] * 29 + [8])
    (row,) = forecasting.next_day_forecast(rates, datetime(2024, 2, 28, 23)).collect()
    assert (row.currency, row.forecast_date) == ("USD", date(2024, 2, 29))
    assert row[3:7] == pytest.approx((6.2, 8, 2, 37 / 30))


def test_crossover_backtest_starts_at_30th_quote(spark):
    # The position is held through 2 -> 0.1 -> 0.2, when the short average falls below the long one.
    rates = make_processed(
        spark, NONE=[1] * 30, ONE=[1] * 29 + [2, 3], SOME=[1] * 29 + [2, 0.1, 0.2, 4]
    )
    columns = ("total_steps", "held_steps", "entries", "strategy_growth", "hold_growth")
    assert collect_by_target(signals.crossover_backtest(rates), *columns) == {
        "ONE": pytest.approx((1, 1, 1, 1.5, 1.5)),
        "SOME": pytest.approx((3, 2, 1, 0.1, 2)),
    }


def test_high_volatility_spell_requires_five_quotes_above_150_percent_of_mean(spark):
    low, high = [(0.0, 1.0)], [(0.0, 9.0)]
    df = make_series_with_metrics(
        spark,
        FOUR=low * 20 + high * 4 + low + high * 4,
        FIVE=low * 20 + high * 5 + low,
        EDGE=low * 5 + [(0.0, 3.0)] * 5,
        OVER=low * 5 + [(0.0, 3.1)] * 5,
    )
    columns = ("start_date", "end_date", "quotes", "is_open")
    assert collect_by_target(risk.high_volatility_spells(df), *columns) == {
        "FIVE": (DAYS[20], DAYS[24], 5, False),
        "OVER": (DAYS[5], DAYS[9], 5, True),
    }


def test_tail_size_is_five_percent_of_quotes_rounded_up(spark):
    losses = [(-2.0, 0.0), (-9.0, 0.0), (-4.0, 0.0), (-2.0, 0.0)]
    series = {
        f"N{count}": losses + [(1.0, 0.0)] * (count - 4) for count in (30, 31, 40, 41)
    }
    profile = risk.tail_risk(make_series_with_metrics(spark, **series))
    actual = collect_by_target(profile, "var_95", "expected_shortfall_95")
    assert actual == {"N31": (-4, -6.5), "N40": (-4, -6.5), "N41": (-2, -5)}


def test_risk_levels_put_larger_terciles_first_and_break_six_decimal_ties_by_currency(
    spark,
):
    volatilities = {"A": 1.0, "B": 2.0, "C": 2.0000004, "D": 2.000001}
    df = make_series_with_metrics(
        spark, **{name: [(0.0, value)] for name, value in volatilities.items()}
    )
    actual = collect_by_target(
        dashboard.risk_levels(series_profile(df)), "volatility_rank", "risk_level"
    )
    assert actual == {
        "D": (1, "HIGH"),
        "B": (2, "HIGH"),
        "C": (3, "MEDIUM"),
        "A": (4, "LOW"),
    }


def test_quadrants_classify_only_values_above_median_as_high(spark):
    # The median return is 2 (B and C tie), and the median volatility is midway between 2 and 3.
    means = {"A": (1.0, 9.0), "B": (2.0, 3.0), "C": (2.0, 2.0), "D": (2.5, 1.0)}
    df = make_series_with_metrics(
        spark, **{name: [pair] * 2 for name, pair in means.items()}
    )
    assert collect_by_target(
        dashboard.risk_return_quadrants(series_profile(df)), "quadrant"
    ) == {
        "A": ("LOW_RETURN_HIGH_RISK",),
        "B": ("LOW_RETURN_HIGH_RISK",),
        "C": ("LOW_RETURN_LOW_RISK",),
        "D": ("HIGH_RETURN_LOW_RISK",),
    }


def test_repair_volatility_forward_fills_per_series_and_logs_missing_counts(
    spark, caplog
):
    metrics_with_gaps = [(0.0, value) for value in (None, 2.0, market.NAN, None, 3.0)]
    with caplog.at_level("INFO", "fxspark"):
        repaired = repair_volatility(
            make_series_with_metrics(
                spark, A=metrics_with_gaps, B=metrics_with_gaps[:1]
            )
        )
    rows = repaired.orderBy("target_currency", "trade_date").collect()
    assert [row.volatility_30d for row in rows] == [0, 2, 2, 2, 3, 0]
    assert "4 before filling, 0 after" in caplog.text
