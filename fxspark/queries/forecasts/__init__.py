"""Forecast, trading signal and backtest queries."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import forecasting, signals
from fxspark.operators.features import ANALYSIS_START, slice_rates
from fxspark.plans import reports, training
from fxspark.queries import inputs
from fxspark.workspace import scratch_dir


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day rates for the watchlist currencies and export them as CSV."""
    quotes = slice_rates(inputs.quotes(spark, data_dir), ANALYSIS_START)
    result = forecasting.next_day_forecast(quotes, inputs.AS_OF)
    return reports.export("next_day_forecast", result, scratch_dir(spark))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-day forecast errors with a naive (no-change) baseline over the full history."""
    return forecasting.forecast_backtest(inputs.load_moving_averages(spark, data_dir))


def forecast_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each currency's forecast weight and compare it with the fixed weight on holdout data."""
    return forecasting.fit_forecast_weight(inputs.load_moving_averages(spark, data_dir))


def smoothing_forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune exponential smoothing per currency and return the best fit with its predicted rate."""
    return forecasting.tune_smoothing(inputs.quotes(spark, data_dir))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving-average crossover strategy against buy-and-hold."""
    return signals.crossover_backtest(inputs.load_moving_averages(spark, data_dir))


def weekday_effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each currency's returns on a weekday differ significantly from other days."""
    return signals.weekday_significance(inputs.load_returns(spark, data_dir))


def volatility_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions of volatility 30 quotes ahead."""
    rates = inputs.load_volatilities(spark, data_dir)
    return training.train_volatility_model(rates, inputs.HOLDOUT_START).predictions


def risk_level_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions of each currency's next-month risk level."""
    rates = inputs.load_volatilities(spark, data_dir)
    return training.train_risk_classifier(rates, inputs.HOLDOUT_START).predictions
