"""Queries for the dashboard's worksheets, KPIs and filter totals."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import dashboard, signals
from fxspark.operators.features import LONG_SPAN, with_daily_return, with_volatility
from fxspark.operators.rolling import last_quotes
from fxspark.operators.summaries import series_profile
from fxspark.plans.dashboard import refresh_dashboard
from fxspark.queries import inputs
from fxspark.workspace import scratch_dir


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six worksheet tables and return the KPIs per base currency."""
    return refresh_dashboard(
        spark,
        inputs.location(data_dir, "raw_rates"),
        scratch_dir(spark),
        inputs.AS_OF.date(),
    )


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's latest rate, daily return and volatility."""
    recent_quotes = last_quotes(inputs.quotes(spark, data_dir), LONG_SPAN + 1)
    return dashboard.market_snapshot(with_volatility(with_daily_return(recent_quotes)))


def rate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's history with both moving averages and an index rebased to 100."""
    return dashboard.rate_trends(inputs.load_moving_averages(spark, data_dir))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each base's currencies as high, medium or low risk."""
    return dashboard.risk_levels(series_profile(inputs.frame(spark, data_dir)))


def risk_return_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each currency a quadrant relative to its base's median return and volatility."""
    return dashboard.risk_return_quadrants(
        series_profile(inputs.frame(spark, data_dir))
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a currency's short and long moving averages cross."""
    return signals.moving_average_crossovers(
        inputs.load_moving_averages(spark, data_dir)
    )


def quarterly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's mean daily return by year and quarter."""
    return dashboard.quarterly_performance(inputs.load_returns(spark, data_dir))


def daily_market_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining currencies per day."""
    return dashboard.daily_sentiment(inputs.load_returns(spark, data_dir))


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard metrics for every combination of base, currency and quarter."""
    return dashboard.filter_totals(inputs.load_volatilities(spark, data_dir))
