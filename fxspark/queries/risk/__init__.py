"""Risk queries covering outliers, high-volatility periods, tail risk and peer groups."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import portfolios, risk, segmentation, segments
from fxspark.operators.summaries import series_profile
from fxspark.queries import inputs


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that are outliers relative to the previous day's volatility."""
    return risk.return_outliers(inputs.load_volatilities(spark, data_dir))


def high_volatility_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained periods in which a currency's volatility was well above its normal level."""
    return risk.high_volatility_spells(inputs.load_volatilities(spark, data_dir))


def tail_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's value at risk, expected shortfall and maximum drawdown."""
    return risk.tail_risk(inputs.load_returns(spark, data_dir))


def peer_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a currency was unusually volatile relative to its segment."""
    segment_lookup = inputs.table(spark, data_dir, "currency_segments")
    return segments.peer_volatility_alerts(
        inputs.load_volatilities(spark, data_dir), segment_lookup
    )


def currency_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all series into five clusters by risk and risk-adjusted return."""
    return segmentation.cluster_series(
        series_profile(inputs.load_volatilities(spark, data_dir))
    )


def minimum_risk_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum-variance portfolio for each base currency."""
    return portfolios.minimum_risk_portfolio(
        inputs.load_recent_returns(spark, data_dir)
    )
