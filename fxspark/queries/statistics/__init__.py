"""Descriptive statistics and reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import features, segments, sketches, summaries
from fxspark.plans import analyses, reports
from fxspark.queries import inputs
from fxspark.workspace import scratch_dir


def rates_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data volume, date range and mean rate per base currency."""
    return summaries.overview(inputs.quotes(spark, data_dir))


def top_volatile_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each base's ten most volatile currencies, with their largest daily gain and loss."""
    return summaries.top_volatile(inputs.load_volatilities(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's mean rate, return and volatility by month."""
    return summaries.monthly_performance(inputs.load_volatilities(spark, data_dir))


def weekday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return and volatility by base currency and day of the week."""
    return summaries.weekday_effect(inputs.load_volatilities(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly return and volatility for user-defined currency segments."""
    segment_lookup = inputs.table(spark, data_dir, "currency_segments")
    return segments.segment_performance(
        inputs.load_volatilities(spark, data_dir), segment_lookup
    )


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's rate, return and volatility statistics and export them as CSV."""
    result = summaries.summary_stats(
        summaries.series_profile(inputs.frame(spark, data_dir))
    )
    return reports.export("summary_stats", result, scratch_dir(spark))


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each base's currencies by mean volatility and export the ranking as CSV."""
    result = summaries.volatility_ranking(
        summaries.series_profile(inputs.frame(spark, data_dir))
    )
    return reports.export("volatility_ranking", result, scratch_dir(spark))


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's total return and Sharpe ratio and export them as CSV."""
    result = summaries.performance_metrics(
        summaries.series_profile(inputs.frame(spark, data_dir))
    )
    return reports.export("performance_metrics", result, scratch_dir(spark))


def rolling_stats_majors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute major currencies' rolling means, standard deviation and volatility; export as CSV."""
    result = features.rolling_stats(inputs.frame(spark, data_dir))
    return reports.export("rolling_stats_majors", result, scratch_dir(spark))


def rates_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill rates over weekends, holidays and gaps to cover every calendar day."""
    return features.calendar_fill(inputs.quotes(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles per target currency across all base currencies."""
    return sketches.return_quantiles(inputs.load_returns(spark, data_dir))


def statistical_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all statistical analyses and return summary metrics per base currency."""
    return reports.run_statistical_report(
        spark, inputs.location(data_dir, "raw_rates"), scratch_dir(spark), inputs.AS_OF
    )
