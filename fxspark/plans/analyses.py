"""Run individual analyses by name, directly on a processed table."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import (
    correlation,
    dashboard,
    factors,
    forecasting,
    horizons,
    matrices,
    networks,
    pooled,
    portfolios,
    risk,
    segmentation,
    signals,
    similarity,
    summaries,
)
from fxspark.operators.features import analysis_frame, calendar_fill, rolling_stats
from fxspark.operators.quotes import valid_records
from fxspark.plans.processing import publish_processed
from fxspark.plans.reports import STANDARD_ANALYSES
from fxspark.sources import storage
from fxspark.sources.catalog import DEFAULT_DATABASE
from fxspark.sources.rates import is_processed
from fxspark.sources.tables import replace_table

_PROFILE_STEPS = (analysis_frame, summaries.series_profile)
_MATRIX_STEPS = (analysis_frame, matrices.return_matrices)


def _forecast(
    frame: DataFrame,
    as_of: date,
    currencies: Sequence[str] = forecasting.DEFAULT_CURRENCIES,
    weight: float = forecasting.LAST_RATE_WEIGHT,
) -> DataFrame:
    return forecasting.next_day_forecast(
        frame, datetime.combine(as_of, time()), currencies, weight
    )


def _build_report_summary(frame: DataFrame) -> DataFrame:
    return summaries.report_summary(frame, summaries.series_profile(frame))


# The operators applied, in order, to the processed table for each analysis.
ANALYSES: Mapping[str, Sequence[Callable[..., DataFrame]]] = {
    **{name: [analysis] for name, analysis in STANDARD_ANALYSES.items()},
    "summary_stats": [*_PROFILE_STEPS, summaries.summary_stats],
    "volatility_ranking": [*_PROFILE_STEPS, summaries.volatility_ranking],
    "performance_metrics": [*_PROFILE_STEPS, summaries.performance_metrics],
    "risk_levels": [*_PROFILE_STEPS, dashboard.risk_levels],
    "risk_return_quadrants": [*_PROFILE_STEPS, dashboard.risk_return_quadrants],
    "rolling_stats_majors": [analysis_frame, rolling_stats],
    "next_day_forecast": [analysis_frame, _forecast],
    "statistical_report": [analysis_frame, _build_report_summary],
    "returns_matrix": [analysis_frame, matrices.returns_grid],
    "return_matrices": _MATRIX_STEPS,
    "correlation_matrix": [*_MATRIX_STEPS, lambda moments: moments.drop("covariance")],
    "covariance_matrix": [*_MATRIX_STEPS, lambda moments: moments.drop("correlation")],
    "trailing_returns": [horizons.trailing_returns],
    "rates_calendar_fill": [calendar_fill],
    "quarterly_correlation_drift": [correlation.quarterly_correlation_drift],
    "minimum_risk_portfolio": [analysis_frame, portfolios.minimum_risk_portfolio],
    "diversification_partners": [
        correlation.pair_correlations,
        correlation.diversification_partners,
    ],
    "currency_segmentation": [summaries.series_profile, segmentation.cluster_series],
    "region_cohesion": [pooled.region_cohesion],
    "correlation_clusters": [networks.correlation_clusters],
    "dominant_return_factor": [factors.dominant_factor],
    "approx_similar_series": [similarity.similar_series],
    "market_snapshot": [dashboard.market_snapshot],
    "dashboard_kpis": [dashboard.market_snapshot, dashboard.market_kpis],
    "dashboard_filter_totals": [dashboard.filter_totals],
    "rate_trends": [dashboard.rate_trends],
    "quarterly_performance": [dashboard.quarterly_performance],
    "daily_market_sentiment": [dashboard.daily_sentiment],
    "moving_average_crossovers": [signals.moving_average_crossovers],
    "crossover_backtest": [signals.crossover_backtest],
    "forecast_backtest": [forecasting.forecast_backtest],
    "return_outliers": [risk.return_outliers],
    "high_volatility_spells": [risk.high_volatility_spells],
    "tail_risk_profile": [risk.tail_risk],
}


def get_analysis_parameters(name: str) -> dict[str, inspect.Parameter]:
    """Return the parameters accepted by any of an analysis' operators, keyed by name."""
    return {
        param.name: param
        for operator in ANALYSES[name]
        for param in _get_operator_parameters(operator)
    }


def run_analysis(name: str, processed: DataFrame, **parameters: object) -> DataFrame:
    """Run one of `ANALYSES` without repeating the cleaning or enrichment steps.

    Each parameter, such as the dates `as_of` and `since`, is passed to the operators that accept it.
    Raises `ValueError` if a parameter is unknown or a required one is missing.
    """
    _check_parameters(name, parameters)
    df = processed
    for operator in ANALYSES[name]:
        accepted_keys = parameters.keys() & {
            param.name for param in _get_operator_parameters(operator)
        }
        df = operator(df, **{key: parameters[key] for key in accepted_keys})
    return df


def save_analysis(
    spark: SparkSession,
    name: str,
    rates_path: str,
    output_dir: str,
    database: str = DEFAULT_DATABASE,
    **parameters: object,
) -> DataFrame:
    """Run an analysis on a processed table, overwrite `output_dir` and return the saved rows.

    The input is never modified: an output path that overlaps it raises `ValueError`. If `rates_path`
    contains raw records, they are first processed and published as `<output_dir>_processed`.
    """
    _check_parameters(name, parameters)
    _check_no_overlap(spark, rates_path, output_dir)
    rates_df = spark.read.parquet(rates_path)
    if not is_processed(rates_df):
        processed_dir = storage.sibling_path(output_dir, "processed")
        _check_no_overlap(spark, rates_path, processed_dir)
        rates_df = spark.table(
            publish_processed(valid_records(rates_df), processed_dir, database)
        )
    result_df = run_analysis(name, rates_df, **parameters)
    replace_table(result_df, output_dir)
    return spark.read.schema(result_df.schema).parquet(output_dir)


def _get_operator_parameters(
    operator: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    return list(inspect.signature(operator).parameters.values())[1:]


def _check_parameters(name: str, provided: Mapping[str, object]) -> None:
    accepted = get_analysis_parameters(name)
    if unknown := provided.keys() - accepted.keys():
        raise ValueError(f"{name} does not take {', '.join(sorted(unknown))}")
    if missing := {
        key for key, param in accepted.items() if param.default is param.empty
    } - set(provided):
        raise ValueError(f"{name} needs {', '.join(sorted(missing))}")


def _check_no_overlap(spark: SparkSession, source: str, output: str) -> None:
    outer, inner = sorted(
        f"{storage.qualify_path(spark, path).rstrip('/')}/" for path in (source, output)
    )
    if inner.startswith(outer):
        raise ValueError(f"the output {output} overlaps the input {source}")
