"""Reporting jobs: standard analyses, the statistical report and square matrix exports."""

import logging
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial, reduce
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fxspark.operators import features, matrices, pooled, summaries
from fxspark.operators.correlation import (
    PAIR,
    pair_correlations,
    with_correlation_strength,
)
from fxspark.operators.forecasting import next_day_forecast
from fxspark.operators.quotes import valid_records
from fxspark.operators.summaries import STATISTIC_PLACES, TOTAL_RETURN_PLACES
from fxspark.plans.concurrency import run_together
from fxspark.plans.processing import publish_processed, register_processed
from fxspark.schemas import BASE, SERIES_KEY
from fxspark.session import FILE_SPLIT_SETTINGS, default_settings
from fxspark.sources.catalog import DEFAULT_DATABASE
from fxspark.sources.exports import CsvLayout, export_csv, export_csv_lines
from fxspark.sources.rates import is_processed, read_processed
from fxspark.sources.tables import replace_table
from fxspark.workspace import cached, materialize

STANDARD_ANALYSES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "rates_overview": summaries.overview,
    "top_volatile_currencies": summaries.top_volatile,
    "monthly_performance": summaries.monthly_performance,
    "weekday_effect": summaries.weekday_effect,
    "region_correlation": pooled.region_correlation,
    "pair_correlation_strength": lambda df: with_correlation_strength(
        pair_correlations(df)
    ),
    "market_group_correlation": pooled.market_group_correlation,
}

EXPORTS = {
    "summary_stats": CsvLayout(SERIES_KEY, STATISTIC_PLACES),
    "volatility_ranking": CsvLayout(
        [BASE, "volatility_rank"], STATISTIC_PLACES, together=[BASE]
    ),
    "performance_metrics": CsvLayout(
        [BASE, "currency"], TOTAL_RETURN_PLACES, rounded=["total_return_percent"]
    ),
    "correlation_matrix": CsvLayout(PAIR),
    "covariance_matrix": CsvLayout(PAIR),
    "rolling_stats_majors": CsvLayout(
        [BASE, "currency", "trade_date"], skip_empty=True
    ),
    "next_day_forecast": CsvLayout(
        [BASE, "currency"],
        STATISTIC_PLACES,
        rounded=["predicted_rate", "average_7_day", "average_30_day"],
        headers={"average_7_day": "7_day_average", "average_30_day": "30_day_average"},
        skip_empty=True,
    ),
}
_MATRIX_FILE_KEY = ("measure", BASE)

log = logging.getLogger(__name__)


def run_standard_analyses(
    spark: SparkSession,
    rates_path: str,
    output_dir: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Run the seven standard analyses on the registered processed table and save each result.

    If `rates_path` holds raw records, the processed table is first built under `output_dir`.
    Returns the number of rows saved for each analysis.
    """
    rates = spark.read.parquet(rates_path)
    if is_processed(rates):
        table_name = register_processed(spark, rates_path, database)
    else:
        table_name = publish_processed(
            valid_records(rates), f"{output_dir}/processed", database
        )

    def run_analysis(name: str) -> DataFrame:
        result = STANDARD_ANALYSES[name](spark.table(table_name))
        replace_table(result, f"{output_dir}/{name}")
        saved = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
        return saved.agg(
            lit(name).alias("analysis_name"), count("*").alias("result_rows")
        )

    with default_settings(spark, FILE_SPLIT_SETTINGS):
        counts = run_together(
            spark, (partial(run_analysis, name) for name in STANDARD_ANALYSES)
        )
    return reduce(lambda acc, df: acc.union(df), counts)


def export(name: str, result: DataFrame, output_dir: str) -> DataFrame:
    """Write one of `EXPORTS` as CSV and return the unrounded result without recomputing it."""
    result = materialize(result)
    export_csv(result, f"{output_dir}/{name}", EXPORTS[name])
    return result


def repair_volatility(df: DataFrame) -> DataFrame:
    """Forward-fill missing volatility and log the missing value counts."""
    filled = materialize(features.forward_fill(df))
    _report_missing(filled)
    return filled


def run_statistical_report(
    spark: SparkSession,
    rates_path: str,
    output_dir: str,
    as_of: datetime,
    since: date | None = features.ANALYSIS_START,
) -> DataFrame:
    """Export all statistical analyses as CSV and return summary metrics per base currency.

    The summary is also written to `report`, along with this run's list of exports and missing
    volatility counts. Both matrices are written in long format, and in wide format under
    `square_matrices`. Rates are read once; the per-currency exports share one aggregation, as do
    the matrices.
    """
    rates = features.analysis_frame(read_processed(spark, rates_path), since)
    with cached(features.forward_fill(rates)) as filled:
        missing_counts = _report_missing(filled)
        profile, pair_stats = run_together(
            spark,
            [
                lambda: materialize(summaries.series_profile(filled)),
                lambda: materialize(matrices.return_matrices(filled)),
            ],
        )
        builders = {
            "summary_stats": lambda: summaries.summary_stats(profile),
            "volatility_ranking": lambda: summaries.volatility_ranking(profile),
            "performance_metrics": lambda: summaries.performance_metrics(profile),
            "correlation_matrix": lambda: pair_stats.select(*PAIR, "correlation"),
            "covariance_matrix": lambda: pair_stats.select(*PAIR, "covariance"),
            "rolling_stats_majors": lambda: features.rolling_stats(filled),
            "next_day_forecast": lambda: next_day_forecast(filled, as_of),
        }

        def write_export(name: str) -> bool:
            return export_csv(builders[name](), f"{output_dir}/{name}", EXPORTS[name])

        def write_square_matrices() -> None:
            lines = matrices.square_csv_lines(pair_stats)
            export_csv_lines(lines, f"{output_dir}/square_matrices", _MATRIX_FILE_KEY)

        summary, _, *was_written = run_together(
            spark,
            [
                lambda: materialize(summaries.report_summary(filled, profile)),
                write_square_matrices,
                *(partial(write_export, name) for name in builders),
            ],
        )

    files = [*compress(builders, was_written), "square_matrices"]
    metadata = {
        **missing_counts,
        "generated_at": as_of.isoformat(sep=" "),
        "files_written": " ".join(files),
    }
    report = summary.withColumns({name: lit(value) for name, value in metadata.items()})
    export_csv(report, f"{output_dir}/report", CsvLayout([BASE], STATISTIC_PLACES))
    return summary


def export_square_matrices(
    spark: SparkSession,
    rates_path: str,
    output_dir: str,
    since: date | None = features.ANALYSIS_START,
) -> DataFrame:
    """Write a square CSV matrix per measure and base currency for heatmaps; return the CSV lines.

    Output is partitioned as `measure=<correlation or covariance>/base_currency=<base>`.
    """
    rates = features.analysis_frame(read_processed(spark, rates_path), since)
    lines = materialize(matrices.square_csv_lines(matrices.return_matrices(rates)))
    export_csv_lines(lines, output_dir, _MATRIX_FILE_KEY)
    return lines


def _report_missing(filled: DataFrame) -> dict[str, int]:
    counts = features.missing_counts(filled).first()
    log.info("missing volatility values: %d before filling, %d after", *counts)
    return counts.asDict()
