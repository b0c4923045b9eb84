"""Dashboard refresh job."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import dashboard
from fxspark.operators.features import ANALYSIS_START, analysis_frame
from fxspark.operators.signals import moving_average_crossovers
from fxspark.operators.summaries import series_profile
from fxspark.plans.concurrency import run_together
from fxspark.schemas import MONTH_KEY
from fxspark.sources.rates import read_processed
from fxspark.sources.tables import replace_table
from fxspark.workspace import cached, materialize


def refresh_dashboard(
    spark: SparkSession,
    rates_path: str,
    output_dir: str,
    as_of: date,
    since: date | None = ANALYSIS_START,
) -> DataFrame:
    """Overwrite the six worksheet tables and the KPI table, and return the KPIs.

    The rates are read once, so the tables stay consistent even if the source changes during
    the run. The two risk worksheets cover dates from `since` onward.
    """
    calendar_cols = ("day_of_week", "month_name", "quarter", *MONTH_KEY)
    rates = read_processed(spark, rates_path, by_series=True).drop(*calendar_cols)

    def save_table(name: str, df: DataFrame) -> DataFrame:
        replace_table(df, f"{output_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")

    with cached(rates) as processed:
        snapshot = save_table("market_snapshot", dashboard.market_snapshot(processed))
        profile = series_profile(analysis_frame(processed, since))
        profile = materialize(
            profile.drop("exchange_rate_median", "daily_return_median")
        )
        tables = {
            "kpis": dashboard.market_kpis(snapshot, as_of),
            "rate_trends": dashboard.rate_trends(processed),
            "risk_levels": dashboard.risk_levels(profile),
            "risk_return_quadrants": dashboard.risk_return_quadrants(profile),
            "moving_average_crossovers": moving_average_crossovers(processed),
            "quarterly_performance": dashboard.quarterly_performance(processed),
        }
        return run_together(
            spark, (partial(save_table, *table) for table in tables.items())
        )[0]
