"""Data quality queries covering cardinality, completeness, consistency and revisions."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import quality, revisions, sketches
from fxspark.queries import inputs
from fxspark.workspace import scratch_dir


def year_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar fields of quotes near the year boundary."""
    return quality.year_boundary_check(inputs.table(spark, data_dir, "raw_rates"))


def rate_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each quote with its validity period."""
    return revisions.revision_history(inputs.load_valid_records(spark, data_dir))


def rates_as_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time rates as of an earlier load, flagging late arrivals and revisions."""
    return revisions.rates_as_known_at(
        inputs.load_valid_records(spark, data_dir), inputs.EARLIER_LOAD_CUTOFF
    )


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' missing trading days, longest gap and longest run of unchanged rates."""
    return quality.series_completeness(inputs.quotes(spark, data_dir))


def usd_cross_rate_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the consistency of daily implied USD rates across base currencies."""
    return quality.cross_rate_consensus(inputs.quotes(spark, data_dir))


def approx_raw_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct series and quote counts per raw partition, and their growth."""
    return sketches.raw_cardinalities(inputs.load_valid_records(spark, data_dir))
