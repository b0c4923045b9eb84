"""Currency correlation and co-movement queries."""

from pyspark.sql import DataFrame, SparkSession

from fxspark.operators import (
    correlation,
    factors,
    matrices,
    networks,
    pooled,
    segments,
    similarity,
)
from fxspark.operators.features import MAJORS
from fxspark.plans import reports
from fxspark.queries import inputs
from fxspark.workspace import scratch_dir


def region_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between geographic regions."""
    return pooled.region_correlation(inputs.load_returns(spark, data_dir))


def region_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the co-movement of currencies within each region."""
    return pooled.region_cohesion(inputs.load_returns(spark, data_dir))


def market_group_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations within and between developed and emerging market groups."""
    return pooled.market_group_correlation(inputs.load_returns(spark, data_dir))


def pair_correlation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return meaningfully correlated currency pairs, labelled by correlation strength."""
    pairs = correlation.pair_correlations(inputs.load_returns(spark, data_dir))
    return correlation.with_correlation_strength(pairs)


def diversification_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three least correlated currencies for each currency."""
    pairs = correlation.pair_correlations(inputs.load_returns(spark, data_dir))
    return correlation.diversification_partners(pairs)


def quarterly_correlation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-over-quarter change in each pair's correlation."""
    return correlation.quarterly_correlation_drift(inputs.load_returns(spark, data_dir))


def returns_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense date-by-currency returns matrix per base currency, in long format."""
    return matrices.returns_grid(inputs.load_recent_returns(spark, data_dir))


def major_returns_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the returns matrix to one column per major currency."""
    return matrices.returns_pivot(inputs.load_recent_returns(spark, data_dir), MAJORS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base's full correlation matrix from zero-filled returns and export it as CSV."""
    result = matrices.return_matrices(inputs.load_recent_returns(spark, data_dir)).drop(
        "covariance"
    )
    return reports.export("correlation_matrix", result, scratch_dir(spark))


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each base's full covariance matrix from zero-filled returns and export it as CSV."""
    result = matrices.return_matrices(inputs.load_recent_returns(spark, data_dir)).drop(
        "correlation"
    )
    return reports.export("covariance_matrix", result, scratch_dir(spark))


def wide_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each base's correlation and covariance matrices as wide CSV and return the lines."""
    rates_path = inputs.location(data_dir, "raw_rates")
    return reports.export_square_matrices(spark, rates_path, scratch_dir(spark))


def basket_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the risk reduction from an equal-weight basket of each segment's currencies."""
    segment_lookup = inputs.table(spark, data_dir, "currency_segments")
    return segments.basket_diversification(
        inputs.load_returns(spark, data_dir), segment_lookup
    )


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of strongly correlated currencies."""
    return networks.correlation_clusters(inputs.load_returns(spark, data_dir))


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning forest of each base currency's correlation graph."""
    return networks.maximum_spanning_forest(inputs.load_returns(spark, data_dir))


def dominant_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance and currency loadings of each base's dominant factor."""
    return factors.dominant_factor(inputs.load_returns(spark, data_dir))


def approx_similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' five approximate nearest neighbours among series of other bases."""
    return similarity.similar_series(inputs.load_returns(spark, data_dir))
