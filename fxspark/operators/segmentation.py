"""K-means clustering of series by risk and risk-adjusted return.

Multiple restarts are trained together in each pass over the series. This avoids the poor local
optima that a single run often converges to on heavy-tailed data.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from fxspark.functions.measures import is_finite, sharpe_ratio
from fxspark.operators.kmeans import k_means, seed_centres
from fxspark.operators.packed import MIN_QUOTES, list_array_to_matrix
from fxspark.schemas import SERIES_KEY
from fxspark.workspace import materialize

_MAX_ITERATIONS = 100
_RESTARTS = 24


def cluster_series(
    profile: DataFrame, clusters: int = 5, min_quotes: int = MIN_QUOTES, seed: int = 0
) -> DataFrame:
    """Assign a `cluster_id` to each eligible series in a `series_profile`.

    A series is eligible if it has positive volatility and more than `min_quotes` quotes. The
    features are log mean volatility and Sharpe ratio, both standardised. Clusters are numbered
    in ascending order of volatility.
    """
    volatility = col("volatility_30d_mean")
    sharpe = sharpe_ratio(col("daily_return_mean"), col("daily_return_std"))
    series_df = materialize(
        profile.where(
            (col("exchange_rate_count") > min_quotes) & (volatility > 0)
        ).select(
            *SERIES_KEY,
            volatility.alias("avg_volatility"),
            sharpe.alias("sharpe_ratio")
        )
    )
    features = _standardize_features(
        series_df, [log("avg_volatility"), col("sharpe_ratio")]
    )
    distances = array(
        *(
            sum((feature - value) ** 2 for feature, value in zip(features, centroid))
            for centroid in sorted(
                _fit_centroids(series_df, features, clusters, seed).tolist()
            )
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return series_df.withColumn("cluster_id", nearest_cluster.cast("int"))


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Return each feature's z-score, using 0 for constant features and non-finite values."""
    finite_features = [when(is_finite(feature), feature) for feature in features]
    moments = df.agg(
        *(struct(avg(value), stddev_pop(value)) for value in finite_features)
    ).first()
    return [
        coalesce((value - mean) / stddev, lit(0.0)) if stddev else lit(0.0)
        for value, (mean, stddev) in zip(finite_features, moments)
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], clusters: int, seed: int
) -> np.ndarray:
    if df.isEmpty():
        return np.zeros((1, len(features)))

    def extract_points(batch: pa.RecordBatch) -> np.ndarray:
        return list_array_to_matrix(batch["point"])

    points_df = df.select(array(*features), xxhash64(lit(seed), *SERIES_KEY)).toDF(
        "point", "lot"
    )
    initial_centroids = seed_centres(points_df, extract_points, clusters, _RESTARTS)
    return k_means(points_df, extract_points, initial_centroids, _MAX_ITERATIONS)
