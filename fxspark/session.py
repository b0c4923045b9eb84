"""Spark session setup and performance tuning. These settings do not affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A rate takes about five bytes in Parquet, so a default-sized split holds tens of millions of
# rows and spills when sorted. Raw files are small, and by default a task reads only 32 of them.
FILE_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "64k",
}
# For tasks that sort their entire input: a split of this size uses about 250 MB of sort memory.
SORT_SPLIT_SETTINGS = {
    **FILE_SPLIT_SETTINGS,
    "spark.sql.files.maxPartitionBytes": "12m",
}

_RUNTIME_DEFAULTS = {
    **FILE_SPLIT_SETTINGS,
    # Rows are also small in a shuffle, so even a 1 MB partition is a lot of work for one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their stages, so a larger codegen cache avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rates take about four times as many bytes in a shuffle as in Parquet.
_INPUT_BYTES_PER_PARTITION = 32 * 2**20
# Above this limit, partition tracking overhead outweighs the cost of sort spills.
MAX_PARTITIONS = 500_000


def build_session(
    app_name: str = "fxspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, preserving partition sizes set by the cluster or `settings`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _filter_unset_settings(spark, _RUNTIME_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def shuffle_size(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return a shuffle setting that uses every core and keeps partitions small enough to sort."""
    num_partitions = max(
        input_bytes // _INPUT_BYTES_PER_PARTITION, spark.sparkContext.defaultParallelism
    )
    return {"spark.sql.shuffle.partitions": str(min(num_partitions, MAX_PARTITIONS))}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` for config keys that are not explicitly set."""
    unset_settings = _filter_unset_settings(spark, settings)
    try:
        for key, value in unset_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in unset_settings:
            spark.conf.unset(key)


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
