"""Parquet table I/O: batch and streaming reads with explicit schemas, and month-partitioned writes."""

import re
import secrets
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from fxspark.functions.calendar import month_number, month_start
from fxspark.schemas import MONTH_KEY, column_names
from fxspark.sources import storage

# Compression codec for month-partitioned tables.
COMPRESSION = "zstd"


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory. The explicit schema avoids inference from file footers."""
    return spark.read.schema(schema).parquet(location)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can eliminate from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_table_or_empty(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, location):
        return empty_table(spark, schema)
    return read_table(spark, location, schema).select(*column_names(schema))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that picks up every new file regardless of age.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(location)
    if not storage.is_directory(spark, location):
        # The file source requires a directory or glob, so build a glob matching only this file.
        parent_dir, _, file_name = storage.qualify_path(spark, location).rpartition("/")
        location = f"{parent_dir}/{{{file_name}}}"
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(location)


def list_month_partitions(spark: SparkSession, location: str) -> list[date]:
    """Return the sorted start dates of a table's month partitions."""
    partition_dirs = storage.glob_paths(spark, f"{location}/year=*/month=*")
    year_months = (
        re.search(r"year=(\d+)/month=(\d+)$", path).groups() for path in partition_dirs
    )
    return sorted(date(int(year), int(month), 1) for year, month in year_months)


def collect_months(df: DataFrame) -> list[date]:
    """Collect the distinct (`year`, `month`) pairs in `df` as sorted month start dates."""
    return sorted(row[0] for row in df.select(month_start()).distinct().collect())


def month_partition_filter(
    incoming_df: DataFrame,
    location: str,
    date_column: str = "trade_date",
    partition_by: Sequence[str] = MONTH_KEY,
) -> Column:
    """Build a filter that prunes the table at `location` to the months in `incoming_df`.

    At most twelve values are collected per year of data. If the table does not exist yet,
    there is nothing to prune and `incoming_df` is not scanned.
    """
    if not storage.exists(incoming_df.sparkSession, location):
        return lit(True)
    months = (
        incoming_df.select(month_number(F.year(date_column), F.month(date_column)))
        .distinct()
        .collect()
    )
    return month_number(*map(col, partition_by)).isin([month[0] for month in months])


def month_partitioned_writer(df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
    """Return a writer that produces a few well-sized files per `year=/month=` partition.

    Unlike repartitioning by month, rebalancing splits a skewed month across tasks. Evenly
    distributed data can skip that shuffle, in which case each task writes one file per month.
    """
    df = df.hint("rebalance", *MONTH_KEY) if rebalance else df
    return df.write.option("compression", COMPRESSION).partitionBy(*MONTH_KEY)


def replace_table(df: DataFrame, location: str) -> None:
    """Overwrite an unpartitioned table."""
    df.write.mode("overwrite").parquet(location)


def overwrite_monthly_table(
    df: DataFrame, location: str, rebalance: bool = True
) -> None:
    """Overwrite an entire month-partitioned table, dropping partitions absent from `df`."""
    writer = month_partitioned_writer(df, rebalance).mode("overwrite")
    writer.option("partitionOverwriteMode", "static").parquet(location)


def replace_months(df: DataFrame, location: str, rebalance: bool = True) -> None:
    """Overwrite only the month partitions present in `df`."""
    writer = month_partitioned_writer(df, rebalance).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(location)


def with_isolated_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure `writer` to append without committing orphaned output from a killed job.

    Hadoop's committer commits all finished task output under `_temporary/<attempt>`, and Spark
    always uses attempt 0. Without a unique attempt ID, a rerun would also commit the killed job's rows.
    """
    attempt_id = 1 + secrets.randbelow(2**30)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
