"""CSV exports for spreadsheets and dashboards."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, lit

from fxspark.sources import storage

# Disable whitespace trimming: codes that differ only in padding are distinct currencies.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "partitionOverwriteMode": "static",
}


@dataclass(frozen=True)
class CsvLayout:
    """Formatting and file layout options for a CSV export.

    The `rounded` columns (default: all doubles) are rounded half to even to `places` decimals.
    Each file is sorted by `order_by`, and rows with equal `together` values go to the same file.
    With `skip_empty`, an empty result writes no CSV files and clears any previous export.
    """

    order_by: Sequence[str]
    places: int | None = None
    rounded: Sequence[str] = ()
    headers: Mapping[str, str] = field(default_factory=dict)
    skip_empty: bool = False
    together: Sequence[str] = ()


def export_csv(df: DataFrame, location: str, layout: CsvLayout) -> bool:
    """Overwrite the CSV directory at `location` and return whether any CSV file was written."""
    if layout.skip_empty and df.isEmpty():
        if storage.exists(df.sparkSession, location):
            # Use a dummy partition column: an unpartitioned write emits a file even with no rows.
            empty_writer = (
                df.limit(0).withColumn("_none", lit(0)).write.partitionBy("_none")
            )
            empty_writer.mode("overwrite").options(**CSV_OPTIONS).csv(location)
        return False
    output_df = df.repartition(*layout.together) if layout.together else df
    output_df = output_df.sortWithinPartitions(*layout.order_by)
    if layout.places is not None:
        round_columns = layout.rounded or [
            name for name, dtype in df.dtypes if dtype == "double"
        ]
        output_df = output_df.withColumns(
            {name: bround(name, layout.places) for name in round_columns}
        )
    writer = output_df.withColumnsRenamed(dict(layout.headers)).write.mode("overwrite")
    writer.options(**CSV_OPTIONS).csv(location, header=True)
    return True


def export_csv_lines(
    lines_df: DataFrame, location: str, partition_by: Sequence[str]
) -> None:
    """Write preformatted `csv_line` values in `line_number` order, one file per partition key.

    This lets a single job export tables with different schemas. The cost is driven by file
    count, so the number of tasks is set explicitly rather than derived from data size.
    """
    spark = lines_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    sorted_df = lines_df.repartition(
        num_partitions, *partition_by
    ).sortWithinPartitions(*partition_by, "line_number")
    writer = (
        sorted_df.select(*partition_by, "csv_line")
        .write.mode("overwrite")
        .partitionBy(*partition_by)
    )
    verbatim_options = {
        "sep": "\x1f",
        "quote": "",
        "escapeQuotes": False,
        "maxRecordsPerFile": 0,
    }
    writer.options(**CSV_OPTIONS, **verbatim_options).csv(location)
