"""Catalog job: makes the raw zone queryable with SQL, regardless of each file's schema."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    flatten,
    map_filter,
    map_keys,
    sort_array,
    when,
)

from fxspark.functions.parsing import JSON_NUMBER
from fxspark.operators.snapshots import fields_by_file, parsing_steps
from fxspark.schemas import BASE, MONTH_KEY, TARGET, column_names
from fxspark.session import FILE_SPLIT_SETTINGS, default_settings
from fxspark.sources import storage
from fxspark.sources.catalog import (
    DEFAULT_DATABASE,
    identifier,
    literal,
    register_monthly_table,
    register_table,
)
from fxspark.sources.raw_zone import (
    BINARY_FILE,
    LANDED_PREFIX,
    LANDED_RECORD,
    SNAPSHOT_PREFIX,
    read_snapshots_since,
    snapshot_listing,
)
from fxspark.sources.tables import with_isolated_append, read_table
from fxspark.workspace import materialize, stage_as_parquet, staging_scope

_PARTITION_SCHEMA = "year INT, month INT"
_INVENTORY_SCHEMA = (
    "file_path STRING, field_name STRING, json_type STRING, records BIGINT"
)
# By default, Spark lists up to 32 directories on the driver, however many files they contain.
_FILE_DISCOVERY_SETTINGS = {
    **FILE_SPLIT_SETTINGS,
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawTable:
    """The raw records view name, the field inventory table name and the number of new snapshots."""

    name: str
    inventory: str
    new_files: int


def catalog_raw_zone(
    spark: SparkSession, raw_dir: str, database: str = DEFAULT_DATABASE
) -> RawTable:
    """Register the raw zone in the catalog. Rerunning picks up new partitions and new fields.

    Two external tables, partitioned by year and month, read the zone as whole files and as
    JSON lines. The `raw_records` view unions them to expose all snapshot and landed records: the
    standard fields as typed columns, and every field as a string in the `fields` map. It parses
    snapshots the same way as the processing job, so both treat the same files as corrupt; Spark's
    JSON source would accept a single top-level object or ignore trailing text.

    The `raw_fields` table, stored in `<raw_dir>_fields`, lists the fields and JSON types of each
    snapshot. Snapshots are immutable, so each is inspected only once.
    """
    inventory_dir = storage.sibling_path(raw_dir, "fields")
    with default_settings(spark, _FILE_DISCOVERY_SETTINGS), staging_scope():
        new_file_count = _update_inventory(spark, raw_dir, inventory_dir)
    inventory = register_table(
        spark, database, "raw_fields", inventory_dir, _INVENTORY_SCHEMA, "parquet"
    )
    table = RawTable(
        _register_records_view(spark, raw_dir, database), inventory, new_file_count
    )
    log.info("%s", table)
    return table


def summarize_partitions(spark: SparkSession, table: RawTable) -> DataFrame:
    """Count files, records, bases and targets per raw zone partition, and list its non-null fields.

    Grouping sets deduplicate files, bases, targets and field lists independently, so a task
    shuffles one row per distinct value rather than one per combination.
    """
    non_null_fields = map_filter(
        "fields", lambda name, value: value.isNotNull() & ~name.isin(*MONTH_KEY)
    )
    dimensions = ("file_path", BASE, TARGET, "names")
    value_counts_df = (
        spark.table(table.name)
        .withColumn("names", map_keys(non_null_fields))
        .groupingSets(
            [[*MONTH_KEY, dimension] for dimension in dimensions],
            *MONTH_KEY,
            *dimensions,
        )
        .agg(count("*").alias("records"))
    )
    field_names = sort_array(array_distinct(flatten(collect_set("names"))))
    partition_stats_df = value_counts_df.groupBy(*MONTH_KEY).agg(
        count("file_path").alias("files"),
        F.sum(when(col("file_path").isNotNull(), col("records"))).alias("records"),
        count(BASE).alias("bases"),
        count(TARGET).alias("targets"),
        array_join(field_names, ",").alias("field_names"),
    )
    with default_settings(spark, _FILE_DISCOVERY_SETTINGS):
        return materialize(partition_stats_df)


def _update_inventory(spark: SparkSession, raw_dir: str, inventory_dir: str) -> int:
    """Append new files to the inventory and return their count. A file with no fields gets a row of nulls."""
    listing_df = snapshot_listing(spark, raw_dir)
    storage.make_directory(spark, inventory_dir)
    known_files_df = (
        read_table(spark, inventory_dir, _INVENTORY_SCHEMA)
        .select("file_path")
        .distinct()
    )
    new_files_df = stage_as_parquet(
        listing_df.join(known_files_df, "file_path", "anti")
    )
    new_file_count, min_modified_micros = new_files_df.agg(
        count("*"), F.min("modified_micros")
    ).first()
    if new_file_count:
        fields_df = fields_by_file(
            read_snapshots_since(spark, raw_dir, min_modified_micros)
        )
        entries_df = new_files_df.join(fields_df, "file_path", "left").select(
            *column_names(_INVENTORY_SCHEMA)
        )
        # Write each snapshot's rows to one file, so an interrupted job cannot record it partially.
        writer = with_isolated_append(entries_df.repartition("file_path").write).option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(inventory_dir)
    return new_file_count


def _register_records_view(spark: SparkSession, raw_dir: str, database: str) -> str:
    def register_source(table: str, prefix: str, schema: str, file_format: str) -> str:
        columns = f"{schema}, {_PARTITION_SCHEMA}"
        table_name = register_monthly_table(
            spark, database, table, raw_dir, columns, file_format
        )
        return f"""SELECT *, substring_index(_metadata.file_path, '/', -3) AS file_path FROM {table_name}
            WHERE startswith(_metadata.file_name, '{prefix}')
            AND endswith(_metadata.file_name, '.json')"""

    snapshot_sql = register_source(
        "raw_zone_files", SNAPSHOT_PREFIX, BINARY_FILE, "binaryFile"
    )
    for step in parsing_steps("CAST(content AS STRING)", "MAP<STRING, STRING>"):
        snapshot_sql = (
            f"SELECT {step} AS records, file_path, year, month FROM ({snapshot_sql})"
        )
    map_entries_sql = ", ".join(
        f"'{field}', string({field})" for field in column_names(LANDED_RECORD)
    )
    view_name = identifier(database, "raw_records")
    spark.sql(
        f"""CREATE OR REPLACE VIEW {view_name} AS
        SELECT fields['date'] AS date, fields['{BASE}'] AS {BASE}, fields['{TARGET}'] AS {TARGET},
            double(regexp_substr(fields['exchange_rate'], {literal(JSON_NUMBER)})) AS exchange_rate,
            fields, file_path, year, month
        FROM ({snapshot_sql}) LATERAL VIEW OUTER explode(records) AS fields WHERE fields IS NOT NULL
        UNION ALL
        SELECT date, {BASE}, {TARGET}, exchange_rate, map({map_entries_sql}), file_path, year, month
        FROM ({register_source("raw_zone_lines", LANDED_PREFIX, LANDED_RECORD, "json")})"""
    )
    return view_name
