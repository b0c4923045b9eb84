"""Helpers for joining results back to documents with arbitrary ids and extra columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
)

from fxspark.workspace import stage_as_parquet


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, overwriting existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    packed_df = df.withColumn(temp_col, struct)
    fields = packed_df.schema[temp_col].dataType.names
    return packed_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def with_aggregate(df: DataFrame, agg_df: DataFrame, key: str) -> DataFrame:
    """Join an aggregate back to `df` on an integer key, letting Spark split skewed partitions.

    Spark skips skew handling if the join reuses the aggregate's partitioning, so the join key is
    the bitwise complement of `key`.
    """
    join_key = unique_column_name(df, "key")
    rekeyed_df = agg_df.withColumn(join_key, bitwise_not(key)).drop(key)
    return df.join(rekeyed_df, bitwise_not(key) == col(join_key)).drop(join_key)


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique row key that is stable across reads."""

    keyed: DataFrame
    key: str

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Key documents by `doc_id`.

        If any id is null or duplicated, stage a copy with a surrogate key instead.
        """
        key = unique_column_name(documents, "row")
        doc_id = col("doc_id").try_cast("long")
        id_counts = documents.groupBy(doc_id.alias("id")).count()
        if id_counts.where(col("id").isNull() | (col("count") > 1)).isEmpty():
            # A non-nullable key stops Spark from adding null filters to joins, so they can
            # reuse a single shuffle of the texts.
            return cls(documents.withColumn(key, coalesce(doc_id, lit(0))), key)
        return cls(
            stage_as_parquet(documents.withColumn(key, monotonically_increasing_id())),
            key,
        )

    def select(self, *columns: Column | str) -> DataFrame:
        """Select the key, aliased as `row`, and the given columns."""
        return self.keyed.select(col(self.key).alias("row"), *columns)

    def with_facts(self, results_df: DataFrame, **columns: Column) -> DataFrame:
        """Left join `results_df` to the documents and add `columns` derived from it and `text`.

        `results_df` must be unique on `row`; its columns are null for unmatched documents.
        If `columns` is omitted, the columns of `results_df` are added unchanged.
        """
        columns = columns or {
            name: col(name) for name in results_df.columns if name != "row"
        }
        aliases = {name: f"_{index}" for index, name in enumerate(self.keyed.columns)}
        aliases |= {self.key: "row"} | {
            name: "text" for name in aliases if name.lower() == "text"
        }
        joined_df = self.keyed.toDF(*aliases.values()).join(results_df, "row", "left")
        passthrough = (
            name for name in aliases if name != self.key and name.lower() not in columns
        )
        return joined_df.select(
            *(col(aliases[name]).alias(name) for name in passthrough),
            *(column.alias(name) for name, column in columns.items()),
        )
