"""Validate and deduplicate raw records into one quote per base, target and date."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, trunc, when

from fxspark.functions.measures import is_finite
from fxspark.functions.parsing import parse_strict_date
from fxspark.partitioning import quote_sort_key, repartition_by_size
from fxspark.schemas import BASE, QUOTE_KEY, TARGET
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"
_RECORD_COLUMNS = (*QUOTE_KEY, "exchange_rate", "ingested_at")
# Records per batch for pre-shuffle deduplication (about 20 MB).
_PORTION = 500_000


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add the parsed `trade_date` and a `reason` for the first failed validation check, if any.

    Currency codes are not normalized: empty, padded, lower-case and unknown codes are accepted.
    """
    rate = col("exchange_rate")
    reason = (
        when(col("trade_date").isNull(), "BAD_DATE")
        .when(col(BASE).isNull() | col(TARGET).isNull(), "MISSING_CODE")
        .when(rate.isNull(), "MISSING_RATE")
        .when(~is_finite(rate), "NON_FINITE_RATE")
        .when(rate <= 0, "NON_POSITIVE_RATE")
    )
    parsed = records.withColumn("trade_date", parse_strict_date(col("quote_date")))
    return parsed.withColumn("reason", reason)


def split_valid_invalid(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `with_rejection_reason` output into typed valid records and raw rejected records."""
    is_valid = col("reason").isNull()
    return (
        validated.where(is_valid).drop("quote_date", "reason"),
        validated.where(~is_valid).drop("trade_date"),
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Return typed valid records from input with either a `quote_date` string or a `trade_date`.

    Applies the `with_rejection_reason` checks as simple filters to allow predicate pushdown.
    """
    rate = col("exchange_rate")
    filtered = records.where(
        col(BASE).isNotNull()
        & col(TARGET).isNotNull()
        & (rate > 0)
        & (rate < float("inf"))
    )
    if "trade_date" in records.columns:
        return filtered.where(col("trade_date").isNotNull())
    raw_date = col("quote_date")
    valid_df = filtered.where(parse_strict_date(raw_date).isNotNull())
    return valid_df.withColumn("trade_date", raw_date.try_cast("date")).drop(
        "quote_date"
    )


def winner(condition: Column | None = None) -> Column:
    """Return an aggregate that selects the latest ingested record, breaking ties by highest rate."""
    record = struct("ingested_at", "exchange_rate")
    return F.max(record if condition is None else when(condition, record))


def aggregate_by_quote(
    records: DataFrame, *aggregates: Column, by: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate records by base, target, date and `by`, combining duplicates before the shuffle.

    Structs force sort-based aggregation, and Spark's sorter compares full rows only when their
    first keys tie. A leading numeric key that distinguishes quotes avoids those ties. It also
    leaves each series in date order, which speeds up the sort for downstream windows.
    """
    grouped = records.groupBy(quote_sort_key().alias("_sort_key"), *QUOTE_KEY, *by)
    return grouped.agg(*aggregates).drop("_sort_key")


def latest_quotes(valid_df: DataFrame) -> DataFrame:
    """Return the latest `exchange_rate` and its `ingested_at` for each base, target and date."""
    latest = aggregate_by_quote(valid_df, winner().alias("winner"))
    return latest.select(*QUOTE_KEY, "winner.exchange_rate", "winner.ingested_at")


def latest_quotes_by_week(valid_df: DataFrame) -> DataFrame:
    """Return the same rows as `latest_quotes` with less than half the shuffle size.

    Requires Python workers. Records are partitioned by base and week, since similar records
    compress well in the shuffle.
    """
    latest = _aggregate_quotes_by_week(
        _pre_deduplicate(valid_df), winner().alias("winner")
    )
    return latest.select(*QUOTE_KEY, "winner.exchange_rate", "winner.ingested_at")


def distinct_observations(valid_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per quote and rate, with its record count, preserving revisions."""
    return valid_df.groupBy(*QUOTE_KEY, "exchange_rate").agg(
        count("*").alias("copies"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def changed_observations(existing: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return observations that are new or have an earlier `first_seen` or a later `last_seen`."""
    observation_key = (*QUOTE_KEY, "exchange_rate")
    seen_columns = ("first_seen", "last_seen")
    combined = valid_df.select(*observation_key, "ingested_at").unionByName(
        existing.select(*observation_key, *seen_columns), allowMissingColumns=True
    )
    old_first_seen = F.min("first_seen")
    old_last_seen = F.max("last_seen")
    first_seen = least(old_first_seen, F.min("ingested_at"))
    last_seen = greatest(old_last_seen, F.max("ingested_at"))
    is_unchanged = old_first_seen.eqNullSafe(first_seen) & old_last_seen.eqNullSafe(
        last_seen
    )
    merged = combined.groupBy(*observation_key).agg(
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        is_unchanged.alias("is_known"),
    )
    return merged.where(~col("is_known")).drop("is_known")


def merge_quotes(stored: DataFrame, changes: DataFrame, merge_id: int) -> DataFrame:
    """Upsert `changes` and return all quotes; `is_new` flags those whose latest record changed.

    Flagged quotes get a new `merge_action`, and `changed_in` is set to `merge_id` unless only the
    timestamp changed. One aggregation over the union avoids a separate deduplication and outer join.
    Records are partitioned by base and week, since similar records compress well in the shuffle.
    """
    existing = stored.select(
        *_RECORD_COLUMNS, "merge_action", "changed_in", lit(True).alias("is_stored")
    )
    merged = _aggregate_quotes_by_week(
        existing.unionByName(_pre_deduplicate(changes), allowMissingColumns=True),
        winner().alias("after"),
        winner(col("is_stored")).alias("before"),
        *(F.max(name).alias(name) for name in ("merge_action", "changed_in")),
    )
    is_new = ~col("before").eqNullSafe(col("after"))
    action = (
        when(col("before").isNull(), INSERTED)
        .when(col("before.exchange_rate") != col("after.exchange_rate"), UPDATED)
        .otherwise(UNCHANGED)
    )
    return merged.select(
        *QUOTE_KEY,
        "after.exchange_rate",
        "after.ingested_at",
        when(is_new, action).otherwise(col("merge_action")).alias("merge_action"),
        when(action == UNCHANGED, col("changed_in"))
        .otherwise(merge_id)
        .alias("changed_in"),
        is_new.alias("is_new"),
    )


def _aggregate_quotes_by_week(records: DataFrame, *aggregates: Column) -> DataFrame:
    partitioned = repartition_by_size(
        records.withColumn("week", trunc("trade_date", "week")), BASE, "week"
    )
    return aggregate_by_quote(partitioned, *aggregates, by=[col("week")])


def _pre_deduplicate(valid_df: DataFrame) -> DataFrame:
    records = valid_df.select(*_RECORD_COLUMNS)
    return records.mapInArrow(_deduplicate_batches, records.schema)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest record per quote in each combined batch, so duplicates cannot cause skew."""
    keys = (BASE, "trade_date", TARGET)
    sort_keys = [
        (name, "descending") for name in (*keys, "ingested_at", "exchange_rate")
    ]
    for batch in _rebatch(batches):
        records = batch.sort_by(sort_keys)
        key_changed = reduce(
            pc.or_, (pc.not_equal(records[k][1:], records[k][:-1]) for k in keys)
        )
        yield records.filter(pa.concat_arrays([pa.array([True]), key_changed]))


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _PORTION:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, row_count = [], 0
    if row_count:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
