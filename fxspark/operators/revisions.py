"""Quote revisions across ingestion runs: version history and point-in-time views."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from fxspark.functions.calendar import naive_timestamp
from fxspark.functions.measures import percent_change
from fxspark.operators.groups import join_group_aggregate
from fxspark.operators.quotes import aggregate_by_quote, winner
from fxspark.schemas import QUOTE_KEY, SERIES_KEY
from fxspark.workspace import materialize, stage_as_parquet

# A quote with more records than this is a hot key, too large to sort by time in one task.
HOT_KEY_THRESHOLD = 1_000_000
# Expected number of sampled records for a key at the threshold during hot key detection.
_HOT_KEY_SAMPLE_HITS = 100
_VERSION_COLUMNS = (
    "version_number",
    "exchange_rate",
    "valid_from",
    "valid_to",
    "sightings",
)


def revision_history(
    valid_df: DataFrame, hot_records: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return one row per version of each quote, with its validity interval (SCD Type 2).

    Each run contributes its highest rate for a quote. Consecutive runs with the same rate form a
    version and are counted in `sightings`. Reverting to an earlier rate starts a new version.
    """
    run_rates = valid_df.groupBy(*QUOTE_KEY, "ingested_at").agg(
        F.max("exchange_rate").alias("exchange_rate")
    )
    if _has_hot_key(valid_df, hot_records):
        versions = _build_versions_by_minute(run_rates)
    else:
        versions = _build_versions(run_rates, ("trade_date", *SERIES_KEY))
    return versions.select(*QUOTE_KEY, *_VERSION_COLUMNS)


def rates_as_known_at(valid_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare rates known strictly before `cutoff` with the latest rates, for earlier trade dates."""
    prior_records = valid_df.where(col("trade_date") < cutoff.date())
    ingested_before_cutoff = col("ingested_at") < naive_timestamp(cutoff)
    quotes = aggregate_by_quote(
        prior_records,
        winner(ingested_before_cutoff).alias("known"),
        winner().alias("final"),
    )
    change_kind = (
        when(col("known").isNull(), "LATE")
        .when(col("known.exchange_rate") != col("final.exchange_rate"), "REVISED")
        .otherwise("SAME")
    )
    return quotes.select(
        *QUOTE_KEY,
        col("known.exchange_rate").alias("known_rate"),
        col("known.ingested_at").alias("known_at"),
        col("final.exchange_rate").alias("final_rate"),
        change_kind.alias("change_kind"),
    )


def revision_alerts(observations: DataFrame) -> DataFrame:
    """Return quotes that have more than one rate in a `distinct_observations` table.

    Revisions are rare, so revised quotes are first identified using only the key columns. This
    scans the table twice but avoids sorting and shuffling all its rates and timestamps.
    """
    revised_keys = stage_as_parquet(
        observations.groupBy(*QUOTE_KEY).count().where(col("count") > 1)
    )
    rate = col("exchange_rate")
    return aggregate_by_quote(
        join_group_aggregate(observations, revised_keys, QUOTE_KEY),
        count("*").alias("distinct_rates"),
        min_by(rate, struct("first_seen", -rate)).alias("first_rate"),
        max_by(rate, struct("last_seen", rate)).alias("latest_rate"),
        percent_change(F.min(rate), F.max(rate)).alias("spread_percent"),
    )


def _has_hot_key(valid_df: DataFrame, hot_records: int) -> bool:
    """Detect hot keys from a sample. The estimate affects only the query plan, not the result."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / hot_records)
    sample_counts = valid_df.sample(fraction, seed=0).groupBy(*QUOTE_KEY).count()
    return not sample_counts.where(col("count") > fraction * hot_records).isEmpty()


def _build_versions(run_rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse consecutive equal rates into versions within each group of `keys`."""
    time_window = Window.partitionBy(*keys).orderBy("ingested_at")
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = run_rates.withColumns(
        {
            "previous_rate": lag("exchange_rate").over(time_window),
            "position": row_number().over(time_window),
            "total": count("*").over(unbounded_window),
        }
    ).where(~col("exchange_rate").eqNullSafe(col("previous_rate")))
    next_start = coalesce(lead("position").over(time_window), col("total") + 1)
    return version_starts.select(
        *keys,
        row_number().over(time_window).alias("version_number"),
        "exchange_rate",
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(time_window).alias("valid_to"),
        (next_start - col("position")).alias("sightings"),
    )


def _build_versions_by_minute(run_rates: DataFrame) -> DataFrame:
    """Build versions within one-minute buckets, then merge them across buckets for each quote.

    The per-quote window processes only one row per bucket. It determines how many versions
    precede the bucket and whether the bucket's first version continues the previous one.
    """
    keys = [*QUOTE_KEY, "minute"]
    minute = col("ingested_at").cast("string").substr(1, len("yyyy-MM-dd HH:mm"))
    partial_versions = materialize(
        _build_versions(run_rates.withColumn("minute", minute), keys)
    )
    bucket_stats = partial_versions.groupBy(*keys).agg(
        count("*").alias("versions"),
        F.min("valid_from").alias("start"),
        min_by("exchange_rate", "valid_from").alias("opening_rate"),
        max_by("exchange_rate", "valid_from").alias("closing_rate"),
    )
    time_window = Window.partitionBy(*QUOTE_KEY).orderBy("start")
    is_continuation = col("opening_rate").eqNullSafe(
        lag("closing_rate").over(time_window)
    )
    bucket_offsets = bucket_stats.withColumn(
        "begun", col("versions") - is_continuation.cast("int")
    ).select(
        *keys,
        (F.sum("begun").over(time_window) - col("versions")).alias("earlier_versions"),
        lead("start").over(time_window).alias("next_start"),
    )
    version_number = (col("earlier_versions") + col("version_number")).cast("int")
    return (
        partial_versions.join(bucket_offsets, keys)
        .groupBy(*QUOTE_KEY, version_number.alias("version_number"), "exchange_rate")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_start"), "valid_from").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )
