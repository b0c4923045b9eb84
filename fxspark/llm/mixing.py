"""Weighted source mixing with exact word counts, using only built-in Spark functions.

A source's budget consists of full epochs plus a remainder. Its documents are ordered randomly by
hash key, and the remainder is taken from the start of that order. The key space is split into
ranges that are sorted independently and combined using prefix sums of their totals, so even the
largest source is distributed across all tasks. Only keys and sizes are sorted: a document's
allocation is determined by comparing its key with its source's cutoff key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fxspark.llm.corpus import unique_column_name
from fxspark.llm.words import WHITESPACE, WORD
from fxspark.workspace import stage_as_parquet

_RANGES_PER_TASK = 8
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def cyclic_weights(df: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sorted_sources = (
        df.select(_source()).distinct().orderBy(col("source").asc_nulls_last())
    )
    indexed_df = stage_as_parquet(
        sorted_sources.withColumn("number", monotonically_increasing_id())
    ).select(
        "source",
        shiftright("number", _ROW_BITS).alias("part"),
        (col("number") % 2**_ROW_BITS).alias("place"),
    )
    offset = _exclusive_running_sum("count", Window.orderBy("part"))
    partition_offsets = (
        indexed_df.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    cycle_index = (col("earlier") + col("place")) % len(cycle)
    weight = lit([float(weight) for weight in cycle])[cycle_index.cast("int")]
    return indexed_df.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    df: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how much of each row to include in the mix, based on its `source` and `size`.

    The budget is `share` times the total size, allocated by `weights` (`source`, `weight`). Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed to
    the other sources by weight. Adds `source_size`, `target` and `taken` (including repeats). For
    each source, `taken` sums to the rounded target and at most one row is truncated.

    Row order within a source is derived from `seed` and the `identity` columns, so results are
    deterministic under any partitioning. Null is treated as its own source, and null or negative
    sizes count as 0. Sources without a positive weight contribute nothing. Duplicate rows count
    separately and are adjacent in the order, but are never shuffled into a single task.
    """
    added_columns = ("source_size", "target", "taken")
    key = col("key")
    size = col("size")
    keyed_df = df.drop(*added_columns).select(
        struct("*").alias("given"),
        _source_join_key(),
        greatest(size.cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), *identity, "size").alias("key"),
    )
    key_sizes = stage_as_parquet(
        keyed_df.groupBy("origin", "key").agg(F.sum(size).alias("size"))
    )
    source_sizes = key_sizes.groupBy("origin").agg(F.sum(size).alias("source_size"))
    targets = _with_targets(source_sizes, weights, share, max_epochs)
    # Stage the cutoffs so Spark knows their size and can choose a broadcast or skew join.
    joined_df = keyed_df.join(
        stage_as_parquet(_with_cutoffs(targets, key_sizes)), "origin"
    )

    def build_plan(subset_df: DataFrame, partial_epoch_size: Column) -> DataFrame:
        allocation = col("epochs") * size + partial_epoch_size
        return subset_df.withColumn("taken", allocation).select(
            "given.*", *added_columns
        )

    # Break ties at the cutoff key by physical row position, with one key range per task.
    is_at_cutoff = key.eqNullSafe(col("cut_key"))
    cutoff_rows = stage_as_parquet(
        joined_df.where(is_at_cutoff).withColumn("key", monotonically_increasing_id())
    )
    remaining = greatest(col("left_at_cut") - col("start"), lit(0))
    cutoff_plan = build_plan(
        _with_start_offsets(cutoff_rows, _ROW_BITS), least(remaining, size)
    )
    non_cutoff_plan = build_plan(
        joined_df.where(~is_at_cutoff), when(key < col("cut_key"), size).otherwise(0)
    )
    return non_cutoff_plan.union(cutoff_plan)


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Build the mixed dataset from a plan whose `size` is the word count of `text`.

    Each document is emitted once per zero-based `epoch` that includes it, so documents without
    words are dropped. The copy that exhausts a source's budget is truncated after the last
    allocated word.
    """
    size = col("size")
    word_limit_col = unique_column_name(plan_df, "words")
    last_epoch = call_function("div", col("taken") - 1, size).cast("int")
    exploded_df = (
        plan_df.where(col("taken") > 0)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn(word_limit_col, col("taken") - col("epoch") * size)
    )
    prefix_pattern = concat(
        lit(f"^(?:{WHITESPACE}*+{WORD}+){{"), col(word_limit_col), lit("}+")
    )
    text = when(
        col(word_limit_col) < size, regexp_substr("text", prefix_pattern)
    ).otherwise(col("text"))
    return exploded_df.withColumn("text", text).drop(word_limit_col)


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(_source()).alias("origin")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _with_start_offsets(df: DataFrame, low_bits: int) -> DataFrame:
    """Add `start`, the total size of rows with smaller keys in the same source.

    Keys in the same range differ only in their lowest `low_bits` bits.
    """
    bucketed_df = df.withColumn("range", shiftright("key", low_bits))
    range_totals = bucketed_df.groupBy("origin", "range").agg(
        F.sum("size").alias("size")
    )
    range_offset = _exclusive_running_sum(
        "size", Window.partitionBy("origin").orderBy("range")
    ).alias("earlier")
    local_offset = _exclusive_running_sum(
        "size", Window.partitionBy("origin", "range").orderBy("key")
    )
    joined_df = bucketed_df.join(
        range_totals.select("origin", "range", range_offset), ["origin", "range"]
    )
    return joined_df.withColumn("start", col("earlier") + local_offset)


def _with_cutoffs(targets: DataFrame, key_sizes: DataFrame) -> DataFrame:
    """Add each source's full `epochs`, cutoff `cut_key` and remaining budget `left_at_cut`."""
    num_partitions = int(
        key_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    offsets = _with_start_offsets(
        key_sizes, 64 - (_RANGES_PER_TASK * num_partitions).bit_length()
    )
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    remaining = budget % epoch_size - col("start")
    cutoffs = (
        offsets.join(targets, "origin")
        .where((remaining >= 0) & (remaining < col("size")))
        .select("origin", col("key").alias("cut_key"), remaining.alias("left_at_cut"))
    )
    epochs = call_function("div", budget, epoch_size)
    return targets.withColumn("epochs", epochs).join(cutoffs, "origin", "left")


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` using water-filling allocation.

    The level (words per unit of weight) increases until uncapped sources use the remaining budget.
    """
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max(col("weight").cast("double")).alias("weight")
    )
    weighted_sources = stage_as_parquet(
        source_sizes.join(source_weights, "origin", "left")
    )
    weight = greatest("weight", lit(0.0))
    limit = col("source_size") * max_epochs
    level = 0.0
    while True:
        is_capped = limit <= weight * level
        total_size, capped_size, uncapped_weight = weighted_sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            target = least(limit.cast("double"), weight * level)
            return weighted_sources.select(
                "origin", "source_size", target.alias("target")
            )
        level = next_level
