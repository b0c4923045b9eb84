"""Count words or other items in a corpus and select the most frequent ones for broadcasting."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length

from fxspark.llm.batches import release_memory, text_chunks
from fxspark.llm.words import utf8
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Splits a batch of texts, returning the items and the index of each item's source text.
ItemSplitter = Callable[[pa.BinaryArray], tuple[pa.Array, np.ndarray]]

_CHUNKS_PER_FLUSH = 16
_MAX_HEAD_ITEM_BYTES = 64
_LEVELS_PER_DOUBLING = 8


def count_items(documents: DataFrame, items: ItemSplitter, item_type: str) -> DataFrame:
    """Return each `item` and its `count`, pre-aggregating within tasks so Spark sees few rows."""
    partial_counts = documents.select(utf8().alias("text")).mapInArrow(
        partial(_count_partition_items, items), f"item {item_type}, count long"
    )
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, max_items: int) -> DataFrame:
    """Return up to `max_items` of the most frequent items of at most 64 bytes.

    Counts are bucketed on a log scale, and a bucket is included only if all its items fit.
    """
    short_items = counts.where(
        octet_length(col("item").cast("string")) <= _MAX_HEAD_ITEM_BYTES
    )
    bucket = floor(log2("count") * _LEVELS_PER_DOUBLING)
    min_bucket, capacity = float("inf"), max_items
    for bucket_id, bucket_size in sorted(
        short_items.groupBy(bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - bucket_size) >= 0:
            min_bucket = bucket_id
    return short_items.where(bucket >= min_bucket)


def _count_partition_items(
    items: ItemSplitter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        items(chunk["text"])[0].value_counts() for chunk in text_chunks(batches)
    )
    while buffered_counts := list(islice(chunk_counts, _CHUNKS_PER_FLUSH)):
        by_item = pa.Table.from_struct_array(
            pa.chunked_array(buffered_counts)
        ).group_by("values", False)
        sums = by_item.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        yield from sums.rename_columns(["item", "count"]).to_batches()
    release_memory()
