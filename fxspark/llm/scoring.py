"""Score texts with language models that are too large for a single machine.

A model assigns a log probability to each item of a text (a word, or a byte with its context). Its
table grows with the corpus and stays in Spark. Only the head, a bounded set of the most frequent
items, is broadcast. This resolves most lookups map-side, including every potential hot key. The
remaining items are joined with the full table.

Models treat a text as its words, with ASCII letters lowercased, followed by an end marker. Null
text is treated as empty.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit

from fxspark.llm.batches import map_batches_and_release, text_chunks
from fxspark.llm.corpus import Corpus
from fxspark.llm.memory import small_batches
from fxspark.llm.tallies import ItemSplitter, most_frequent
from fxspark.llm.words import utf8
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import stage_as_parquet

register_pickle_by_value(__name__)

# Limits memory use: a lookup takes about 100 bytes per item, and a text can have one item per byte.
_ITEMS_AT_ONCE = 2**19


@dataclass(frozen=True)
class Model(ABC):
    """A model backed by a table of each training `item`, its `count` and `log_p` (base 10)."""

    table: DataFrame

    @property
    @abstractmethod
    def items(self) -> ItemSplitter:
        """The function that tasks use to split texts into this model's items."""

    @abstractmethod
    def unseen(self, items: DataFrame) -> DataFrame:
        """Return `item` and `log_p` for distinct items that are missing from the table."""

    @abstractmethod
    def report(self, totals: DataFrame) -> DataFrame:
        """Return `row` and the model's output columns from per-text `items`, `seen` and `log_p`."""


def with_scores(
    documents: DataFrame, *models: Model, head_size: int = 500_000
) -> DataFrame:
    """Add each model's output columns, broadcasting at most `head_size` items per model."""
    corpus = Corpus.of(documents)
    texts = corpus.select(utf8().alias("text"))
    model_scores = [
        model.report(_sum_log_probs(texts, model, head_size)) for model in models
    ]
    return corpus.with_facts(
        reduce(lambda left, right: left.join(right, "row"), model_scores)
    )


def _sum_log_probs(texts: DataFrame, model: Model, head_size: int) -> DataFrame:
    top_items = most_frequent(model.table, head_size).select("item", "log_p")
    head = texts.sparkSession.sparkContext.broadcast(top_items.toArrow())
    item_type = model.table.schema["item"].dataType.simpleString()
    unmatched_type = f"array<struct<item: {item_type}, times: int>>"
    schema = f"row long, items long, log_p double, rest {unmatched_type}"
    look_up = partial(
        map_batches_and_release, partial(_look_up_items, model.items, head)
    )
    with small_batches(texts.sparkSession):
        head_scores = stage_as_parquet(texts.mapInArrow(look_up, schema))
    head.unpersist()
    unmatched = head_scores.select("row", inline("rest"))
    unseen_items = (
        unmatched.select("item").distinct().join(model.table, "item", "left_anti")
    )
    log_probs = model.table.select(
        "item", "log_p", lit(1).alias("is_seen")
    ).unionByName(model.unseen(unseen_items).withColumn("is_seen", lit(0)))
    count = col("times")
    tail_scores = unmatched.join(log_probs, "item").select(
        "row", count, count * col("is_seen"), count * col("log_p")
    )
    subtotals = head_scores.select(
        "row", "items", col("items").alias("seen"), "log_p"
    ).union(tail_scores)
    return subtotals.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in subtotals.columns[1:])
    )


def _look_up_items(
    items: ItemSplitter, head: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's count and total log probability of items in `head`, plus unmatched items.

    A long text produces several rows of partial results, which must be summed.
    """
    index = pd.Index(head.value["item"].to_numpy())
    log_probs = np.append(head.value["log_p"].to_numpy(), 0.0)
    for chunk in text_chunks(batches, _ITEMS_AT_ONCE // 2):
        chunk_items, text_indices = items(chunk["text"])
        for start in range(0, len(chunk_items), _ITEMS_AT_ONCE):
            part = slice(start, start + _ITEMS_AT_ONCE)
            yield _build_score_batch(
                chunk["row"],
                chunk_items[part],
                text_indices[part].astype(np.int64),
                index,
                log_probs,
            )


def _build_score_batch(
    rows: pa.Array,
    items: pa.Array,
    text_indices: np.ndarray,
    index: pd.Index,
    log_probs: np.ndarray,
) -> pa.RecordBatch:
    encoded = pc.dictionary_encode(items)
    distinct = encoded.dictionary
    codes = encoded.indices.to_numpy()
    head_indices = index.get_indexer(distinct.to_numpy(zero_copy_only=False))[codes]
    misses = np.flatnonzero(head_indices < 0)
    pairs, counts = np.unique(
        text_indices[misses] * len(distinct) + codes[misses], return_counts=True
    )
    unmatched = pa.StructArray.from_arrays(
        [distinct.take(pairs % len(distinct)), counts.astype(np.int32)],
        ["item", "times"],
    )
    offsets = np.searchsorted(pairs // len(distinct), np.arange(len(rows) + 1))
    return pa.record_batch(
        {
            "row": rows,
            "items": np.bincount(text_indices[head_indices >= 0], minlength=len(rows)),
            "log_p": np.bincount(
                text_indices, log_probs[head_indices], minlength=len(rows)
            ),
            "rest": pa.ListArray.from_arrays(offsets.astype(np.int32), unmatched),
        }
    )
