"""Prediction by partial matching (Cleary and Witten, 1984; escapes as in Moffat, 1990).

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model applies an escape probability and backs off to the next shorter context,
excluding the bytes ruled out by the escape. After the empty context, it falls back to a uniform
distribution over the remaining bytes.

The context trie is a table with one row per node, counted over all training text and never pruned.
A context and its next byte are packed into an integer, with the most recent byte least significant.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    log10,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from fxspark.llm.memory import small_batches
from fxspark.llm.scoring import Model
from fxspark.llm.tallies import ItemSplitter, count_items
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import stage_as_parquet

register_pickle_by_value(__name__)

# This byte never occurs in UTF-8. It pads the initial context and marks the end of the text.
_BOUNDARY_BYTE = b"\xff"
_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_ALPHABET_SIZE = 256
_MAX_ORDER = 6
# All escape paths share the few shortest contexts, so those join keys are salted to avoid skew.
_REPLICATED_ORDERS = 2
_REPLICATION_FACTOR = 64


@dataclass(frozen=True)
class PpmModel(Model):
    """A pretrained byte-level model of whitespace-normalized text followed by an end marker.

    Scoring adds `score` (log10 probability) and `bits_per_byte` (mean code length, counting the
    end marker as a byte). An untrained model uses eight bits per byte.
    """

    order: int
    trie: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, order: int = 5) -> "PpmModel":
        """Count the bytes following each context of up to `order` bytes, including duplicate rows."""
        if not 0 <= order <= _MAX_ORDER:
            raise ValueError(f"order must be between 0 and {_MAX_ORDER}")
        context_window = Window.partitionBy(shiftright("item", 8))
        denominator = F.sum(col("count") + 1).over(context_window)
        counts = count_items(documents, partial(_extract_ngrams, order), "long")
        with small_batches(documents.sparkSession):
            table = stage_as_parquet(
                counts.withColumn("log_p", log10(col("count") / denominator))
            )
        return cls(table, order, stage_as_parquet(_build_context_trie(table, order)))

    @property
    def items(self) -> ItemSplitter:
        return partial(_extract_ngrams, self.order)

    def unseen(self, items: DataFrame) -> DataFrame:
        num_salts = when(
            col("order") < _REPLICATED_ORDERS, _REPLICATION_FACTOR
        ).otherwise(1)
        nodes = self.trie.withColumn("copy", explode(sequence(lit(0), num_salts - 1)))
        lookups = _explode_orders(items, self.order).withColumns(
            {"context": shiftright("gram", 8), "copy": pmod(F.hash("item"), num_salts)}
        )
        node_stats = struct(
            "order",
            col("followers")[col("item") % _ALPHABET_SIZE].alias("count"),
            "total",
            size("followers").alias("symbols"),
            "total_in_parent",
        )
        paths = (
            lookups.join(nodes, ["order", "context", "copy"], "left")
            .groupBy("item")
            .agg(collect_list(when(col("total").isNotNull(), node_stats)).alias("path"))
        )
        return paths.select(
            "item", _log_probability(sort_array("path", False)).alias("log_p")
        )

    def report(self, totals: DataFrame) -> DataFrame:
        bits = -col("log_p") / log10(lit(2))
        return totals.select(
            "row",
            col("log_p").alias("score"),
            (bits / col("items")).alias("bits_per_byte"),
        )


def _extract_ngrams(order: int, texts: pa.BinaryArray) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and end marker into an n-gram with the preceding `order` bytes."""
    padded = [
        _BOUNDARY_BYTE * order + _normalize_text(text) + _BOUNDARY_BYTE
        for text in texts.to_pylist()
    ]
    data = b"".join(padded) + bytes(8)
    sizes = [len(text) - order for text in padded]
    byte_windows = np.ndarray(len(data) - 8, ">u8", data, strides=1)
    starts = accumulate(map(len, padded), initial=0)
    ngrams = np.concatenate(
        [byte_windows[i : i + n] for i, n in zip(starts, sizes)], dtype=np.uint64
    )
    ngrams >>= np.uint64(8 * (7 - order))
    return pa.array(ngrams.view(np.int64)), np.repeat(
        np.arange(len(sizes), dtype=np.int32), sizes
    )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase and collapse whitespace. Avoids a word list, which would be 30 times larger."""
    text = text.translate(_WHITESPACE_TO_SPACES).lower().strip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _last_bytes(col_name: str, num_bytes: Column) -> Column:
    return col(col_name) % call_function(
        "shiftleft", lit(1).cast("long"), 8 * num_bytes
    )


def _explode_orders(items: DataFrame, order: int) -> DataFrame:
    """Explode each item into one `gram` per `order`: that many context bytes plus the next byte."""
    exploded = items.withColumn("order", explode(sequence(lit(0), lit(order))))
    return exploded.withColumn("gram", _last_bytes("item", col("order") + 1))


def _build_context_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Build one row per context with next-byte counts (`followers`), `total` and `total_in_parent`.

    Any byte that follows a context also follows its parent (the context without its oldest byte).
    An escape therefore excludes exactly the child's followers from the parent, so their total
    count in the parent, `total_in_parent`, can be precomputed.
    """
    edges = (
        _explode_orders(ngram_counts, order)
        .groupBy("order", "gram")
        .agg(F.sum("count").alias("n"))
    )
    parents = edges.select(col("order") + 1, "gram", "n").toDF(
        "order", "shorter", "in_parent"
    )
    next_byte_entry = struct(col("gram") % _ALPHABET_SIZE, "n")
    return (
        edges.withColumn("shorter", _last_bytes("gram", col("order")))
        .join(parents, ["order", "shorter"], "left")
        .groupBy("order", shiftright("gram", 8).alias("context"))
        .agg(
            map_from_entries(collect_list(next_byte_entry)).alias("followers"),
            F.sum("n").alias("total"),
            F.sum("in_parent").alias("total_in_parent"),
        )
    )


def _log_probability(path: Column) -> Column:
    """Compute a byte's log10 probability, backing off from the longest context until it is found."""

    def make_state(
        log_p: Column, is_found: Column, total: Column, num_symbols: Column
    ) -> Column:
        fields = {
            "log_p": log_p,
            "is_found": is_found,
            "total": total,
            "symbols": num_symbols,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, node: Column) -> Column:
        num_symbols = node["symbols"] - acc["symbols"]
        denominator = node["total"] - acc["total"] + num_symbols
        step_log_p = when(
            num_symbols > 0, log10(coalesce(node["count"], num_symbols) / denominator)
        ).otherwise(0)
        log_p = acc["log_p"] + step_log_p
        is_found = node["count"].isNotNull()
        next_state = make_state(
            log_p, is_found, node["total_in_parent"], node["symbols"]
        )
        return when(acc["is_found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        uniform_cost = when(acc["is_found"], 0).otherwise(
            log10(_ALPHABET_SIZE - acc["symbols"])
        )
        return acc["log_p"] - uniform_cost

    initial_state = make_state(lit(0.0), lit(False), lit(0).cast("long"), lit(0))
    return aggregate(path, initial_state, update_state, finish)
