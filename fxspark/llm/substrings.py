"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

1. Recompression assigns each sliding window of words an anchor symbol, shared by many windows.
2. A window whose anchor occurs only once in the corpus is unique. This resolves most windows
   (the `settled` column).
3. The remaining candidates are checked for uniqueness by a 128-bit digest of their words (the
   `verified` column). Only one representative of each set of identical texts is hashed.

Both checks look for unique keys rather than duplicates. That needs one aggregation, which combines
duplicates before the shuffle, and no join on anchors or digests, so even a passage shared by a
third of all documents does not become a hot key.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    sha2,
    unhex,
    when,
)

from fxspark.llm.batches import make_document_udf, text_chunks
from fxspark.llm.corpus import Corpus
from fxspark.llm.recompression import window_anchors
from fxspark.llm.words import window_coverage_mask, utf8, word_hashes
from fxspark.operators.groups import join_group_aggregate
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A set of windows in a document: the first start offset and a bitmask of starts relative to it.
_WINDOWS_SCHEMA = "row long, first long, mask long, uses long"
_MASK_BITS = 63
_RESULT_FIELDS = {
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start: long, end: long>>",
    "kept_text": "string",
}


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, within and across documents, and all occurrences
    are removed. Adds `n_words`, `n_removed`, `removed` (zero-based, end-exclusive word ranges) and
    `kept_text` (the remaining words, joined by single spaces). Texts shorter than `window` keep
    all their words, null text is treated as empty, and repeated rows count as duplicates.
    """
    corpus = Corpus.of(documents)
    anchors = corpus.select(utf8().alias("text")).mapInArrow(
        partial(_emit_window_anchors, window), f"name long, {_WINDOWS_SCHEMA}"
    )
    unique_by_anchor = _find_unique_windows(anchors, ["name"], "settled")

    # Keeping `doc_id` lets this join and the final one reuse the same shuffle of the texts.
    candidates = corpus.with_facts(
        unique_by_anchor.join(_count_exact_duplicates(corpus), "row", "full"),
        row=col("row"),
        text=utf8(),
        settled=col("settled"),
        uses=coalesce("uses", lit(1)),
    )
    digests = candidates.select("doc_id", "row", "text", "settled", "uses").mapInArrow(
        partial(_emit_window_digests, window), f"high long, low long, {_WINDOWS_SCHEMA}"
    )
    unique_by_digest = _find_unique_windows(digests, ["high", "low"], "verified")

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_FIELDS.items()
    )
    result = make_document_udf(partial(_remove_passages, window), schema)(
        utf8(), "settled", "verified"
    )
    unique_windows = unique_by_anchor.join(unique_by_digest, "row", "full")
    return corpus.with_facts(
        unique_windows, **{name: result[name] for name in _RESULT_FIELDS}
    )


def _count_exact_duplicates(corpus: Corpus) -> DataFrame:
    """Return `uses` for rows with duplicate text: the group size for the first row, otherwise 0."""
    text_hashes = corpus.select(unhex(sha2(utf8(), 256)).alias("content"))
    groups = text_hashes.groupBy("content").agg(
        F.min("row").alias("first"), count("*").alias("size")
    )
    occurrence_count = when(col("row") == col("first"), col("size")).otherwise(0)
    return join_group_aggregate(
        text_hashes, groups.where("size > 1"), ["content"]
    ).select("row", occurrence_count.alias("uses"))


def _find_unique_windows(
    occurrences: DataFrame, key_cols: list[str], output_col: str
) -> DataFrame:
    """Collect each document's windows whose key occurs once, as flattened (first, mask) pairs."""
    location_aggs = (F.max(column).alias(column) for column in ("row", "first", "mask"))
    unique_windows = (
        occurrences.groupBy(*key_cols)
        .agg(F.sum("uses").alias("uses"), *location_aggs)
        .where("uses = 1")
    )
    return (
        unique_windows.repartition("row")
        .groupBy("row")
        .agg(flatten(collect_list(array("first", "mask"))).alias(output_col))
    )


def _emit_window_anchors(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        hashed_docs = [word_hashes(text.split()) for text in chunk["text"].to_pylist()]
        doc_lengths = np.array([len(hashes) for hashes in hashed_docs])
        if doc_lengths.max() < window:
            continue
        # Texts can be concatenated because no window contains a support that crosses a document
        # boundary. A window longer than the bitmask is anchored by its prefix.
        symbols, anchor_ids = window_anchors(
            np.concatenate(hashed_docs), min(window, _MASK_BITS)
        )
        doc_ends = np.cumsum(doc_lengths)
        starts = np.flatnonzero(
            np.arange(doc_ends[-1]) + window <= np.repeat(doc_ends, doc_lengths)
        )
        distinct_anchors, first_offsets, inverse = np.unique(
            anchor_ids[starts], return_index=True, return_inverse=True
        )
        first_offsets = starts[first_offsets]
        masks = np.zeros(len(distinct_anchors), np.int64)
        np.add.at(masks, inverse, 1 << starts - first_offsets[inverse])

        names, first_indices, counts = np.unique(
            symbols.names[distinct_anchors], return_index=True, return_counts=True
        )
        doc_indices = np.searchsorted(
            doc_ends, first_offsets[first_indices], side="right"
        )
        yield pa.record_batch(
            {
                "name": names.view(np.int64),
                "row": chunk["row"].take(doc_indices),
                "first": first_offsets[first_indices]
                - (doc_ends - doc_lengths)[doc_indices],
                "mask": masks[first_indices],
                "uses": counts,
            }
        )


def _windows_except(num_windows: int, unique_windows: list[int]) -> np.ndarray:
    """Return the start offsets of the windows that are not encoded in `unique_windows`."""
    first_offsets, masks = np.array(unique_windows, "<i8").reshape(-1, 2).T.copy()
    set_bits = np.flatnonzero(
        np.unpackbits(masks.view(np.uint8), bitorder="little").view(bool)
    )
    remaining = np.ones(max(num_windows, 0), bool)
    remaining[first_offsets[set_bits >> 6] + (set_bits & 63)] = False
    return np.flatnonzero(remaining)


def _emit_window_digests(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(
        batch.filter(batch["uses"].to_numpy() > 0) for batch in batches
    ):
        starts, digests = [], bytearray()
        for text, settled in zip(
            chunk["text"].to_pylist(), chunk["settled"].to_pylist()
        ):
            words = text.split()
            starts.append(
                candidate_starts := _windows_except(
                    len(words) - window + 1, settled or []
                )
            )
            if len(candidate_starts):
                normalised_text = memoryview(b" ".join(words))
                offsets = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
                ends = offsets[candidate_starts + window] - 1
                for start, end in zip(
                    offsets[candidate_starts].tolist(), ends.tolist()
                ):
                    digests += xxhash.xxh3_128_digest(normalised_text[start:end])
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        window_counts = [len(doc_starts) for doc_starts in starts]
        row_ids, occurrence_counts = (
            np.repeat(chunk[name].to_numpy(), window_counts) for name in ("row", "uses")
        )
        yield pa.record_batch(
            [
                high,
                low,
                row_ids,
                np.concatenate(starts),
                np.ones_like(row_ids),
                occurrence_counts,
            ],
            ["high", "low", "row", "first", "mask", "uses"],
        )


def _remove_passages(
    window: int, text: bytes, settled: list | None, verified: list | None
) -> tuple:
    words = text.split()
    duplicate_starts = _windows_except(
        len(words) - window + 1, (settled or []) + (verified or [])
    )
    is_removed = window_coverage_mask(duplicate_starts, window, len(words))
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    kept_text = b" ".join(compress(words, (~is_removed).tolist())).decode(
        errors="replace"
    )
    return (
        len(words),
        np.count_nonzero(is_removed),
        list(zip(boundaries[::2], boundaries[1::2])),
        kept_text,
    )
