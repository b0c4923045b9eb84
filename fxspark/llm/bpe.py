"""Byte-level BPE tokenization that matches tiktoken's output.

Spark higher-order functions apply the ranked merges to the bytes of distinct words, looking up
ranks in a literal map. The most frequent words in the corpus (the head) are encoded once and
broadcast. All other words are encoded within the row that contains them. Only the vocabulary is
shuffled, never the texts, so frequent words and duplicate documents cannot cause skew. Each text
passes through Python once, for pre-tokenization and frequent-word lookup, so a task needs only one
Python worker.
"""

import base64
import heapq
import os
import zlib
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    crc32,
    explode_outer,
    flatten,
    get,
    length,
    lit,
    sequence,
    shiftright,
    substr,
    transform,
    when,
    zip_with,
)

from fxspark.llm.batches import map_in_slices, release_memory, text_chunks
from fxspark.llm.corpus import unique_column_name
from fxspark.llm.expressions import large_literal, let
from fxspark.llm.memory import trim_jvm
from fxspark.llm.pretokens import make_word_splitter
from fxspark.llm.tallies import ItemSplitter, count_items, most_frequent
from fxspark.llm.words import utf8
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import stage_as_parquet

register_pickle_by_value(__name__)

# The SQL merge takes quadratic time. Longer words use a heap-based merge with the same result.
_MAX_SQL_WORD_BYTES = 128
# The SQL merge packs a part's start position into an integer's low bits and a rank above them.
_START_BITS = 8
_NO_RANK = 2**30
_RANK_BUCKETS = 2**15


def load_ranks(
    filename: str = "byte_bpe_50k.tiktoken", directory: str | None = None
) -> dict[bytes, int]:
    """Load a tiktoken rank file from `directory`, which defaults to `$TOKENIZER_DIR`."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode(
    documents: DataFrame, ranks: dict[bytes, int], head_size: int = 1_000_000
) -> DataFrame:
    """Add a token `ids` column, empty for null text. Special tokens are encoded as plain text.

    At most `head_size` words are broadcast; this does not affect the result. Raises
    `ValueError` if any single byte is missing from `ranks`.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a rank for every byte")
    split = make_word_splitter()
    ranks_bc = documents.sparkSession.sparkContext.broadcast(ranks)
    head_df = most_frequent(
        stage_as_parquet(count_items(documents, split, "binary")), head_size
    )
    head_bc = _broadcast_frequent_words(head_df, ranks)
    release_memory()
    trim_jvm(documents.sparkSession)

    @arrow_udf("runs array<array<int>>, slots array<int>, rare array<binary>")
    def lookup_udf(texts: pa.Array) -> pa.Array:
        return map_in_slices(
            partial(_look_up_words, split, *head_bc.value, ranks_bc), texts
        )

    temp_col = unique_column_name(documents, "parts")
    # A single-row generator stops Spark from inlining the merge into later filters and functions.
    ids = explode_outer(array(_assemble_token_ids(col(temp_col), ranks)))
    return (
        documents.withColumn(temp_col, lookup_udf(utf8()))
        .withColumn("ids", ids)
        .drop(temp_col)
    )


def decode_tokens(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Decode token ids to bytes, skipping out-of-vocabulary ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return _concat_token_bytes(
        ids, [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
    )


def pack_token_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Serialize token ids as little-endian 32-bit integers, the format that trainers read."""
    vocab_size = max(ranks.values()) + 1
    return _concat_token_bytes(
        ids, [rank.to_bytes(4, "little") for rank in range(vocab_size)]
    )


def _broadcast_frequent_words(words: DataFrame, ranks: dict[bytes, int]) -> Broadcast:
    """Encode the words and broadcast them with their token ids as two Arrow arrays."""
    table = words.select(
        "item", _encode_words(array("item"), ranks)[0].alias("ids")
    ).toArrow()
    return words.sparkSession.sparkContext.broadcast(
        [c.combine_chunks() for c in table.columns]
    )


def _assemble_token_ids(lookup: Column, ranks: dict[bytes, int]) -> Column:
    """Encode the rare words from `_look_up_words` and interleave them with the known id runs."""

    def interleave(rare_ids: Column) -> Column:
        def append_rare_ids(run: Column, slot: Column) -> Column:
            return when(slot.isNull(), run).otherwise(concat(run, rare_ids[slot]))

        return flatten(zip_with(lookup["runs"], lookup["slots"], append_rare_ids))

    return let(_encode_words(lookup["rare"], ranks), interleave)


def _concat_token_bytes(ids: Column, pieces: Sequence[bytes]) -> Column:
    # Only strings can be concatenated in linear time. The casts preserve the raw bytes.
    table = large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    token_strings = transform(ids, lambda rank: get(table.cast("array<string>"), rank))
    return array_join(token_strings, "").cast("binary")


def _encode_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Return the token ids of each word, or null for words too long to merge in SQL."""
    # Spark map lookups are linear scans, so hash the ranks into many small buckets.
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % _RANK_BUCKETS][token.hex().upper()] = (
            rank << _START_BITS
        )

    def encode_with_table(table: Column) -> Column:
        def get_rank(token: Column) -> Column:
            return let(
                token, lambda t: table[crc32(t).bitwiseAND(_RANK_BUCKETS - 1)][F.hex(t)]
            )

        def encode_word(word: Column) -> Column:
            word_id = shiftright(get_rank(word), _START_BITS)
            is_short = length(word) <= _MAX_SQL_WORD_BYTES
            return when(word_id.isNotNull(), array(word_id)).when(
                is_short, _merge_byte_pairs(word, get_rank)
            )

        return transform(words, encode_word)

    return let(large_literal(buckets, "array<map<string,int>>"), encode_with_table)


def _merge_byte_pairs(word: Column, get_rank: Callable[[Column], Column]) -> Column:
    """Merge the leftmost pair with the lowest rank until no merges remain, and return token ids.

    The state has one entry per part of the word, plus an end sentinel. Each entry packs the rank
    of merging with the next part into its high bits and the start position into its low bits, so
    the minimum entry identifies the next merge.
    """

    def get_start(entry: Column) -> Column:
        return entry.bitwiseAND(2**_START_BITS - 1)

    def get_span_rank(start: Column, end: Column) -> Column:
        return get_rank(substr(word, start, end - start))

    def pack_entry(start: Column, end: Column) -> Column:
        return coalesce(get_span_rank(start, end), lit(_NO_RANK)).bitwiseOR(start)

    def merge_at(parts: Column, index: Column) -> Column:
        """Return the state after merging the part at `index` into the previous part."""
        prev_pos, merged_pos, next_pos, next_end = (
            get_start(get(parts, index + n)) for n in (-2, -1, 1, 2)
        )
        suffix = array(pack_entry(merged_pos, next_end)), F.slice(
            parts, index + 2, _MAX_SQL_WORD_BYTES
        )
        prefix = F.slice(parts, 1, index - 2), array(pack_entry(prev_pos, next_pos))
        return flatten(
            when(index > 1, array(*prefix, *suffix)).otherwise(array(*suffix))
        )

    def merge_best_pair(parts: Column, _: Column) -> Column:
        min_entry = array_min(parts)
        merged = let(
            array_position(parts, min_entry).cast("int"), lambda i: merge_at(parts, i)
        )
        return when(min_entry < _NO_RANK, merged).otherwise(parts)

    def to_ids(parts: Column) -> Column:
        def get_token_id(end: Column, index: Column) -> Column:
            return shiftright(
                get_span_rank(get_start(parts[index]), get_start(end)), _START_BITS
            )

        return transform(F.slice(parts, 2, _MAX_SQL_WORD_BYTES), get_token_id)

    size = length(word)
    positions = sequence(lit(1), size + 1)
    initial_state = transform(
        positions, lambda pos: pack_entry(pos, when(pos < size, pos + 2))
    )
    # A word that is not itself a token ends with at least two parts, so size - 2 merges suffice.
    return aggregate(
        array_repeat(lit(0), size - 2), initial_state, merge_best_pair, to_ids
    )


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word in O(n log n) time, with the same result as the SQL merge.

    Parts form a doubly linked list indexed by start offset.
    """
    if word in ranks:
        return [ranks[word]]
    size, heap = len(word), []
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))

    def push_pair(start: int) -> None:
        if start >= 0 and (end := next_start[next_start[start]]) <= size:
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, next_start[start], end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_start[start] == middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            push_pair(prev_start[start])
            push_pair(start)
    return [
        ranks[word[start:end]] for start, end in enumerate(next_start[:size]) if end
    ]


def _look_up_words(
    split: ItemSplitter,
    head_words: pa.BinaryArray,
    head_ids: pa.ListArray,
    ranks: Broadcast,
    texts: pa.BinaryArray,
) -> pa.StructArray:
    """Return each text's distinct `rare` words and the `runs` of known token ids around them.

    For every run but the last, `slots` holds the index of the rare word that follows it.
    """
    chunks, counts = [], [[0]]
    for chunk in text_chunks([pa.record_batch({"text": texts})]):
        words, doc_indices = split(chunk["text"])
        chunks.append(words)
        counts.append(np.bincount(doc_indices, minlength=len(chunk)))
    words = pa.chunked_array(chunks)
    doc_offsets = np.concatenate(counts).cumsum(dtype=np.int32)
    known_ids = _known_ids(words, head_words, head_ids, ranks)
    rare_positions = np.flatnonzero(known_ids.is_null())
    split_points = np.sort(np.concatenate([doc_offsets, rare_positions]))
    runs = pa.ListArray.from_arrays(
        known_ids.offsets.take(split_points), known_ids.values
    )

    rare_words = words.filter(known_ids.is_null()).combine_chunks()
    doc_indices = doc_offsets.searchsorted(rare_positions, side="right") - 1
    keys = (
        doc_indices * len(rare_words)
        + rare_words.dictionary_encode().indices.to_numpy()
    )
    _, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    doc_range = np.arange(len(doc_offsets))
    slot_offsets = rare_positions.searchsorted(doc_offsets)
    rare_offsets = doc_indices[first_indices].searchsorted(doc_range)
    fields = {
        "runs": (slot_offsets + doc_range, runs),
        "slots": (
            slot_offsets,
            (inverse_indices - rare_offsets[doc_indices]).astype(np.int32),
        ),
        "rare": (rare_offsets, rare_words.take(first_indices)),
    }
    arrays = [
        pa.ListArray.from_arrays(offsets.astype(np.int32), values)
        for offsets, values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def _known_ids(
    words: pa.ChunkedArray,
    head_words: pa.BinaryArray,
    head_ids: pa.ListArray,
    ranks: Broadcast,
) -> pa.ListArray:
    """Return token ids for words in `head_words` or too long to merge in SQL, otherwise null."""
    indices = pc.index_in(words, head_words).combine_chunks()
    is_long = pc.greater(pc.binary_length(words), _MAX_SQL_WORD_BYTES).combine_chunks()
    if not is_long.true_count:
        return head_ids.take(indices)
    long_words = words.filter(is_long).combine_chunks().dictionary_encode()
    long_ids = [
        _encode_long_word(word, ranks.value)
        for word in long_words.dictionary.to_pylist()
    ]
    long_indices = pa.array(long_words.indices.to_numpy() + len(head_ids), indices.type)
    all_ids = pa.concat_arrays([head_ids, pa.array(long_ids, head_ids.type)])
    return all_ids.take(pc.replace_with_mask(indices, is_long, long_indices))
