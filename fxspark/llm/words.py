"""Word splitting and hashing helpers for column expressions and Python tasks.

`bytes.split` and `bytes.lower` are ASCII-only, so on UTF-8 they find the same words as `WORD`.
"""

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def utf8(col_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def word_count(col_name: str = "text") -> Column:
    """Count the words in a text column."""
    return regexp_count(text_or_empty(col_name), lit(WORD)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on all input bits."""
    mixed = values + _STEP
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across machines."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def tuple_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return an order-sensitive hash of each tuple, given one array per tuple position."""
    hashes = columns[0].copy()
    for column in columns[1:]:
        hashes *= _STEP
        hashes += column
    return mix64(hashes)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values in order. Shorter input gives an empty array."""
    num_windows = max(len(values) - width + 1, 0)
    return tuple_hashes(
        [values[offset : offset + num_windows] for offset in range(width)]
    )


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of `length` positions, true where covered by a window beginning in `starts`."""
    deltas = np.zeros(length + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1]) > 0
