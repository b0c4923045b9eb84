"""Recompression (Jeż, 2016): parse text so identical passages share their interior symbols.

Rounds alternate between run compression, which replaces each run of a symbol with a new symbol,
and pair compression, which partitions symbols into left and right sets and replaces each
left-right pair. A new symbol's ID is a hash of the symbols it replaces, and one bit of the ID
determines its side. IDs are therefore globally consistent without a shared dictionary, and each
task can process its texts independently.

Near its boundaries, a passage's parse depends on the surrounding text. Each symbol therefore tracks
its support: the range of words that determined it. Wherever those words recur, the symbol recurs.
A window's anchor is the highest-priority symbol whose support lies inside the window, so identical
windows have identical anchors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fxspark.llm.words import tuple_hashes
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_ROUNDS = 12
# A symbol spanning this many words rarely recurs by chance. Among such symbols, prefer the one
# with the narrowest support, since it can anchor the most windows.
_MIN_ANCHOR_LENGTH = 6


class Symbols(NamedTuple):
    """Parallel arrays of symbol IDs (`names`), their word ranges and their support ranges."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    support_starts: np.ndarray
    support_ends: np.ndarray

    def where(self, mask: np.ndarray) -> "Symbols":
        indices = np.flatnonzero(mask)
        return Symbols(*(column[indices] for column in self))


def window_anchors(words: np.ndarray, width: int) -> tuple[Symbols, np.ndarray]:
    """Parse hashed words and return the symbols and the anchor index of each `width`-word window."""
    symbols = Symbols(*map(np.concatenate, zip(*_parse(words, width))))
    lengths = np.minimum(symbols.ends - symbols.starts, _MIN_ANCHOR_LENGTH).astype(
        np.int64
    )
    window_counts = (
        width + 1 - (symbols.support_ends - symbols.support_starts).astype(np.int64)
    )
    tiebreakers = (symbols.names >> 44).astype(np.int64)
    priorities = (
        lengths << 60
        | window_counts << 52
        | tiebreakers << 32
        | np.arange(len(lengths))
    )
    # Windows are indexed by end position. The first one containing a support ends where it ends.
    max_priorities = _range_maxima(
        symbols.support_ends, window_counts, priorities, len(words) + width + 1
    )
    return symbols, max_priorities[width : len(words) + 1] & (2**32 - 1)


def _parse(words: np.ndarray, width: int) -> Iterator[Symbols]:
    """Yield the word-level symbols, then each round's new symbols whose support fits a window."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    for step in range(2 * _PAIR_ROUNDS):
        symbols, is_new = (
            _compress_pairs(symbols, step)
            if step % 2
            else _compress_runs(symbols, words)
        )
        yield symbols.where(
            is_new & (symbols.support_ends - symbols.support_starts <= width)
        )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. One adjacent word is usually enough to rule out a neighbour."""
    first_words = words[symbols.starts]
    last_words = words[symbols.ends - 1]
    extended_symbols = symbols._replace(
        support_starts=np.minimum(symbols.support_starts, symbols.starts - 1),
        support_ends=np.maximum(symbols.support_ends, symbols.ends + 1),
    )
    return _merge_symbols(
        extended_symbols,
        needs_next=first_words[:-1] == first_words[1:],
        needs_previous=last_words[:-1] == last_words[1:],
        joined=symbols.names[:-1] == symbols.names[1:],
    )


def _compress_pairs(symbols: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair of symbols."""
    is_left = (symbols.names & np.uint64(1 << bit)) != 0
    return _merge_symbols(
        symbols, is_left[:-1], ~is_left[1:], is_left[:-1] & ~is_left[1:]
    )


def _merge_symbols(
    symbols: Symbols,
    needs_next: np.ndarray,
    needs_previous: np.ndarray,
    joined: np.ndarray,
) -> tuple[Symbols, np.ndarray]:
    """Return the next level of symbols and a mask marking the new ones.

    Each input mask has one entry per adjacent pair: whether the first symbol depends on the second
    (`needs_next`), whether the second depends on the first (`needs_previous`), and whether the two
    are merged (`joined`).
    """
    first_indices = np.flatnonzero(np.concatenate([[True], ~joined]))
    last_indices = np.append(first_indices[1:], len(symbols.names)) - 1
    is_new = last_indices > first_indices
    new_indices = np.flatnonzero(is_new)
    ids = symbols.names[first_indices]
    repeats = (last_indices[new_indices] - first_indices[new_indices]).astype(np.uint64)
    ids[new_indices] = tuple_hashes(
        [ids[new_indices], symbols.names[last_indices[new_indices]], repeats]
    )

    parent_indices = np.concatenate([[0], np.cumsum(~joined)])

    def extend_bounds(bounds: np.ndarray) -> np.ndarray:
        extended, deltas = bounds.copy(), np.diff(bounds)
        extended[:-1] += np.maximum(deltas, 0) * needs_next
        np.maximum(extended[1:], bounds[1:] - deltas * needs_previous, out=extended[1:])
        max_bounds = extended[first_indices]
        np.maximum.at(max_bounds, parent_indices, extended)
        return max_bounds

    support = -extend_bounds(-symbols.support_starts), extend_bounds(
        symbols.support_ends
    )
    return (
        Symbols(
            ids, symbols.starts[first_indices], symbols.ends[last_indices], *support
        ),
        is_new,
    )


def _range_maxima(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, using a sparse table."""
    levels = np.log2(lengths).astype(np.int64)
    table = np.zeros((levels.max() + 1, size), np.int64)
    for block_starts in (starts, starts + lengths - (1 << levels)):
        np.maximum.at(table.ravel(), levels * size + block_starts, values)
    for level in range(len(table) - 1, 0, -1):
        parents = table[level]
        children = table[level - 1]
        half_width = 1 << level - 1
        np.maximum(children, parents, out=children)
        np.maximum(
            children[half_width:], parents[:-half_width], out=children[half_width:]
        )
    return table[0]
