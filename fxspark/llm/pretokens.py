"""Pre-tokenization for byte-level BPE: split texts into the words matched by `SPLIT_PATTERN`.

Whether a match starts at a character depends only on a few neighbouring characters. Word starts are
therefore found with vectorized character class checks, several times faster than running the regex.
"""

import sys
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex

from fxspark.llm.tallies import ItemSplitter
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The pre-tokenization pattern used by the 50k vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_SIGN, _LETTER, _NUMBER, _BLANK = range(4)


def make_word_splitter() -> ItemSplitter:
    """Return a function that splits texts into UTF-8 encoded words, preserving order."""
    return partial(_split_words, _character_classes())


@cache
def _character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(characters), _SIGN, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _BLANK: r"\s+",
    }.items():
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _split_words(
    classes: np.ndarray, encoded: pa.BinaryArray
) -> tuple[pa.Array, np.ndarray]:
    texts = [text.decode(errors="replace") for text in encoded.to_pylist()]
    joined = "".join(texts)
    bounds = np.cumsum([0, *map(len, texts)])
    code_points = np.frombuffer((joined + "\0\0").encode("utf-32-le"), "<u4")
    word_bounds = np.flatnonzero(
        _find_word_starts(code_points, classes.take(code_points), bounds)[
            : len(joined) + 1
        ]
    )

    data = joined.encode() + b"\0"
    offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
        word_bounds
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(word_bounds.searchsorted(bounds))
    )
    return (
        pa.Array.from_buffers(pa.binary(), len(word_bounds) - 1, buffers),
        text_indices,
    )


def _find_word_starts(
    code_points: np.ndarray, classes: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the characters that start a word."""
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_bounds] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= classes[1:] != classes[:-1]

    # The last whitespace character before non-whitespace is split from its run. If it is a space,
    # it becomes the prefix of the next word.
    is_last_whitespace = (
        (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_text_start[1:]
    )
    is_word_start[:-1] |= is_last_whitespace
    is_word_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start
