"""Order MinHash: locality-sensitive hashing for edit distance (Marçais et al., 2019).

A text is represented as a set of k-mers, each tagged with its occurrence number. For each
fingerprint coordinate, a random permutation of that set selects its few smallest elements, which
are sorted by text position and hashed as a tuple. Two texts match on a coordinate only if they
contain these k-mers in the same order, so reordered passages count as edits.

The permutations are generated so that the cost does not scale with the number of coordinates: each
k-mer has its own probe sequence over all coordinates, and each coordinate ranks k-mers by probe
round, then by hash. Except for short texts, the first round determines every coordinate.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sequence, size, substr

from fxspark.llm.batches import make_document_udf
from fxspark.llm.words import mix64, tuple_hashes, utf8, window_hashes
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_COORDINATE_BYTES = 4
_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `coordinates` tuples, each of `tuple_length` code point k-mers.

    Identical texts have identical fingerprints. A text shorter than `kmer_length` is a single
    k-mer, and a text with too few k-mers uses shorter tuples. Null and empty texts get an all-zero
    fingerprint.
    """

    kmer_length: int = 8
    tuple_length: int = 2
    coordinates: int = 64

    def __post_init__(self) -> None:
        if min(self.kmer_length, self.tuple_length) < 1:
            raise ValueError("k-mers and tuples need a positive length")
        if self.coordinates not in [2**power for power in range(9)]:
            raise ValueError("coordinates must be a power of two, at most 256")

    def fingerprint(self, text_col: str = "text") -> Column:
        """Compute the fingerprint of each full text in `text_col`, four bytes per coordinate."""
        return make_document_udf(self.signature, "binary")(utf8(text_col))

    def likeness(self, left_col: str, right_col: str) -> Column:
        """Return the fraction of matching coordinates in two fingerprint columns, from 0 to 1."""

        def matches_at(coordinate: Column) -> Column:
            substr_args = coordinate * _COORDINATE_BYTES + 1, lit(_COORDINATE_BYTES)
            return substr(left_col, *substr_args) == substr(right_col, *substr_args)

        coordinates = sequence(lit(0), lit(self.coordinates - 1))
        return size(F.filter(coordinates, matches_at)) / self.coordinates

    def signature(self, text: bytes) -> bytes:
        """Compute the fingerprint of a single UTF-8 encoded text."""
        if not text:
            return bytes(_COORDINATE_BYTES * self.coordinates)
        code_points = np.frombuffer(
            text.decode(errors="replace").encode("utf-32-le"), "<u4"
        )
        width = min(self.kmer_length, len(code_points))
        kmers = window_hashes(code_points.astype(np.uint64) + 1, width) & ~_LOW_32_MASK
        positions = np.sort(self._smallest(*hash_kmer_occurrences(kmers)), axis=0)
        return tuple_hashes(kmers[positions]).astype("<u4").tobytes()

    def _smallest(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the text positions of the lowest-ranked k-mers, one column per coordinate."""
        tuple_length = min(self.tuple_length, len(hashes))
        position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
        # Rank all probes in one sort. Key: coordinate (1 byte), round (1 byte), hash, position.
        ranks = (hashes >> 16) & ~position_mask | positions
        strides = (hashes >> 8) | 1
        lower_bounds = np.arange(self.coordinates, dtype=np.uint64) << 56
        num_rounds = -(-4 * tuple_length * self.coordinates // len(hashes))
        while True:
            rounds = np.arange(min(num_rounds, self.coordinates), dtype=np.uint64)[
                :, None
            ]
            probed_coordinates = (hashes + rounds * strides) & np.uint64(
                self.coordinates - 1
            )
            keys = np.sort(probed_coordinates << 56 | rounds << 48 | ranks, axis=None)
            start_indices = np.searchsorted(keys, lower_bounds)
            if np.diff(start_indices, append=len(keys)).min() >= tuple_length:
                return (
                    keys[start_indices + np.arange(tuple_length)[:, None]]
                    & position_mask
                )
            num_rounds *= 2


def hash_kmer_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each k-mer (high 32 bits) with its occurrence number and return (hashes, positions)."""
    indices = np.arange(len(kmers), dtype=np.uint64)
    sorted_keys = np.sort(kmers | indices)
    sorted_kmers = sorted_keys & ~_LOW_32_MASK
    first_occurrence = indices.copy()
    first_occurrence[1:] *= sorted_kmers[1:] != sorted_kmers[:-1]
    occurrence = indices - np.maximum.accumulate(first_occurrence)
    return mix64(sorted_kmers | occurrence), sorted_keys & _LOW_32_MASK
