"""MinHash over word shingles: executor-side operations on one text or one tile of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import xxhash

from fxspark.llm.words import mix64, window_hashes, word_hashes
from fxspark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_SCHEMA = "n_shingles long, content binary, signature array<int>"

_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `min_percent` percent.

    A shingle is `shingle_words` consecutive words, with ASCII letters lowercased; a shorter text is
    a single shingle. Signatures have `coordinates` values and are only used to generate candidate
    pairs. The false negative rate is at most `miss_odds` for pairs exactly at the threshold, and
    much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 64
    miss_odds: float = 1e-6

    def __post_init__(self) -> None:
        if self.min_matches < 1:
            raise ValueError("too few coordinates for this similarity and these odds")

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_odds for cdf in accumulate(binomial_pmf))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(np.arange(self.coordinates, dtype=np.uint64))[:, None] | np.uint64(
            1
        )

    def shingles(self, text: bytes) -> bytes:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        words = word_hashes(text.lower().split())
        if not len(words):
            return b""
        sorted_hashes = np.sort(
            window_hashes(words, min(self.shingle_words, len(words)))
        )
        return sorted_hashes[
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        ].tobytes()

    def sketch(self, text: bytes) -> tuple:
        """Return the shingle set's size, digest and MinHash signature; see `SKETCH_SCHEMA`."""
        hashes = np.frombuffer(self.shingles(text), np.uint64)
        if not len(hashes):
            return 0, None, None
        batch_minima = [
            (self._multipliers * hashes[start : start + _SHINGLES_PER_BATCH]).min(
                axis=1
            )
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
        ]
        signature = mix64(np.min(batch_minima, axis=0)).astype(np.int32)
        return len(hashes), xxhash.xxh3_128_digest(hashes), signature

    def proposals(self, tile: list[dict]) -> Iterator[tuple]:
        """Generate candidate pairs by counting signature collisions between a tile's two blocks.

        A tile is part of one posting list. A pair is emitted only from the first list containing
        both nodes, and only if they are in different components. Yields `tile`, `node`,
        `component` and `partners` for each node in a candidate pair.
        """
        blocks = {member["block"] for member in tile}
        if len(tile) < 2 or len(blocks) != tile[0]["blocks"]:
            return
        left = [member for member in tile if member["block"] == min(blocks)]
        right = [member for member in tile if member["block"] == max(blocks)]

        def get_pairwise_arrays(field: str) -> tuple[np.ndarray, np.ndarray]:
            return np.array([m[field] for m in left])[:, None], np.array(
                [m[field] for m in right]
            )

        collisions = np.equal(*get_pairwise_arrays("signature"))
        in_earlier_list = np.zeros((len(left), 1, self.coordinates), bool)
        for index, member in enumerate(left):
            in_earlier_list[index, 0, member["earlier"]] = True
        sizes = get_pairwise_arrays("n_shingles")
        is_candidate = (
            (collisions.sum(axis=2) >= self.min_matches)
            & ~(collisions & in_earlier_list).any(axis=2)
            & (100 * np.minimum(*sizes) >= self.min_percent * np.maximum(*sizes))
            & (np.less if len(blocks) == 1 else np.not_equal)(
                *get_pairwise_arrays("component")
            )
        )
        right_nodes = np.array([member["node"] for member in right])
        partners = dict.fromkeys(
            right_nodes[is_candidate.any(axis=0)].tolist(), right_nodes[:0]
        )
        partners |= {
            m["node"]: right_nodes[row]
            for m, row in zip(left, is_candidate)
            if row.any()
        }
        for member in tile:
            if member["node"] in partners:
                yield member["tile"], member["node"], member["component"], partners[
                    member["node"]
                ]

    def confirmed(self, tile: list[dict]) -> Iterator[tuple[int, int]]:
        """Verify a tile's candidates by exact Jaccard similarity and yield the components to merge.

        Pairs already connected by earlier matches in the tile are skipped.
        """
        shingles = {
            member["node"]: np.frombuffer(member["shingles"], np.uint64)
            for member in tile
        }
        components = {member["node"]: member["component"] for member in tile}
        for member in tile:
            node = member["node"]
            for partner in member["partners"]:
                node_label, partner_label = components[node], components[partner]
                if node_label != partner_label and self._are_linked(
                    shingles[node], shingles[partner]
                ):
                    components |= {
                        n: node_label
                        for n, label in components.items()
                        if label == partner_label
                    }
                    yield node_label, partner_label

    def _are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return 100 * overlap >= self.min_percent * (len(left) + len(right) - overlap)
