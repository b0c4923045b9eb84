"""Tests for Order MinHash: reference signatures and sensitivity to edits and reordering."""

import random
from collections import Counter

import numpy as np
import pytest

from fxspark.llm.order_minhash import OrderMinHash
from fxspark.llm.words import mix64, tuple_hashes, window_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    generate_words,
    generate_text,
)


def reference_signature(text: str, sketch: OrderMinHash) -> bytes:
    """Compute the signature by brute force, re-ranking all k-mers for each coordinate."""
    code_points = np.array([ord(char) + 1 for char in text], np.uint64)
    kmers = (
        window_hashes(code_points, min(sketch.kmer_length, len(code_points)))
        >> 32
        << 32
    )
    occurrences, numbered_kmers = Counter(), []
    for kmer in kmers.tolist():
        numbered_kmers.append(kmer + occurrences[kmer])
        occurrences[kmer] += 1
    hashes = mix64(np.array(numbered_kmers, np.uint64)).tolist()
    size = sketch.coordinates
    position_tuples = []
    for coordinate in range(size):
        ranks = [(coordinate - h) * pow(h >> 8 | 1, -1, size) % size for h in hashes]
        ranked = sorted(zip(ranks, hashes, range(len(hashes))))
        position_tuples.append(
            sorted(position for *_, position in ranked[: sketch.tuple_length])
        )
    return tuple_hashes(kmers[np.array(position_tuples).T]).astype("<u4").tobytes()


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(), OrderMinHash(3, 4, 256), OrderMinHash(1, 1, 2)]
)
def test_signatures_match_reference(sketch):
    for text in [
        *filter(None, EDGE_CASE_TEXTS),
        "ab" * 200,
        *(generate_text(n, n) for n in (2, 9, 70, 150)),
    ]:
        assert sketch.signature(text.encode()) == reference_signature(text, sketch)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_words(1, 2000)
    sketch = OrderMinHash(coordinates=256)
    passages = [" ".join(words[start : start + 200]) for start in range(0, 2000, 200)]
    original = " ".join(passages)
    random.Random(1).shuffle(passages)
    variants = [
        original,
        replace_random_words(words, 1, 20),
        replace_random_words(words, 2, 400),
        " ".join(passages),
    ]
    variants += [f"{original} {original}", generate_text(2, 2000, "south"), None]
    pairs_df = make_documents(
        spark, variants, original=[original] * len(variants)
    ).withColumns(
        {"first": sketch.fingerprint("original"), "second": sketch.fingerprint()}
    )
    rows = collect_sorted_by_id(
        pairs_df.select("doc_id", sketch.likeness("first", "second").alias("near"))
    )
    identical, few_edits, many_edits, reordered, doubled, unrelated, null = (
        row["near"] for row in rows
    )
    assert identical == 1 > few_edits > 0.8 > many_edits > 0.1
    assert 0.2 < reordered < 0.75 and 0.1 < doubled < 0.4
    assert unrelated == null == 0


def test_null_and_empty_texts_share_a_fingerprint_and_long_texts_are_not_truncated(
    spark,
):
    prefix = generate_text(1, 100_000)
    texts = [
        None,
        "",
        prefix + generate_text(2, 100_000),
        prefix + generate_text(3, 100_000, "east"),
    ]
    rows = collect_sorted_by_id(
        make_documents(spark, texts).select(
            "doc_id", OrderMinHash().fingerprint().alias("f")
        )
    )
    assert rows[0]["f"] == rows[1]["f"] == bytes(256)
    assert rows[2]["f"] != rows[3]["f"]


def test_rejects_non_power_of_two_coordinate_count():
    with pytest.raises(ValueError, match="power of two"):
        OrderMinHash(coordinates=100)
