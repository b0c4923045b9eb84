"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from fxspark.llm.components import connected_components
from fxspark.llm.minhash import Similarity
from fxspark.llm.near_duplicates import with_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    replace_random_words,
    ascii_lower,
    generate_words,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_components(shingle_sets, threshold_percent):
    components = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_label, max_label = sorted((components[i], components[j]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return components


def make_edge_case_texts():
    """Build a large cluster straddling the similarity threshold, a chain and small clusters."""
    cluster = [
        replace_random_words(generate_words(1, 150), n, 1 + n % 6) for n in range(150)
    ]
    variants = [
        replace_random_words(split_words(text), 1000 + n, 2)
        for n, text in enumerate(cluster[::4])
    ]
    chain = [
        " ".join(generate_words(2, 500)[start : start + 100])
        for start in range(0, 300, 6)
    ]
    pairs = [
        replace_random_words(generate_words(10 + n // 2, 120), n, n % 5)
        for n in range(60)
    ]
    long_texts = [
        replace_random_words(generate_words(3, 20_000), n, 100) for n in range(3)
    ]
    texts = [
        *cluster,
        *variants,
        *chain,
        *pairs,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
    ]
    texts += [generate_text(4, 50)] * 100
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize("width, percent, block_size", [(3, 85, 8), (5, 80, 256)])
def test_groups_match_brute_force(spark, width, percent, block_size):
    texts = make_edge_case_texts()
    similarity = Similarity(width, percent)
    rows = collect_sorted_by_id(
        with_duplicate_groups(
            make_documents(spark, texts), similarity, block_size=block_size
        )
    )
    shingle_sets = [shingles(text, width) for text in texts]
    assert [row["n_shingles"] for row in rows] == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert [row["component_id"] for row in rows] == reference_components(
        shingle_sets, percent
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    at_threshold = [" ".join(f"a{n}" for n in range(size + 2)) for size in (20, 17)]
    below_threshold = [" ".join(f"b{n}" for n in range(size + 2)) for size in (100, 84)]
    texts = [*at_threshold, *below_threshold, "copy", "copy", "copy"]
    ids = [1, 2, 3, 4, 5, 5, None]
    rows = collect_sorted_by_id(
        with_duplicate_groups(make_documents(spark, texts, ids), Similarity(3, 85))
    )
    assert [row["component_id"] for row in rows] == [1, 1, 3, 4, 5, 5, 5]
    assert [row["doc_id"] for row in rows if row["kept"]] == [1, 3, 4, 5]


def test_collisions_are_binomial_as_the_match_threshold_assumes():
    similarity, collisions = Similarity(1, 80), []
    for trial in range(600):
        words = [f"{trial}-{n}" for n in range(100)]
        texts = " ".join(words[:90]), " ".join(words[10:])
        left, right = (similarity.sketch(text.encode())[2] for text in texts)
        collisions.append(np.count_nonzero(left == right))
    assert np.mean(collisions) == pytest.approx(64 * 0.8, abs=0.5)
    assert np.var(collisions) == pytest.approx(64 * 0.8 * 0.2, rel=0.2)
    assert min(collisions) >= similarity.min_matches == 34


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (7, 7),
        (5000, 5000),
    ]
    labels = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    star_labels = dict.fromkeys([*range(1001, 1500), 2000], 1000)
    assert labels == dict.fromkeys(range(1, 300), 0) | star_labels
