"""Tests for repeated-passage removal against brute force, and for anchor consistency."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxspark.llm.recompression import window_anchors
from fxspark.llm.substrings import remove_repeated_passages
from fxspark.llm.words import word_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    generate_text,
    split_words,
)

# Repeated groups over a small alphabet produce runs and periodic patterns at every parse level.
REPEAT_GROUPS = st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 6))
REPETITIVE_TEXTS = st.lists(REPEAT_GROUPS, max_size=25).map(
    lambda groups: "".join(g * n for g, n in groups)
)


def compute_anchors(words, width):
    """Return each window's anchor identifier and the anchor's offset within the window."""
    symbols, anchor_indices = window_anchors(
        word_hashes([word.encode() for word in words]), width
    )
    return [
        (symbols.names[i], symbols.starts[i] - start)
        for start, i in enumerate(anchor_indices)
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    REPETITIVE_TEXTS,
    REPETITIVE_TEXTS.filter(len),
    REPETITIVE_TEXTS,
    st.sampled_from([1, 4, 12, 35, 63]),
)
def test_anchors_are_independent_of_surrounding_text(prefix, passage, suffix, width):
    expected = compute_anchors(passage, width)
    assert (
        compute_anchors(prefix + passage + suffix, width)[len(prefix) :][
            : len(expected)
        ]
        == expected
    )


def test_anchors_are_sparse_and_span_multiple_words():
    symbols, anchor_indices = window_anchors(
        word_hashes([w.encode() for w in generate_words(1, 20_000)]), 35
    )
    assert len(set(anchor_indices)) < len(anchor_indices) / 10
    assert (symbols.ends - symbols.starts)[anchor_indices].mean() > 6


def reference_passage_removal(texts, window):
    def extract_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(
        ngram for text in texts for ngram in extract_ngrams(split_words(text))
    )
    for words in map(split_words, texts):
        repeated_starts = (
            i for i, ngram in enumerate(extract_ngrams(words)) if counts[ngram] > 1
        )
        removed_positions = {
            start + n for start in repeated_starts for n in range(window)
        }
        yield len(words), removed_positions, " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


@pytest.mark.parametrize("window", [3, 35, 80])
def test_removal_matches_brute_force(spark, window):
    rng = random.Random(window)
    shared_words = generate_words(0, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(2, 90) + "\n" + generate_text(2, 90),
    ]
    texts += [f"same{delta} " * (window + delta) for delta in (-1, 0, 1)] + [
        "tick tock " * 100
    ]
    for n in range(3, 80):
        start = rng.randrange(200)
        length = window + rng.randint(-2, 20)
        texts.append(
            "\t ".join(
                generate_words(n, n)
                + shared_words[start : start + length]
                + generate_words(-n, n % 7)
            )
        )
        texts.append(" ".join(rng.choices("ab", [20, 1], k=3 * n)))
        boundary_passage = generate_words(100 + n, window - n % 2)
        texts += [
            " ".join([f"left{n}", *boundary_passage]),
            " ".join([*boundary_passage, f"right{n}"]),
        ]
    rows = collect_sorted_by_id(
        remove_repeated_passages(make_documents(spark, texts), window)
    )
    for row, (n_words, removed_positions, kept_text) in zip(
        rows, reference_passage_removal(texts, window), strict=True
    ):
        assert (row["n_words"], row["n_removed"], row["kept_text"]) == (
            n_words,
            len(removed_positions),
            kept_text,
        )
        assert {
            i for span in row["removed"] for i in range(span["start"], span["end"])
        } == removed_positions


def test_detects_repeated_passage_at_end_of_very_long_text(spark):
    passage = generate_text(1, 40, "south")
    texts = [f"{generate_text(2, 400_000)} {passage}", passage]
    rows = collect_sorted_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [row["removed"] for row in rows] == [
        [{"start": 400_000, "end": 400_040}],
        [{"start": 0, "end": 40}],
    ]
