"""Tests for rule statistics against brute force and the isolation forest on held-out data."""

import re
from collections import Counter

import numpy as np
import pytest

from fxspark.llm.isolation import IsolationForest
from fxspark.llm.quality import (
    fit_quality_model,
    with_quality_verdict,
    with_rule_statistics,
)
from fxspark.workspace import stage_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_words,
    generate_text,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_brute_force(spark):
    repeat_template = "a b c d e {} a b c d e"
    boundary_texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        *(repeat_template.format(generate_text(1, n)) for n in (39, 40)),
    ]
    other_texts = [
        "x\n\nx\nx\r\n \n \nx",
        "la " * 6,
        "<b>#1 & $2|3%*</b>",
        generate_text(2, 200_000, "east"),
    ]
    texts = [*boundary_texts, *other_texts, *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(with_rule_statistics(make_documents(spark, texts)))
    for row, text in zip(rows, texts, strict=True):
        assert row.items() >= reference_statistics(text).items()
    assert [row["base_failed"] for row in rows[:4]] == [True, False, True, False]


@pytest.fixture(scope="module")
def measured(spark):
    # Every eleventh text is a synthetic low-quality document.
    noise_formatters = [
        " | ".join,
        "### ".join,
        lambda words: "!! ".join(words).upper(),
    ]
    texts = [
        (" ".join if n % 11 else noise_formatters[n % 3])(
            generate_words(n, 30 + n % 200)
        )
        for n in range(900)
    ]
    return stage_as_parquet(with_rule_statistics(make_documents(spark, texts)))


def test_isolation_forest_classifies_unlabelled_documents(spark, measured):
    labels = [(n, int(n % 11 > 0)) for n in range(450)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (3, 1),
    ]
    model = fit_quality_model(
        measured, spark.createDataFrame(labels, LABELS_SCHEMA), sample_size=300
    )
    held_out = collect_sorted_by_id(with_quality_verdict(measured, model))[450:]
    assert np.mean([row["kept"] for row in held_out if row["doc_id"] % 11]) > 0.98
    assert np.mean([row["kept"] for row in held_out if not row["doc_id"] % 11]) < 0.05


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(n, 1) for n in range(50)]])
def test_falls_back_to_rules_when_a_label_class_is_missing(spark, measured, labels):
    model = fit_quality_model(measured, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert with_quality_verdict(measured, model).where("kept = base_failed").isEmpty()


def test_anomaly_scores_match_path_length_formula():
    # A single split isolates the outlier at depth 1; the three identical points add c(3) = 5/3.
    points = np.array([[0.0, 7], [0, 7], [0, 7], [1, 7]])
    scores = IsolationForest.grow(points, trees=5, tree_size=4, seed=1).scores(points)
    assert scores == pytest.approx(
        2 ** (-np.array([8 / 3, 8 / 3, 8 / 3, 1]) / (13 / 6))
    )
