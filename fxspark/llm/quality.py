"""Quality filtering based on text statistics, two fixed rules and an isolation forest.

The rules reject texts that are too short or too repetitive. The forest computes an anomaly score
from the statistics of each remaining text, and the rejection threshold is tuned on labelled
documents.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from fxspark.llm.batches import make_document_udf
from fxspark.llm.corpus import with_fields
from fxspark.llm.isolation import IsolationForest
from fxspark.llm.words import window_coverage_mask, utf8, window_hashes, word_hashes
from fxspark.shipping import register_pickle_by_value
from fxspark.workspace import stage_as_parquet

register_pickle_by_value(__name__)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_capitals",
    "n_exclamations",
    "n_letters",
)

_REPEAT_WINDOW = 5
_SCORE_STEPS = 1000

# UTF-8 leading bytes for each character class. All non-ASCII characters count as letters.
_SYMBOLS = list(b"#*$%&|<>")
_EXCLAMATIONS = list(b"!?")
_CAPITALS = list(range(ord("A"), ord("Z") + 1))
_LETTERS = [*_CAPITALS, *range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
_WORD_BYTES = [
    *range(0x09),
    *range(0x0E, 0x20),
    *range(0x21, 0x80),
    *range(0xC0, 0x100),
]
_BYTE_CLASSES = np.array(
    [
        np.bincount(byte_values, minlength=256)
        for byte_values in (_WORD_BYTES, _SYMBOLS, _CAPITALS, _EXCLAMATIONS, _LETTERS)
    ]
)


class QualityModel(NamedTuple):
    """An isolation forest and the maximum anomaly score allowed for a document."""

    forest: IsolationForest
    threshold: float


def with_rule_statistics(
    documents: DataFrame, *, min_words: int = 10, max_repeat_percent: int = 20
) -> DataFrame:
    """Add the `STATISTICS` columns and a `base_failed` flag for texts that fail either rule.

    `word_chars` counts the code points in words, and `n_symbols` counts characters in `#*$%&|<>`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    the words in five-word windows that occur more than once, and `n_echo_words` counts words that
    repeat the previous word. Null or blank text gets 0 for every statistic and fails.
    """
    stats_udf = make_document_udf(
        _compute_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_fields(documents, stats_udf(utf8())).withColumn("base_failed", failed)


def fit_quality_model(
    stats: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 20_000,
    num_trees: int = 200,
    samples_per_tree: int = 64,
    seed: int = 0,
) -> QualityModel:
    """Fit the model to documents with rule statistics and to `labels` (`doc_id`, `quality` 0/1).

    The forest is trained on a hash-based sample of at most `sample_size` labelled documents that
    pass the rules. The threshold minimizes misclassifications over all such documents, not just
    the sample. Null labels and documents with conflicting labels are ignored. The model rejects
    nothing unless there are both good and bad examples.
    """
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .where(col("worst") == col("best"))
        .select("doc_id", (col("best") > 0).alias("good"))
    )
    passing = stats.where(~col("base_failed")).select(
        "doc_id", _features().alias("point")
    )
    examples = stage_as_parquet(passing.join(consistent_labels, "doc_id"))
    # Downsample before the limit so that each task does not send a full `sample_size` rows.
    sample_key = pmod(
        xxhash64(lit(seed), "doc_id", "point"), lit(max(examples.count(), 1))
    )
    candidates = (
        examples.where(sample_key < 2 * sample_size)
        .distinct()
        .orderBy(sample_key, "point")
    )
    sample = candidates.limit(sample_size).select("point").collect()
    forest = IsolationForest.grow(
        np.array([row.point for row in sample]), num_trees, samples_per_tree, seed
    )

    score_bin = ceil(_anomaly_score(forest, col("point")) * _SCORE_STEPS)
    histogram = examples.groupBy("good", score_bin.alias("step")).count().collect()
    return QualityModel(
        forest, _best_threshold(Counter({row[:2]: row[2] for row in histogram}))
    )


def with_quality_verdict(stats: DataFrame, model: QualityModel) -> DataFrame:
    """Add `anomaly_score` and a `kept` flag for documents passing both the rules and the forest."""
    scored = stats.withColumn(
        "anomaly_score", _anomaly_score(model.forest, _features())
    )
    is_inlier = col("anomaly_score") <= model.threshold
    return scored.withColumn("kept", ~col("base_failed") & is_inlier)


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = word_hashes(text.split())
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_chars, symbols, capitals, exclamations, letters = (
        _BYTE_CLASSES @ byte_counts
    ).tolist()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(words, _REPEAT_WINDOW)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    is_repeated = window_coverage_mask(
        np.flatnonzero(counts[inverse] > 1), _REPEAT_WINDOW, len(words)
    )
    return (
        len(words),
        word_chars,
        symbols,
        len(lines) - len(set(lines)),
        np.count_nonzero(is_repeated),
        np.count_nonzero(words[1:] == words[:-1]),
        capitals,
        exclamations,
        letters,
    )


def _features() -> Column:
    """Build features from statistics the rules do not use, as rates so length is not an anomaly."""
    n_words = greatest("n_words", lit(1))
    n_chars = greatest("word_chars", lit(1))
    per_word = (
        "word_chars",
        "n_symbols",
        "n_exclamations",
        "n_dup_lines",
        "n_echo_words",
    )
    per_character = ("n_symbols", "n_capitals", "n_exclamations", "n_letters")
    return array(
        *(col(name) / n_words for name in per_word),
        *(col(name) / n_chars for name in per_character),
    )


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    @arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(vectors.flatten().to_numpy().reshape(len(vectors), -1))
        )

    return score(features)


def _best_threshold(histogram: Counter) -> float:
    """Return the median of the lowest-error thresholds, given counts by (good, score bin)."""
    score_bins = range(_SCORE_STEPS + 1)
    true_positives = np.cumsum([histogram[True, score_bin] for score_bin in score_bins])
    false_positives = np.cumsum(
        [histogram[False, score_bin] for score_bin in score_bins]
    )
    if not true_positives[-1] or not false_positives[-1]:
        return 1.0
    errors = true_positives[-1] - true_positives + false_positives
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
