"""Tests for the unigram and PPM language models against brute-force references."""

import math
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

from fxspark.llm import scoring
from fxspark.llm.ppm import PpmModel
from fxspark.llm.scoring import with_scores
from fxspark.llm.unigrams import UnigramModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    ascii_lower,
    generate_text,
    split_words,
)

TRAINING_TEXTS = [
    *(generate_text(n, 150) for n in range(30)),
    "One ONE É é",
    "w" * 100,
    None,
    "one",
    "one",
]
HELD_OUT_TEXTS = [
    generate_text(50, 150),
    generate_text(51, 150, "south"),
    generate_text(52, 30_000),
    *EDGE_CASE_TEXTS,
]


def predictions(text, order):
    data = b"\xff" * order + " ".join(split_words(ascii_lower(text))).encode() + b"\xff"
    for i in range(order, len(data)):
        yield [data[i - length : i] for length in range(order, -1, -1)], data[i]


def reference_ppm(texts, order):
    counts_by_context = defaultdict(Counter)
    for contexts, symbol in (
        pair for text in TRAINING_TEXTS for pair in predictions(text, order)
    ):
        for context in contexts:
            counts_by_context[context][symbol] += 1

    def compute_probability(contexts, symbol):
        escape_prob, excluded = 1, set()
        for context in contexts:
            if counts := {
                s: n for s, n in counts_by_context[context].items() if s not in excluded
            }:
                denominator = sum(counts.values()) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    return [
        sum(math.log10(compute_probability(*pair)) for pair in predictions(text, order))
        for text in texts
    ]


@pytest.mark.parametrize("order, head_size", [(5, 10**6), (6, 200), (0, 0)])
def test_scores_match_brute_force_regardless_of_broadcast_size(spark, order, head_size):
    train_df = make_documents(spark, TRAINING_TEXTS)
    texts = [*HELD_OUT_TEXTS, *TRAINING_TEXTS]
    models = UnigramModel.fit(train_df), PpmModel.fit(train_df, order)
    rows = collect_sorted_by_id(
        with_scores(make_documents(spark, texts), *models, head_size=head_size)
    )

    assert [row["score"] for row in rows] == pytest.approx(reference_ppm(texts, order))
    assert rows[0]["bits_per_byte"] < rows[1]["bits_per_byte"]
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_words(ascii_lower(text)), None]
    )
    total = counts.total()
    for row, text in zip(rows, texts, strict=True):
        frequencies = [
            counts[token] for token in [*split_words(ascii_lower(text)), None]
        ]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            total,
            pytest.approx(unigram_score),
        )


def test_next_byte_probabilities_sum_to_one_for_each_context(spark):
    model = PpmModel.fit(make_documents(spark, TRAINING_TEXTS), order=3)
    contexts = [int.from_bytes(context, "big") for context in (b"ski", b"?al", b"???")]
    ngrams = [(context * 256 + byte,) for context in contexts for byte in range(256)]
    items_df = spark.createDataFrame(ngrams, "item long")
    seen_df = model.table.join(items_df, "item").select("item", "log_p")
    log_probs_df = seen_df.union(
        model.unseen(items_df.join(seen_df, "item", "left_anti"))
    )
    sums = (
        log_probs_df.groupBy(shiftright("item", 8))
        .agg(F.sum(F.pow(lit(10), "log_p")))
        .collect()
    )
    assert [total for _, total in sums] == pytest.approx([1, 1, 1])


def test_models_fit_on_empty_corpus_return_uniform_scores(spark):
    empty_df = make_documents(spark, [])
    models = UnigramModel.fit(empty_df), PpmModel.fit(empty_df)
    row = with_scores(make_documents(spark, ["a b"]), *models).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_lookup_covers_entire_long_text_with_bounded_memory(spark):
    model = PpmModel.fit(make_documents(spark, TRAINING_TEXTS))
    text = b"one two six " * 350_000 + b"ten"
    broadcast_table = spark.sparkContext.broadcast(
        model.table.select("item", "log_p").toArrow()
    )
    batch = pa.record_batch({"row": [7], "text": [text]})
    tracemalloc.start()
    chunks = pa.Table.from_batches(
        scoring._look_up_items(model.items, broadcast_table, [batch])
    ).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    item_count = sum(
        chunk["items"] + sum(item["times"] for item in chunk["rest"])
        for chunk in chunks
    )
    assert item_count == len(text) + 1
    assert peak_bytes < 20 * len(text)


def test_chunked_scores_match_unchunked_scores(spark, monkeypatch):
    train_df = make_documents(spark, TRAINING_TEXTS)
    texts = [generate_text(50, 150), None, generate_text(51, 400), "one"]
    models = UnigramModel.fit(train_df), PpmModel.fit(train_df)
    unchunked_rows = collect_sorted_by_id(
        with_scores(make_documents(spark, texts), *models, head_size=200)
    )
    monkeypatch.setattr(scoring, "_ITEMS_AT_ONCE", 64)
    rows = collect_sorted_by_id(
        with_scores(make_documents(spark, texts), *models, head_size=200)
    )

    assert [row["score"] for row in rows] == pytest.approx(reference_ppm(texts, 5))
    for column in ("n_tokens", "n_known", "base_score", "bits_per_byte"):
        assert [row[column] for row in rows] == pytest.approx(
            [row[column] for row in unchunked_rows]
        )
