"""Tests for source mixing: hand-computed targets, exact word budgets and output texts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from fxspark.llm.mixing import apply_mix, cyclic_weights, plan_mix
from fxspark.llm.words import word_count
from fxspark.session import default_settings
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents,
    get_executed_plan,
    generate_text,
    split_words,
)

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "é", "￮", "😀", None]
    docs_df = make_documents(spark, [""] * 16, source=sources[::-1] * 2)
    assert dict(cyclic_weights(docs_df).collect()) == dict(
        zip(sources, [1, 2, 3, 1, 2, 3, 1, 2])
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # With 1000 words split 1:2:3:1, "c" is capped immediately and "b" after one redistribution.
    sizes = {"a": [7] * 100, "b": [10] * 10, "c": [4, 6, 0, None], None: [19] * 10}
    rows = [(source, size) for source, doc_sizes in sizes.items() for size in doc_sizes]
    sized_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], SIZED_DOCUMENTS_SCHEMA
    )
    plan_df = plan_mix(sized_df, cyclic_weights(sized_df))
    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Arrow" not in get_executed_plan(plan_df)
    result = collect_sorted_by_id(
        plan_df.withColumn("key", xxhash64(lit(0), "doc_id", "size"))
    )
    for source, target in {"a": 335, "b": 300, "c": 30, None: 335}.items():
        source_rows = sorted(
            (row for row in result if row["source"] == source),
            key=lambda row: row["key"],
        )
        epochs, remaining = divmod(target, sum(filter(None, sizes[source])))
        for row in source_rows:
            size = row["size"] or 0
            assert row["target"] == pytest.approx(target)
            assert row["taken"] == epochs * size + min(size, remaining)
            remaining -= min(size, remaining)
    repartitioned_plan_df = plan_mix(sized_df.repartition(7), cyclic_weights(sized_df))
    assert collect_sorted_by_id(repartitioned_plan_df) == collect_sorted_by_id(plan_df)


def test_unweighted_sources_get_no_budget_and_duplicate_rows_count_separately(spark):
    rows = [(1, "a", 10)] * 4 + [(2, "unlisted", 10), (3, "zero", 15), (4, "blank", 0)]
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("zero", 0.0), ("blank", 5.0)], WEIGHTS_SCHEMA
    )
    plan_rows = plan_mix(
        spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA), weights_df
    ).collect()
    assert sorted(row.taken for row in plan_rows if row.source == "a") == [
        10,
        15,
        20,
        20,
    ]
    assert {(row.target, row.taken) for row in plan_rows if row.source != "a"} == {
        (0, 0)
    }


def test_budget_is_exact_for_identical_rows_across_partitions(spark):
    source = when(col("id") % 3 == 0, "equal").otherwise("other").alias("source")
    doc_id = when(col("id") % 3 != 0, col("id")).alias("doc_id")
    sized_df = spark.range(0, 9000, numPartitions=7).select(
        doc_id, source, lit(7).alias("size")
    )
    weights_df = spark.createDataFrame([("equal", 3.0), ("other", 4.0)], WEIGHTS_SCHEMA)
    # The budget is 3/7 of 63,000 words: one 21,000-word epoch plus 857 rows and one word.
    identical_df = plan_mix(sized_df, weights_df).where("source = 'equal'")
    assert dict(identical_df.groupBy("taken").count().collect()) == {
        14: 857,
        8: 1,
        7: 2142,
    }


def test_mix_plan_is_unchanged_with_auto_broadcast_disabled(spark):
    rows = [(n, f"s{n % 5}" if n % 7 else None, n % 11 - 1) for n in range(200)]
    sized_df = spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA)
    weights_df = cyclic_weights(sized_df)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_sorted_by_id(plan_mix(sized_df, weights_df))
    assert result == collect_sorted_by_id(plan_mix(sized_df, weights_df)) and len(
        result
    ) == len(rows)
    assert {row["taken"] for row in result if row["size"] <= 0} == {0}


def test_apply_mix_outputs_exactly_the_planned_word_counts(spark):
    texts = [f"\n {generate_text(n, 30)}\tend\n" for n in range(40)] + [
        generate_text(1, 60_000),
        None,
        "",
    ]
    sized_df = make_documents(spark, texts, source=["a"] * 40 + ["b"] * 3).withColumn(
        "size", word_count()
    )
    weights_df = spark.createDataFrame([("a", 1.0), ("b", 19.0)], WEIGHTS_SCHEMA)
    mixed_rows = apply_mix(plan_mix(sized_df, weights_df)).collect()
    word_counts = Counter()
    truncated_counts = Counter()
    for row in mixed_rows:
        assert texts[row.doc_id].startswith(row.text)
        word_counts[row.source] += len(split_words(row.text))
        truncated_counts[row.source] += row.text != texts[row.doc_id]
    assert word_counts == {"a": 3062, "b": 58_178} and truncated_counts == {
        "a": 1,
        "b": 1,
    }
    assert {row.epoch for row in mixed_rows} == {0, 1, 2}
