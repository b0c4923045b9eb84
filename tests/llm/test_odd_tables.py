"""Tests for every operator on empty tables, null ids, duplicate ids and rows, and column conflicts."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

from fxspark.llm import bpe, language, mixing, quality
from fxspark.llm.near_duplicates import with_duplicate_groups
from fxspark.llm.order_minhash import OrderMinHash
from fxspark.llm.personal_data import with_personal_data
from fxspark.llm.ppm import PpmModel
from fxspark.llm.scoring import with_scores
from fxspark.llm.substrings import remove_repeated_passages
from fxspark.llm.words import word_count
from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_documents


def classify_quality(rows):
    stats_df = quality.with_rule_statistics(rows)
    labels_df = rows.select("doc_id", (col("doc_id") % 2).alias("quality"))
    return quality.with_quality_verdict(
        stats_df, quality.fit_quality_model(stats_df, labels_df)
    )


def plan_mix(rows):
    return mixing.plan_mix(
        rows.withColumn("size", word_count()), mixing.cyclic_weights(rows)
    )


# Each operator is keyed by one of the columns it adds.
OPERATORS = {
    "fingerprint": lambda rows: rows.withColumn(
        "fingerprint", OrderMinHash().fingerprint()
    ),
    "taken": plan_mix,
    "kept": classify_quality,
    "n_removed": remove_repeated_passages,
    "lang_pred": lambda rows: language.with_language(
        rows, language.fit_dictionaries(rows)
    ),
    "ids": lambda rows: bpe.encode(rows, {bytes([byte]): byte for byte in range(256)}),
    "score": lambda rows: with_scores(rows, PpmModel.fit(rows)),
    "component_id": with_duplicate_groups,
    "spans": with_personal_data,
}


@pytest.fixture(scope="module")
def results(spark):
    """Run all cases in a thread pool, since query planning dominates runtime on small data."""

    def run_operator(added, row_count):
        docs_df = make_edge_case_documents(spark, row_count).withColumn(
            added.upper(), lit("stale")
        )
        return OPERATORS[added](docs_df).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (added, n): pool.submit(run_operator, added, n)
            for added in OPERATORS
            for n in (None, 0)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_input_rows_and_columns(spark, results, added):
    input_table = make_edge_case_documents(spark).toArrow()
    result = results[added, None].result()
    columns = ["doc_id", "lang", "source", *CONFLICTING_COLUMNS]
    sort_keys = [(name, "ascending") for name in columns[:3]]
    assert result.select(columns).sort_by(sort_keys).to_pylist() == (
        input_table.select(columns).sort_by(sort_keys).to_pylist()
    )
    assert [name for name in result.column_names if name.lower() == added] == [added]
    assert result.filter(result["doc_id"].is_valid())[added].null_count == 0


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_empty_result_with_same_columns(results, added):
    empty_result = results[added, 0].result()
    full_result = results[added, None].result()
    assert (
        len(empty_result) == 0 and empty_result.column_names == full_result.column_names
    )


def test_rows_with_duplicate_ids_are_processed_separately(results):
    dedup_rows = results["n_removed", None].result().to_pylist()
    assert sorted(row["n_removed"] for row in dedup_rows if row["doc_id"] == 1) == [
        0,
        60,
        60,
    ]
    pii_rows = results["spans", None].result().to_pylist()
    assert sorted(len(row["spans"]) for row in pii_rows if row["doc_id"] == 1) == [
        0,
        0,
        1,
    ]
