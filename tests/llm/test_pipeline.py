"""Tests for the output of each corpus pipeline stage on typical, edge-case and empty tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fxspark.llm import bpe
from fxspark.sources import storage
from fxspark.workspace import shared_dir, stage_as_parquet
from tests.llm.corpora import make_edge_case_documents, split_words
from tests.llm.test_bpe import make_tiktoken_encoding

CONFLICTING_COLUMNS = ("score", "accepted", "kept", "spans", "size", "taken", "epoch")


@pytest.fixture(scope="module")
def outputs(spark):
    docs_df = make_edge_case_documents(spark).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, run_stage in corpus_pipeline.STAGES:
        docs_df = stage_as_parquet(run_stage(spark, docs_df, ""))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_all_stages_except_last_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name][0].__fields__ == outputs["input"][0].__fields__
        assert {
            row[column] for row in outputs[name] for column in CONFLICTING_COLUMNS
        } == {"mine"}
        assert all(row.n_chars == len(row.text) for row in outputs[name])


def test_language_id_drops_unidentified_texts_and_fills_missing_labels(outputs):
    expected = Counter(
        row.text for row in outputs["input"] if len(split_words(row.text)) > 20
    )
    assert Counter(row.text for row in outputs["language_id"]) == expected
    assert {row.lang for row in outputs["language_id"]} == {"north", "south"}


def test_near_dedup_removes_exact_and_near_duplicates(outputs):
    dropped_rows = Counter(outputs["language_id"]) - Counter(outputs["near_dedup"])
    assert sorted(row.doc_id for row in dropped_rows.elements()) == [1, 4]


def test_pii_stage_redacts_only_personal_data(outputs):
    expected = (
        row.text.replace("kim@example.org", "[EMAIL]") for row in outputs["near_dedup"]
    )
    assert sorted(row.text for row in outputs["pii"]) == sorted(expected)
    assert any("[EMAIL]" in row.text for row in outputs["pii"])


def test_mix_preserves_total_words_and_caps_sources_at_three_epochs(outputs):
    def count_words_by_source(rows):
        return Counter(row.source for row in rows for _ in split_words(row.text))

    before = count_words_by_source(outputs["pii"])
    after = count_words_by_source(outputs["mix_sources"])
    assert after.total() == before.total()
    assert (after["a"], after[None]) == (3 * before["a"], 3 * before[None])


def test_token_ids_decode_to_mixed_texts(outputs):
    decode = make_tiktoken_encoding(bpe.load_ranks()).decode
    decoded = Counter((row.doc_id, decode(row.ids)) for row in outputs["byte_bpe"])
    assert decoded == Counter((row.doc_id, row.text) for row in outputs["mix_sources"])


def test_run_on_empty_input_cleans_up_intermediate_tables(spark, tmp_path):
    make_edge_case_documents(spark, 0).write.parquet(f"{tmp_path}/documents.parquet")
    staging_glob = f"{shared_dir(spark)}/fxspark-*"
    existing_paths = set(storage.glob_paths(spark, staging_glob))
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").count() == 0
    )
    assert len(set(storage.glob_paths(spark, staging_glob)) - existing_paths) == 1
