"""Tests for the predefined corpus queries on sample, edge-case and empty tables."""

import hashlib
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pandas as pd
import pytest

from fxspark.llm import bpe, definitions, queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_edge_case_documents, split_words
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_quality import reference_statistics

SQL_BY_QUERY = {
    queries.archive_round_trip: definitions.ARCHIVE_ROUND_TRIP_SQL,
    queries.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
    queries.duplicate_groups: definitions.DUPLICATE_GROUPS_SQL,
}
QUERIES = [
    *SQL_BY_QUERY,
    queries.source_mix,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.token_round_trip,
    queries.language_model_scores,
    queries.personal_data_spans,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    def run_query(query):
        return query(spark, sample_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {query: pool.submit(run_query, query) for query in QUERIES}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def beside_documents(results, sample_dir):
    """Return a function that joins a query's result to each document's `text` and `lang`."""
    docs_df = pd.read_parquet(f"{sample_dir}/documents.parquet")[
        ["doc_id", "text", "lang"]
    ]

    def join_documents(query):
        result_df = results[query].result().to_pandas()
        assert sorted(result_df.doc_id) == sorted(docs_df.doc_id)
        return result_df.merge(docs_df, on="doc_id")

    return join_documents


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(results[query].result(), expected)


@pytest.mark.parametrize("count", [None, 0])
def test_archive_round_trip_handles_edge_case_and_empty_tables(spark, tmp_path, count):
    column_mapping = {"doc_id": "page_id", "source": "url", "text": "html"}
    pages_df = make_edge_case_documents(spark, count).withColumnsRenamed(column_mapping)
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).count() == pages_df.count()


def test_each_source_meets_its_target_word_count(beside_documents):
    df = beside_documents(queries.source_mix)
    assert list(df["size"]) == [len(split_words(text)) for text in df.text]
    source_totals = df.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.sum() == pytest.approx(df["size"].sum())
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
    assert (df.taken <= 3 * df["size"]).all()


def test_quality_verdicts_match_rules_and_labels(beside_documents, sample_dir):
    df = beside_documents(queries.quality_verdicts)
    for row in df.to_dict("records"):
        assert row.items() >= reference_statistics(row["text"]).items()
    labelled_df = df[~df.base_failed].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (labelled_df.kept == labelled_df.quality).mean() > 0.95


def test_identifies_language_of_held_out_documents(beside_documents):
    df = beside_documents(queries.language_predictions)
    assert list(df.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in df.doc_id
    ]
    assert (df.lang_pred == df.lang)[df.held_out].mean() > 0.95


def test_token_digests_match_reference(beside_documents):
    encode = make_tiktoken_encoding(bpe.load_ranks()).encode_ordinary
    for row in beside_documents(queries.token_round_trip).itertuples():
        packed_ids = struct.pack(f"<{row.n_tokens}I", *encode(row.text))
        assert row.ids_sha256 == hashlib.sha256(packed_ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_language_model_training_excludes_held_out_documents(beside_documents):
    df = beside_documents(queries.language_model_scores)
    assert list(df.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in df.doc_id
    ]
    assert set(df.train_tokens) == {df.n_tokens[~df.held_out].sum()}
    train_median, held_out_median = df.groupby("held_out").bits_per_byte.median()
    assert train_median < held_out_median < 3


def test_base_span_counts_and_digests_match_reference(beside_documents):
    for row in beside_documents(queries.personal_data_spans).itertuples():
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in reference_spans(row.text)
        )
        counts = tuple(map(serialized_spans.count, ("email", "ip", "card", "phone")))
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == counts
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
