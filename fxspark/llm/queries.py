"""Predefined corpus queries. Each takes `(spark, data_dir)` and returns one row per input row.

`data_dir` contains the tables `documents`, `labels` and `pages` as `<name>.parquet`. Each query
applies one operator to a whole table and reports counts and digests instead of large outputs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fxspark.llm import bpe, language, mixing, quality, warc
from fxspark.llm.minhash import Similarity
from fxspark.llm.near_duplicates import with_duplicate_groups
from fxspark.llm.personal_data import with_personal_data
from fxspark.llm.ppm import PpmModel
from fxspark.llm.scoring import with_scores
from fxspark.llm.substrings import remove_repeated_passages
from fxspark.llm.unigrams import UnigramModel
from fxspark.llm.words import word_count
from fxspark.workspace import scratch_dir, stage_as_parquet

# Pages have no capture timestamp, so their records use a fixed one.
_CAPTURED_AT = datetime(2024, 7, 1)


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read the given columns of a table, or all columns if none are specified."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and summarize each page's record."""
    archive_dir = scratch_dir(spark)
    warc.write_archive(table(spark, data_dir, "pages"), archive_dir, _CAPTURED_AT)
    return warc.payload_summary(warc.read_archive(spark, archive_dir)).drop("record_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to take per document, with source weights cycling through 1, 2, 3."""
    documents = table(spark, data_dir, "documents")
    doc_sizes = stage_as_parquet(
        documents.select("doc_id", "source", word_count().alias("size"))
    )
    mix_plan = mixing.plan_mix(doc_sizes, mixing.cyclic_weights(doc_sizes))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    stats = stage_as_parquet(
        quality.with_rule_statistics(_load_texts(spark, data_dir)).drop("text")
    )
    model = quality.fit_quality_model(stats, table(spark, data_dir, "labels"))
    return quality.with_quality_verdict(stats, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, fitting dictionaries with a third of the data held out."""
    documents = table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = _in_fold(1, of=3)
    dictionaries = language.fit_dictionaries(documents.where(~held_out))
    return language.with_language(documents, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word passages and summarize each document's remaining text."""
    return remove_repeated_passages(_load_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    ranks, ids = bpe.load_ranks(), col("ids")
    return bpe.encode(_load_texts(spark, data_dir), ranks).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(bpe.pack_token_ids(ids, ranks), 256).alias("ids_sha256"),
        sha2(bpe.decode_tokens(ids, ranks), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with unigram and PPM models, trained with a seventh of the data held out."""
    documents = _load_texts(spark, data_dir)
    held_out = _in_fold(2, of=7)
    training = documents.where(~held_out)
    return with_scores(
        documents, UnigramModel.fit(training), PpmModel.fit(training)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 85% of their three-word shingles."""
    similarity = Similarity(shingle_words=3, min_percent=85)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return with_duplicate_groups(_load_texts(spark, data_dir), similarity).select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of its base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return with_personal_data(_load_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents", "doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` assigns a document to `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
